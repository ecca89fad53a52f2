"""Named tables that are corrected partition by partition.

The catalog knows a folder for every partition. To correct rows, only the partitions that hold them are written
anew, to a fresh folder, and then pointed there. Other partitions keep their files untouched, and a run that fails
half-way can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.catalog import check_identifier, create_schema


class PartitionedTable:
    """An external Parquet table with one text column that names the partition of each row.

    Folders that lost their partition to newer ones are removed at once if this object wrote them. Those of
    earlier runs are listed in ``left_behind``, for the owner of the storage to delete.
    """

    def __init__(self, spark: SparkSession, database: str, table: str, root: str, column: str):
        self.spark, self.root, self.column = spark, root.rstrip("/"), check_identifier(column)
        self.name = f"{check_identifier(database)}.{check_identifier(table)}"
        self._made: set[str] = set()
        self.left_behind: list[str] = []

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` under the table's name, which must be free."""
        create_schema(self.spark, self.name.split(".")[0])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY ({self.column}) LOCATION '{self.root}/empty'")
        self.replace(rows, [])

    def rows(self) -> DataFrame:
        """All rows as they are stored now."""
        return self.spark.table(self.name)

    def within(self, partitions: list[str]) -> DataFrame:
        """The rows of some partitions; no others are read."""
        return self.rows().filter(F.col(self.column).isin(partitions))

    def replace(self, rows: DataFrame, partitions: list[str]) -> None:
        """Let ``rows``, which belong to ``partitions``, take the place of all their rows.

        Partitions that get no row disappear. Each partition changes in one step.
        """
        folder = f"{self.root}/{uuid.uuid4().hex}"
        rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).select(self.column).distinct().collect()
        filled, before = {r[0] for r in written}, self._folders(partitions)
        places = {part: f"{folder}/{self.column}={part}" for part in sorted(filled)}
        self._made.update(places.values())
        for part in filled & before.keys():
            self.spark.sql(f"ALTER TABLE {self.name} {self._named(part)} SET LOCATION '{places[part]}'")
        if new := [f"{self._named(part)} LOCATION '{place}'" for part, place in places.items() if part not in before]:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new)}")
        self._forget(before.keys() - filled)
        self._discard(before.values())

    def drop(self, partitions: list[str]) -> None:
        """Remove whole partitions; those that the table doesn't have are passed over."""
        before = self._folders(partitions)
        self._forget(before)
        self._discard(before.values())

    def _named(self, part: str) -> str:
        return f"PARTITION ({self.column} = '{part}')"

    def _forget(self, partitions: Iterable[str]) -> None:
        if names := ", ".join(map(self._named, partitions)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP {names}")

    def _folders(self, partitions: list[str]) -> dict[str, str]:
        """Where the catalog finds those of ``partitions`` that exist."""
        existing = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        found = {}
        for part in existing.intersection(partitions):
            about = self.spark.sql(f"DESCRIBE EXTENDED {self.name} {self._named(part)}").collect()
            found[part] = next(row.data_type for row in about if row.col_name == "Location")
        return found

    def _discard(self, folders: Iterable[str]) -> None:
        """Remove folders that this object wrote and list all others."""
        context = self.spark.sparkContext
        for folder in folders:
            # The catalog may spell a folder with its store's name in front.
            own = next((made for made in self._made if folder == made or folder.endswith(made.split(":", 1)[-1])), None)
            if own:
                path = context._jvm.org.apache.hadoop.fs.Path(own)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(own)
            else:
                self.left_behind.append(folder)
