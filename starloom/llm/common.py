"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.graph import split_hot_attributes
from starloom.session import scratch_dir

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_CELL = 200_000

Model = TypeVar("Model")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the session's shared checkpoint folder and read back.

    Later jobs then read the same rows however often they or their tasks are repeated.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_held: dict[tuple[Callable, tuple], object] = {}


def worker_model(build: Callable[..., Model], *args: Hashable) -> Model:
    """What ``build`` makes of ``args``, kept from task to task in each worker process.

    A worker holds one such model at a time: the last one's memory is free before the next is built.
    """
    if (build, args) not in _held:
        release_worker_model()
        _held[build, args] = build(*args)
    return _held[build, args]


def release_worker_model() -> None:
    """Free the memory of the model that an earlier operator left in this worker process."""
    _held.clear()
    pa.default_memory_pool().release_unused()


def draw(seed: str, *keys: str | Column) -> Column:
    """A repeatable pseudo-random number in (0, 1) per combination of keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold from the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def running_totals(rows: DataFrame, groups: Iterable[str], cells: Iterable[str], order: Iterable[str],
                   totals: dict[str, str | None]) -> DataFrame:
    """Add to each row the totals of all rows before it in its group.

    ``totals`` maps new columns to the column they sum, or to None to count rows. Rows of a
    group are ordered by ``cells`` and then by ``order``. Only the rows of one cell are ever
    sorted together: the totals of whole cells come from an aggregation, so a group may hold
    any share of the table. No column of ``groups`` or ``cells`` may be null, and ``rows``
    must give the same rows each time it is read.
    """
    groups, cells = list(groups), list(cells)
    value = {name: F.lit(1) if source is None else F.col(source) for name, source in totals.items()}
    before = Window.partitionBy(*groups).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*groups, *cells).agg(*[F.sum(v).alias(f"_{n}") for n, v in value.items()])
    starts = starts.select(*groups, *cells, *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}")
                                              for n in totals])
    inside = Window.partitionBy(*groups, *cells).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(starts, [*groups, *cells]).select(
        *rows.columns, *[(F.col(f"_{n}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(n) for n, v in value.items()]
    )


def with_group_minimum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Distinct (``value``, ``group``) pairs of ``rows`` with the smallest value of their group as ``name``.

    A group may hold any share of the rows: large ones are reduced and joined in parts.
    """
    parts = split_hot_attributes(rows.select(value, group), value, group)
    least = parts.groupBy(group, "_parts", "_part").agg(F.min(value).alias(name))
    least = least.groupBy(group, "_parts").agg(F.min(name).alias(name))
    least = least.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return parts.join(least, [group, "_part"]).select(value, group, name)
