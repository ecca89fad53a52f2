"""Customer-feed jobs over a folder of source tables.

The folder's ``customer_feed`` table stands for the bronze layer: each record with its
drop's arrival time as ``insert_timestamp``. Jobs that persist state (dimensions,
quarantine) write below ``spark.checkpoint.dir`` in a fresh folder per call and return
what they read back.

Loads that the schedule runs batch by batch are available two ways: ``*_by_runs``
executes one incremental run per batch exactly as scheduled, and the ``replay``
functions compute the identical result in one pass over bronze, for backfills and for
audits of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import feed, graph, scd
from starloom.plans import scd as runs
from starloom.session import scratch_dir
from starloom.sources.tables import feed_bronze, read_table
from starloom.sources.versioned import HistoryTable, MergedHistory, UpsertTable, VersionedTable

# Clock of the whole-feed quality report and of the Type 2 first load.
REPORT_CLOCK = "2025-01-01 00:00:00"


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The feed as bronze rows: raw text columns and the drop's arrival as insert_timestamp."""
    return feed_bronze(spark, folder)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row cleaned: trimmed, title-cased names, lower-cased emails, parsed times."""
    return feed.standardize(bronze(spark, folder))


def gated(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows that pass the quality gate."""
    return feed.quality_gate(cleaned(spark, folder))


def rows_since(spark, folder, since="2024-07-01 00:00:00"):
    """The bronze rows that arrived strictly after the cut-off."""
    return feed.rows_since(bronze(spark, folder), "insert_timestamp", since)


def duplicate_keys(spark, folder):
    """Customer ids found on more than one cleaned row, with their row counts."""
    return feed.duplicate_keys(cleaned(spark, folder))


def quality_report(spark, folder, at=REPORT_CLOCK):
    """The quality metrics of the whole cleaned feed, clocked at ``at``."""
    return feed.quality_report(cleaned(spark, folder), at)


def quality_by_file(spark, folder):
    """The quality metrics of each delivered file, clocked at its arrival."""
    raw = read_table(spark, folder, "customer_feed").withColumnRenamed("landed_at", "insert_timestamp")
    return feed.quality_by_file(raw, "feed_file")


def quarantine(spark, folder, at=REPORT_CLOCK):
    """A full Type 1 load that keeps its rejected rows, with their reason, beside the dimension."""
    table = VersionedTable(spark, scratch_dir(spark, "scd1"))
    runs.full_load_scd1(bronze(spark, folder), table, at, keep_rejected=True)
    return spark.read.parquet(runs.quarantine_root(table)).select(*feed.CLEANED_COLUMNS, "reason")


def rejections_by_file(spark, folder):
    """Rows rejected by the quality gate per delivered file and first broken rule."""
    raw = read_table(spark, folder, "customer_feed").withColumnRenamed("landed_at", "insert_timestamp")
    return feed.rejections_by_file(raw, "feed_file")


def latest_rows(spark, folder, n=10):
    """The most recently ingested bronze rows with a stable tie-break."""
    return feed.latest_rows(bronze(spark, folder), n)


def stale_updates(spark, folder):
    """Rows older by update time than a record of the same customer that arrived earlier."""
    return feed.stale_updates(gated(spark, folder))


def email_clusters(spark, folder):
    """Customer ids linked through shared emails, with cluster id and size."""
    components = graph.connected_components(gated(spark, folder).select("customer_id", "email"),
                                            "customer_id", "email")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# ----------------------------------------------------------------------------- full loads


def scd1_full_load(spark, folder, at=REPORT_CLOCK):
    """All of bronze as one batch into a new Type 1 dimension."""
    table = VersionedTable(spark, scratch_dir(spark, "scd1"))
    runs.full_load_scd1(bronze(spark, folder), table, at)
    return table.read()


def scd2_full_load(spark, folder, at=REPORT_CLOCK):
    """All of bronze as one batch into a new Type 2 dimension at ``at``."""
    table = HistoryTable(spark, scratch_dir(spark, "scd2"))
    runs.full_load_scd2(bronze(spark, folder), table, at)
    return table.read()


# ----------------------------------------------------------------------------- incremental runs


def scd1_by_runs(spark, folder) -> DataFrame:
    """The Type 1 dimension after one scheduled run per bronze batch."""
    table = UpsertTable(spark, scratch_dir(spark, "scd1"), keep=2)
    runs.apply_batches(bronze(spark, folder), table, "scd1")
    return table.read()


def scd2_by_runs(spark, folder, null_safe=False) -> DataFrame:
    """The Type 2 history after one scheduled run per bronze batch."""
    table = MergedHistory(spark, scratch_dir(spark, "scd2"), keep=2)
    runs.apply_batches(bronze(spark, folder), table, "scd2", null_safe=null_safe)
    return table.read()


# ----------------------------------------------------------------------------- replay


def _persisted(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scd1_replay(spark, folder, until=None):
    """The Type 1 dimension after every batch, computed in one pass."""
    rows = gated(spark, folder)
    if until is not None:
        rows = feed.rows_since(rows, "insert_timestamp", None, until)
    return scd.replay_scd1(rows)


def scd2_replay(spark, folder, null_safe=False, until=None, persist=True):
    """The Type 2 history of applying every batch in order, in one pass.

    ``persist`` writes it below the checkpoint root first, which pays off where a job reads it more than once.
    """
    rows = gated(spark, folder)
    if until is not None:
        rows = feed.rows_since(rows, "insert_timestamp", None, until)
    history = scd.replay_scd2(rows, null_safe=null_safe)
    return _persisted(spark, history, "scd2-replay") if persist else history


def _batch_counts(spark, folder) -> DataFrame:
    c = cleaned(spark, folder)
    return c.groupBy(F.col("insert_timestamp").alias("batch_landed_at")).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(feed.gate_condition()).alias("rows_kept"),
    )


def scd1_load_stats(spark, folder):
    """Per batch: rows read and kept, keys inserted, updated and unchanged."""
    stats = scd.replay_scd1_stats(gated(spark, folder)).withColumnRenamed("insert_timestamp", "batch_landed_at")
    return _batch_counts(spark, folder).join(stats, "batch_landed_at", "left").select(
        "batch_landed_at", "rows_read", "rows_kept",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")],
    )


def scd2_load_stats(spark, folder, null_safe=False):
    """Per batch: rows read and kept, new, changed and unchanged keys."""
    stats = scd.replay_scd2_stats(gated(spark, folder), null_safe=null_safe).withColumnRenamed(
        "insert_timestamp", "batch_landed_at"
    )
    return _batch_counts(spark, folder).join(stats, "batch_landed_at", "left").select(
        "batch_landed_at", "rows_read", "rows_kept",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_keys", "changed_keys", "unchanged_keys")],
    )


def scd2_current(spark, folder):
    """The active versions of the Type 2 history."""
    return scd.current_versions(scd2_replay(spark, folder, persist=False))


def scd2_changed_rows(spark, folder, day="2024-07-02"):
    """Rows of the batch landing on ``day`` that differ from the history built before it."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    before = start - dt.timedelta(microseconds=1)
    history = scd2_replay(spark, folder, until=before, persist=False)
    day_rows = feed.rows_since(gated(spark, folder), "insert_timestamp", before, start + dt.timedelta(days=1)) \
        .filter(F.col("insert_timestamp") < F.lit(start + dt.timedelta(days=1)))
    return scd.changed_rows(history, scd.latest_per_key(day_rows))


def scd2_expired_keys(spark, folder, since="2024-10-01 00:00:00"):
    """Customers with a version closed at or after ``since``."""
    return scd.expired_keys(scd2_replay(spark, folder, persist=False), since)


def scd2_successor_rows(spark, folder, since="2024-10-01 00:00:00"):
    """Current versions of customers whose earlier version closed at or after ``since``."""
    history = scd2_replay(spark, folder)
    return scd.successor_rows(history, scd.expired_keys(history, since))


def scd2_version_counts(spark, folder):
    """Total and current version counts of the Type 2 history."""
    return scd.version_counts(scd2_replay(spark, folder, persist=False))


def scd2_first_rows(spark, folder, n=10):
    """The first versions by customer id and start time."""
    return scd2_replay(spark, folder, persist=False).orderBy("customer_id", "effective_from").limit(n)


def scd2_point_in_time(spark, folder, t="2024-07-01 00:00:00"):
    """The Type 2 dimension as it stood at moment ``t``."""
    return scd.as_of(scd2_replay(spark, folder, persist=False), t)


def scd2_change_log(spark, folder):
    """For each version after a customer's first, the tracked columns that changed."""
    return scd.change_log(scd2_replay(spark, folder, persist=False))


def scd2_key_profile(spark, folder):
    """Per customer of the Type 2 history: versions, arrivals and changes per tracked column."""
    return scd.key_profile(scd2_replay(spark, folder, persist=False), gated(spark, folder))


def scd2_city_moves(spark, folder):
    """Moves between cities recorded by the Type 2 history: versions, customers, first and last move."""
    return scd.value_moves(scd2_replay(spark, folder, persist=False), "city")


def scd2_interval_audit(spark, folder):
    """Defects of the Type 2 history; a correct history gives no rows."""
    return scd.interval_audit(scd2_replay(spark, folder))


def history_by_update_time(spark, folder):
    """Each customer's versions by the source's own update times."""
    return scd.history_by_update_time(gated(spark, folder))


def scd2_by_runs_null_safe(spark, folder) -> DataFrame:
    """The Type 2 history after one run per batch, with null-safe change detection."""
    return scd2_by_runs(spark, folder, null_safe=True)


def scd2_timed_merges(spark, folder):
    """The Type 2 history after merging every batch in order with the two-step timed merge, each at its arrival."""
    table, times = MergedHistory(spark, scratch_dir(spark, "scd2-timed"), keep=2), []
    for number, (arrival, _, batch) in enumerate(runs.prepared_batches(bronze(spark, folder))):
        if number:
            # What closed within the window before this merge takes part in it, but is stored already.
            recent = sum(t >= arrival - dt.timedelta(seconds=scd.SUCCESSOR_WINDOW) for t in times)
            history = table.current(number - 1, batch)
            if recent:
                history = history.unionByName(table.closed(number - 1, number - recent))
            merged = scd.scd2_timed_merge(history, batch, arrival)
            if recent:
                merged = merged.filter(F.col("is_current") | (F.col("effective_to") == F.lit(arrival)))
        else:
            merged = scd.open_versions(batch, arrival)
        table.write(merged, number)
        times.append(arrival)
    return table.read()
