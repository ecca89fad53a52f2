"""Slowly changing dimensions: Type 1 upserts and Type 2 version histories.

The merges are pure DataFrame transforms, so they run on any storage: the caller
persists the returned state (see ``starloom.plans.scd``). A batch must hold at most
one row per key; ``latest_per_key`` makes it so.

Shuffle shape: ``latest_per_key`` is one aggregation whose map side already keeps a
single row per key and task, so a key with a large share of the rows moves one row
per task. Each merge is one join of the dimension with the (much smaller) batch on the
key; adaptive execution broadcasts the batch when its measured size allows and
shuffles otherwise. Type 2 merges emit one or two rows per joined key with ``inline``,
so the history is read and written once per load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.feed import CLEANED_COLUMNS, KEY, TRACKED_COLUMNS, as_timestamp

VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")
HISTORY_COLUMNS = CLEANED_COLUMNS + VALIDITY_COLUMNS
# Order of preference when several rows of one batch share a key: latest update time,
# then latest arrival, then the greatest remaining values; NULL ranks lowest.
PREFERENCE_ORDER = ("last_updated_ts", "insert_timestamp", "email", "city", "first_name", "registration_date")


def latest_per_key(batch: DataFrame, keys=(KEY,), preference=PREFERENCE_ORDER) -> DataFrame:
    """One row per key: the greatest row by ``preference`` (NULL lowest); exact repeats collapse.

    Expressed as ``max`` of a struct whose leading fields are the preference columns,
    so it is an ordinary aggregation with a partial (map-side) step.
    """
    columns = batch.columns
    best = F.max(preferred(columns, keys, preference)).alias("_best")
    return batch.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*columns)


def preferred(columns, keys=(KEY,), preference=PREFERENCE_ORDER) -> Column:
    """All ``columns`` but the keys as a struct that is greatest for the row to keep of several with equal keys."""
    preference = [c for c in preference if c not in keys]
    return F.struct(*preference, *[c for c in columns if c not in keys and c not in preference])


def differs(left: str, right: str, tracked=TRACKED_COLUMNS, null_safe: bool = False) -> Column:
    """True when the ``left`` and ``right`` aliases differ in a tracked column.

    The default compares with ``!=``: only two non-NULL, unequal values are a change,
    so a value going to or from NULL alone is not. ``null_safe`` counts NULL against a
    value as a change and NULL against NULL as equal. Never NULL.
    """
    if null_safe:
        parts = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked]
    else:
        parts = [F.coalesce(F.col(f"{left}.{c}") != F.col(f"{right}.{c}"), F.lit(False)) for c in tracked]
    return reduce(lambda a, b: a | b, parts)


# ----------------------------------------------------------------------------- Type 1


def scd1_merge(target: DataFrame, batch: DataFrame, keys=(KEY,)) -> DataFrame:
    """Upsert: matched keys take every batch value (NULLs included), new keys are added.

    Target rows whose key is not in the batch stay unchanged; nothing is deleted.
    """
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch.select(*target.columns))


def scd1_load_stats(target: DataFrame | None, batch: DataFrame, keys=(KEY,), tracked=TRACKED_COLUMNS) -> DataFrame:
    """One row: ``inserted``, ``updated`` and ``unchanged`` keys of a reduced batch.

    ``updated`` counts matched keys whose stored tracked values differ, NULL against a
    value counting as different.
    """
    b = batch.select(*keys, *tracked).alias("b")
    if target is None:
        return b.agg(
            F.count(F.lit(1)).alias("inserted"), F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("unchanged"),
        )
    t = target.select(*keys, *tracked, F.lit(True).alias("_present")).alias("t")
    j = b.join(t, list(keys), "left")
    changed = differs("b", "t", tracked, null_safe=True)
    present = F.col("t._present").isNotNull()
    return j.agg(
        F.count_if(~present).alias("inserted"),
        F.count_if(present & changed).alias("updated"),
        F.count_if(present & ~changed).alias("unchanged"),
    )


# ----------------------------------------------------------------------------- Type 2


def open_versions(batch: DataFrame, at) -> DataFrame:
    """Each batch row as an open version valid from ``at``."""
    return batch.select(
        *CLEANED_COLUMNS,
        F.lit(as_timestamp(at)).alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    """The active rows of a Type 2 history."""
    return history.filter(F.col("is_current"))


def changed_rows(history: DataFrame, batch: DataFrame, keys=(KEY,), tracked=TRACKED_COLUMNS,
                 null_safe: bool = False) -> DataFrame:
    """Batch rows that differ from the current version of their key (new keys excluded)."""
    cur = current_versions(history).select(*keys, *tracked).alias("h")
    b = batch.alias("b")
    j = b.join(cur, list(keys))
    return j.filter(differs("b", "h", tracked, null_safe)).select(*[F.col(f"b.{c}").alias(c) for c in batch.columns])


def scd2_merge(history: DataFrame, batch: DataFrame, at, keys=(KEY,), tracked=TRACKED_COLUMNS,
               null_safe: bool = False, complete: bool = False) -> DataFrame:
    """The history after applying one reduced batch at processing time ``at``.

    * key with no current version: the batch row opens a version from ``at``;
    * current version that differs: it is closed at ``at`` with its values kept, and
      the batch row opens its successor from ``at`` (so intervals tile without gaps);
    * current version that does not differ, or key absent from the batch: untouched.

    With ``complete`` the batch is a full export: a current version whose key it lacks is closed at ``at``
    without a successor, and a key that comes back later opens a new version.

    Closed versions never take part in the join and pass through unchanged.
    """
    at_ts = F.lit(as_timestamp(at))
    value_cols = list(CLEANED_COLUMNS)
    closed = history.filter(~F.col("is_current"))
    cur = current_versions(history).select(*HISTORY_COLUMNS).alias("h")
    b = batch.select(*value_cols).alias("b")
    j = cur.join(b, [F.col(f"h.{k}") == F.col(f"b.{k}") for k in keys], "full_outer")

    has_cur = F.col("h.is_current").isNotNull()
    has_new = F.col(f"b.{keys[0]}").isNotNull()
    change = has_cur & has_new & differs("h", "b", tracked, null_safe)

    def version(side: str, eff_from: Column, eff_to: Column, current: Column) -> Column:
        return F.struct(
            *[F.col(f"{side}.{c}").alias(c) for c in value_cols],
            eff_from.alias("effective_from"), eff_to.cast("timestamp").alias("effective_to"),
            current.alias("is_current"),
        )

    kept = version("h", F.col("h.effective_from"), F.col("h.effective_to"), F.col("h.is_current"))
    closing = version("h", F.col("h.effective_from"), at_ts, F.lit(False))
    opening = version("b", at_ts, F.lit(None), F.lit(True))
    gone = has_cur & ~has_new & F.lit(complete)
    rows = (
        F.when(change, F.array(closing, opening))
        .when(gone, F.array(closing))
        .when(has_cur, F.array(kept))
        .otherwise(F.array(opening))
    )
    merged = j.select(F.inline(rows))
    return closed.select(*HISTORY_COLUMNS).unionByName(merged)


def scd2_load_stats(history: DataFrame | None, batch: DataFrame, keys=(KEY,), tracked=TRACKED_COLUMNS,
                    null_safe: bool = False) -> DataFrame:
    """One row: ``new_keys``, ``changed_keys`` and ``unchanged_keys`` of a reduced batch."""
    b = batch.select(*keys, *tracked).alias("b")
    if history is None:
        return b.agg(
            F.count(F.lit(1)).alias("new_keys"), F.lit(0).cast("bigint").alias("changed_keys"),
            F.lit(0).cast("bigint").alias("unchanged_keys"),
        )
    cur = current_versions(history).select(*keys, *tracked, F.lit(True).alias("_present")).alias("h")
    j = b.join(cur, list(keys), "left")
    present = F.col("h._present").isNotNull()
    change = differs("b", "h", tracked, null_safe)
    return j.agg(
        F.count_if(~present).alias("new_keys"),
        F.count_if(present & change).alias("changed_keys"),
        F.count_if(present & ~change).alias("unchanged_keys"),
    )


def expired_keys(history: DataFrame, since, keys=(KEY,)) -> DataFrame:
    """Distinct keys with a version closed at or after ``since``."""
    cutoff = F.lit(as_timestamp(since))
    return history.filter(~F.col("is_current") & (F.col("effective_to") >= cutoff)).select(*keys).distinct()


def successor_rows(history: DataFrame, expired: DataFrame, keys=(KEY,)) -> DataFrame:
    """Current versions of the keys in ``expired``."""
    return current_versions(history).join(expired.select(*keys), list(keys), "left_semi")


def version_counts(history: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and ``current_rows`` of a history."""
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_current")).alias("current_rows"),
    )


def as_of(history: DataFrame, t) -> DataFrame:
    """Versions valid at moment ``t``: started at or before it and not closed by then."""
    ts = F.lit(as_timestamp(t))
    return history.filter(
        (F.col("effective_from") <= ts) & (F.col("effective_to").isNull() | (F.col("effective_to") > ts))
    )


def change_log(history: DataFrame, keys=(KEY,), tracked=TRACKED_COLUMNS) -> DataFrame:
    """For each version after a key's first, the tracked columns that differ from the previous one.

    Differences are null-safe. The window runs over one key's versions, whose number
    is bounded by the number of loads, not by the size of any batch.
    """
    w = Window.partitionBy(*keys).orderBy("effective_from")
    prev = history.select(
        *keys, "effective_from", *tracked,
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
        F.lag("effective_from").over(w).alias("_prev_from"),
    ).filter(F.col("_prev_from").isNotNull())
    names = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in tracked])
    return prev.select(*keys, "effective_from", F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"))


def value_moves(history: DataFrame, column: str = "city", keys=(KEY,)) -> DataFrame:
    """Per (previous, new) value of ``column``: how often versions moved keys between them.

    A move is a version whose ``column`` differs (null-safe) from the key's version
    before it. Columns: ``from_<column>``, ``to_<column>``, ``moves`` (versions),
    ``keys_moved`` (distinct keys), ``first_moved_at`` and ``last_moved_at`` (the
    versions' ``effective_from``). The window runs over one key's versions, bounded by
    the number of loads; the moves are then counted per pair with map-side combining,
    so a pair taken by a large share of the keys costs one row per task.
    """
    w = Window.partitionBy(*keys).orderBy("effective_from")
    paired = history.select(
        *keys, "effective_from", F.col(column).alias("_to"),
        F.lag(column).over(w).alias("_from"), F.lag("effective_from").over(w).alias("_prev_from"),
    )
    moved = paired.filter(F.col("_prev_from").isNotNull() & ~F.col("_to").eqNullSafe(F.col("_from")))
    return moved.groupBy(F.col("_from").alias(f"from_{column}"), F.col("_to").alias(f"to_{column}")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct(*keys).alias("keys_moved"),
        F.min("effective_from").alias("first_moved_at"),
        F.max("effective_from").alias("last_moved_at"),
    )


def key_profile(history: DataFrame, gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,),
                tracked=TRACKED_COLUMNS) -> DataFrame:
    """Per key of a Type 2 history: how often it changed and how often it arrived.

    Columns: the keys, ``versions``, ``batches_seen`` (distinct arrivals of the key's
    rows that passed the gate), ``first_effective_from``, ``last_effective_from`` and,
    per tracked column, ``<column>_changes``: the versions in which that column differs
    (null-safe) from the version before. A key with ``versions`` close to
    ``batches_seen`` churns on nearly every load. The history is windowed once per key
    (bounded by the number of loads) and aggregated on the same partitioning; the
    arrivals are counted per (key, batch) before the shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy("effective_from")
    flags = [
        (F.lag("effective_from").over(w).isNotNull() & ~F.col(c).eqNullSafe(F.lag(c).over(w))).cast("int").alias(c)
        for c in tracked
    ]
    per_version = history.select(*keys, "effective_from", *flags)
    versions = per_version.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_from").alias("first_effective_from"),
        F.max("effective_from").alias("last_effective_from"),
        *[F.sum(c).cast("bigint").alias(f"{c}_changes") for c in tracked],
    )
    seen = gated.groupBy(*keys).agg(F.count_distinct(batch_column).alias("batches_seen"))
    return versions.join(seen, list(keys), "left").select(
        *keys, "versions", F.coalesce("batches_seen", F.lit(0)).alias("batches_seen"),
        "first_effective_from", "last_effective_from", *[f"{c}_changes" for c in tracked],
    )


def interval_audit(history: DataFrame, keys=(KEY,)) -> DataFrame:
    """One row per defect of a history: ``customer_id``, ``problem``, ``effective_from``.

    Problems: ``no_current``, ``many_current`` (per key), ``open_closed`` (flag and end
    time disagree), ``gap_or_overlap`` (end differs from the next version's start) and
    ``empty_interval`` (end not after start). A correct history gives no rows.
    """
    per_key = history.groupBy(*keys).agg(F.count_if(F.col("is_current")).alias("_current"))
    key_problems = per_key.select(
        *keys,
        F.when(F.col("_current") == 0, "no_current").when(F.col("_current") > 1, "many_current").alias("problem"),
        F.lit(None).cast("timestamp").alias("effective_from"),
    ).filter(F.col("problem").isNotNull())

    w = Window.partitionBy(*keys).orderBy("effective_from")
    v = history.select(*keys, "effective_from", "effective_to", "is_current",
                       F.lead("effective_from").over(w).alias("_next_from"))
    checks = {
        "open_closed": (F.col("is_current") & F.col("effective_to").isNotNull())
        | (~F.col("is_current") & F.col("effective_to").isNull()),
        "gap_or_overlap": F.col("_next_from").isNotNull() & ~F.col("effective_to").eqNullSafe(F.col("_next_from")),
        "empty_interval": F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from")),
    }
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                        lambda x: x.isNotNull())
    version_problems = v.select(*keys, F.explode(problems).alias("problem"), "effective_from")
    return key_problems.unionByName(version_problems)


def history_by_update_time(gated: DataFrame, keys=(KEY,), tracked=("first_name", "email", "city", "registration_date")) -> DataFrame:
    """Each key's versions by the source's own update times, so that late records take their true place.

    Of rows with equal key and ``last_updated_ts`` the preferred one counts: latest arrival, then greatest values.
    A row opens a version unless all ``tracked`` values equal those of the row before it (NULL equals NULL).
    ``valid_from`` is its update time and ``valid_to`` the next version's, or NULL. Rows without an update time
    have no place in time and are left out.
    """
    rows = gated.filter(F.col("last_updated_ts").isNotNull())
    rows = latest_per_key(rows, (*keys, "last_updated_ts"), ("insert_timestamp", "email", "city", "first_name", "registration_date"))
    w = Window.partitionBy(*keys).orderBy("last_updated_ts")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked])
    first = F.lag("last_updated_ts").over(w).isNull()
    opening = rows.withColumn("_opens", first | ~same).filter("_opens")
    return opening.select(*keys, *tracked, F.col("last_updated_ts").alias("valid_from"), F.lead("last_updated_ts").over(w).alias("valid_to"))


# ----------------------------------------------------------------------------- replay


def reduce_per_batch(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,)) -> DataFrame:
    """The reduced row of every (key, batch): what each run would merge for that key."""
    return latest_per_key(gated, keys=(*keys, batch_column))


def replay_scd1(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,)) -> DataFrame:
    """Type 1 dimension after applying every batch in order, computed in one pass.

    Each key ends with its preferred row from the last batch in which it passed the gate,
    which is what the sequence of upserts leaves behind.
    """
    return latest_per_key(gated, keys=keys,
                          preference=(batch_column, *[c for c in PREFERENCE_ORDER if c != batch_column]))


def replay_scd1_stats(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,),
                      tracked=TRACKED_COLUMNS) -> DataFrame:
    """Per batch: keys inserted, updated and unchanged by the sequence of Type 1 upserts.

    Before batch k a key holds its reduced row from its previous batch, so each reduced
    row is compared with the key's previous one (null-safe); the window spans one key's
    batches only.
    """
    reduced = reduce_per_batch(gated, batch_column, keys)
    w = Window.partitionBy(*keys).orderBy(batch_column)
    prev_present = F.lag(F.lit(1)).over(w).isNotNull()
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked])
    flagged = reduced.select(batch_column, prev_present.alias("_present"), changed.alias("_changed"))
    return flagged.groupBy(batch_column).agg(
        F.count_if(~F.col("_present")).alias("inserted"),
        F.count_if(F.col("_present") & F.col("_changed")).alias("updated"),
        F.count_if(F.col("_present") & ~F.col("_changed")).alias("unchanged"),
    )


def _fold_versions(events: Column, tracked, null_safe: bool, value_cols) -> Column:
    """Fold one key's batch rows (sorted by arrival) into its versions and outcomes.

    The state is the open version and the list of emitted versions; each batch row is
    compared with the open version exactly as ``scd2_merge`` compares it.
    """
    def cmp(a: Column, b: Column) -> Column:
        if null_safe:
            parts = [~a[c].eqNullSafe(b[c]) for c in tracked]
        else:
            parts = [F.coalesce(a[c] != b[c], F.lit(False)) for c in tracked]
        return reduce(lambda x, y: x | y, parts)

    def version(row: Column, eff_from: Column, eff_to: Column, current: Column) -> Column:
        return F.struct(
            *[row[c].alias(c) for c in value_cols],
            eff_from.alias("effective_from"), eff_to.cast("timestamp").alias("effective_to"),
            current.alias("is_current"),
        )

    def outcome(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"))

    sample = events[0]
    zero = F.struct(
        F.when(F.lit(False), sample).alias("cur"),
        F.slice(F.array(version(sample, sample["_at"], F.lit(None), F.lit(True))), 1, 0).alias("versions"),
        F.slice(F.array(outcome(sample["_at"], "new")), 1, 0).alias("outcomes"),
    )

    def step(acc: Column, x: Column) -> Column:
        cur = acc["cur"]
        is_new = cur.isNull()
        change = ~is_new & cmp(cur, x)
        closed = version(cur, cur["_at"], x["_at"], F.lit(False))
        return F.struct(
            F.when(is_new | change, x).otherwise(cur).alias("cur"),
            F.when(change, F.concat(acc["versions"], F.array(closed))).otherwise(acc["versions"]).alias("versions"),
            F.concat(acc["outcomes"], F.array(
                F.when(is_new, outcome(x["_at"], "new"))
                .when(change, outcome(x["_at"], "changed"))
                .otherwise(outcome(x["_at"], "unchanged"))
            )).alias("outcomes"),
        )

    def finish(acc: Column) -> Column:
        cur = acc["cur"]
        return F.struct(
            F.concat(acc["versions"], F.array(version(cur, cur["_at"], F.lit(None), F.lit(True)))).alias("versions"),
            acc["outcomes"].alias("outcomes"),
        )

    return F.aggregate(events, zero, step, finish)


def replay_scd2_folded(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,),
                       tracked=TRACKED_COLUMNS, null_safe: bool = False) -> DataFrame:
    """Per key: all versions and per-batch outcomes of applying every batch in order.

    Each batch is processed at its arrival time. The rows of one key are gathered after
    reduction, so a key contributes at most one row per batch however many rows it has
    in the feed; the fold itself runs inside the JVM.
    """
    value_cols = list(CLEANED_COLUMNS)
    reduced = reduce_per_batch(gated, batch_column, keys)
    event = F.struct(F.col(batch_column).alias("_at"), *[F.col(c) for c in value_cols])
    per_key = reduced.groupBy(*keys).agg(F.array_sort(F.collect_list(event)).alias("_events"))
    return per_key.select(*keys, _fold_versions(F.col("_events"), tracked, null_safe, value_cols).alias("_r"))


def replay_scd2(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,), tracked=TRACKED_COLUMNS,
                null_safe: bool = False) -> DataFrame:
    """The Type 2 history left by applying every batch in order, each at its arrival time."""
    folded = replay_scd2_folded(gated, batch_column, keys, tracked, null_safe)
    return folded.select(F.inline("_r.versions")).select(*HISTORY_COLUMNS)


def replay_scd2_stats(gated: DataFrame, batch_column: str = "insert_timestamp", keys=(KEY,),
                      tracked=TRACKED_COLUMNS, null_safe: bool = False) -> DataFrame:
    """Per batch: new, changed and unchanged keys of the sequence of Type 2 merges."""
    folded = replay_scd2_folded(gated, batch_column, keys, tracked, null_safe)
    outcomes = folded.select(F.inline("_r.outcomes"))
    return outcomes.groupBy(F.col("at").alias(batch_column)).agg(
        F.count_if(F.col("kind") == "new").alias("new_keys"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged_keys"),
    )


# Seconds within which the timed merge takes a closed version for one that its first step has just closed.
SUCCESSOR_WINDOW = 5.0


def scd2_timed_merge(history: DataFrame, batch: DataFrame, at, now=None, window_seconds: float = SUCCESSOR_WINDOW,
                     keys=(KEY,), tracked=TRACKED_COLUMNS) -> DataFrame:
    """The two-step Type 2 merge that finds successors by re-reading recently closed versions.

    Step one closes changed current versions at ``at`` and opens versions for new keys;
    step two treats every key with a version closed at or after ``now - window_seconds``
    as expired and opens its successor from the batch. With ``now`` equal to ``at`` and
    batches further apart than the window this equals ``scd2_merge``; a slower step
    two loses successors, and re-applying a batch inside the window duplicates them.
    """
    import datetime as dt

    at_ts = as_timestamp(at)
    now_ts = at_ts if now is None else as_timestamp(now)
    current = current_versions(history)
    changed = changed_rows(history, batch, keys, tracked).select(*keys)
    new_keys = batch.join(current.select(*keys), list(keys), "left_anti")
    closing = current.join(changed, list(keys), "left_semi").select(
        *CLEANED_COLUMNS, "effective_from", F.lit(at_ts).alias("effective_to"), F.lit(False).alias("is_current")
    )
    step_one = (
        history.filter(~F.col("is_current"))
        .unionByName(current.join(changed, list(keys), "left_anti"))
        .unionByName(closing)
        .unionByName(open_versions(new_keys, at_ts))
    )
    recent = expired_keys(step_one, now_ts - dt.timedelta(seconds=window_seconds), keys)
    return step_one.unionByName(open_versions(successor_candidates(batch, recent, keys), at_ts))


def successor_candidates(batch: DataFrame, expired: DataFrame, keys=(KEY,)) -> DataFrame:
    """Batch rows whose key was just expired (a semi-join to the distinct keys)."""
    return batch.join(expired.select(*keys), list(keys), "left_semi")
