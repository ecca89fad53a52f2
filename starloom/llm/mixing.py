"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A source's target over its
size says how often each of its documents should occur: the whole part is allocated as
certain copies, and the rest is the chance of one more copy. Which documents get that copy
is decided by Pareto order sampling: each draws a uniform number, and the documents with
the smallest odds of that number over their inclusion odds are taken until the source has
its words. The sample's size is thereby fixed, and a rerun takes the same documents. Within
a source, inclusion odds are proportional to length, so full documents are repeated rather
than fragments.

A source's whole sample follows from a few numbers: the last rank taken, and the last ranks
that changed sides to level out the rest. Documents are therefore decided where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import ROWS_PER_CELL, WORD, draw, running_totals, saved

MAX_COPIES = 3
STEPS = 4
RESULTS = ("source_size", "target", "copies")


def words(text: str | Column) -> Column:
    """Number of words in a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words among sources by weight, none above ``max_copies`` times its own size.

    ``sizes`` has one row per source with ``source_size`` and ``weight``. What a source
    cannot take is shared again by weight among the others. In order of the level at which
    sources fill up, the shared level is the first that its own source does not reach.
    """
    limit = F.col("source_size") * F.lit(max_copies)
    by_level = Window.orderBy(F.col("_full_at"), F.col("_order"))
    whole = Window.partitionBy()
    ranked = sizes.withColumn("_full_at", limit / F.col("weight")).withColumn(
        "_taken_up", F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_weights", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    level = (F.sum("source_size").over(whole) - F.col("_taken_up")) / F.col("_weights")
    ranked = ranked.withColumn("_level", level)
    shared = F.min(F.when(F.col("_full_at") >= F.col("_level"), F.struct("_full_at", "_order", "_level"))).over(whole)
    target = F.least(limit.cast("double"), F.col("weight") * shared["_level"])
    return ranked.withColumn("target", target).drop("_full_at", "_taken_up", "_weights", "_level")


def copy_limits(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES, seed: str = "mix") -> DataFrame:
    """One row per source that says how often each of its documents occurs in the mix.

    It holds the source's size and target, the copies that all its documents get, and per
    step a gap in words with the last rank that changes sides to fill it. The first step
    takes the sample; the others level out what its last document took too much or too
    little. Only ids, sources and sizes are read, and rows equal in these are one.
    """
    rank = _rank(seed, F.col(doc_id), F.col(size))
    rows = docs.groupBy(F.col(source).alias("_source"), F.col(size).alias("_size"), rank.alias("_rank")).agg(F.count("*").alias("_rows"))
    rows = saved(rows.withColumn("_words", F.col("_size") * F.col("_rows")), "mix-ranks")
    sizes = rows.groupBy("_source").agg(F.sum("_words").alias("source_size"), F.count("*").alias("_docs"),
                                        F.exp(F.avg(F.when(F.col("_size") > 0, F.ln("_size")))).alias("_typical"))
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("_order", turn).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_order") % len(weights) + 1).cast("int")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    limits = saved(source_targets(sizes, max_copies).withColumn("_whole", F.floor(share)).withColumn(
        "_gap0", (share - F.col("_whole")) * F.col("source_size")), "mix-limits")
    # Cells follow the ranks, and about as many documents fall into each whatever their usual size.
    spread = 1 - 1 / (1 + F.col("_rank") * F.col("_typical"))
    cell = F.floor(spread * (16 + F.floor(F.col("_docs") / ROWS_PER_CELL)))
    for step in range(STEPS):
        ranked = _joined(rows.filter("_size > 0"), limits, "_source").withColumn("_cell", cell).withColumn("_extra", _extra(step, "_size", "_rank"))
        if step:
            taken = ranked.groupBy("_order").agg(F.sum(F.col("_words") * F.col("_extra")).alias("_taken"))
            gap = F.col("_gap0") - F.coalesce("_taken", F.lit(0))
            limits = saved(limits.join(taken, "_order", "left").withColumn(f"_gap{step}", gap).drop("_taken"), "mix-limits")
            ranked = _joined(ranked.select(*rows.columns, "_cell", "_extra"), limits, "_source")
        movable = ranked.filter(_may_move(step, "_size", F.col("_extra"))).select("_order", "_cell", "_rank", "_size", "_words", f"_gap{step}")
        moved = running_totals(movable, ["_order"], ["_cell"], ["_rank", "_size"], {"_before": "_words"})
        last = moved.filter(F.col("_before") + F.col("_words") / 2 <= F.abs(f"_gap{step}")).groupBy("_order").agg(F.max("_rank").alias(f"_last{step}"))
        limits = saved(limits.join(last, "_order", "left"), "mix-limits")
    return limits


def with_copies(docs: DataFrame, limits: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                seed: str = "mix") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, by the ``copy_limits`` of the same rows and seed.

    Each row is decided on its own, so long texts among its columns stay where they are.
    """
    rows = docs.drop(*RESULTS)
    ranked = _joined(rows.withColumn("_rank", _rank(seed, F.col(doc_id), F.col(size))), limits, source)
    return ranked.select(*rows.columns, "source_size", "target", (F.col("_whole") + _extra(STEPS, size, "_rank")).alias("copies"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES, seed: str = "mix") -> DataFrame:
    """One row per document with ``source_size``, its source's ``target`` and its number of ``copies``.

    Sources in order of their names' code points, null last, get ``weights`` in turn.
    ``docs`` needs the three named columns, with ``size`` a count; other columns ride along
    (those named like a result are replaced). Rows with equal source, id (or none) and size
    get equally many copies. Documents without words get only the copies that all of their
    source get. An empty table gives an empty result.
    """
    rows = saved(docs.drop(*RESULTS), "mix")
    return with_copies(rows, copy_limits(rows, doc_id, source, size, weights, max_copies, seed), doc_id, source, size, seed)


def _rank(seed: str, doc_id: Column, size: Column) -> Column:
    """Random odds over inclusion odds, which are proportional to the document's size within its source."""
    chance = draw(seed, doc_id, size)
    return F.when(size > 0, chance / (1 - chance) / size)


def _joined(rows: DataFrame, limits: DataFrame, source: str) -> DataFrame:
    """Each row with the limits of its source; these are small, and Spark broadcasts them if their files are."""
    limits = limits.withColumnRenamed("_source", "_of")
    return rows.join(limits, F.col(source).eqNullSafe(F.col("_of"))).drop("_of")


def _may_move(step: int, size: str, extra: Column) -> Column:
    """Whether a document can fill the step's gap by joining or leaving the sample.

    It may not be longer than the gap; in the last step it need only leave a smaller one.
    """
    gap = F.col(f"_gap{step}")
    fits = F.col(size) < 2 * F.abs(gap) if step == STEPS - 1 else F.col(size) <= F.abs(gap)
    return (F.col(size) > 0) & fits & (extra == (gap < 0).cast("int"))


def _extra(steps: int, size: str, rank: str) -> Column:
    """1 for documents that are in the sample after some steps, else 0."""
    extra = F.lit(0)
    for step in range(steps):
        moves = _may_move(step, size, extra) & (F.col(rank) <= F.col(f"_last{step}"))
        extra = F.when(moves, 1 - extra).otherwise(extra)
    return extra
