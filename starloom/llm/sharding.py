"""Sharding linked documents by balanced label propagation.

Documents that share a link value (such as equal texts) belong together, but shards must
stay equally large. Every document starts in a pseudo-random shard. In each round the
documents of a link want to move to the shard that already holds most of them; quotas
between each pair of shards decide how many may, and documents without partners make room
by moving the other way. A last pass evens out the remaining difference in size exactly,
moving the shortest documents first. Everything is joins, aggregations and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import draw, running_totals, saved

# A link's documents move in up to so many parts, so that a link larger than a shard can be split.
PARTS = 64

# Links of one shard and length class are sorted in one more part for so many rows in all, so a small link's rows stay side by
# side. The rows of a large link are sorted in one more part for so many of its own.
ROWS_PER_SPREAD = 20_000_000
LINKED_PER_SPREAD = 1_000


def balanced_shards(rows: DataFrame, key: str, link: str, size: str, shards: int = 8, rounds: int = 8,
                    slack: float = 0.1) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    ``size`` is a positive whole number per row. Rows with a null ``link`` have no partners.
    Null keys are allowed; equal rows may swap places. Existing columns ``shard`` and ``slot``
    are replaced. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot").withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(PARTS)))
    alone = F.concat_ws(":", F.lit("row"), F.xxhash64(F.lit("alone"), key), F.col("_part"))
    rows = saved(rows.withColumn("_link", F.coalesce(F.concat(F.lit("link:"), F.col(link).cast("string")), alone)), "shards")
    total = rows.agg(F.count("*"), F.sum(size)).first()
    if not total[0]:
        return rows.drop("_part", "_link").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    units = _propagated(rows, size, shards, rounds, (1 + slack) * total[1] / shards)
    return _settled(rows.join(units, ["_link", "_part"]), key, size, shards, *total).drop("_part", "_link")


def _propagated(rows: DataFrame, size: str, shards: int, rounds: int, most: float) -> DataFrame:
    """The shard of every (link, part) after the rounds of label propagation."""
    units = rows.groupBy("_link", "_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_n"))
    crowd = F.least(F.floor(F.sum("_n") / LINKED_PER_SPREAD), PARTS + F.floor(F.sum("_n") / ROWS_PER_SPREAD))
    length = F.ceil(F.log2(F.sum("_bytes") / F.sum("_n") + 1)).cast("int")
    members = units.groupBy("_link").agg((F.sum("_n") > 1).alias("_linked"), crowd.alias("_crowd"), length.alias("_length"))
    start = F.floor(draw("start", "_link", "_part") * shards).cast("int")
    units = units.join(members, "_link").select("_link", "_part", "_bytes", "_linked", "_crowd", "_length", start.alias("_at"))
    for turn in range(rounds):
        votes = units.filter("_linked").groupBy("_link", "_at").agg(F.sum("_bytes").alias("_votes"))
        pull = votes.groupBy("_link").agg(F.max_by("_at", F.struct("_votes", F.xxhash64("_link", "_at"))).alias("_to"))
        units = units.join(pull, "_link", "left").withColumn("_to", F.coalesce("_to", F.lit(-1))).checkpoint()
        flows = {(r["_at"], r["_to"]): r["b"] for r in units.groupBy("_at", "_to").agg(F.sum("_bytes").alias("b")).collect()}
        if not any(at != to and to >= 0 for at, to in flows):
            return units.select("_link", "_part", "_crowd", "_length", "_at")
        moves = _quotas(flows, shards, most)
        units = units.withColumn("_at", _moved(moves, shards, draw(f"turn {turn}", "_link", "_part"))).drop("_to")
    return units.select("_link", "_part", "_crowd", "_length", "_at")


def _quotas(flows: dict[tuple[int, int], int], shards: int, most: float) -> dict[tuple[int, int, bool], float]:
    """Chances of moving (from, to, linked) that keep every shard at ``most`` bytes or below.

    ``flows`` holds the bytes in each shard by the shard they want, -1 for none. Equal flows
    in both directions are free. What comes on top needs free room, or unlinked documents
    that leave for the shard it came from.
    """
    every = range(shards)
    held = [sum(b for (at, _), b in flows.items() if at == s) for s in every]
    spare = [flows.get((s, -1), 0) for s in every]
    chances: dict[tuple[int, int, bool], float] = {}
    for to in every:
        wants = {at: flows.get((at, to), 0) for at in every if at != to}
        swaps = {at: min(b, flows.get((to, at), 0)) for at, b in wants.items()}
        over = sum(wants.values()) - sum(swaps.values())
        room = max(0.0, most - held[to])
        part = min(1.0, (room + spare[to]) / over) if over else 0.0
        leaves = max(0.0, over * part - room)
        for at, b in wants.items():
            if b:
                chances[at, to, True] = (swaps[at] + (b - swaps[at]) * part) / b
                if spare[to] and over:
                    chances[to, at, False] = leaves * (b - swaps[at]) / over / spare[to]
    return chances


def _moved(chances: dict[tuple[int, int, bool], float], shards: int, luck: Column) -> Column:
    """The next shard of a unit at ``_at`` that wants ``_to``, given its ``luck`` in (0, 1)."""
    linked = F.array(*[F.lit(chances.get((at, to, True), 0.0)) for at in range(shards) for to in range(shards)])
    wanted = F.element_at(linked, F.col("_at") * shards + F.greatest("_to", F.lit(0)) + 1)
    unlinked = F.col("_at")
    for at in range(shards):
        upto = 0.0
        for to in range(shards):
            if chance := chances.get((at, to, False), 0.0):
                unlinked = F.when((F.col("_at") == at) & luck.between(upto, upto + chance), F.lit(to)).otherwise(unlinked)
                upto += chance
    stays = F.when(luck < wanted, F.col("_to")).otherwise(F.col("_at"))
    return F.when(F.col("_to") < 0, unlinked).when(F.col("_to") == F.col("_at"), F.col("_at")).otherwise(stays)


def _settled(placed: DataFrame, key: str, size: str, shards: int, n: int, total: int) -> DataFrame:
    """Cut all rows, in order of their shard, into ``shards`` runs of equal size.

    Within a shard the links of the longest documents come in the middle, so the cuts, which lie near the
    shards' ends, fall between short documents.
    """
    side = F.when(F.pmod(F.xxhash64(F.lit("side"), "_link"), F.lit(2)) == 0, F.lit(-1)).otherwise(F.lit(1))
    spread = F.pmod(F.xxhash64(F.lit("spread"), "_link"), F.lit(1 + n // ROWS_PER_SPREAD))
    piece = F.pmod(F.xxhash64(F.lit("spread"), "_part", key), 1 + F.col("_crowd"))
    placed = placed.withColumns({"_all": F.lit(0), "_class": side * (64 - F.col("_length")), "_spread": spread, "_piece": piece})
    order = ["_link", key, size]
    placed = running_totals(placed, ["_all"], ["_at", "_class", "_spread", "_piece"], order, {"_before": size, "_rank": None})
    middle = F.col("_before") + F.col(size) / 2
    shard = F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("shard", shard)
    firsts = placed.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_rank") - F.col("_first")).drop(
        "_all", "_at", "_crowd", "_length", "_class", "_spread", "_piece", "_before", "_rank", "_first")
