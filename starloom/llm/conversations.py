"""Repairing the structure of conversations by weighted parsing.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
in alternation. Rows are kept, given another role, deleted or joined by inserted rows, at a cost
each, and the cheapest edits win; among equals those whose initials come first.

Edits are found by a chart over spans of rows. The grammar is in Chomsky normal form: a symbol
stands for a way from one state of a conversation to another, a single row derives a symbol by
one of its edits, and two symbols that meet in a state make one for both spans. Insertions
derive symbols from nothing, and their closure is applied before each row and at the end. A cell
holds the least (cost, initials) of its symbol, and cells are combined from short spans to long
ones. As every way through a span passes some state at its middle, one split per span is enough,
and the work grows in proportion to the rows.

Rows are sorted over all tasks, and a task makes the chart of the part of a conversation it
holds. Only these parts' cells meet again, so a conversation of any length is parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import in_slices, saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACE = " \t\n\v\f\r"

# From each state by the initial of the next role. A conversation may end at the start or after an assistant.
STEPS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}
STATES = ("start", "system", "user", "assistant")
ENDS = ("start", "assistant")
ROLES = {"u": "user", "a": "assistant"}

Cells = dict[tuple[str, str], tuple[int, str]]


def _least(found: Iterator[tuple[tuple[str, str], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for way, cell in found:
        if way not in cells or cell < cells[way]:
            cells[way] = cell
    return cells


def combined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    return _least(((a, c), (x + y, u + v)) for (a, b), (x, u) in left.items() for (m, c), (y, v) in right.items() if b == m)


def _closure() -> Cells:
    """The ways that insertions alone make, staying where one is included."""
    stay: Cells = {(s, s): (0, "") for s in STATES}
    once = stay | {(s, to): (COST[INSERT], INSERT) for (s, role), to in STEPS.items() if role in ROLES}
    return reduce(combined, [once] * len(STATES), stay)


INSERTED = _closure()


@lru_cache(maxsize=100_000)
def _short(rows: str) -> Cells:
    if len(rows) > 2:
        half = len(rows) // 4 * 2
        return combined(_short(rows[:half]), _short(rows[half:]))
    role, fault = rows
    cells = [((s, s), (COST[DELETE], DELETE)) for s in STATES]
    if fault not in "bd":
        more = TRUNCATED_COST if fault == "t" else 0
        cells += [((s, to), (COST[KEEP] + more, KEEP)) for (s, r), to in STEPS.items() if r == role]
        cells += [((s, to), (COST[REROLE] + more, REROLE)) for (s, r), to in STEPS.items() if r in ROLES]
    return combined(INSERTED, _least(iter(cells)))


def chart(rows: str) -> Cells:
    """Cells of a span. Each row is two characters: its role's initial and its fault (b, d, t or -)."""
    if len(rows) <= 32:
        return _short(rows)
    half = len(rows) // 4 * 2
    return combined(chart(rows[:half]), chart(rows[half:]))


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and initials of the best edits of a whole conversation."""
    whole = combined(cells, INSERTED)
    return min(whole[way] for end in ENDS if (way := ("start", end)) in whole)


def _filled(rows: DataFrame) -> DataFrame:
    """``conv``, ``turn``, ``role`` and ``text``, a space for a null role or text, and the text's ``digest``."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.md5(text).alias("digest"))


def _order() -> list[Column]:
    return [F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each row without its text, with the initial of its role and its first fault as ``marks``."""
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    nth = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    marked = rows.select("conv", "turn", "role", "digest", ending.alias("ending")).withColumn("nth", nth)
    fault = F.when(F.col("ending") == "", "b").when(F.col("nth") > 1, "d").when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-")
    initial = F.left("role", F.lit(1))
    return marked.select("conv", "turn", "role", "digest", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("marks"))


_PART = ("conv {kind}, first_turn bigint, last_turn bigint, turns bigint, first string, last string, blank bigint, duplicate bigint, "
         "truncated bigint, illegal bigint, cells array<struct<start string, end string, cost bigint, audit string>>")


def _parts(rows: DataFrame) -> DataFrame:
    """Per conversation and task that holds some of its rows: counts of faults and the cells of the chart."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(b.column(k).to_pylist() for k in range(3))))
        found = []
        for conv, some in groupby(stream, lambda row: row[0]):
            turns, first_turn, last_turn, marks = 0, None, None, []
            for _, turn, mark in some:
                marks.append(mark)
                if turn is not None and turn != last_turn:
                    turns, last_turn = turns + 1, turn
                    first_turn = turn if first_turn is None else first_turn
            roles, faults = "".join(m[0] for m in marks), "".join(m[1] for m in marks)
            cells = [{"start": a, "end": b, "cost": c, "audit": t} for (a, b), (c, t) in chart("".join(marks)).items()]
            found.append((conv, first_turn, last_turn, turns, roles[0], roles[-1], *map(faults.count, "bdt"), _illegal(roles), cells))
            if len(found) == 1000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    kind = _PART.format(kind=rows.schema["conv"].dataType.simpleString())
    schema = _arrow(rows, kind)
    ordered = rows.repartitionByRange(*_order()).sortWithinPartitions(*_order())
    return ordered.select("conv", F.col("turn").cast("long"), "marks").mapInArrow(parsed, kind)


def _arrow(rows: DataFrame, kind: str) -> pa.Schema:
    return rows.sparkSession.createDataFrame([], kind).toArrow().schema


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _illegal(roles: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def conversation_audits(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) and its cheapest repair.

    Rows are taken by turn, null turns first; those of equal turns by role and a hash of the text. Per ``conv_id``:
    ``gaps`` (turns missing between the first and the last), rows whose first fault is ``blank``, ``duplicate``
    (role and text seen before) or ``truncated`` (no mark of a sentence's end), ``illegal`` pairs of neighbouring
    roles, and the repair's ``cost`` and ``audit``, the initials of its edits in order.

    A null role or text counts as a space, and rows with a null ``conv_id`` form one conversation. An empty table gives an empty result.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in in_slices(batches) for row in b.to_pylist())
        found = []
        for conv, some in groupby(stream, lambda row: row["conv"]):
            parts = list(some)
            dated = [p for p in parts if p["turns"]]
            turns = sum(p["turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0
            illegal = sum(p["illegal"] for p in parts) + sum(_illegal(a["last"] + b["first"]) for a, b in zip(parts, parts[1:]))
            charts = [{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in p["cells"]} for p in parts]
            while len(charts) > 1:
                charts = [reduce(combined, charts[at:at + 2]) for at in range(0, len(charts), 2)]
            faults = (sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated"))
            found.append((conv, gaps, *faults, illegal, *cheapest(charts[0])))
            if len(found) == 1000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    parts = _parts(_with_faults(_filled(rows))).withColumn("part", F.spark_partition_id())
    kind = (f"conv {rows.schema['conv_id'].dataType.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
            "illegal bigint, cost bigint, audit string")
    schema = _arrow(rows, kind)
    ordered = parts.repartition("conv").sortWithinPartitions("conv", "part")
    return ordered.mapInArrow(joined, kind).withColumnRenamed("conv", "conv_id")


def repaired_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``rows`` after the edits in ``audits``: ``conv_id``, ``edit``, ``role`` and ``text``.

    Rows of a conversation lie together in one partition, in order. They are streamed, never gathered.
    Inserted rows have empty texts. Conversations whose rows are all deleted have none.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in in_slices(batches) for row in zip(*(b.column(k).to_pylist() for k in range(4))))
        for conv, some in groupby(stream, lambda row: row[0]):
            _, edits, _, _ = next(some)
            done, state = [], "start"
            for edit in edits:
                _, _, role, text = (conv, None, None, "") if edit == INSERT else next(some)
                if edit == DELETE:
                    continue
                if edit != KEEP:
                    role = next(name for initial, name in ROLES.items() if (state, initial) in STEPS)
                state = STEPS[state, role[0]]
                done.append((conv, edit, role, text))
                if len(done) == 500:
                    yield _batch(done, schema)
                    done = []
            yield _batch(done, schema)

    filled = _filled(rows)
    leaders = audits.select(F.col("conv_id").alias("conv"), "audit")
    both = leaders.unionByName(filled, allowMissingColumns=True)
    first, *others = _order()
    ordered = both.repartition("conv").sortWithinPartitions(first, F.desc_nulls_last("audit"), *others)
    kind = f"conv {rows.schema['conv_id'].dataType.simpleString()}, edit string, role string, text string"
    schema = _arrow(rows, kind)
    return ordered.select("conv", "audit", "role", "text").mapInArrow(edited, kind).withColumnRenamed("conv", "conv_id")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, joined by line breaks.

    ``repaired`` must come from :func:`repaired_conversations`, whose order it relies on. A digest is a chain over a
    conversation's whole text, so one task streams through it; it holds no more than a few rows at a time.
    """
    from hashlib import sha256

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for b in batches for row in zip(*(b.column(k).to_pylist() for k in range(3))))
        found = []
        for conv, some in groupby(stream, lambda row: row[0]):
            _, role, text = next(some)
            digest = sha256(f"{role}:{text}".encode())
            for _, role, text in some:
                digest.update(f"\n{role}:{text}".encode())
            found.append((conv, digest.hexdigest()))
            if len(found) == 1000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    kind = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    schema = _arrow(repaired, kind)
    return repaired.select("conv_id", "role", "text").mapInArrow(hashed, kind)


def audited_repairs(rows: DataFrame) -> DataFrame:
    """:func:`conversation_audits` with the digest of each repaired conversation; that of no rows is the empty text's."""
    audits = saved(conversation_audits(rows), "conversation-audits")
    digests = conversation_digests(repaired_conversations(rows, audits))
    same = audits["conv_id"].eqNullSafe(digests["conv_id"])
    return audits.join(digests, same, "left").select(
        audits["*"], F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
