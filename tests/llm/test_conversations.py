"""Repaired conversations against a shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from starloom.llm import conversations

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, part string"


def _made_up(seed, convs=60):
    """Invented turns, many of them out of order, repeated, empty or cut short."""
    pick = random.Random(seed)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "and then", "", " \t", "Why? ", None, "ok."]
    return [(c, pick.choice([None, *range(n + 2)]), pick.choice(roles), pick.choice(texts) if pick.random() < .5 else f"Line {pick.random()}.", "clash")
            for c in range(convs) for n in [pick.randint(1, 9)] for _ in range(n)]


def _shortest(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        turns.sort(key=lambda q: (q[0] is not None, q[0] or 0, q[1], hashlib.md5(q[2].encode()).hexdigest()))
        known, faults = [t for t, _, _ in turns if t is not None], []
        for n, (_, role, text) in enumerate(turns):
            ending = text.rstrip(SPACE)[-1:]
            seen = (role, text) in [t[1:] for t in turns[:n]]
            faults.append("b" if not ending else "d" if seen else "t" if ending not in ".!?" else "-")
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        after = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
        heap, done = [(0, "", 0, "", "")], set()
        while True:
            cost, audit, at, last, text = heapq.heappop(heap)
            if (at, last) in done:
                continue
            done.add((at, last))
            if at == len(turns) and last in ("", "a"):
                break
            fits = [(name, name[0]) for name in ("user", "assistant") if last in after[name[0]]]
            for name, initial in fits:
                heapq.heappush(heap, (cost + 3, audit + "I", at, initial, f"{text}\n{name}:"))
            if at < len(turns):
                heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, text))
                if faults[at] not in "bd":
                    _, role, own = turns[at]
                    more = 3 * (faults[at] == "t")
                    if last in after.get(role[:1], ()):
                        heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], f"{text}\n{role}:{own}"))
                    for name, initial in fits:
                        heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, initial, f"{text}\n{name}:{own}"))
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        found[conv] = (gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256(text[1:].encode()).hexdigest())
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest(spark, seed):
    rows = [*_made_up(seed), (None, 0, "user", "Nobody's.", "clash")]
    got = conversations.audited_repairs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _shortest(rows)


def test_a_long_conversation_is_parsed_in_parts(spark):
    pick = random.Random(5)
    rows = [(1, t // 2, pick.choice(["user", "assistant"]), f"Made-up line {t}.", "") for t in range(3000)]
    parts = conversations._parts(conversations._with_faults(conversations._filled(spark.createDataFrame(rows, SCHEMA))))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert parts.count() > 1
        got = conversations.audited_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r[0]: tuple(r[1:]) for r in got} == _shortest(rows)


def test_no_conversations(spark):
    assert conversations.audited_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
