"""Type 1 and Type 2 loads: scheduled runs, one-pass replay and a brute-force fold agree."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators import scd
from starloom.operators.feed import CLEANED_COLUMNS, TRACKED_COLUMNS, quality_gate, standardize
from tests.compare import assert_same_rows

BRONZE = "customer_id string, first_name string, email string, city string, registration_date string, " \
         "last_updated_ts string, insert_timestamp timestamp"
CLEAN = "customer_id string, first_name string, email string, city string, registration_date timestamp, " \
        "last_updated_ts timestamp, insert_timestamp timestamp"
W = [dt.datetime(2024, 1, 2) + dt.timedelta(days=7 * i) for i in range(4)]

# Made-up weekly drops: a city change, a cleared city, a touch, a resend, a stale record,
# a key repeated within one drop, a rejected row and a key that appears late.
DROPS = [
    ("C1", "ann", "ann@x.io", "paris", "01-Jan-2020", "2024-01-01 00:00:00", W[0]),
    ("C2", "bo", "bo@x.io", "rome", "02-Feb-2020", "2024-01-01 00:00:00", W[0]),
    ("C3", "cy", "cy@x.io", None, "03-Mar-2020", "2024-01-01 00:00:00", W[0]),
    ("C1", "ann", "ann@x.io", "lyon", "01-Jan-2020", "2024-01-08 00:00:00", W[1]),
    ("C2", "bo", "bo@x.io", None, "02-Feb-2020", "2024-01-01 00:00:00", W[1]),
    ("C3", "cy", "cy@x.io", "kyiv", "03-Mar-2020", "2024-01-01 00:00:00", W[1]),
    ("C3", "cy", "cy@x.io", "oslo", "03-Mar-2020", "2024-01-01 00:05:00", W[1]),
    ("C1", "ann", "ann@x.io", "lyon", "01-Jan-2020", "2024-01-15 00:00:00", W[2]),
    ("C2", "bo", "bo-at-x.io", "milan", "02-Feb-2020", "2024-01-16 00:00:00", W[2]),
    ("C4", "di", "di@x.io", "nice", "04-Apr-2020", "2024-01-16 00:00:00", W[2]),
    ("C1", "ann", "ann@x.io", "lyon", "01-Jan-2020", "2024-01-15 00:00:00", W[3]),
    ("C4", "di", "di@x.io", "metz", "04-Apr-2020", "2024-01-01 00:00:00", W[3]),
]


def _bronze(spark):
    return spark.createDataFrame(DROPS, BRONZE)


def test_timed_merge_equals_merge_when_prompt(spark):
    gated = quality_gate(standardize(_bronze(spark)))
    history = scd.replay_scd2(gated.filter(gated.insert_timestamp < W[3]))
    batch = scd.latest_per_key(gated.filter(gated.insert_timestamp == W[3]))
    a = scd.scd2_timed_merge(history, batch, W[3]).collect()
    b = scd.scd2_merge(history, batch, W[3]).collect()
    assert_same_rows(a, b, "timed")
    late = scd.scd2_timed_merge(history, batch, W[3], now=W[3] + dt.timedelta(seconds=30)).collect()
    assert len(late) < len(b)  # a slow second step loses the successors


# ----------------------------------------------------------------------------- property test


def _rank(row):
    return tuple((row[c] is not None, row[c]) for c in scd.PREFERENCE_ORDER) + \
        tuple((row[c] is not None, row[c]) for c in CLEANED_COLUMNS)


def brute_force_history(rows, null_safe):
    """Apply batches one by one with plain Python, as the runs define it."""
    batches = sorted({r["insert_timestamp"] for r in rows})
    current, out = {}, []
    for at in batches:
        reduced = {}
        for r in (r for r in rows if r["insert_timestamp"] == at):
            k = r["customer_id"]
            if k not in reduced or _rank(r) > _rank(reduced[k]):
                reduced[k] = r
        for k, r in reduced.items():
            cur = current.get(k)
            if cur is None:
                current[k] = dict(r, effective_from=at)
                continue
            if null_safe:
                changed = any(cur[c] != r[c] for c in TRACKED_COLUMNS)
            else:
                changed = any(cur[c] is not None and r[c] is not None and cur[c] != r[c] for c in TRACKED_COLUMNS)
            if changed:
                out.append(tuple(cur[c] for c in CLEANED_COLUMNS) + (cur["effective_from"], at, False))
                current[k] = dict(r, effective_from=at)
    out += [tuple(v[c] for c in CLEANED_COLUMNS) + (v["effective_from"], None, True) for v in current.values()]
    return out


values = st.sampled_from([None, "a", "b"])
row = st.fixed_dictionaries({
    "customer_id": st.sampled_from(["k1", "k2", "k3"]),
    "first_name": values, "email": values, "city": values,
    "registration_date": st.sampled_from([None, dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)]),
    "last_updated_ts": st.sampled_from([None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)]),
    "insert_timestamp": st.sampled_from(W),
})


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14), st.booleans())
def test_replay_matches_brute_force(spark, rows, null_safe):
    df = spark.createDataFrame([tuple(r[c] for c in CLEANED_COLUMNS) for r in rows], CLEAN)
    got = scd.replay_scd2(df, null_safe=null_safe).collect()
    assert_same_rows(got, brute_force_history(rows, null_safe), "replay")
    keys = {r["customer_id"] for r in rows}
    assert sum(1 for r in got if r.is_current) == len(keys)
