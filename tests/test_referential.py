"""Silver loads that set rows with missing parents aside."""

from __future__ import annotations

from starloom.operators.audit import orphan_key_audit
from starloom.plans.referential import load_referential
from starloom.session import scratch_dir

KEYS = (("cities", "country_id", "countries", "country_id"), ("buyers", "city_id", "cities", "city_id"),
        ("buyers", "friend_id", "friends", "friend_id"))


def _tables(spark):
    return {  # all rows are made up for the test
        "buyers": spark.createDataFrame(
            [("a", 1, None), ("a", 1, None), ("b", 2, "x"), ("c", 1, "X"), ("d", 2, "X"), ("e", None, None), ("a", 9, "x")],
            "buyer_id string, city_id int, friend_id string"),
        "cities": spark.createDataFrame([(1, 10), (1, 10), (2, 77), (None, 10), (3, None)], "city_id int, country_id int"),
        "countries": spark.createDataFrame([(10,), (None,)], "country_id int"),
        "friends": spark.createDataFrame([("x",), ("x",)], "friend_id string"),
    }


def test_missing_parents_are_followed_down(spark):
    tables, root = _tables(spark), scratch_dir(spark, "t-referential")
    counts = {r.table_name: tuple(r)[1:] for r in load_referential(tables, "t_kept", "t_aside", root, KEYS).collect()}
    assert counts == {"countries": (2, 0, 0, 2), "cities": (5, 1, 1, 3), "friends": (2, 1, 0, 1), "buyers": (7, 1, 4, 2)}
    assert {tuple(r) for r in spark.table("t_aside.buyers").collect()} == {
        ("b", 2, "x", "city_id"), ("c", 1, "X", "friend_id"), ("d", 2, "X", "city_id,friend_id"), ("a", 9, "x", "city_id")}
    assert spark.table("t_kept.buyers").columns == tables["buyers"].columns

    kept = {name: spark.table(f"t_kept.{name}") for name in tables}
    assert all(r.orphan_rows == 0 for r in orphan_key_audit(kept, KEYS).collect())
    again = load_referential(kept, "t_kept_again", "t_aside_again", root, KEYS).collect()
    assert all(r.repeats_removed == r.rows_quarantined == 0 for r in again)


def test_empty_tables(spark):
    tables = {name: rows.limit(0) for name, rows in _tables(spark).items()}
    counts = load_referential(tables, "t_kept_none", "t_aside_none", scratch_dir(spark, "t-referential"), KEYS).collect()
    assert [tuple(r)[1:] for r in counts] == [(0, 0, 0, 0)] * 4
