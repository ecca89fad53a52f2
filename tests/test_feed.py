"""Cleaning, gate, quarantine and quality report on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators import feed

RAW = "customer_id string, first_name string, email string, city string, registration_date string, " \
      "last_updated_ts string, insert_timestamp timestamp"
T0 = dt.datetime(2024, 1, 2, 3, 0, 0)

# Made-up feed records for the test, including the dirty shapes the feed delivers.
ROWS = [
    ("C1", "  mARY-ann ", "Mary@Example.COM", "paris", "07-mar-2021", "2024-01-01 10:00:00", T0),
    ("C2", "\tbob", " bob@example.com", "rome", "7-Mar-2021", "N/A", T0),
    ("C3", "straße", "a@@b.com", None, "31-Feb-2021", "2999-01-01 00:00:00", T0),
    ("C4", "", "x@y.io", "oslo", "01-JAN-2999", None, T0),
    (None, "anna", "anna@example.com", "lima", None, "2024-01-01 10:00:00", T0),
    ("C5", None, None, "kyiv", "junk", "2024-13-01 00:00:00", T0),
    ("C6", "élodie dupont", "élodie@example.com", "nice", "15-Aug-2020", "2024-02-01 00:00:00", T0),
    ("C1", "  mARY-ann ", "Mary@Example.COM", "paris", "07-mar-2021", "2024-01-01 10:00:00", T0),
]


@pytest.fixture()
def cleaned(spark):
    return feed.standardize(spark.createDataFrame(ROWS, RAW))


def test_standardize_rules(cleaned):
    got = {(r.customer_id, r.first_name): r for r in cleaned.collect()}
    mary = got[("C1", "Mary-ann")]
    assert mary.email == "mary@example.com"
    assert mary.registration_date == dt.datetime(2021, 3, 7)
    assert mary.last_updated_ts == dt.datetime(2024, 1, 1, 10, 0, 0)
    bob = got[("C2", "\tbob")]
    assert bob.registration_date is None and bob.last_updated_ts is None
    assert bob.email == " bob@example.com"
    c3 = got[("C3", "Straße")]
    assert c3.registration_date is None and c3.last_updated_ts == dt.datetime(2999, 1, 1)
    assert got[("C4", "")].registration_date == dt.datetime(2999, 1, 1)
    assert got[("C6", "Élodie Dupont")].registration_date == dt.datetime(2020, 8, 15)
    assert cleaned.count() == len(ROWS)


def test_gate_and_quarantine_partition_the_rows(cleaned):
    kept = feed.quality_gate(cleaned)
    rejected = feed.quarantine(cleaned)
    assert kept.count() + rejected.count() == cleaned.count()
    reasons = {r.customer_id: r.reason for r in rejected.collect()}
    assert reasons == {"C2": "invalid_email", "C3": "invalid_email", None: "null_key", "C5": "null_first_name",
                       "C6": "invalid_email"}
    assert sorted(r.customer_id for r in kept.collect()) == ["C1", "C1", "C4"]


def test_quality_report_counts(cleaned):
    report = {r.metric: r.value for r in feed.quality_report(cleaned, at="2025-01-01").collect()}
    assert report == {
        "rows_read": 8, "null_keys": 1, "duplicate_keys": 1, "invalid_emails": 3, "null_first_name": 1,
        "null_email": 1, "null_registration_date": 4, "null_last_updated_ts": 3, "future_dates": 2,
        "rows_kept": 3, "rows_rejected": 5,
    }
    assert list(report) == list(feed.QUALITY_METRICS)


def test_duplicate_keys_group_nulls(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("A",)], "customer_id string")
    got = {r.customer_id: r.row_count for r in feed.duplicate_keys(df).collect()}
    assert got == {None: 2, "a": 2}


def test_rows_since_is_strict_and_blank_means_all(spark):
    df = spark.createDataFrame([(T0,), (T0 + dt.timedelta(days=7),)], "insert_timestamp timestamp")
    assert feed.rows_since(df, since=" ").count() == 2
    assert feed.rows_since(df, since=T0).count() == 1
    assert feed.rows_since(df, since="2030-01-01").count() == 0
    with pytest.raises(ValueError):
        feed.rows_since(df, since="not a time")


def test_rows_since_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "bronze")
    spark.createDataFrame([(T0,)], "insert_timestamp timestamp").write.parquet(path)
    plan = feed.rows_since(spark.read.parquet(path), since=T0)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(insert_timestamp), GreaterThan(insert_timestamp" in plan


def test_stale_updates(spark):
    rows = [("k", T0, dt.datetime(2024, 1, 5)), ("k", T0 + dt.timedelta(days=7), dt.datetime(2024, 1, 3)),
            ("k", T0 + dt.timedelta(days=7), dt.datetime(2024, 1, 9)), ("j", T0, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "customer_id string, insert_timestamp timestamp, last_updated_ts timestamp")
    got = feed.stale_updates(df).collect()
    assert [(r.customer_id, r.last_updated_ts, r.previous_max) for r in got] == [
        ("k", dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 5))
    ]


def test_latest_rows_tie_break(spark):
    rows = [("b", "x", None, None, None, None, T0), ("a", "x", None, None, None, None, T0),
            (None, "x", None, None, None, None, T0), ("z", "x", None, None, None, None, T0 - dt.timedelta(1))]
    got = feed.latest_rows(spark.createDataFrame(rows, RAW), n=3).collect()
    assert [r.customer_id for r in got] == [None, "a", "b"]


def test_no_python_udf_in_cleaning(cleaned):
    plan = feed.quality_gate(cleaned)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert cleaned.filter(F.col("first_name").isNull()).count() == 1


def test_single_metric_operators_agree_with_the_report(cleaned):
    report = {r.metric: r.value for r in feed.quality_report(cleaned, at="2025-01-01").collect()}
    assert feed.future_date_count(cleaned, at="2025-01-01").first().future_dates == report["future_dates"]
    summary = feed.gate_summary(cleaned).first()
    assert (summary.rows_kept, summary.rows_rejected) == (report["rows_kept"], report["rows_rejected"])
    assert feed.null_key_count(cleaned).first().null_keys == report["null_keys"]
    assert feed.pattern_violations(cleaned).first().invalid_emails == report["invalid_emails"]
    profile = {r.column: r.null_count for r in feed.null_profile(cleaned).collect()}
    assert profile["registration_date"] == report["null_registration_date"]


def test_rejections_by_file_count_each_first_broken_rule(spark):
    # Made-up records in two drops; a clean drop gives no rows.
    t1 = dt.datetime(2024, 1, 9, 3, 0, 0)
    rows = [r + ("a.csv",) for r in ROWS] + [
        ("C7", "ok", "ok@example.com", "rome", "01-Jan-2020", "2024-01-01 00:00:00", t1, "b.csv"),
        ("C7", "ok", "ok@example.com", "rome", "01-Jan-2020", "2024-01-01 00:00:00", t1, "b.csv"),
    ]
    got = feed.rejections_by_file(spark.createDataFrame(rows, RAW + ", feed_file string")).collect()
    by_reason = {r.reason: r for r in got}
    assert {r.feed_file for r in got} == {"a.csv"}
    # C2 (leading space), C3 (a@@b.com) and C6 (non-ASCII local part) fail the pattern;
    # C5 has no name; one row has no key.
    assert {k: v.rows_rejected for k, v in by_reason.items()} == {
        "invalid_email": 3, "null_first_name": 1, "null_key": 1,
    }
    assert all(r.rows_read == len(ROWS) and r.landed_at == T0 for r in got)
    assert by_reason["invalid_email"].rejected_share == pytest.approx(3 / len(ROWS))


def test_title_case_goes_character_by_character(spark):
    from starloom.functions.text import title_case

    names = {"ßamar": "ßamar", "ΟΔΟΣ": "Οδοσ", "ǆabc": "Ǆabc", "mARY-ann": "Mary-ann", "élan  ßo": "Élan  ßo", "": "", None: None}
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", title_case("n").alias("t")).collect()
    assert {r.n: r.t for r in rows} == names


def test_collected_times_do_not_depend_on_the_local_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from starloom.operators.feed import collected_times

    rows = spark.sql("SELECT timestamp'2024-01-02 03:04:05.000006' AS insert_timestamp UNION ALL SELECT NULL")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert collected_times(rows) == [dt.datetime(2024, 1, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc)]
    finally:
        monkeypatch.undo()
        time.tzset()
