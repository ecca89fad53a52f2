"""Every job with a DuckDB oracle returns the oracle's rows on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from starloom.operators import scd
from starloom.plans import customers, monthly_fact, referential, retail, warehouse
from tests.compare import SQL_DIR, assert_same_rows, oracle_rows, spark_rows


def _scd1_replay(spark, folder):
    return customers.scd1_replay(spark, folder)


def _scd2_replay(spark, folder):
    return customers.scd2_replay(spark, folder)


def _scd2_replay_null_safe(spark, folder):
    return customers.scd2_replay(spark, folder, null_safe=True)


def _current(spark, folder):
    return scd.current_versions(customers.scd2_replay(spark, folder))


JOBS = {
    "fact_sales": retail.fact,
    "dim_geography": retail.geography,
    "dim_customer_star": retail.customer_star,
    "dim_product_star": retail.product_star,
    "sales_by_country_fiscal_year": retail.sales_by_country_fiscal_year,
    "sales_by_year_category": retail.sales_by_year_category,
    "sales_by_month": retail.sales_by_month,
    "sales_by_brand_year": retail.sales_by_brand_year,
    "sales_by_state_fiscal_year": retail.sales_by_state_fiscal_year,
    "sales_weekend_weekday": retail.sales_weekend_weekday,
    "sales_by_iso_week": retail.sales_by_iso_week,
    "sales_by_payment_method": retail.sales_by_payment_method,
    "sales_by_order_status": retail.sales_by_order_status,
    "top_products_by_category": retail.top_products_by_category,
    "top_customers_by_revenue": retail.top_customers_by_revenue,
    "sales_rollup_geography": retail.sales_rollup_geography,
    "category_revenue_growth": retail.category_revenue_growth,
    "product_pair_support": retail.product_pair_support,
    "running_revenue_by_country": retail.running_revenue_by_country,
    "order_total_reconciliation": retail.order_total_reconciliation,
    "orders_without_lines": retail.orders_without_lines,
    "orphan_key_audit": retail.orphan_key_audit,
    "inactive_product_sales": retail.inactive_product_sales,
    "customer_order_summary": retail.customer_order_summary,
    "customer_month_snapshot": retail.customer_month_snapshot,
    "customer_rfm_scores": retail.customer_rfm_scores,
    "monthly_cohort_retention": retail.monthly_cohort_retention,
    "order_payment_mismatch": retail.order_payment_mismatch,
    "sales_by_registration_year": retail.sales_by_registration_year,
    "retail_referential_load": referential.load_retail,
    "star_build": warehouse.publish_star,
    "calendar_coverage": warehouse.star_calendar_coverage,
    "snowflake_build": warehouse.publish_snowflake,
    "feed_standardize": customers.cleaned,
    "feed_quality_gate": customers.gated,
    "feed_quarantine": customers.quarantine,
    "feed_rejections_by_reason_and_file": customers.rejections_by_file,
    "feed_duplicate_keys": customers.duplicate_keys,
    "feed_rows_since": customers.rows_since,
    "feed_latest_rows": customers.latest_rows,
    "feed_quality_report": customers.quality_report,
    "feed_quality_by_file": customers.quality_by_file,
    "stale_feed_updates": customers.stale_updates,
    "scd1_full_load": customers.scd1_full_load,
    "scd2_full_load": customers.scd2_full_load,
    "scd1_incremental_load": _scd1_replay,
    "scd1_replay": customers.scd1_replay,
    "scd1_load_stats_by_batch": customers.scd1_load_stats,
    "scd2_incremental_load": _scd2_replay,
    "scd2_incremental_null_safe": _scd2_replay_null_safe,
    "scd2_current_versions": _current,
    "scd2_version_counts": customers.scd2_version_counts,
    "scd2_expired_keys": customers.scd2_expired_keys,
    "scd2_successor_rows": customers.scd2_successor_rows,
    "scd2_first_rows": customers.scd2_first_rows,
    "scd2_point_in_time": customers.scd2_point_in_time,
    "scd2_change_log": customers.scd2_change_log,
    "scd2_interval_audit": customers.scd2_interval_audit,
    "scd2_hot_key_profile": customers.scd2_key_profile,
    "scd2_city_moves": customers.scd2_city_moves,
    "scd2_changed_rows": customers.scd2_changed_rows,
    "customer_history_by_update_time": customers.history_by_update_time,
    "sales_report_reconciliation": retail.sales_report_reconciliation,
    "fact_sales_incremental_load": monthly_fact.fact_by_months,
}

SCALES = os.environ.get("STARLOOM_ORACLE_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n in JOBS if (SQL_DIR / f"{n}.sql").exists()))
def test_job_matches_oracle(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    got_cols, got = spark_rows(JOBS[name](spark, folder))
    want_cols, want = oracle_rows(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert got_cols == want_cols, f"{name}: columns {got_cols} != {want_cols}"
    assert_same_rows(got, want, name)
