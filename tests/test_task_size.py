"""Reports over order lines spread their work over more tasks as the lines grow in number."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import retail


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "order_headers": spark.range(3000).selectExpr("id AS order_id", "1 AS customer_id", "DATE'2024-05-01' AS order_date", "'done' AS order_status",
                                                      "id AS payment_id", "1.0D AS order_total"),
        "order_lines": spark.range(6000).selectExpr("id AS order_item_id", "id DIV 2 AS order_id", "id % 5 AS product_id", "1 AS quantity",
                                                    "1.0D AS unit_price", "0.0D AS discount_amount", "1.0D AS line_total"),
        "products": spark.range(5).selectExpr("id AS product_id", "'p' AS product_name", "1.0D AS unit_price", "true AS is_active",
                                              "1 AS brand_id", "1 AS subcategory_id"),
        "brands": spark.sql("SELECT 1 AS brand_id, 'b' AS brand_name, '' AS brand_description"),
        "subcategories": spark.sql("SELECT 1 AS subcategory_id, 's' AS subcategory_name, 1 AS category_id"),
        "categories": spark.sql("SELECT 1 AS category_id, 'c' AS category_name, '' AS category_description"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_no_task_gets_many_more_lines_than_its_share(spark, folder, monkeypatch):
    monkeypatch.setattr(retail, "LINES_PER_TASK", 200)
    fact = retail.fact_with_products(spark, folder)
    assert fact.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400
    report = retail.sales_by_year_category(spark, folder).collect()
    assert [(r.total_orders, r.total_items_sold, r.total_sales) for r in report] == [(3000, 6000, 6000.0)]


def test_many_shuffle_partitions_are_not_joined_into_large_ones(spark, folder, monkeypatch):
    monkeypatch.setattr(retail, "LINES_PER_TASK", 200)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        fact = retail.fact_with_products(spark, folder)
        assert fact.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_brand_report_over_many_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(retail, "LINES_PER_TASK", 200)
    report = retail.sales_by_brand_year(spark, folder)
    assert [(r.brand_name, r.year, r.units, r.orders, r.revenue) for r in report.collect()] == [("b", 2024, 6000, 3000, 6000.0)]
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
