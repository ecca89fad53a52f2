"""Approximate reports, email clusters and previews, checked against exact brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from starloom.operators import graph
from starloom.plans import customers, retail
from tests.compare import oracle_rows

SCALE = "sf0.01"


def test_approx_customers_within_allowed_error(spark, data_dir):
    folder = os.path.join(data_dir, SCALE)
    got = {(r.country_name, r.fiscal_year): r.approx_customers
           for r in retail.approx_customers_by_country_year(spark, folder).collect()}
    _, exact = oracle_rows(folder, """
        SELECT n.country_name, CAST(year(h.order_date) AS INTEGER), count(DISTINCT h.customer_id)
        FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
        JOIN customers c ON h.customer_id = c.customer_id JOIN cities ci ON c.city_id = ci.city_id
        JOIN states s ON ci.state_id = s.state_id JOIN countries n ON s.country_id = n.country_id
        WHERE h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' GROUP BY ALL""")
    assert set(got) == {(c, y) for c, y, _ in exact}
    for country, year, n in exact:
        assert abs(got[(country, year)] - n) <= 0.1 * n


def test_approx_quantiles_rank_within_tolerance(spark, data_dir):
    folder = os.path.join(data_dir, SCALE)
    got = {r.category_name: r for r in retail.approx_line_value_quantiles(spark, folder).collect()}
    _, values = oracle_rows(folder, """
        SELECT c.category_name, l.line_total
        FROM order_headers h JOIN order_lines l ON h.order_id = l.order_id
        JOIN products p ON l.product_id = p.product_id JOIN brands b ON p.brand_id = b.brand_id
        JOIN subcategories s ON p.subcategory_id = s.subcategory_id JOIN categories c ON s.category_id = c.category_id
        WHERE h.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AND l.line_total IS NOT NULL""")
    by_category: dict[str, list[float]] = {}
    for category, v in values:
        by_category.setdefault(category, []).append(v)
    assert set(got) == set(by_category)
    for category, vs in by_category.items():
        vs.sort()
        n = len(vs)
        row = got[category]
        assert row.p50 <= row.p90 <= row.p99
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def _union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in pairs:
        find(cid)
        if email in by_email:
            a, b = find(cid), find(by_email[email])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_email[email] = cid
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    return {cid: (min(m), len(m)) for m in members.values() for cid in m}


def test_connected_components_on_chains(spark):
    # Made-up links: a chain k1-e1-k2-e2-k3, a pair sharing e9, and a loner.
    edges = [("k3", "e2"), ("k2", "e2"), ("k2", "e1"), ("k1", "e1"), ("k8", "e9"), ("k7", "e9"), ("k5", "e5"),
             ("k4", None)]
    df = spark.createDataFrame(edges, "customer_id string, email string")
    got = {r.customer_id: r.component for r in graph.connected_components(df, "customer_id", "email").collect()}
    assert got == {"k1": "k1", "k2": "k1", "k3": "k1", "k7": "k7", "k8": "k7", "k5": "k5", "k4": "k4"}


def test_email_clusters_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, SCALE)
    pairs = [(r.customer_id, r.email) for r in customers.gated(spark, folder).select("customer_id", "email").collect()]
    expected = _union_find_clusters(pairs)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customers.email_clusters(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_rows_come_from_the_table(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    preview = [tuple(r) for r in retail.order_lines_preview(spark, folder).collect()]
    table = Counter(tuple(r) for r in spark.read.parquet(f"{folder}/order_lines.parquet").collect())
    assert len(preview) == 5
    for row, k in Counter(preview).items():
        assert table[row] >= k


def test_registration_date_parses_both_forms(spark):
    from starloom.functions.text import parse_registration_date

    values = ["1/5/2020", "12/31/2023", "2021-03-07", "2/30/2021", "13/1/2020", " 1/5/2020", "junk",
              "2021-3-7", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_registration_date("d")).collect()]
    assert got == [dt.date(2020, 1, 5), dt.date(2023, 12, 31), dt.date(2021, 3, 7)] + [None] * 6


def test_sales_by_registration_year_on_built_rows(spark):
    from starloom.operators import reports

    # Made-up customers: a repeated row, two rows disagreeing on the date, one unparseable date.
    customers = spark.createDataFrame([
        ("A", "3/4/2019"), ("A", "3/4/2019"), ("B", "2020-01-01"), ("B", "6/1/2019"), ("C", "junk"), (None, "1/1/2018"),
    ], "customer_id string, registration_date string")
    fact = spark.createDataFrame([
        (1, "A", 10, 5.0), (1, "A", 11, 7.0), (2, "B", 12, 1.0), (3, "C", 13, 2.0),
        (4, None, 14, 4.0), (5, "Z", 15, 8.0), (5, "Z", None, None),
    ], "order_id bigint, customer_id string, order_item_id bigint, line_total double")
    got = {r.registration_year: tuple(r)[1:] for r in reports.sales_by_registration_year(fact, customers).collect()}
    # A and B both registered in 2019 (B's earliest date); C, Z and the NULL customer have no year.
    assert got == {2019: (2, 2, 3, 13.0), None: (2, 3, 3, 14.0)}


def test_components_with_one_attribute_shared_by_most_entities(spark):
    from starloom.operators.graph import connected_components, split_hot_attributes

    edges = spark.createDataFrame([(i, "shared" if i % 10 else f"own{i % 20}") for i in range(1, 301)] + [(500, None)], "id long, mail string")
    parts = split_hot_attributes(edges.filter("mail IS NOT NULL"), "id", "mail", links_per_part=30).groupBy("mail", "_part").count().collect()
    assert len([r for r in parts if r.mail == "shared"]) == 9 and max(r["count"] for r in parts) < 60
    got = {r.id: r.component for r in connected_components(edges, "id", "mail", links_per_part=30).collect()}
    assert got == {i: 1 if i % 10 else 10 if i % 20 else 20 for i in range(1, 301)} | {500: 500}
