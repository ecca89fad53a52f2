"""Market-basket pair counting with a-priori pruning.

A pair can only reach the support threshold if both of its products reach it on their
own, so baskets are first cut down to frequent products. The number of frequent
products is bounded by (basket rows) / threshold, and pairs are formed only within
one order among its frequent products, never across orders.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pair_support(order_lines: DataFrame, min_support: float = 0.001, min_orders: int = 2,
                         basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Unordered product pairs bought in the same order, with order counts and support.

    A pair is kept when it appears in at least ``min_orders`` orders and in at least
    ``min_support`` of all orders. ``support`` is its order count over all orders.
    """
    baskets = (
        order_lines.filter(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(basket, item)
        .distinct()
    )
    # One scalar: the number of orders, which fixes the absolute threshold.
    total_orders = baskets.select(basket).distinct().count()
    threshold = max(min_orders, math.ceil(min_support * total_orders - 1e-9))
    frequent = (
        baskets.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= threshold)
        .select(item)
    )
    kept = baskets.join(frequent, item, "left_semi")
    a = kept.select(F.col(basket), F.col(item).alias("product_a"))
    b = kept.select(F.col(basket), F.col(item).alias("product_b"))
    pairs = a.join(b, basket).filter(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_with_both"))
    return counts.filter(F.col("orders_with_both") >= threshold).select(
        "product_a", "product_b", "orders_with_both",
        (F.col("orders_with_both") / F.lit(float(total_orders))).alias("support"),
    )
