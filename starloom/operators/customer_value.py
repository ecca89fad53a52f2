"""How much customers buy, month by month and compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, in_calendar

CELLS = 256


def customer_month_snapshot(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per customer and month from the first sale to the calendar's end, months without sales included.

    An order whose lines fall in several months counts in each, and once in ``orders_to_date``. Only months with
    sales are aggregated; each then fills the gap up to the next, so no calendar is joined.
    """
    sales = fact.filter(F.col("customer_id").isNotNull() & in_calendar("order_date", start, end))
    per_order = sales.groupBy("customer_id", "order_id", F.trunc("order_date", "month").alias("_month")).agg(F.sum("line_total").alias("_revenue"))
    first = F.min("_month").over(Window.partitionBy("customer_id", "order_id"))
    months = per_order.withColumn("_new", (F.col("_month") == first).cast("long")).groupBy("customer_id", "_month").agg(
        F.count("*").alias("_orders"), F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("_revenue"), F.sum("_new").alias("_new"))
    by_month = Window.partitionBy("customer_id").orderBy("_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("_month").over(by_month), -1), F.trunc(F.lit(end).cast("date"), "month"))
    filled = months.select(
        "*", F.sum("_new").over(so_far).alias("orders_to_date"), F.sum("_revenue").over(so_far).alias("revenue_to_date"), until.alias("_until"),
    ).select("*", F.posexplode(F.expr("sequence(_month, _until, interval 1 month)")).alias("months_since_order", "_at"))
    own = F.col("months_since_order") == 0
    return filled.select(
        "customer_id", F.date_format("_at", "yyyy-MM").alias("year_month"), F.when(own, F.col("_orders")).otherwise(F.lit(0)).alias("orders"),
        F.when(own, F.col("_revenue")).otherwise(F.lit(0.0)).alias("revenue"), "orders_to_date", "revenue_to_date", "months_since_order")


def customer_rfm_scores(fact: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Recency, frequency and revenue of every buying customer, each scored from 1 to 5 against all others.

    A score is 1 plus the number of whole fifths of all customers that do strictly worse, so equal values score alike.
    """
    sales = fact.filter(F.col("customer_id").isNotNull() & in_calendar("order_date", start, end))
    totals = sales.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_id").alias("orders"),
        F.round(F.coalesce(F.sum("line_total"), F.lit(0.0)), 2).alias("revenue")).checkpoint()
    measures = {"recency": F.unix_date("last_order_date").cast("double"), "frequency": F.col("orders").cast("double"), "revenue": F.col("revenue")}
    values = totals.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("_v"))
    limits = fifths(values.select("_v.*"), "measure", "value")
    scores = [sum((F.when(v > limit, 1).otherwise(0) for limit in limits.get(m, [])), F.lit(1)).alias(f"{m}_score") for m, v in measures.items()]
    return totals.select("*", *scores)


def fifths(rows: DataFrame, group: str, value: str) -> dict[str, list[float]]:
    """Per group the exact values that end the first four fifths of its rows in ascending order.

    There must be few groups, but each may hold any number of rows: these are counted per distinct value, and the
    values are sorted in cells of about equal size, never all in one task.
    """
    counts = rows.groupBy(group, value).agg(F.count("*").alias("_rows")).checkpoint()
    cuts = counts.groupBy(group).agg(F.percentile_approx(value, [i / CELLS for i in range(1, CELLS)]).alias("_cuts"))
    celled = counts.join(cuts, group).withColumn("_cell", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    cells = celled.groupBy(group, "_cell").agg(F.sum("_rows").alias("_in_cell"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(group, "_cell", F.coalesce(F.sum("_in_cell").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_in_cell").over(Window.partitionBy(group)).alias("_all"))
    up_to = F.col("_before") + F.sum("_rows").over(Window.partitionBy(group, "_cell").orderBy(value))
    placed = celled.join(cells, [group, "_cell"]).withColumn("_up_to", up_to)
    ends = [F.min(F.when(F.col("_up_to") * 5 >= F.col("_all") * k, F.col(value))).alias(f"_{k}") for k in range(1, 5)]
    return {row[0]: list(row[1:]) for row in placed.groupBy(group).agg(*ends).collect()}
