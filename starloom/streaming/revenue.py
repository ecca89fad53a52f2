"""Daily revenue maintained over a stream of order lines.

``stream_daily_revenue`` keeps exact results: each micro-batch of lines is summed per order, joined to the
order headers (a stream-static join) and written down once, one row per order and day. What the batch adds to
the per-day result is counted from these rows. Distinct orders stay exact across micro-batches through the rows
of earlier ones. All are stored in order of days: a micro-batch lists the days it touches (a set bounded by the
calendar, not by the data) and skips the others. Result versions are committed under the micro-batch id, which
makes replays idempotent.

``stream_daily_revenue_watermarked`` is the event-time variant: an aggregation into
one-day windows with a watermark, whose changed days replace the stored ones in every
micro-batch. Lines that arrive after the watermark has passed their day are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.scd import scd1_merge
from starloom.sources.versioned import VersionedTable
from starloom.streaming.ingest import ANY_AGE, check_sink

RESULT_COLUMNS = ("order_date", "revenue", "lines", "orders")


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``path``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option(
        "maxFileAge", ANY_AGE).parquet(path)


def _with_dates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line with the order date of every matching header row (copies multiply)."""
    h = headers.select("order_id", "order_date").filter(F.col("order_date").isNotNull())
    return lines.select("order_id", "order_item_id", "line_total").join(h, "order_id")


def orders_by_day(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Revenue and number of lines of each order on each of its days; every matching header row counts.

    Lines are summed before the join, so that it moves orders instead of lines.
    """
    per_order = lines.groupBy("order_id").agg(F.sum("line_total").alias("revenue"), F.count("order_item_id").alias("lines"))
    h = headers.select("order_id", "order_date").filter(F.col("order_date").isNotNull())
    return per_order.join(h, "order_id").groupBy("order_date", "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def fold_daily_revenue(result: DataFrame | None, seen: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold the orders of one micro-batch, as ``orders_by_day`` gives them, into the per-day result.

    ``seen`` has the (day, order) pairs of earlier micro-batches, which don't count as orders again.
    Revenue keeps SQL semantics: NULL until a day has a non-NULL line total.
    """
    orders = batch.withColumn("known", F.lit(False))
    if seen is not None:
        earlier = seen.select("order_date", "order_id", F.lit(True).alias("known"))
        orders = orders.unionByName(earlier, allowMissingColumns=True).groupBy("order_date", "order_id").agg(
            F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.max("known").alias("known"))
    days = orders.groupBy("order_date").agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.count_if(~F.col("known")).alias("orders"))
    if result is None:
        return days
    return result.unionByName(days).groupBy("order_date").agg(*(F.sum(c).alias(c) for c in RESULT_COLUMNS[1:]))


def stream_daily_revenue(spark: SparkSession, lines_landing: str, lines_schema: StructType, headers: DataFrame,
                         result_root: str, checkpoint: str, files_per_trigger: int = 1) -> VersionedTable:
    """Maintain exact daily revenue, line and distinct order counts as line files land."""
    result = VersionedTable(spark, f"{result_root.rstrip('/')}/result")
    seen_root = f"{result_root.rstrip('/')}/seen_orders"
    check_sink(spark, result.root, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders, path = orders_by_day(batch, headers), f"{seen_root}/batch={batch_id}"
        # In order of days, so that later batches skip the pages of days they don't touch.
        orders.sortWithinPartitions("order_date").write.mode("overwrite").parquet(path)
        orders = spark.read.schema(orders.schema).parquet(path)
        previous = result.latest(before=batch_id)
        if previous is None:
            result.write(fold_daily_revenue(None, None, orders), batch_id)
            return
        days = [r[0] for r in orders.select("order_date").distinct().collect()]
        kind = headers.schema["order_id"].dataType.simpleString()
        seen = spark.read.schema(f"order_date date, order_id {kind}, batch bigint").parquet(seen_root).filter(
            (F.col("batch") <= F.lit(previous)) & F.col("order_date").isin(days))
        result.write(fold_daily_revenue(result.read(previous), seen, orders), batch_id)

    stream = read_parquet_stream(spark, lines_landing, lines_schema, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result


def stream_daily_revenue_watermarked(spark: SparkSession, lines_landing: str, lines_schema: StructType,
                                     headers: DataFrame, result_root: str, checkpoint: str, delay: str = "7 days",
                                     files_per_trigger: int = 1) -> VersionedTable:
    """Per-day revenue, lines and approximate distinct orders with an event-time watermark.

    The event time is the order date. A line whose day lies further behind the latest day seen than ``delay`` is
    dropped once the watermark has passed it. Each micro-batch replaces the days it changed, so days that are
    still open are in the result too; Spark's state store keeps only these.
    """
    result = VersionedTable(spark, result_root)
    check_sink(spark, result.root, checkpoint)
    lines = read_parquet_stream(spark, lines_landing, lines_schema, files_per_trigger)
    dated = _with_dates(lines, headers).withColumn("event_time", F.col("order_date").cast("timestamp"))
    daily = (
        dated.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(
            F.sum("line_total").alias("revenue"),
            F.count("order_item_id").alias("lines"),
            F.approx_count_distinct("order_id").alias("approx_orders"),
        )
        .select(F.to_date(F.col("day.start")).alias("order_date"), "revenue", "lines", "approx_orders")
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        previous = result.latest(before=batch_id)
        result.write(changed if previous is None else scd1_merge(result.read(previous), changed, ("order_date",)), batch_id)

    query = (
        daily.writeStream.foreachBatch(handle)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result
