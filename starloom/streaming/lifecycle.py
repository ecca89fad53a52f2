"""Orders followed from placement to payment while both arrive as streams.

Either may come first, and a payment may come at any later time, so nothing can be dropped by age. Each micro-batch stores what it
brought and what it changed, in folders of its own number. Earlier folders are read again but never rewritten, and a repeated
micro-batch replaces only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.operators.scd import latest_per_key
from starloom.streaming.ingest import check_sink

ORDER = ("order_id", "order_date", "order_status", "order_total", "payment_id")
PAYMENT = ("payment_method", "payment_status", "payment_date")


def _stored(spark: SparkSession, path: str, schema: StructType, below: int) -> DataFrame:
    """The different rows that micro-batches before number ``below`` stored in ``path``."""
    if not below:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(path)
    return rows.filter(F.col("batch") < below).drop("batch").distinct()


def follow_orders(spark: SparkSession, orders: DataFrame, payments: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Take in what is pending in the streams ``orders`` and ``payments``, then return every order seen so far.

    An order appears with its first micro-batch and gets its payment's columns once that has arrived. Orders that share a payment
    each show it. See ``order_states`` for repeated keys. Progress is kept in ``checkpoint``, all rows below ``root``.
    """
    check_sink(spark, f"{root}/changes", checkpoint)
    orders, payments = orders.select(*ORDER), payments.select("payment_id", *PAYMENT)
    placed = orders.select(F.struct(*ORDER).alias("placed"), F.lit(None).cast(payments.schema).alias("paid"))
    paid = payments.select(F.lit(None).cast(orders.schema).alias("placed"), F.struct("payment_id", *PAYMENT).alias("paid"))

    def handle(batch: DataFrame, number: int) -> None:
        for name in ("placed", "paid"):
            new = batch.filter(F.col(name).isNotNull()).select(f"{name}.*").distinct()
            new.write.mode("overwrite").parquet(f"{root}/{name}/batch={number}")
        new_orders = spark.read.schema(orders.schema).parquet(f"{root}/placed/batch={number}")
        new_payments = spark.read.schema(payments.schema).parquet(f"{root}/paid/batch={number}")
        known_payments = _stored(spark, f"{root}/paid", payments.schema, number + 1)
        known_orders = _stored(spark, f"{root}/placed", orders.schema, number)
        changes = new_orders.join(known_payments, "payment_id", "left").unionByName(known_orders.join(new_payments, "payment_id"))
        changes.select(*ORDER, *PAYMENT).write.mode("overwrite").parquet(f"{root}/changes/batch={number}")

    query = placed.unionByName(paid).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start().awaitTermination()
    return order_states(spark.read.parquet(f"{root}/changes"))


def order_states(changes: DataFrame) -> DataFrame:
    """One row per order with its payment, if there is one, and the days from order to payment (negative if paid earlier).

    Where rows with the same order or payment id differ, the greatest by their columns in order counts, NULL lowest. So
    the result doesn't depend on which came first.
    """
    latest = latest_per_key(changes.select(*ORDER, *PAYMENT), ("order_id",), (*ORDER, *PAYMENT))
    return latest.withColumn("days_to_payment", F.datediff("payment_date", "order_date"))
