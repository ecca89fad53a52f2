"""Orders and payments that arrive as streams, in either order and over several runs."""

from __future__ import annotations

import datetime as dt

from starloom.streaming.lifecycle import follow_orders
from starloom.streaming.revenue import read_parquet_stream
from tests.compare import assert_same_rows

ORDERS = "order_id bigint, order_date date, order_status string, order_total double, payment_id bigint"
PAYMENTS = "payment_id bigint, payment_method string, payment_status string, payment_date date"


def _day(n):
    return dt.date(2025, 1, n)


def test_orders_and_payments_in_any_order(spark, tmp_path):
    def land(name, schema, rows):  # made-up orders and payments
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def follow():
        orders, payments = (read_parquet_stream(spark, f"{tmp_path}/{name}", spark.createDataFrame([], schema).schema)
                            for name, schema in (("orders", ORDERS), ("payments", PAYMENTS)))
        return follow_orders(spark, orders, payments, f"{tmp_path}/state", f"{tmp_path}/progress").collect()

    first, shared, unpaid = (1, _day(5), "new", 9.0, 10), (2, _day(6), "new", 5.0, 10), (3, None, "new", None, None)
    late, early = (10, "card", "Completed", _day(9)), (20, "cash", None, _day(1))
    land("orders", ORDERS, [first, first, unpaid])
    land("payments", PAYMENTS, [early])
    assert_same_rows(follow(), [(*first, None, None, None, None), (*unpaid, None, None, None, None)])
    prepaid = (4, _day(3), "new", 1.0, 20)
    land("payments", PAYMENTS, [late, late, (99, "card", "Completed", _day(2))])
    land("orders", ORDERS, [first, shared])
    land("orders", ORDERS, [prepaid])
    expected = [(*first, *late[1:], 4), (*shared, *late[1:], 3), (*unpaid, None, None, None, None), (*prepaid, *early[1:], -2)]
    assert_same_rows(follow(), expected)
    land("payments", PAYMENTS, [late])
    assert_same_rows(follow(), expected)
    assert_same_rows(follow(), expected)
