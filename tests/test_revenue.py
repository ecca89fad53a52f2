"""Daily revenue over order lines that land in several files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.streaming.revenue import stream_daily_revenue

LINES = pa.schema([("order_id", pa.int64()), ("order_item_id", pa.int64()), ("line_total", pa.float64())])
MAY_1, MAY_2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def _land(folder, number, rows):
    pq.write_table(pa.Table.from_pylist([dict(zip(LINES.names, row)) for row in rows], LINES), folder / f"{number}.parquet")
    os.utime(folder / f"{number}.parquet", (1_700_000_000 + number, 1_700_000_000 + number))


def test_each_file_is_stored_as_one_row_per_order_and_day(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    headers = spark.createDataFrame([(1, MAY_1), (1, MAY_1), (2, MAY_1), (3, MAY_2), (4, None)], "order_id long, order_date date")
    _land(tmp_path / "landing", 0, [(1, 10, 5.0), (1, 11, 2.5), (3, 12, None), (4, 13, 9.0), (9, 14, 9.0)])
    _land(tmp_path / "landing", 1, [(1, 15, 1.0), (2, None, 4.0), (None, 16, 9.0)])
    _land(tmp_path / "landing", 2, [(3, 17, None), (1, 18, None)])
    lines = spark.read.parquet(str(tmp_path / "landing")).schema
    result = stream_daily_revenue(spark, str(tmp_path / "landing"), lines, headers, str(tmp_path / "state"), str(tmp_path / "progress"))
    assert sorted(map(tuple, result.read(0).collect())) == [(MAY_1, 15.0, 4, 1), (MAY_2, None, 1, 1)]
    assert sorted(map(tuple, result.read().collect())) == [(MAY_1, 21.0, 8, 2), (MAY_2, None, 2, 1)]
    stored = spark.read.parquet(str(tmp_path / "state" / "seen_orders" / "batch=0"))
    assert sorted(map(tuple, stored.collect())) == [(MAY_1, 1, 15.0, 4), (MAY_2, 3, None, 1)]
