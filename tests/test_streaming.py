"""Bronze ingestion and continuous loads over CSV files written here."""

from __future__ import annotations

import os
import threading
import time

import pytest
from starloom.operators.feed import quality_gate, standardize
from starloom.session import at_once

HEADER = "customer_id,first_name,email,city,registration_date,last_updated_ts\n"
# Made-up weekly drops; the arrival time of each file is its modification time.
FILES = [
    ("drop_1.csv", 1_704_164_400, HEADER + "C1,  ann ,Ann@X.io,paris,01-Jan-2020,2024-01-01 00:00:00\n"
                                           "C2,\tbo,bo@x.io,,02-feb-2020,2024-01-01 00:00:00\n"),
    ("drop_2.csv", 1_704_769_200, HEADER + "C1,ann,ann@x.io,lyon,01-Jan-2020,2024-01-08 00:00:00\n"
                                           "C3,cy,\"cy,@x.io\",kyiv,3-Mar-2020,N/A\n"),
    ("drop_3.csv", 1_705_374_000, HEADER + "C2,bo,bo@x.io,rome,02-Feb-2020,2024-01-15 00:00:00\n"
                                           "C2,bo,bo@x.io,rome,02-Feb-2020,2024-01-15 00:00:00\n"),
]


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, mtime, text in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(path, (mtime, mtime))


def test_independent_jobs_run_side_by_side(spark):
    meeting = threading.Barrier(2, timeout=60)  # opens only if both jobs wait for it at the same time
    assert sorted(at_once(meeting.wait, meeting.wait)) == [0, 1]
