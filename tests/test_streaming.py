"""The daily ridership stream on small made-up files: on-time totals, late rows and a restart."""

from __future__ import annotations

import datetime as dt
import uuid

from transit_risk.sources.schemas import RIDERSHIP_COUNTS
from transit_risk.sources.warehouse import Warehouse, shared_folder
from transit_risk.streaming import jobs

D = dt.date(2024, 3, 1)


def _rows(spark, rows):
    # Made-up ridership rows: (mode label, count, publication time).
    return spark.createDataFrame([(D, m, 1001, i, "Full Fare", c, t) for i, (m, c, t) in enumerate(rows)], RIDERSHIP_COUNTS)


def test_daily_stream_splits_late_rows_and_restarts(spark):
    root = f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}"
    wh = Warehouse(spark, f"{root}/wh")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    _rows(
        spark,
        [
            ("Subway", 10, dt.datetime(2024, 3, 2, 1)),
            ("Subway", 5, dt.datetime(2024, 3, 8, 23, 59)),
            ("Subway", 99, dt.datetime(2024, 3, 9, 0, 0)),
            (None, 3, dt.datetime(2024, 3, 2)),
        ],
    ).coalesce(1).write.parquet(f"{landing}/a")

    def run():
        stream = spark.readStream.schema(RIDERSHIP_COUNTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
        jobs.await_all(jobs.start_ridership_daily(stream, wh, ckpt))
        got = wh.read("analytics", "stream_ridership_daily").collect()
        return {(r["Mode"], r["trips"], r["rows"]) for r in got}

    assert run() == {("Subway", 15, 2), (None, 3, 1)}
    _rows(spark, [("Subway", 1, dt.datetime(2024, 3, 3)), ("Bus", 7, dt.datetime(2024, 3, 4))]).coalesce(1).write.parquet(
        f"{landing}/b"
    )
    assert run() == {("Subway", 16, 3), (None, 3, 1), ("Bus", 7, 1)}
    late = jobs.read_late(spark, wh, "ridership_late").collect()
    assert [(r["Mode"], r["Count"]) for r in late] == [("Subway", 99)]
