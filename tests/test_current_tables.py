"""Merge-on-read upserts: replays, compaction and reads across parts, on rows built here."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from transit_risk.operators.latest import RIDERSHIP_KEY, RIDERSHIP_ORDER
from transit_risk.plans.current_tables import compact, read_current, upsert_log, upsert_ridership_batches
from transit_risk.sources.schemas import RIDERSHIP_COUNTS
from transit_risk.sources.warehouse import Warehouse, shared_folder

DAY = dt.date(2024, 7, 1)


def _batch(spark, rows):
    # Made-up ridership rows: (unit, fare class, count, hour published).
    return spark.createDataFrame(
        [(DAY, "Subway", 1001, u, f, c, dt.datetime(2024, 7, 2, h)) for u, f, c, h in rows], RIDERSHIP_COUNTS
    )


def _current(wh):
    rows = read_current(wh, "analytics", "ridership_current", RIDERSHIP_KEY, RIDERSHIP_ORDER).collect()
    return sorted((r["unit_id"], r["Fare_Class"], r["Count"], r["as_of"].hour) for r in rows)


def test_revisions_replays_and_compaction(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}")
    first = _batch(spark, [(1, "Full Fare", 10, 1), (2, None, 5, 1), (3, "Student", 7, 1)])
    revision = _batch(spark, [(1, "Full Fare", 12, 3), (2, None, 4, 0), (4, "Senior", 1, 2)])
    upsert_ridership_batches(wh, [first, revision, revision], compact_every=100)
    expected = [(1, "Full Fare", 12, 3), (2, None, 5, 1), (3, "Student", 7, 1), (4, "Senior", 1, 2)]
    assert sorted(_current(wh), key=str) == sorted(expected, key=str)
    assert wh.pending_appends("analytics", "ridership_current") == 0
    assert wh.sql("SELECT * FROM analytics.ridership_current").count() == 4
    upsert_log(wh, "analytics", "ridership_current", revision, RIDERSHIP_KEY, RIDERSHIP_ORDER, compact_every=1)
    assert wh.pending_appends("analytics", "ridership_current") == 0
    assert sorted(_current(wh), key=str) == sorted(expected, key=str)
    assert wh.read("analytics", "ridership_current").count() == 4


def test_ties_within_a_batch_follow_the_order(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}")
    same_time = _batch(spark, [(9, "Full Fare", None, 5), (9, "Full Fare", 3, 5), (9, "Full Fare", 2, 5)])
    out = upsert_ridership_batches(wh, [same_time]).where(F.col("unit_id") == 9).collect()
    assert [(r["Count"], r["as_of"].hour) for r in out] == [(3, 5)]


def test_small_batches_do_not_rewrite_a_large_table(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}")
    table = "analytics", "ridership_current"
    stored = spark.range(200_000).select(
        F.lit(DAY).alias("Date"), F.lit("Subway").alias("Mode"), F.lit(1).cast("long").alias("point_id"), F.col("id").alias("unit_id"),
        F.lit("Full Fare").alias("Fare_Class"), F.xxhash64("id").alias("Count"), F.lit("2024-07-02 01:00:00").cast("timestamp_ntz").alias("as_of"),
    )
    batches = [_batch(spark, [(7, "Full Fare", n, 2 + n), (-n, "Student", n, 2)]).coalesce(1) for n in range(1, 12)]
    for batch in [stored, *batches]:
        upsert_log(wh, *table, batch, RIDERSHIP_KEY, RIDERSHIP_ORDER, compact_every=4)
    assert len(wh.complete_versions(*table)) == 1
    assert 0 < wh.pending_appends(*table) < 6
    assert wh.read(*table).count() == 200_000 + 2 * len(batches)
    current = read_current(wh, *table, RIDERSHIP_KEY, RIDERSHIP_ORDER)
    assert current.count() == 200_000 + len(batches)
    assert current.where("unit_id = 7").select("Count").collect() == [(11,)]
    assert wh.sql("SELECT * FROM analytics.ridership_current").count() == 200_000 + 2 * len(batches)
    stored = compact(wh, *table, RIDERSHIP_KEY, RIDERSHIP_ORDER)
    assert wh.pending_appends(*table) == 0
    assert stored.exceptAll(current).count() == current.exceptAll(stored).count() == 0
