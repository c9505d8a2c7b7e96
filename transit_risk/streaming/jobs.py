"""Streaming jobs: daily ridership, monthly street injuries, the current person table and
incident rates, kept current as rows are published.

Every job reads a streaming ``DataFrame`` (for example ``spark.readStream.parquet`` over the
folder a feed lands in) and keeps its checkpoints under a folder the caller names, normally
inside the shared ``spark.checkpoint.dir``. Patterns used throughout:

* **Lateness is a property of the row** (published more than a set time after its day or
  month), so it is decided by a filter, not by a watermark whose cut depends on how rows
  happen to be batched. Late rows go to a side table through Spark's file sink, which
  commits each batch exactly once.
* **Aggregates use Spark's state store** in update mode. Each micro-batch's updated groups
  replace the same keys of the stored result table in ``foreachBatch``; the values are
  running totals, so replaying a batch after a failure writes the same rows again.
  The state holds one entry per day (or month) and mode, bounded by the calendar rather
  than by the volume of the feed.
* **Upserts are pure functions of the candidate rows**, so a replayed batch is harmless.

``trigger(availableNow=True)`` processes whatever has arrived and stops; without it the same
queries run continuously.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window, month_start
from transit_risk.functions.labels import (
    ESTIMATED_MODE_SHARES,
    MEASURED_BASE_SHARE,
    MEASURED_MODES,
    is_street_casualty,
    street_mode,
)
from transit_risk.operators.latest import COLLISION_KEY, COLLISION_ORDER
from transit_risk.operators.periods import carry_forward_period
from transit_risk.operators.rates import rate_to_count
from transit_risk.operators.shares import estimate_by_share
from transit_risk.plans.current_tables import compact, quarantine_snapshot, upsert_log
from transit_risk.plans.models import (
    CARRY_SOURCE_MONTH,
    CARRY_TARGET_MONTH,
    fct_felonies,
    fct_safety_incidents,
    transit_accident_rates,
)
from transit_risk.sources.warehouse import Warehouse

ON_TIME_DAYS = 8
ON_TIME_MONTHS = 2


def ridership_on_time(as_of: str = "as_of", date: str = "Date", days: int = ON_TIME_DAYS) -> F.Column:
    """A ridership row is on time when published before its day plus ``days`` days, at midnight."""
    return F.col(as_of) < F.date_add(F.col(date), days).cast("timestamp_ntz")


def injury_on_time(reported: str = "reported_at", crash: str = "CRASH_DATE", months: int = ON_TIME_MONTHS) -> F.Column:
    """A person row is on time when reported before the first day of the second month after its crash month."""
    return F.col(reported) < F.add_months(month_start(crash), months).cast("timestamp_ntz")


def replace_keys(warehouse: Warehouse, name: str, updates: DataFrame, keys: Sequence[str]) -> None:
    """Replace the rows of the updated keys in ``analytics.name`` (NULL keys match NULL)."""
    if warehouse.exists("analytics", name):
        stored = warehouse.read("analytics", name)
        cond = None
        for k in keys:
            c = stored[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        kept = stored.join(updates.select(*keys), cond, "left_anti")
        updates = kept.unionByName(updates.select(*stored.columns))
    warehouse.replace(updates, "analytics", name, register=False)


def upsert_sink(warehouse: Warehouse, name: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_keys(warehouse, name, batch, keys)

    return write


def _late_sink(stream: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def agg_sink(
    aggregated: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ridership_daily(
    stream: DataFrame, warehouse: Warehouse, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Daily entries per Date and Mode label from on-time rows; late rows to a side table.

    Stores ``analytics.stream_ridership_daily`` (``Date, Mode, trips, rows``) and writes late
    rows under ``<warehouse>/streams/ridership_late``.
    """
    on_time = ridership_on_time()
    daily = (
        stream.where(on_time)
        .groupBy("Date", "Mode")
        .agg(F.sum("Count").cast("long").alias("trips"), F.count(F.lit(1)).cast("long").alias("rows"))
    )
    return [
        agg_sink(
            daily,
            upsert_sink(warehouse, "stream_ridership_daily", ["Date", "Mode"]),
            f"{checkpoint_root}/ridership_daily",
            available_now,
        ),
        _late_sink(
            stream.where(~on_time),
            late_path(warehouse, "ridership_late"),
            f"{checkpoint_root}/ridership_late",
            available_now,
        ),
    ]


def start_collision_injuries_monthly(
    stream: DataFrame, warehouse: Warehouse, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Monthly street injuries per mode from on-time person rows; late rows to a side table.

    Street rows are injured or killed occupants, bicyclists and pedestrians with a crash
    date. Stores ``analytics.stream_collision_injuries_monthly`` (``date_month, mode,
    injuries``) and writes late rows under ``<warehouse>/streams/collision_injuries_late``.
    """
    street = stream.where(F.col("CRASH_DATE").isNotNull() & is_street_casualty())
    on_time = injury_on_time()
    monthly = (
        street.where(on_time)
        .groupBy(month_start("CRASH_DATE").alias("date_month"), street_mode().alias("mode"))
        .agg(F.count("unique_id").cast("long").alias("injuries"))
    )
    return [
        agg_sink(
            monthly,
            upsert_sink(warehouse, "stream_collision_injuries_monthly", ["date_month", "mode"]),
            f"{checkpoint_root}/collision_injuries_monthly",
            available_now,
        ),
        _late_sink(
            street.where(~on_time),
            late_path(warehouse, "collision_injuries_late"),
            f"{checkpoint_root}/collision_injuries_late",
            available_now,
        ),
    ]


def start_collision_upsert(
    stream: DataFrame, warehouse: Warehouse, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Upsert every micro-batch of person rows into ``analytics.collision_persons_current``.

    The winner of an id is chosen by the order of the current person table whatever the
    arrival order; rows without an id are quarantined under their batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # both writes read it
        quarantine_snapshot(warehouse, batch, f"batch-{batch_id}")
        with_id = batch.where(F.col("unique_id").isNotNull())
        upsert_log(warehouse, "analytics", "collision_persons_current", with_id, COLLISION_KEY, COLLISION_ORDER)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_root}/collision_upsert")
    return [(writer.trigger(availableNow=True) if available_now else writer).start()]


def start_incident_rate(
    ridership_stream: DataFrame,
    persons_stream: DataFrame,
    transit_safety: DataFrame,
    felony_counts: DataFrame,
    warehouse: Warehouse,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Incidents per million trips by month and mode, refreshed as ridership and person rows arrive.

    Two stateful aggregates keep the month's measured Subway and Bus trips and the month's
    street casualties; after every micro-batch of either, the flagship table
    ``analytics.stream_safety_incidents`` is recomputed from those two small tables and the
    monthly transit and felony feeds (read as tables), exactly as the batch models do.
    """
    trips = (
        ridership_stream.where(in_window("Date", DEFAULT_START, DEFAULT_END) & F.col("Mode").isin(*MEASURED_MODES))
        .groupBy(month_start("Date").alias("date_month"), F.col("Mode").alias("mode"))
        .agg(F.sum("Count").cast("long").alias("trips"))
    )
    street = (
        persons_stream.where(in_window("CRASH_DATE", DEFAULT_START, DEFAULT_END) & is_street_casualty())
        .groupBy(month_start("CRASH_DATE").alias("date_month"), street_mode().alias("mode"))
        .agg(F.count("unique_id").cast("long").alias("injuries"))
    )

    one_at_a_time = threading.Lock()

    def refresh() -> None:
        if not (warehouse.exists("analytics", "stream_measured_trips") and warehouse.exists("analytics", "stream_street_injuries")):
            return
        measured = warehouse.read("analytics", "stream_measured_trips").select(
            "date_month", "mode", F.col("trips").cast("double").alias("trips")
        )
        rides = estimate_by_share(measured, ["date_month"], "mode", "trips", ESTIMATED_MODE_SHARES, MEASURED_BASE_SHARE)
        street_rows = warehouse.read("analytics", "stream_street_injuries")
        injuries = fct_collisions_from_counts(transit_safety, street_rows, rides)
        flagship = fct_safety_incidents(rides, injuries, fct_felonies(felony_counts))
        warehouse.replace(flagship, "analytics", "stream_safety_incidents", register=False)

    def sink(name: str) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, batch_id: int) -> None:
            with one_at_a_time:  # both streams refresh the flagship table
                replace_keys(warehouse, name, batch, ["date_month", "mode"])
                refresh()

        return write

    return [
        agg_sink(trips, sink("stream_measured_trips"), f"{checkpoint_root}/incident_rate_trips", available_now),
        agg_sink(street, sink("stream_street_injuries"), f"{checkpoint_root}/incident_rate_street", available_now),
    ]


def fct_collisions_from_counts(transit_safety: DataFrame, street_counts: DataFrame, rides: DataFrame) -> DataFrame:
    """The monthly injuries model over already counted street casualties (``date_month, mode, injuries``)."""
    converted = rate_to_count(
        transit_accident_rates(transit_safety), rides, ["date_month", "mode"], "injuries", list(MEASURED_MODES)
    )
    combined = converted.unionByName(
        street_counts.select("date_month", "mode", F.col("injuries").cast("double").alias("injuries"))
    )
    return carry_forward_period(
        combined, "date_month", CARRY_SOURCE_MONTH, CARRY_TARGET_MONTH, categories=list(MEASURED_MODES), category_col="mode"
    )


def read_current_persons(warehouse: Warehouse) -> DataFrame:
    """The current person table the upsert stream keeps, stored with one row per ``unique_id``.

    Call it while the stream is not running.
    """
    return compact(warehouse, "analytics", "collision_persons_current", COLLISION_KEY, COLLISION_ORDER)


def late_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/streams/{name}"


def read_late(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """The late rows a stream has set aside (read through the file sink's commit log)."""
    return spark.read.parquet(late_path(warehouse, name))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has processed what was available (or failed)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from None
