"""Noticing counting devices that stop reporting, while the ridership stream runs.

For each device a table keeps the days on which it was lately heard. Every micro-batch is reduced to the
distinct days of each device and joined with that table once. A day that closes a gap of ``SILENT_DAYS`` or more
reports the silence with its last day. A silence is also reported while it still lasts, with no further row of
that device: the latest day heard from any other device is the clock.

Rows may arrive up to eight days after their day, so a reported silence can turn out shorter. It is then
reported again under the same first day, and readers leave out what is too short. Reports replace each
other by device and first day, and are stored before the days. All days that a batch can still touch are kept,
so a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transit_risk.sources.warehouse import Warehouse
from transit_risk.streaming.jobs import ON_TIME_DAYS, agg_sink, replace_keys, ridership_on_time

SILENT_DAYS = 14
SILENCES, HEARD_DAYS = "device_silences", "device_heard_days"
_EPOCH = dt.date(1970, 1, 1)
_HEARD = "unit_id long, heard array<int>, open_reported boolean, latest int"
_NOTED = f"{_HEARD}, reports array<struct<silent_from:date,silent_to:date>>"
_REPORTS = pa.list_(pa.struct([("silent_from", pa.date32()), ("silent_to", pa.date32())]))


def changed_silences(heard: list[int], new: set[int], open_reported: bool, min_days: int = SILENT_DAYS) -> list[tuple[int, int]]:
    """First and last days of the gaps that newly heard days end, if these are long enough or were reported before.

    ``heard`` is sorted, and days are numbers. A gap that has closed altogether gets a last day before its first.
    """
    following = dict(zip(heard, heard[1:]))
    days, gaps = sorted({*heard, *new}), []
    for before, after in zip(days, days[1:]):
        if following.get(before) == after:
            continue
        reported = open_reported if heard and before == heard[-1] else following.get(before, before) - before > min_days
        if after - before > min_days or reported:
            gaps.append((before + 1, after - 1))
    return gaps


def _listener(latest: int, settled_before: int, min_days: int):
    """Add the new days of each device to those kept, and report its silences.

    ``latest`` is the latest day heard from any device. No row for a day before ``settled_before`` can come any more.
    """

    def listen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [])
            for heard, open_reported, new in zip(*(batch.column(c).to_pylist() for c in ("heard", "open_reported", "new"))):
                heard, reports = heard or [], []
                if new := set(new or ()).difference(heard):
                    reports = changed_silences(heard, new, open_reported, min_days)
                    open_reported = open_reported and max(new) < heard[-1]
                    days = sorted({*heard, *new})
                else:
                    days = heard
                if not open_reported and latest - days[-1] >= min_days:
                    reports, open_reported = [*reports, (days[-1] + 1, None)], True
                n_settled = bisect.bisect_left(days, settled_before)
                for column, value in zip(out, (days[max(n_settled - 1, 0) :], open_reported, [{"silent_from": a, "silent_to": b} for a, b in reports])):
                    column.append(value)
            columns = [batch.column("unit_id"), *(pa.array(x, k) for x, k in zip(out[:2], (pa.list_(pa.int32()), pa.bool_())))]
            columns += [pa.array([latest] * batch.num_rows, pa.int32()), pa.array(out[2], _REPORTS)]
            yield pa.RecordBatch.from_arrays(columns, ["unit_id", "heard", "open_reported", "latest", "reports"])

    return listen


def note_heard_days(warehouse: Warehouse, batch: DataFrame, min_days: int = SILENT_DAYS) -> None:
    """Report the silences that on-time rows (``unit_id, day, published``, in days since 1970) close, shorten or show."""
    days = F.collect_set("day").alias("new"), F.max("day").alias("last"), F.min("published").alias("published")
    new = batch.groupBy("unit_id").agg(*days).persist()
    latest, published = new.agg(F.max("last"), F.min("published")).first()
    if latest is None:
        new.unpersist()
        return
    if warehouse.exists("analytics", HEARD_DAYS):
        known = warehouse.read("analytics", HEARD_DAYS)
        latest = max(latest, known.agg(F.max("latest")).first()[0])
    else:
        known = batch.sparkSession.createDataFrame([], _HEARD)
    known = known.select(F.col("unit_id").alias("known_id"), "heard", "open_reported")
    both = known.join(new, F.col("known_id").eqNullSafe(F.col("unit_id")), "full_outer")
    both = both.select(F.coalesce("unit_id", "known_id").alias("unit_id"), "heard", F.coalesce("open_reported", F.lit(False)).alias("open_reported"), "new")
    noted = both.mapInArrow(_listener(latest, published - ON_TIME_DAYS + 1, min_days), _NOTED).persist()
    replace_keys(warehouse, SILENCES, noted.select("unit_id", F.inline("reports")), ["unit_id", "silent_from"])
    warehouse.replace(noted.drop("reports"), "analytics", HEARD_DAYS, register=False)
    noted.unpersist()
    new.unpersist()


def start_silent_devices(
    stream: DataFrame, warehouse: Warehouse, checkpoint_root: str, available_now: bool = True, min_days: int = SILENT_DAYS
) -> list[StreamingQuery]:
    """Report silences of ``min_days`` or more from on-time ridership rows, which arrive in the order of ``as_of``.

    Read the result with :func:`read_silences`.
    """
    day, published = (F.datediff(c, F.lit(_EPOCH)).alias(name) for c, name in (("Date", "day"), ("as_of", "published")))
    heard = stream.where(ridership_on_time()).select("unit_id", day, published)

    def note(batch: DataFrame, batch_id: int) -> None:
        note_heard_days(warehouse, batch, min_days)

    return [agg_sink(heard, note, f"{checkpoint_root}/silences", available_now)]


def read_silences(warehouse: Warehouse, min_days: int = SILENT_DAYS) -> DataFrame:
    """The silences so far: ``unit_id, silent_from, silent_to, days``; one that lasts has no last day and counts to the latest day heard from any device."""
    latest = warehouse.read("analytics", HEARD_DAYS).agg(F.max("latest")).first()[0]
    last_day = F.coalesce("silent_to", F.lit(_EPOCH + dt.timedelta(latest)))
    silences = warehouse.read("analytics", SILENCES).withColumn("days", (F.datediff(last_day, "silent_from") + 1).cast("int"))
    return silences.where(F.col("days") >= min_days)
