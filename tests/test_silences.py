"""Silent devices on small made-up files: reported while they last, closed, shortened, and after a restart."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from transit_risk.sources.schemas import RIDERSHIP_COUNTS
from transit_risk.sources.warehouse import Warehouse, shared_folder
from transit_risk.streaming.jobs import await_all
from transit_risk.streaming.silences import HEARD_DAYS, changed_silences, note_heard_days, read_silences, start_silent_devices

START = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def test_silences_while_they_last_and_after_a_restart(spark):
    root = f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}"
    wh, landing = Warehouse(spark, f"{root}/wh"), f"{root}/landing"

    def deliver(name: str, heard: list[tuple[int, int, int]]) -> set[tuple]:
        """Stream rows of (device, day, days until published) in a run of their own; the silences then known."""
        rows = [(day(d), "Bus", 1, unit, None, None, dt.datetime.combine(day(d + lag), dt.time(6))) for unit, d, lag in heard]
        spark.createDataFrame(rows, RIDERSHIP_COUNTS).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(RIDERSHIP_COUNTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*/*.parquet")
        await_all(start_silent_devices(stream, wh, f"{root}/checkpoints"))
        return {tuple(r) for r in read_silences(wh).collect()}

    assert deliver("a", [(1, 0, 1), (2, 0, 1), (1, 10, 1), (2, 10, 1), (3, 10, 1)]) == set()
    assert deliver("b", [(1, 24, 1), (3, 23, 1)]) == {(2, day(11), None, 14)}
    assert deliver("c", [(1, 30, 1), (2, 31, 1), (1, 31, 1)]) == {(2, day(11), day(30), 20)}
    late = deliver("d", [(2, 25, 7), (2, 20, 12), (1, 33, 0)])
    assert late == {(2, day(11), day(24), 14)}
    assert deliver("e", [(1, 37, 1)]) == late | {(3, day(24), None, 14)}


def test_a_repeated_batch_changes_nothing(spark):
    wh = Warehouse(spark, f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}")

    def note(days: range, last: int) -> list[tuple]:
        """Device 1 is heard on ``days``, device 2 and one without an id on the last day; silences of the first two then known."""
        rows = [(1, d, d + 1) for d in days] * 2 + [(2, last, last + 1), (None, last, last + 1)]
        note_heard_days(wh, spark.createDataFrame(rows, "unit_id long, day int, published int"))
        assert wh.read("analytics", HEARD_DAYS).count() == 3
        return sorted((r["unit_id"], r["days"]) for r in read_silences(wh).collect() if r["unit_id"])

    assert note(range(100, 130, 3), 130) == []
    for _ in range(2):
        assert note(range(150, 191, 20), 190) == [(1, 19), (1, 19), (1, 22), (2, 59)]


def test_gaps_equal_those_of_all_days():
    rng = random.Random(8)
    for _ in range(300):
        days = sorted(rng.sample(range(60), rng.randint(2, 12)))
        heard, known = [], {}
        for start in range(0, len(days), 3):
            new = set(days[start : start + 3])
            known |= dict(changed_silences(heard, new, False, 5))
            heard = sorted({*heard, *new})
        assert {(a, b) for a, b in known.items() if b - a >= 4} == {(a + 1, b - 1) for a, b in zip(days, days[1:]) if b - a > 5}
