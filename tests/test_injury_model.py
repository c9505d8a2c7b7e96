"""The injury model: better than a constant, blind to what is known later, and usable in a new session."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_risk.plans import injury_model as model
from transit_risk.plans.collisions import collision_persons_latest
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def persons(spark, sf001):
    return read_table(spark, sf001, "collision_persons")


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return model.run_injury_risk_model(spark, sf001).checkpoint()


def test_scores_beat_the_share_of_hurt_persons(persons, scored):
    quality = model.model_quality(scored).first()
    assert quality.log_loss <= 0.9 * quality.base_log_loss
    latest = collision_persons_latest(persons).where("CRASH_DATE >= '2024-07-01' and PERSON_INJURY in ('Injured', 'Killed', 'Unspecified')")
    assert {(r.unique_id, r.hurt) for r in scored.collect()} == {(r.unique_id, r.PERSON_INJURY != "Unspecified") for r in latest.collect()}
    assert scored.where("p_hurt > 0 and p_hurt < 1").count() == quality.persons == scored.select("unique_id").distinct().count()


def test_later_knowledge_never_changes_a_score(spark, persons, scored, tmp_path):
    later = F.col("CRASH_DATE") >= F.lit(model.FIRST_SCORED_DAY)
    changed = persons
    for column, value in {"BODILY_INJURY": "Head", "COMPLAINT": "made up for this test", "PERSON_INJURY": "Killed"}.items():
        changed = changed.withColumn(column, F.when(later, F.lit(value)).otherwise(F.col(column)))
    before = {r.unique_id: r.p_hurt for r in scored.collect()}
    after = {r.unique_id: r.p_hurt for r in model.injury_risk(changed, Warehouse(spark, str(tmp_path))).collect()}
    assert all(after[i] == pytest.approx(p, abs=1e-12) for i, p in before.items())


def test_new_session_scores_missing_and_new_labels(spark, persons, tmp_path):
    judged = model.judged_persons(persons)
    path = model.store_model(model.train(judged), Warehouse(spark, str(tmp_path)))
    other = spark.newSession()
    row = {f.name: None for f in persons.schema} | {"unique_id": 1, "CRASH_DATE": dt.date(2025, 1, 1), "PERSON_INJURY": "Injured"}
    rows = [row, row | {"unique_id": 2, "PERSON_TYPE": "Rider of a new kind", "CRASH_TIME": "noon"}]
    unseen = model.judged_persons(other.createDataFrame([tuple(r.values()) for r in rows], persons.schema))
    found = model.score(model.load_model(other, path), unseen).collect()
    assert [r.unique_id for r in found] == [1, 2] and all(0 < r.p_hurt < 1 for r in found)


def test_nothing_to_learn_from(persons):
    with pytest.raises(ValueError):
        model.train(model.judged_persons(persons.where("false")))
