"""How likely a person in a crash is to be hurt, learned from earlier crashes.

The model is a logistic regression over what is known when a crash is reported: who was
involved and how, when it happened and what caused it. What only becomes known afterwards
(the injury itself, the injured body part, the complaint) is no input.

All inputs are short lists of labels, so the training rows are first counted per combination
of labels. The regression then iterates over the weighted combinations, whose number does not
grow with the number of persons, instead of over the persons.

A trained model is stored as a Spark ML pipeline and can be loaded and used in any later session.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.labels import CASUALTY_INJURIES
from transit_risk.plans.collisions import age_band, collision_persons_latest, crash_hour, iso_weekday
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import Warehouse

NOT_HURT = "Unspecified"
#: First crash day that is scored; the model learns from earlier crashes only.
FIRST_SCORED_DAY = dt.date(2024, 7, 1)
_NEAR_CERTAIN = 1e-9

INPUTS = ("person", "sex", "age", "equipment", "factor", "part_of_day", "weekend", "in_vehicle")


def known_at_crash() -> list[Column]:
    """The model's inputs, as labels."""
    columns = (
        F.col("PERSON_TYPE"),
        F.col("PERSON_SEX"),
        age_band(),
        F.col("SAFETY_EQUIPMENT"),
        F.col("CONTRIBUTING_FACTOR_1"),
        F.floor(crash_hour() / 4).cast("string"),
        (iso_weekday("CRASH_DATE") >= 6).cast("string"),
        F.col("VEHICLE_ID").isNotNull().cast("string"),
    )
    return [c.alias(name) for c, name in zip(columns, INPUTS)]


def judged_persons(persons: DataFrame) -> DataFrame:
    """Persons with a crash date and a known outcome: ``unique_id``, ``CRASH_DATE``, ``hurt`` and the model's inputs."""
    judged = persons.where(F.col("CRASH_DATE").isNotNull() & F.col("PERSON_INJURY").isin(*CASUALTY_INJURIES, NOT_HURT))
    hurt = F.col("PERSON_INJURY").isin(*CASUALTY_INJURIES).alias("hurt")
    return judged.select("unique_id", "CRASH_DATE", hurt, *known_at_crash())


def train(judged: DataFrame) -> PipelineModel:
    """Fit the model to persons from :func:`judged_persons`.

    Missing labels, and labels that first appear when scoring, count as a label of their own.
    """
    counted = judged.groupBy(F.col("hurt").cast("double").alias("label"), *INPUTS).agg(F.count("*").cast("double").alias("weight"))
    counted = counted.checkpoint()
    if counted.isEmpty():
        raise ValueError("no person with a known outcome to learn from")
    numbers, flags = [f"{n}_number" for n in INPUTS], [f"{n}_flags" for n in INPUTS]
    stages = [
        StringIndexer(inputCols=list(INPUTS), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", weightCol="weight", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(counted)


def score(model: PipelineModel, judged: DataFrame) -> DataFrame:
    """``unique_id, hurt, p_hurt``: each person's probability of being hurt, above 0 and below 1."""
    p = vector_to_array("probability")[1]
    return model.transform(judged).select("unique_id", "hurt", F.greatest(F.lit(_NEAR_CERTAIN), F.least(F.lit(1 - _NEAR_CERTAIN), p)).alias("p_hurt"))


def mean_log_loss(scored: DataFrame, p: str | Column = "p_hurt") -> Column:
    """Mean log loss as an aggregate over scored persons; smaller is better."""
    p = F.col(p) if isinstance(p, str) else p
    return F.avg(-F.log(F.when(F.col("hurt"), p).otherwise(1 - p)))


def model_quality(scored: DataFrame) -> DataFrame:
    """One row: ``persons``, ``log_loss`` of the scores and ``base_log_loss`` of one best probability for all."""
    share = F.avg(F.col("hurt").cast("double"))
    entropy = -(share * F.log(share) + (1 - share) * F.log(1 - share))
    base = F.when((share > 0) & (share < 1), entropy).otherwise(0.0)
    return scored.agg(F.count("*").alias("persons"), mean_log_loss(scored).alias("log_loss"), base.alias("base_log_loss"))


def store_model(model: PipelineModel, warehouse: Warehouse) -> str:
    """Store the model beside the warehouse's tables and return its path."""
    path = f"{warehouse.root}/models/injury_risk-{uuid.uuid4().hex}"
    model.write().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def injury_risk(persons: DataFrame, warehouse: Warehouse, first_scored_day: dt.date = FIRST_SCORED_DAY) -> DataFrame:
    """Learn from crashes before ``first_scored_day``, store the model and score the persons of later crashes with it."""
    judged = judged_persons(collision_persons_latest(persons)).checkpoint()
    path = store_model(train(judged.where(F.col("CRASH_DATE") < F.lit(first_scored_day))), warehouse)
    return score(load_model(persons.sparkSession, path), judged.where(F.col("CRASH_DATE") >= F.lit(first_scored_day)))


def run_injury_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of being hurt for every person of a crash since July 2024, and what was recorded."""
    return injury_risk(read_table(spark, source_dir, "collision_persons"), Warehouse.for_job(spark, "injury_risk_model", source_dir))
