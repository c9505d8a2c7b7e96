"""Combinations of road users, causes and safety equipment that are common in crashes.

Each crash is a basket of labels such as ``PERSON_TYPE=Bicyclist``. Spark's parallel FP-growth
finds every combination that enough crashes share. How often someone was hurt in them is then
counted exactly, over one row per distinct basket, of which there are far fewer than crashes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window
from transit_risk.functions.labels import CASUALTY_INJURIES
from transit_risk.plans.collisions import collision_persons_latest
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import shared_folder

LABELS = ("PERSON_TYPE", "CONTRIBUTING_FACTOR_1", "SAFETY_EQUIPMENT")


def crash_baskets(persons: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """One row per crash: its distinct ``labels`` in order as ``items``, and whether anyone was ``hurt``. NULL gives no item."""
    items = F.filter(F.array(*[F.concat(F.lit(f"{c}="), c) for c in labels]), lambda item: item.isNotNull())
    hurt = F.coalesce(F.col("PERSON_INJURY").isin(*CASUALTY_INJURIES), F.lit(False))
    per_person = persons.select("collision_id", items.alias("items"), hurt.alias("hurt")).distinct()
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    return per_person.groupBy("collision_id").agg(merged.alias("items"), F.max("hurt").alias("hurt"))


def crash_patterns(baskets: DataFrame, percent: int = 2) -> DataFrame:
    """Every set of items that at least ``percent`` % of all crashes contain.

    Returns ``pattern`` (its items in order), ``items``, ``crashes``, ``hurt_crashes`` and ``lift``: the share of its crashes
    with someone hurt over that share among all crashes, NULL if nobody was hurt at all.
    """
    shared_folder(baskets.sparkSession)
    baskets = baskets.select("items", "hurt").checkpoint()
    total, hurt = baskets.agg(F.count("*"), F.count(F.when(F.col("hurt"), 1))).first()
    # The support is rounded inside FP-growth, so it is asked for a little less and then checked exactly.
    frequent = FPGrowth(itemsCol="items", minSupport=percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    frequent = frequent.where(F.col("freq") * 100 >= percent * total).select(F.array_sort("items").alias("pattern"))

    distinct = baskets.groupBy("items").agg(F.count("*").alias("crashes"), F.count(F.when(F.col("hurt"), 1)).alias("hurt_crashes"))
    holding = distinct.withColumn("first", F.explode("items")).join(frequent.withColumn("first", F.col("pattern")[0]), "first")
    counted = holding.where(F.size(F.array_except("pattern", "items")) == 0).groupBy("pattern").agg(
        F.sum("crashes").alias("crashes"), F.sum("hurt_crashes").alias("hurt_crashes")
    )
    lift = F.col("hurt_crashes") / F.col("crashes") / F.lit(hurt / total) if hurt else F.lit(None).cast("double")
    return counted.select(
        F.array_join("pattern", " | ").alias("pattern"), F.size("pattern").alias("items"), "crashes", "hurt_crashes", lift.alias("lift")
    ).orderBy("pattern")


def patterns_of_persons(persons: DataFrame, percent: int = 2, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Patterns of the crashes in the window, from the latest version of each person row."""
    return crash_patterns(crash_baskets(collision_persons_latest(persons).where(in_window("CRASH_DATE", start, end))), percent)


def run_crash_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations that at least 2 % of the crashes of 2023 and 2024 contain."""
    return patterns_of_persons(read_table(spark, source_dir, "collision_persons"))
