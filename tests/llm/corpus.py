"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tü", "re") for b in ("n", "st", "r", "lé") for c in ("a", "o", "ik", "um", "en")]
ODD_TEXTS = [None, "", " \n\t ", "one", "one two THREE", "one two three", "a b c d", "A b\nc  D", " ", "x" * 5000, "é" * 300, "0 0 0 0 0 0 0 0 0 0"]


def prose(rng: random.Random, n_words: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n_words)]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents numbered from 0, with columns whose names an operator might use itself."""
    rows = [(i, text, i % 3, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, band string, root long").repartition(4)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string, n int, band string, root long")
