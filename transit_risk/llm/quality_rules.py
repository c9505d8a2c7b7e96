"""Quality rules: a table of thresholds on text statistics, compiled into one Spark projection.

The statistics are built-in expressions over whole texts, so a corpus is judged in one scan,
without a shuffle and without user functions. Every step is linear in the length of a text, or
sorts its repeated parts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on are be this by from have not "
    "der die das und zu den mit von ist im dem ein eine auf für nicht sich auch "
    "le la les des du et en un une est que qui dans pour pas sur au avec "
    "el los las de y es por con para del se no al lo"
).split()


class Rule(NamedTuple):
    """A text passes if the statistic's share of ``per`` lies within the bounds, both included."""

    name: str
    statistic: str
    per: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 20),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.2),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)

_WORD_BREAKS = r"[\x20\x09-\x0D]+"


def _next(column: str, step: int) -> Column:
    """An array without its first ``step`` elements."""
    return F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))


def _pair_hashes(column: str, step: int) -> Column:
    """A hash of each element with the one ``step`` places on."""
    paired = F.zip_with(column, _next(column, step), lambda a, b: F.xxhash64(a, b))
    return F.slice(paired, 1, F.greatest(F.size(column) - step, F.lit(0)))


def _count(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern)).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts that the rules compare, for each row of ``documents``, with its ``doc_id``.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line of the text, ``n_repeat_words`` the words inside 8-word windows that
    occur at least twice in the text. A null text counts as empty, with 0 of everything.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        _count(r"[#*$%&|<>]").alias("n_symbols"),
        _count("!").alias("n_exclamations"),
        F.array_remove(F.split("text", _WORD_BREAKS), "").alias("words"),
        lines.alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_exclamations",
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    for step in (1, 2, 4):  # hashes of 2, 4 and at last 8 words
        counted = counted.withColumn("runs", _pair_hashes("runs", step))
    placed = F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    equal = F.zip_with("placed", _next("placed", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    gaps = F.zip_with("places", _next("places", 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(8)), F.lit(8)))
    return (
        counted.withColumn("placed", F.when(repeats, placed))
        .withColumn("places", F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda x: x.isNotNull())))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("long"))
        .drop("runs", "placed", "places")
    )


def apply_rules(statistics: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``, the names of the rules that a row of statistics breaks."""
    share = {r: F.try_divide(F.col(r.statistic).cast("double"), F.col(r.per)) for r in rules}
    broken = [F.when((share[r] < r.low) | (share[r] > r.high), F.lit(r.name)) for r in rules]
    return statistics.withColumn("failed_rules", F.array_compact(F.array(*broken)))


def quality_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Which documents pass the quality rules, and the statistics they were judged by.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated_percent`` of them in repeated windows),
    ``kept`` (no rule and no base condition failed) and ``failed_rules``. Null and empty texts
    fail. Other columns are ignored.
    """
    base = [F.col("n_words") < min_words, F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent]
    return (
        apply_rules(text_statistics(documents), rules)
        .withColumn("base_failed", reduce(or_, base))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality rules over the ``documents`` table."""
    return quality_rules(read_table(spark, source_dir, "documents"))
