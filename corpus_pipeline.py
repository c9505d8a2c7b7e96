"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents that the stage before kept, and returns documents with the same
columns; the last one returns token ids. ``run`` stores every stage's result in the shared
folder, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.llm import byte_bpe, contamination, near_duplicates, quality_model, repeated_passages
from transit_risk.llm.scratch import Scratch
from transit_risk.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality model, learned from the ``labels`` table, rejects."""
    return quality_model.drop_poor(docs, quality_model.train_on_folds(spark, docs, sf_dir))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that stand in an earlier document; ``n_chars`` follows the text."""
    cut = repeated_passages.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents contaminated by the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as ``doc_id`` and ``ids``."""
    return byte_bpe.encode(docs, byte_bpe.multilingual_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_texts", remove_benchmark_texts),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir), name)
    return docs
