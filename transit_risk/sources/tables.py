"""Reading the delivered Parquet tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transit_risk.sources.schemas import MODEL_INPUTS, RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table by name; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_model_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four raw feeds of the monthly models, keyed by table name."""
    return {name: read_table(spark, source_dir, name) for name in MODEL_INPUTS}


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All five raw feeds (the four model inputs and the counting points)."""
    return {name: read_table(spark, source_dir, name) for name in RAW_SCHEMAS}
