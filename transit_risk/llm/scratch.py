"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.sources.warehouse import shared_folder


class Scratch:
    """Stores the intermediate results of one run, each read back from its files.

    A stored table cuts the lineage and outlives lost executors. ``drop`` removes a table that
    this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._names: dict[str, int] = {}

    def path(self, name: str) -> str:
        self._names[name] = self._names.get(name, -1) + 1
        return f"{self.root}/{name}-{self._names[name]}"

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove the latest table stored under ``name`` in this run."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}-{self._names[name]}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


_BITMAPS, _BITS = 1 << 12, 1 << 15


def likely_among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` whose ``doc_id`` is in ``ids``, and few others, without a shuffle of texts.

    The ids are marked in bitmaps of 16 MB in total, whatever their number, which every task
    gets. The exact join that follows then moves few needless texts, unless there are so many
    ids (some hundred million) that most bits are set.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(_BITMAPS * _BITS))
    number, bit = F.floor(slot / _BITS).alias("number"), slot % _BITS
    bitmaps = ids.select(number, bit.alias("bit")).groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = documents.join(F.broadcast(bitmaps), number == F.col("number"))
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(documents.columns)


def without(documents: DataFrame, removed: DataFrame, scratch: Scratch) -> DataFrame:
    """``documents`` whose ``doc_id`` is not in ``removed``; null ids stay.

    The ids are stored first, so Spark knows their size when it chooses the join, and texts are
    shuffled only if the ids are too many to send to every task.
    """
    ids = scratch.store(removed.select("doc_id").distinct(), "removed")
    return documents.join(ids, "doc_id", "left_anti").select(documents.columns)
