"""Exact search for the vectors with the largest inner products, by their distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, which puts it into one of
the rings around that pivot. A query's distance to the pivot tells how near it can come to anything
in a ring (triangle inequality), and with the longest vector of the ring how large an inner
product can become. Each query first searches the most promising rings. Its ``k``-th best score then excludes
rings, and the search expands to all that are left, so nothing is missed.

Rings are stored in blocks of about ``BLOCK`` vectors, and queries near the same pivot in
blocks of about ``QUERIES``; a join brings together the blocks that have to meet, and each pair is one
product of two matrices. So neither a crowded ring nor the number of queries burdens one
task. Only ``PIVOTS`` vectors, learned from about ``SAMPLE`` rows, and one row of bounds per ring are kept on
the driver.

Vectors without any structure leave little to exclude: all distances are then about equal, and every query is
compared with nearly every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch
from transit_risk.sources.tables import read_table

PIVOTS, RINGS = 16, 16
SAMPLE = 4000
BLOCK, QUERIES = 4096, 512
_EXACT = 1 << 53
_KEYED = "row long, vec_id long, is_query boolean, vector binary, pivot int, ring int, distance double, square double"


def _padded(vectors: pa.Array, size: int) -> np.ndarray:
    """A matrix of Arrow lists of numbers, filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def find_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Rounded centres of clusters of the sampled vectors."""
    centres = sample[:: max(1, len(sample) // n)][:n].copy()
    for _ in range(5):
        nearest = ((centres**2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = np.rint(sample[nearest == c].mean(axis=0))
    return centres


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _keys(pivots: np.ndarray, width: float):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            vectors = _padded(batch.column("vector"), pivots.shape[1])
            apart = distances(vectors, pivots)
            pivot = apart.argmin(axis=1)
            distance = apart.min(axis=1)
            ring = pivot * 2 * RINGS + np.minimum(distance // width, 2 * RINGS - 1)
            columns = {
                "row": np.arange(row, row + len(vectors)),
                "vec_id": batch.column("vec_id"),
                "is_query": batch.column("is_query"),
                "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
                "pivot": pivot.astype(np.int32),
                "ring": ring.astype(np.int32),
                "distance": distance,
                "square": (vectors**2).sum(axis=1),
            }
            row += len(vectors)
            yield pa.RecordBatch.from_pydict(columns)

    return key


def _unpacked(packed: pa.Array, size: int) -> tuple[np.ndarray, pa.StructArray]:
    """The matrix of a packed block of rows, and the rows themselves."""
    rows = packed.flatten()
    return np.frombuffer(b"".join(rows.field("vector").to_pylist()), float).reshape(len(rows), size), rows


def highest_products(queries: np.ndarray, pivots: np.ndarray, rings: dict[str, np.ndarray]) -> np.ndarray:
    """For each query and ring, a bound that no inner product with a vector in the ring exceeds."""
    apart = distances(queries, pivots)[:, rings["pivot"]]
    error = (queries.shape[1] + 8) * 2.0**-50
    gap = np.maximum(np.maximum(rings["low"] - apart, apart - rings["high"]) - error * (apart + rings["high"]), 0)
    squares = (queries**2).sum(axis=1)[:, None] + rings["square"]
    return (squares - gap**2) / 2 + error * squares


def _to_visit(pivots: np.ndarray, rings: dict[str, np.ndarray], k: int, first: bool):
    """The rings each block of queries has to search: the best few at ``first``, later all that can hold a better vector."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, rows = _unpacked(batch.column("queries").slice(i, 1), pivots.shape[1])
                bounds = highest_products(queries, pivots, rings)
                if first:
                    nearness = distances(queries, pivots)[:, rings["pivot"]]
                    order = np.lexsort((nearness, -bounds), axis=1)
                    held = np.cumsum(rings["n"][order], axis=1)
                    chosen = np.unique(order[(held - rings["n"][order]) <= k])
                else:
                    chosen = np.flatnonzero((bounds >= rows.field("floor").to_numpy(zero_copy_only=False)[:, None]).any(axis=0))
                block = pa.array([batch.column("block")[i].as_py()] * len(chosen), pa.int64())
                yield pa.RecordBatch.from_arrays([block, pa.array(rings["ring"][chosen], pa.int32())], ["block", "ring"])

    return choose


def _products(size: int, k: int):
    """The ``k`` best vectors of a block for each query of another, of those that reach the query's ``floor``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, asked = _unpacked(batch.column("queries").slice(i, 1), size)
                vectors, rows = _unpacked(batch.column("vectors").slice(i, 1), size)
                if size * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) >= _EXACT:
                    queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
                scores = (queries @ vectors.T).astype(np.int64)
                own = asked.field("row").to_numpy()[:, None] == rows.field("row").to_numpy()
                floor = asked.field("floor").to_numpy(zero_copy_only=False)[:, None]
                if scores.shape[1] > k + 1:  # the query itself may be among the best
                    floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1 : -k])
                query, vector = np.nonzero((scores >= floor) & ~own)
                columns = [asked.field("row").take(pa.array(query)), rows.field("vec_id").take(pa.array(vector)), pa.array(scores[query, vector])]
                yield pa.RecordBatch.from_arrays(columns, ["row", "vec_id", "score"])

    return multiply


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def vector_search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each vector that ``is_query`` marks.

    ``vectors`` has the columns ``vec_id`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down, and scores are exact inner products of these whole numbers.
    Returns ``query_id``, ``rank`` (from 1, highest score first, equal scores by ascending
    ``vec_id``, null last), ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer vectors.

    A vector that is null or holds a null, NaN or infinite component takes no part. Missing
    components of shorter vectors count as 0. Rows that repeat a ``vec_id`` are vectors of
    their own, and other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-search")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    used = vectors.where(F.col("embedding").isNotNull() & usable)
    used = used.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), whole.alias("vector"))
    n, size = used.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = used.where(F.pmod(F.xxhash64("vector"), F.lit(n)) < SAMPLE).select("vector") if n > SAMPLE else used.select("vector")
    sampled = _padded(sample.toArrow().column("vector").combine_chunks(), size)
    pivots = find_pivots(sampled) if len(sampled) else np.zeros((1, size))
    width = max(distances(sampled, pivots).min(axis=1).max(initial=0) / RINGS, 1.0)

    keyed = scratch.store(used.mapInArrow(_keys(pivots, width), _KEYED), "keyed")
    bounds = [F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("square").alias("square")]
    per_ring = keyed.groupBy("pivot", "ring").agg(*bounds).toPandas()  # at most 2 * RINGS for each pivot
    rings = {c: per_ring[c].to_numpy() for c in per_ring}

    parts = spark.createDataFrame([(int(r), -(-int(m) // BLOCK)) for r, m in zip(rings["ring"], rings["n"])], "ring int, parts int")
    parts = F.broadcast(parts)  # a row per ring; else a crowded ring's rows would meet in one task
    placed = keyed.join(parts, "ring").withColumn("part", (F.col("row") % F.col("parts")).cast("int"))
    blocks = scratch.store(placed.groupBy("ring", "part").agg(F.collect_list(F.struct("row", "vec_id", "vector")).alias("vectors")), "blocks")

    asked = keyed.where("is_query")
    per_pivot = asked.groupBy("pivot").agg(F.ceil(F.count("*") / QUERIES).alias("parts"))
    block = F.xxhash64("pivot", F.xxhash64("row") % F.col("parts")).alias("block")
    asked = scratch.store(asked.join(per_pivot, "pivot").select("row", F.col("vec_id").alias("query_id"), "vector", block), "asked")

    def search(queries: DataFrame, first: bool, but: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        packed = scratch.store(queries.groupBy("block").agg(F.collect_list(F.struct("row", "vector", "floor")).alias("queries")), "queries")
        visits = packed.mapInArrow(_to_visit(pivots, rings, k, first), "block long, ring int")
        visits = scratch.store(visits.join(but, ["block", "ring"], "left_anti") if but is not None else visits, "visits")
        each_part = visits.join(parts, "ring").select("block", "ring", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        pairs = each_part.join(packed, "block").join(blocks, ["ring", "part"]).select("queries", "vectors")
        return visits, scratch.store(_ranked(pairs.mapInArrow(_products(size, k), "row long, vec_id long, score long"), k).drop("rank"), "found")

    lowest = F.lit(-(2**63)).cast("long")
    visited, near = search(asked.withColumn("floor", lowest), True)
    floors = near.groupBy("row").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    _, far = search(asked.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", lowest)), False, visited)
    return _ranked(near.unionAll(far), k).join(asked.select("row", "query_id"), "row").select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of the ``embeddings`` table for every fiftieth id."""
    return vector_search(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
