"""Language identification by the nearest centroid.

A text is a vector of hashed runs of three bytes, weighted by TF-IDF and scaled to length one.
Each language has several centroids, found by clustering its training texts, so that lists or
headlines need not resemble prose. The language of the centroid with the largest cosine wins;
a text farther from it than nearly all training texts were is marked as not ``accepted``.

Training uses at most ``SAMPLE`` texts per language, chosen by a hash of their ids, and each
language is clustered by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.llm.quality_model import in_fold
from transit_risk.llm.scratch import Scratch
from transit_risk.llm.words import slices, text_bytes
from transit_risk.sources.tables import read_table

#: Most training texts per language.
SAMPLE = 500
CENTROIDS = 4
UNKNOWN = "und"
_BITS = 11
_SIZE = 1 << _BITS
_LETTER = regex.compile(r"\p{L}")

_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def term_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed run of three bytes occurs in each text, on a logarithmic scale.

    A-Z count as a-z, and all ASCII characters but letters as spaces.
    """
    data, offsets = text_bytes(texts)
    folded = _FOLD[np.concatenate([data, np.zeros(2, np.uint8)])]
    runs = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    codes = (runs * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    sizes = np.diff(offsets)
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        ends = offsets[1:][sizes >= back] - back
        inside[ends] = False
    row = np.repeat(np.arange(len(sizes), dtype=np.int64) << _BITS, sizes)
    counts = np.bincount((row + codes)[inside], minlength=len(sizes) << _BITS).reshape(-1, _SIZE)
    return np.log1p(counts).astype(np.float32)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Centroids(NamedTuple):
    """``least`` is the cosine below which a text is not accepted as near a centroid."""

    languages: list[str]
    vectors: np.ndarray
    least: np.ndarray
    weights: np.ndarray


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids, and for each the cosine that few of its members fall below.

    The first centroid is the mean direction; each next one starts at the text farthest from
    all so far.
    """
    centres = _scaled(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.concatenate([centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([_scaled(vectors[own == i].mean(axis=0, keepdims=True))[0] if (own == i).any() else c for i, c in enumerate(centres)])
    cosines = vectors @ centres.T
    own, near = cosines.argmax(axis=1), cosines.max(axis=1)
    least = [near[own == i].mean() - 4 * near[own == i].std() if (own == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(least)


def _vector_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        vectors = pa.array(list(term_counts(batch.column("text"))), pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), vectors], ["lang", "terms"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, found = 0, np.zeros(_SIZE, np.int64)
    for batch in batches:
        terms = batch.column("terms").flatten().to_numpy().reshape(-1, _SIZE)
        total, found = total + len(terms), found + (terms > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([found], pa.list_(pa.int64()))], ["n", "found"])


def train(documents: DataFrame, sample: int = SAMPLE) -> Centroids:
    """Centroids of the languages in ``lang``; rows without ``lang`` or without letters are ignored."""
    scratch = Scratch(documents.sparkSession, "languages")
    chosen = documents.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    for group in (["lang", F.pmod(F.hash("doc_id"), F.lit(256))], ["lang"]):  # in parts first, so a large language is no single task
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).drop("rank")
    chosen = scratch.store(chosen, "chosen")  # so that Spark knows how few they are and sends them to the texts
    texts = documents.select("doc_id", "text").where(F.col("text").rlike(r"\p{L}")).join(chosen, "doc_id").select("lang", "text")
    vectors = scratch.store(texts.mapInArrow(_vector_rows, "lang string, terms array<float>"), "vectors")
    counts = vectors.select("terms").mapInArrow(_document_counts, "n long, found array<long>").collect()
    found = np.sum([row.found for row in counts], axis=0) if counts else np.zeros(_SIZE)
    weights = np.log((1 + sum(row.n for row in counts)) / (1 + found)).astype(np.float32) + np.float32(0.01)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        terms = np.stack(group["terms"].to_list())
        terms = terms[np.lexsort(terms[:, :8].T)]  # the same order whatever the tasks did
        centres, least = cluster(_scaled(terms * weights))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "least": least})

    rows = vectors.groupBy("lang").applyInPandas(centroids, "lang string, centre array<float>, least double").collect()
    rows.sort(key=lambda r: (r.lang, r.centre))
    centres = np.array([r.centre for r in rows], np.float32).reshape(-1, _SIZE)
    scratch.drop("vectors")
    return Centroids([r.lang for r in rows], centres, np.array([r.least for r in rows]), weights)


def identify(documents: DataFrame, centroids: Centroids) -> DataFrame:
    """The language of each text.

    Returns a row for each row of ``documents``: ``doc_id``, ``lang_pred``, ``score`` (the
    cosine with the nearest centroid, 0 to 1) and ``accepted`` (whether it is as near as
    training texts are). A text that is null or has no letter, and every text if nothing was
    learned, gives ``und`` with score 0. Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*centroids.languages, UNKNOWN], object)
        for batch in slices(batches):
            known = np.array([bool(t and _LETTER.search(t)) for t in batch.column("text").to_pylist()]) & bool(centroids.languages)
            best, score = np.full(len(known), -1), np.zeros(len(known))
            if known.any():
                cosines = _scaled(term_counts(batch.column("text").filter(pa.array(known))) * centroids.weights) @ centroids.vectors.T
                best[known], score[known] = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
            accepted = known & (score >= np.append(centroids.least, 0)[best])
            columns = (pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double, accepted boolean")


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of it."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identify(documents, train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
