"""A learned quality score: a generalised additive model with pairwise interactions.

Each text statistic is cut into bins, and the model is a lookup table per statistic plus a
table per chosen pair of statistics. Training visits them in turn, and each visit adds a small
step of a shallow tree, fitted to what the model still gets wrong, to that statistic's table. A
text's score is the sum of its bins' entries, turned into a probability, so it can be read off
the tables why a text scores as it does.

The model is fitted on the driver from the statistics of at most ``SAMPLE`` labelled texts,
chosen by a hash of their ids; scoring covers every text in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.llm.scratch import Scratch
from transit_risk.llm.words import NON_SPACE, SMALL_SLICE_BYTES, byte_table, slices, split_words, text_bytes
from transit_risk.sources.tables import read_table

#: Most labelled texts that training uses.
SAMPLE = 20_000
#: Score from which a text counts as good.
GOOD = 0.3
_BINS, _ROUNDS, _RATE, _PAIRS = 24, 150, 0.15, 6

_LINE = ~byte_table((0x0A, 0x0A))
_CLASSES = {
    "letters": (*range(65, 91), *range(97, 123), *range(128, 256)),
    "capitals": tuple(range(65, 91)),
    "digits": tuple(range(48, 58)),
    "marks": tuple(b"#*$%&|<>=_{}[]\\^~@+/"),
    "exclamations": tuple(b"!?"),
    "stops": tuple(b".,;:"),
    "bars": tuple(b"|\t"),
    "breaks": tuple(b"\n"),
}
FEATURES = [*_CLASSES, "words", "word_length", "distinct_words", "distinct_lines", "short_words"]


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; shares are per byte, word or line."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32) * 256, sizes)
    histogram = np.bincount(row + data, minlength=256 * len(sizes)).reshape(-1, 256)
    columns = [histogram[:, list(members)].sum(axis=1) / np.maximum(sizes, 1) for members in _CLASSES.values()]
    words, lines = split_words(texts, NON_SPACE), split_words(texts, _LINE)
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    lengths = words.ends - words.starts
    total = np.concatenate([[0], np.cumsum(lengths)])[words.first]
    short = np.concatenate([[0], np.cumsum(lengths <= 3)])[words.first]
    distinct = [[len(np.unique(w.hashes[a:b])) for a, b in zip(w.first, w.first[1:])] for w in (words, lines)]
    columns += [np.log1p(n_words), np.diff(total) / np.maximum(n_words, 1)]
    columns += [np.array(d) / np.maximum(n, 1) for d, n in zip(distinct, (n_words, n_lines))]
    return np.stack([*columns, np.diff(short) / np.maximum(n_words, 1)], axis=1)


def _cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The best place to cut a row of bins in two, and what it gains."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    best = int(gain.argmax())
    return best + 1, float(gain[best])


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> float:
    return gradient.sum() / (weight.sum() + 1)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The values of a shallow tree over a row of bins."""
    if depth and len(gradient) > 1:
        at, gain = _cut(gradient, weight)
        if gain > 1e-9:
            return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient, weight))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree over a pair of statistics: one cut each way, the second per side."""
    at, _ = _cut(gradient.sum(axis=1), weight.sum(axis=1))
    sides = ((gradient[:at], weight[:at]), (gradient[at:], weight[at:]))
    return np.concatenate([np.tile(_tree(g.sum(axis=0), w.sum(axis=0), 1), (len(g), 1)) for g, w in sides])


class AdditiveModel:
    """Lookup tables per feature and per pair of features, fitted by cyclic boosting."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        inner = np.linspace(0, 1, _BINS + 1)[1:-1]
        self._edges = [np.unique(np.quantile(f, inner)) for f in features.T] if len(labels) else [np.zeros(0)] * len(FEATURES)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self._base = float(np.log(share / (1 - share)))
        self._tables = [np.zeros(_BINS) for _ in self._edges]
        self._pairs: dict[tuple[int, int], np.ndarray] = {}
        if len(np.unique(labels)) == 2:
            self._fit(self._bins(features), labels)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, "right") for e, f in zip(self._edges, features.T)])

    def _fit(self, bins: np.ndarray, labels: np.ndarray) -> None:
        total = np.full(len(labels), self._base)

        def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

        for _ in range(_ROUNDS):
            for own, table in zip(bins, self._tables):
                step = _RATE * _tree(*sums(own, _BINS))
                table += step
                total += step[own]
        cells = {(i, j): bins[i] * _BINS + bins[j] for i, j in combinations(range(len(bins)), 2)}
        square = {pair: tuple(x.reshape(_BINS, _BINS) for x in sums(c, _BINS**2)) for pair, c in cells.items()}
        gains = {pair: (_quadrants(g, w) * g).sum() for pair, (g, w) in square.items()}
        for pair in sorted(gains, key=gains.get)[-_PAIRS:]:
            self._pairs[pair] = np.zeros((_BINS, _BINS))
        for _ in range(_ROUNDS // 3):
            for pair, table in self._pairs.items():
                step = _RATE * _quadrants(*(x.reshape(_BINS, _BINS) for x in sums(cells[pair], _BINS**2)))
                table += step
                total += step.ravel()[cells[pair]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that each row is good."""
        bins = self._bins(features)
        total = self._base + sum(table[own] for table, own in zip(self._tables, bins))
        total = total + sum(table[bins[i], bins[j]] for (i, j), table in self._pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=SMALL_SLICE_BYTES):
        values = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), values], ["quality", "features"])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents``.

    Labels without a document, null labels and null ids are ignored; without labels of both
    kinds, every text gets the same score.
    """
    scratch = Scratch(documents.sparkSession, "quality")
    known = scratch.store(labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct(), "known")
    order, n = F.xxhash64("doc_id"), known.count()
    if n > 2 * sample:  # leaves about twice the rows needed for the sort
        known = known.where(order < F.lit(int(2**64 * (2 * sample / n)) - 2**63))
    # Stored, so that Spark knows how few they are and sends them to the texts.
    chosen = scratch.store(known.orderBy(order, "doc_id", "quality").limit(sample), "chosen")
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text").mapInArrow(_feature_rows, "quality int, features array<double>")
    table = rows.orderBy("quality", "features").toArrow()
    features = np.array(table.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel(features, table.column("quality").to_numpy().astype(float))


def quality_scores(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with a last column ``quality_score`` from 0 to 1, higher for better texts.

    Null texts score as empty ones. A column of that name is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            yield batch.append_column("quality_score", pa.array(model.score(text_features(batch.column("text"))), pa.float64()))

    rest = documents.drop("quality_score")
    return rest.mapInArrow(scored, T.StructType([*rest.schema, T.StructField("quality_score", T.DoubleType())]))


def drop_poor(documents: DataFrame, model: AdditiveModel, least: float = GOOD) -> DataFrame:
    """``documents`` whose text scores at least ``least``, with all their columns."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= least))

    return documents.mapInArrow(good, documents.schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def train_on_folds(spark: SparkSession, documents: DataFrame, source_dir: str) -> AdditiveModel:
    """The model of the ``labels`` table, with every fifth document held out."""
    labels = read_table(spark, source_dir, "labels")
    return train(documents, labels.where(~in_fold(F.col("doc_id"), 5, 0)))


def run_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the ``documents`` table: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = read_table(spark, source_dir, "documents")
    scored = quality_scores(documents.select("doc_id", "text"), train_on_folds(spark, documents, source_dir))
    score = F.col("quality_score")
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), score.alias("score"), (score >= GOOD).cast("int").alias("predicted"))
