"""Exact ranked search for texts that share rare words with a query.

A document is a sparse vector of whole numbers, one for each query term it holds: high where the
term is frequent in a short text. A query is the vector of its terms' weights, so a document's score is
their inner product. In each task, a slice of documents becomes a ball tree: every node knows the
centroid of its documents and the radius around it that holds them all. By the Cauchy-Schwarz
inequality no document of a node scores more than the centroid does, plus radius times
the length of the query (over the terms that the node holds). Nodes are visited from the
highest such bound down, and left out once the bound lies below the ``k`` best scores that the task has
found so far. Bounds are rounded up by more than the arithmetic can err, and leaves are scored in whole
numbers, so the result is exact.

Only terms of the queries are looked at, so vectors stay short. Queries are taken in blocks of
limited size, one pass over the documents to count terms and one to search for each block;
each task returns at most ``k`` documents per query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch
from transit_risk.llm.words import ALPHANUMERIC, Words, slices, split_words
from transit_risk.sources.tables import read_table

#: Characters of query text searched for in one pass over the documents.
PASS_CHARS = 1 << 20
#: Characters of query text whose weights form one matrix.
GROUP_CHARS = 1 << 16
#: Most numbers in a matrix of documents; fewer documents form a tree where queries have many terms.
CELLS = 1 << 22
LEAF = 32
_EXACT = 1 << 53
_LAST = np.iinfo(np.int64).max


class Group(NamedTuple):
    """Queries searched for together: their numbers, sorted distinct terms and weight per query and term."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Corpus(NamedTuple):
    """Number of documents that hold any term, and number of all their terms."""

    documents: int
    terms: int


def _occurrences(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which of the sorted ``terms`` how often."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = np.flatnonzero(terms[at] == words.hashes)
    text = np.searchsorted(words.first, known, "right") - 1
    cells, times = np.unique(text * len(terms) + at[known], return_counts=True)
    return cells // len(terms), cells % len(terms), times


def _counted(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            holding += np.bincount(_occurrences(words, terms)[1], minlength=len(terms))
            documents += int((np.diff(words.first) > 0).sum())
            total += len(words.hashes)
        found = np.flatnonzero(holding)
        place, n = np.concatenate([found, [-1, -2]]), np.concatenate([holding[found], [documents, total]])
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(n, pa.int64())], ["term", "n"])

    return count


def _term_weight(holding: int, documents: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _parts(times: np.ndarray, n_terms: np.ndarray, corpus: Corpus) -> np.ndarray:
    """A document's numbers for terms it holds ``times`` times, given its number of terms."""
    length = 75 + 25 * n_terms * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class _Node(NamedTuple):
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    held: np.ndarray
    children: tuple[int, ...]


def ball_tree(vectors: np.ndarray) -> list[_Node]:
    """Nodes of a ball tree over the rows of a matrix, children before their parents."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    error = (vectors.shape[1] + 8) * 2.0**-51
    nodes: list[_Node] = []

    def grow(rows: np.ndarray) -> int:
        part = vectors[rows]
        centre = part.mean(axis=0)
        size = float(centre @ centre)
        apart = squares[rows] - 2 * (part @ centre) + size
        radius = math.sqrt(max(apart.max(), 0) + error * (squares[rows].max() + size) * 2)
        children: tuple[int, ...] = ()
        if len(rows) > LEAF:
            one = part[apart.argmax()]
            other = part[(squares[rows] - 2 * (part @ one)).argmax()]
            order = np.argpartition(part @ (other - one), len(rows) // 2)
            children = grow(rows[order[: len(rows) // 2]]), grow(rows[order[len(rows) // 2 :]])
        nodes.append(_Node(rows, centre, radius, part.any(axis=0), children))
        return len(nodes) - 1

    grow(np.arange(len(vectors)))
    return nodes


class Best:
    """The ``k`` best documents of each query so far: highest score first, then lowest id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), _LAST)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the same documents to several queries, with a score for each pair."""
        k = self.scores.shape[1]
        better = (scores >= np.maximum(self.scores[queries, -1:], 1)).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.ids[queries] = np.take_along_axis(ids, order, axis=1)


def visit(vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Search one tree for all queries, from the highest bound down; returns the number of scores computed."""
    nodes = ball_tree(vectors)
    lengths = np.sqrt(np.array([n.held for n in nodes], float) @ (weights * weights).T)
    bounds = np.array([n.centre for n in nodes]) @ weights.T + np.array([[n.radius] for n in nodes]) * lengths
    bounds *= 1 + (vectors.shape[1] + 8) * 2.0**-50
    exact = weights if weights.sum(axis=1).max() * vectors.max() < _EXACT else weights.astype(np.int64)
    every, scored = np.arange(len(weights)), 0
    waiting = [(-bounds[-1].max(), len(nodes) - 1, every)]
    while waiting:
        _, number, queries = heapq.heappop(waiting)
        queries = queries[bounds[number, queries] >= np.maximum(best.scores[queries, -1], 1)]
        node = nodes[number]
        if not len(queries):
            continue
        if node.children:
            for child in node.children:
                heapq.heappush(waiting, (-bounds[child, queries].max(), child, queries))
            continue
        scores = exact[queries] @ vectors[node.rows].astype(exact.dtype).T
        best.add(queries, scores.astype(np.int64), ids[node.rows])
        scored += scores.size
    return scored


def _searched(groups: list[Group], corpus: Corpus, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(len(g.numbers), k) for g in groups]
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            n_terms = np.diff(words.first)
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
            for group, found in zip(groups, best):
                text, term, times = _occurrences(words, group.terms)
                values = _parts(times, n_terms[text], corpus)
                texts, row = np.unique(text, return_inverse=True)
                step = max(LEAF, CELLS // len(group.terms))
                for start in range(0, len(texts), step):
                    part = slice(*np.searchsorted(row, [start, start + step]))
                    vectors = np.zeros((min(step, len(texts) - start), len(group.terms)))
                    vectors[row[part] - start, term[part]] = values[part]
                    visit(vectors, ids[texts[start : start + step]], group.weights, found)
        for group, found in zip(groups, best):
            query, _ = np.nonzero(found.scores)
            ids, scores = found.ids[found.scores > 0], found.scores[found.scores > 0]
            columns = [pa.array(group.numbers[query], pa.int64()), pa.array(ids, pa.int64(), mask=ids == _LAST), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return search


def _grouped(queries: pa.Table) -> list[tuple[np.ndarray, Words]]:
    """Numbers and words of queries, cut into groups of about ``GROUP_CHARS`` characters."""
    sizes = np.cumsum([len(t) for t in queries.column("text").to_pylist()])
    edges = np.flatnonzero(np.diff(sizes // GROUP_CHARS, prepend=-1))
    parts = [queries.slice(a, b - a) for a, b in zip(edges, [*edges[1:], len(queries)])]
    return [(p.column("query").to_numpy(), split_words(p.column("text").combine_chunks(), ALPHANUMERIC)) for p in parts]


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_pass(documents: DataFrame, queries: pa.Table, k: int) -> DataFrame | None:
    grouped = [(numbers, words) for numbers, words in _grouped(queries) if len(words.hashes)]
    if not grouped:
        return None
    terms = np.unique(np.concatenate([words.hashes for _, words in grouped]))
    counts = documents.select("text").mapInArrow(_counted(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    holding = {r.term: r.n for r in counts.collect()}
    corpus = Corpus(holding.pop(-1, 0), holding.pop(-2, 0))
    if not corpus.terms:
        return None
    weight = np.zeros(len(terms))
    for term, n in holding.items():
        weight[term] = _term_weight(n, corpus.documents)
    groups = []
    for numbers, words in grouped:
        own = np.unique(words.hashes)
        query = np.repeat(np.arange(len(numbers)), np.diff(words.first))
        cells = query * len(own) + np.searchsorted(own, words.hashes)
        times = np.bincount(cells, minlength=len(numbers) * len(own)).reshape(len(numbers), len(own))
        groups.append(Group(numbers, own, times * weight[np.searchsorted(terms, own)]))
    return documents.select("doc_id", "text").mapInArrow(_searched(groups, corpus, k), "query long, doc_id long, score long")


def lexical_search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that best match the words of each query, by exact integer scores.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters, and A-Z count
    as a-z. With N documents that hold a term and L terms in them in all, a term held by ``df``
    documents weighs floor(1000 ln((2N+2) / (2df+1))). A document with n terms scores, for each
    of the query's terms, repeats included, the weight times 10**9 tf div (1000 tf + 12 m), where tf counts the term
    in it and m = 75 + 25 n N div L.

    ``queries`` has the columns ``item_id`` and ``text``. Returns ``item_id``, ``rank`` (from 1,
    highest score first, equal scores by ascending ``doc_id``, null last), ``doc_id`` and
    ``score``, for documents that score above 0 only. A text that is null or has no terms
    matches nothing and isn't counted. Rows that repeat an id are documents, or queries, of
    their own; other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "lexical-search")
    numbered = scratch.store(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    searched = numbered.where("text is not null")
    passes = math.ceil((searched.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS)
    found = []
    for number in range(passes):
        one = searched.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "text").toArrow()
        if len(one) and (result := _search_pass(documents, one, k)) is not None:
            found.append(scratch.store(result, "found"))
    found = reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "query long, doc_id long, score long")
    several = _ranked(found.withColumn("part", F.spark_partition_id() % 256), k, "query", "part").drop("rank", "part")
    return _ranked(several, k, "query").join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best documents for each text of the ``benchmark`` table."""
    return lexical_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
