"""Benchmark texts inside the documents, by a positional index of the documents.

Every task indexes the documents it reads: for each benchmark term, the sorted list of places
where it stands. A phrase is looked up from its rarest term there: the list of that term,
shifted by the term's offset in the phrase, gives the places where the phrase could begin. The
words at the offsets of the other terms are then compared in the text, from rare to frequent.
A phrase with a term that the task's documents lack costs nothing. The postings stay where the
documents are, so neither texts nor postings are shuffled.

The benchmark is a query set. It is read in blocks of at most ``BLOCK_WORDS`` words, each of
which is sent to the tasks once; more blocks mean more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch, without
from transit_risk.llm.words import ALPHANUMERIC, SMALL_SLICE_BYTES, expand, int_list, slices, split_words
from transit_risk.sources.tables import read_table

#: Bound on the benchmark words sent to the tasks at once (about 100 bytes each as phrases).
BLOCK_WORDS = 500_000

#: Places compared with phrases at once in a task.
CANDIDATES = 1 << 20

_FOUND = "row long, doc_id long, n_words long, hits array<long>, items array<string>, near_items array<string>"


class Phrases:
    """The distinct phrases of a block of items, as numbers of terms, grouped by their length.

    The owners of phrase ``i`` of a group are ``owners[first[i]]`` to ``owners[first[i + 1] - 1]``.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], length: int):
        self.names = [name for name, _ in items]
        self.terms = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        by_length: dict[int, tuple[list, list]] = {}
        for number, (_, words) in enumerate(items):
            size = min(length, len(words))
            if size:
                rows = np.lib.stride_tricks.sliding_window_view(np.searchsorted(self.terms, words).astype(np.int32), size)
                terms, owners = by_length.setdefault(size, ([], []))
                terms.append(rows)
                owners.append(np.full(len(rows), number, np.int32))
        self.groups = [self._distinct(np.concatenate(terms), np.concatenate(owners)) for terms, owners in by_length.values()]

    @staticmethod
    def _distinct(terms: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        phrases, number = np.unique(terms, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([number.ravel(), owners], axis=1), axis=0)
        return phrases, np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)), pairs[:, 1]


def _blocks(benchmark: DataFrame, length: int) -> Iterator[Phrases]:
    """The items in blocks of bounded size, a block at a time on the driver."""
    items: list[tuple[str | None, np.ndarray]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        words = split_words(pa.array([row.text]), ALPHANUMERIC).hashes
        for start in range(0, max(1, len(words) - length + 1), BLOCK_WORDS):  # an item larger than a block is cut, with overlap
            part = words[start : start + BLOCK_WORDS + length - 1]
            if items and size + len(part) > BLOCK_WORDS:
                yield Phrases(items, length)
                items, size = [], 0
            items.append((row.item_id, part))
            size += len(part)
    yield Phrases(items, length)


def _look_up(terms: np.ndarray, first: np.ndarray, phrases: np.ndarray, n_terms: int, slop: int) -> Iterator[tuple]:
    """Phrase numbers, places and documents of exact and of near matches, some phrases at a time.

    ``terms`` is the term at every place, -1 for words that no phrase has; ``first`` tells
    where each document begins. About ``CANDIDATES`` places are held at once, or those of one phrase.
    """
    places = np.flatnonzero(terms >= 0)
    postings = places[np.argsort(terms[places], kind="stable")]
    counts = np.bincount(terms[places], minlength=n_terms)
    begins = np.cumsum(counts) - counts
    possible = np.flatnonzero(counts[phrases].min(axis=1) > 0)
    step = np.cumsum(counts[phrases[possible]].min(axis=1)) // CANDIDATES
    for part in np.split(possible, np.flatnonzero(np.diff(step)) + 1) if len(possible) else ():
        yield _matched(terms, first, phrases, part, (postings, begins, counts), slop)


def _matched(terms: np.ndarray, first: np.ndarray, phrases: np.ndarray, possible: np.ndarray, index: tuple, slop: int) -> tuple[tuple, tuple]:
    """The exact and the near matches of the ``possible`` phrases."""
    postings, begins, counts = index
    width = phrases.shape[1]
    order = np.argsort(counts[phrases[possible]], axis=1, kind="stable")
    rarest = phrases[possible, order[:, 0]]
    phrase = np.repeat(np.arange(len(possible)), counts[rarest])
    start = postings[expand(begins[rarest], counts[rarest])] - order[phrase, 0]
    document = np.searchsorted(first, start + order[phrase, 0], "right") - 1
    inside = (start >= first[document]) & (start + width <= first[document + 1])
    phrase, start, document = phrase[inside], start[inside], document[inside]
    exact = np.ones(len(phrase), bool)
    for rank in range(1, width):
        offset = order[phrase, rank]
        wanted, at = phrases[possible[phrase], offset], start + offset
        same = terms[at] == wanted
        close = same.copy()
        for shift in range(1, slop + 1):
            for place in (at - shift, at + shift):
                held = (place >= first[document]) & (place < first[document + 1])
                close |= held & (terms[np.where(held, place, 0)] == wanted)
        phrase, start, document, exact = (x[close] for x in (phrase, start, document, exact & same))
    return tuple((possible[phrase[kind]], start[kind], document[kind]) for kind in (exact, ~exact))


def _names_by_row(documents: list[np.ndarray], owners: list[np.ndarray], names: list[str | None], n_rows: int) -> list[list[str]]:
    found: list[list[str]] = [[] for _ in range(n_rows)]
    if documents:
        for d, o in np.unique(np.stack([np.concatenate(documents), np.concatenate(owners)], axis=1), axis=0).tolist():
            if names[o] is not None:
                found[d].append(names[o])
    return found


def _search(shared, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Phrases = shared.value
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            first, n_rows = words.first, batch.num_rows
            terms = np.full(len(words.hashes), -1, np.int32)
            if len(block.terms):
                near = np.minimum(np.searchsorted(block.terms, words.hashes), len(block.terms) - 1)
                terms = np.where(block.terms[near] == words.hashes, near, -1).astype(np.int32)
            covered = np.zeros(len(terms) + 1, np.int32)
            exact, close = ([], []), ([], [])
            for phrases, own, owners in block.groups:
                for matches in _look_up(terms, first, phrases, len(block.terms), slop):
                    for (phrase, start, document), kept in zip(matches, (exact, close)):
                        pairs = np.unique(document * len(phrases) + phrase)
                        document, phrase = pairs // len(phrases), pairs % len(phrases)
                        n_owners = own[phrase + 1] - own[phrase]
                        kept[0].append(np.repeat(document, n_owners))
                        kept[1].append(owners[expand(own[phrase], n_owners)])
                        if kept is exact:
                            np.add.at(covered, start, 1)
                            np.add.at(covered, start + phrases.shape[1], -1)
            hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            cuts = np.searchsorted(hit, first)
            place = hit - np.repeat(first[:-1], np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(first), pa.int64()),
                    int_list(place, cuts, pa.int64()),
                    pa.array(_names_by_row(*exact, block.names, n_rows), pa.list_(pa.string())),
                    pa.array(_names_by_row(*close, block.names, n_rows), pa.list_(pa.string())),
                ],
                ["row", "doc_id", "n_words", "hits", "items", "near_items"],
            )

    return search


def find_phrases(documents: DataFrame, benchmark: DataFrame, length: int = 13, slop: int = 1) -> DataFrame:
    """Which words of each document belong to a phrase of the benchmark.

    The phrases of an item are its runs of ``length`` consecutive words; an item with fewer
    words is one phrase. Words are runs of ASCII letters, digits and non-ASCII characters, and
    A-Z count as a-z.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``hits`` (numbers of
    the words inside an occurrence of a phrase), ``items`` (the items, as strings, with such a
    phrase) and ``near_items`` (items with a proximity match: every word of a phrase stands
    within ``slop`` words of its place, not all exactly). Null and empty texts have no words
    and no matches, null items no phrases; an empty benchmark matches nothing. Items that share
    an ``item_id`` count as one; those with a null one have hits, but are not listed. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    blocks = (spark.sparkContext.broadcast(block) for block in _blocks(benchmark, length))
    first, second = next(blocks), next(blocks, None)
    if second is None:
        found = texts.mapInArrow(_search(first, slop), _FOUND)
    else:
        texts = Scratch(spark, "contamination").store(texts, "texts")  # keeps the row numbers equal in all passes
        passes = [texts.mapInArrow(_search(block, slop), _FOUND) for block in chain([first, second], blocks)]
        lists = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "near_items")]
        found = reduce(DataFrame.unionAll, passes).groupBy("row", "doc_id", "n_words").agg(*lists)
    return found.select("doc_id", "n_words", "hits", F.array_distinct("items").alias("items"), F.array_except("near_items", "items").alias("near_items"))


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside a benchmark phrase), ``n_items`` (items with such phrases), ``items_sha256`` (of
    their ids, sorted as strings and joined by commas), ``contaminated`` (at least one word in
    ``share`` is hit) and ``n_near_items`` (further items with proximity matches only). See
    ``find_phrases`` for words, phrases and odd rows.
    """
    found = find_phrases(documents, benchmark, length)
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """``documents`` without the contaminated ones; rows with a null ``doc_id`` stay."""
    found = contamination(documents, benchmark, length, share).where("contaminated")
    return without(documents, found, Scratch(documents.sparkSession, "contamination"))


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` table."""
    return contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
