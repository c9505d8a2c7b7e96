"""Passages that repeat the same words back to back, such as stuck generators and crawled menus.

A run is a stretch of words in which every word equals the one ``period`` words before it. Runs
are found by dyadic square catching. The words of a text are appended one after another, and
each completed block of 1, 2, 4, ... words becomes a catcher: it waits for its own words to end
the text again, between two and four block lengths later (a block of one word also right
after itself). An appended word thus advances two comparisons of a suffix with a block per
block length, whatever the length of the text. Where neighbouring blocks catch their words at
the same distance, they have caught squares (the same words twice in a row), which merge into
one run; its ends are then found word by word.

All words of a task's slice of texts are appended as one array. Texts are parted by marks that
equal nothing, so nothing is caught across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.llm.words import NON_SPACE, mix, slices, split_words, text_bytes

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _caught(suffixes: np.ndarray, block: int, multiple: int, in_a_row: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``in_a_row`` neighbouring blocks first caught their words at one distance.

    ``suffixes[i]`` is the hash of the ``block`` words before place i. Returns the places, and
    the distances, which lie between ``multiple`` and ``multiple + 1`` blocks.
    """
    rows = -(-len(suffixes) // block)
    grid = np.zeros(rows * block, np.uint64)
    grid[: len(suffixes)] = suffixes
    grid = grid.reshape(rows, block)
    if rows < multiple + in_a_row:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    catches = grid[multiple:] == grid[:-multiple, :1]  # column 0 holds the completed blocks
    together = catches[in_a_row - 1 :].copy()
    for back in range(1, in_a_row):
        together &= catches[in_a_row - 1 - back : len(catches) - back]
    new = together.copy()
    new[1:] &= ~together[:-1]
    at = np.flatnonzero(new)
    return at + (multiple + in_a_row - 1) * block, multiple * block + at % block


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on (back for a ``step`` of -1) equal the one ``period`` later."""
    done, size = 0, 64
    while True:
        low, high = (at + done, at + done + size) if step > 0 else (at - done - size + 1, at - done + 1)
        low, high = max(low, 0), min(high, len(words) - period)
        same = (words[low:high] == words[low + period : high + period])[::step]
        if not same.all() or not len(same):
            return done + (int(same.argmin()) if len(same) else 0)
        done, size = done + len(same), size * 2


def find_runs(words: np.ndarray, longest: int, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs in an array of word hashes as ``(start, length, period)``, by period.

    The array begins and ends with a mark that equals no other value, and no text in it has more than
    ``longest`` words.
    """
    runs: list[tuple[int, int, int]] = []
    suffixes = np.concatenate([[_FACTOR], words])
    block = 1
    while block == 1 or 2 * block * min_repeats <= longest:
        for multiple in (1, 2, 3) if block == 1 else (2, 3):
            in_a_row = min_repeats - 1 if multiple == 1 else 2 * min_repeats - 3
            places, periods = _caught(suffixes, block, multiple, in_a_row)
            new = np.ones(len(places), bool)
            for start, length, period in runs if len(places) else ():
                if length >= (multiple + in_a_row) * block:  # a multiple of a run's period is no run of its own
                    a, b = np.searchsorted(places, [start, start + length + 1])
                    new[a:b] &= (periods[a:b] % period != 0) | (places[a:b] - in_a_row * block - periods[a:b] < start)
            for place, period in zip(places[new].tolist(), periods[new].tolist()):
                inside = place - period - 1
                after, before = _reach(words, inside, period, 1), _reach(words, inside, period, -1)
                length = after + before - 1 + period
                if after and length >= max(min_words, min_repeats * period):
                    runs.append((inside - before + 1, length, period))
        longer = suffixes.copy()
        longer[block:] = suffixes[:-block] * _FACTOR + suffixes[block:]
        suffixes = longer ^ (longer >> np.uint64(32))
        block *= 2
    return runs


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by single spaces; the words of text i are ``first[i]`` to ``first[i + 1]``."""
    before = np.concatenate([[0], np.cumsum(kept)])[first]
    starts, stops = starts[kept], ends[kept] + 1  # a word takes the space after it along
    stops[before[1:][before[1:] > before[:-1]] - 1] -= 1
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[stops] -= 1
    taken = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    taken[~NON_SPACE[taken]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])[before]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _searched(min_words: int, min_repeats: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            words = split_words(texts, NON_SPACE, keep_case=True)
            counts = np.diff(words.first)
            place = np.arange(len(words.hashes)) + np.repeat(np.arange(1, len(counts) + 1), counts)
            marked = mix(np.arange(len(words.hashes) + len(counts) + 1, dtype=np.uint64) + _FACTOR)
            marked[place] = words.hashes
            found = find_runs(marked, int(counts.max()), min_words, min_repeats)
            start, length, period = np.array(sorted((s, p, n) for s, n, p in found), np.int64).reshape(-1, 3).T[[0, 2, 1]]

            text = np.searchsorted(words.first + np.arange(len(words.first)), start, "right") - 1
            start = start - text - 1
            repeated = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            kept = np.cumsum(repeated)[:-1] == 0
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - words.first[text], length, period)], fields=list(_RUN))
            offsets = np.searchsorted(text, np.arange(len(counts) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                    _collapse(text_bytes(texts)[0], words.starts, words.ends, words.first, kept),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return search


def periodic_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The runs of each document, and its text with every run cut to its first period.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of at
    least ``min_words`` words that holds its smallest period ``min_repeats`` times (2 or more)
    and cannot be extended. Returns one row per row of ``documents``: ``doc_id``, ``n_words``,
    ``runs`` (``start`` counted in words from 0, ``length`` and ``period``, by start, then
    period) and ``collapsed``, the words that no run repeats, joined by single spaces.

    A text that is null or has no words has no runs and collapses to an empty text. Rows with a
    null or repeated ``doc_id`` are treated like all others, and other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(_searched(min_words, min_repeats), schema)


def run_report(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """One row per document on its runs, with digests to compare whole results by.

    Returns ``doc_id``, ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 *
    length / period, rounded down) of the run that repeats its period most often, the first and
    shortest of equals, null without a run; ``runs_sha256`` over the lines ``start,length,period``
    of all runs and ``collapsed_sha256`` over the collapsed text.
    """
    rank = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), -r.start, -r.period, r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    most = F.array_max(rank).run
    return periodic_runs(documents, min_words, min_repeats).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.start.alias("start"),
        most.length.alias("length"),
        most.period.alias("period"),
        F.floor(1000 * most.length / most.period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
