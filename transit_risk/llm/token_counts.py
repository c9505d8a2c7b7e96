"""Token counts of a BPE vocabulary with word ends, without producing token ids.

A word starts as one symbol per byte. The adjacent pair with the lowest merge rank is merged
until no pair has a rank; the number of tokens is the number of symbols less the merges. The
symbols form a linked list and the pairs a heap, so a word of n symbols takes n log n steps.
Counts of recent words are remembered in each worker.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.llm.words import slices
from transit_risk.sources.tables import read_table

#: Entries in each of a worker's two tables of known counts, about 30 MB each.
REMEMBERED = 300_000
_END = "</w>"
#: Control characters that Python's ``split`` takes as white space, unlike the vocabulary's pattern.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_CHUNKS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def merge_pairs(symbols: list, ranks: dict[tuple, int], merged: Sequence) -> int:
    """Merge the symbols of a word in place and return how many merges it took.

    ``ranks`` holds the rank of each pair that can merge and ``merged`` the new symbol by rank.
    Among equal ranks the leftmost pair goes first. Merged-away places hold None at the end.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_at = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
    rank_at.append(-1)
    heap = [rank * n + place for place, rank in enumerate(rank_at) if rank >= 0]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, left = divmod(heapq.heappop(heap), n)
        if rank_at[left] != rank:
            continue  # one of the two has been merged since
        right = after[left]
        symbols[left], symbols[right] = merged[rank], None
        rank_at[right] = rank_at[left] = -1
        after[left] = onward = after[right]
        merges += 1
        if onward < n:
            before[onward] = left
            if (new := ranks.get((symbols[left], symbols[onward]), -1)) >= 0:
                rank_at[left] = new
                heapq.heappush(heap, new * n + left)
        if (back := before[left]) >= 0:
            rank_at[back] = new = ranks.get((symbols[back], symbols[left]), -1)
            if new >= 0:
                heapq.heappush(heap, new * n + back)
    return merges


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _remember(known: dict[str, int], word: str, count: int) -> int:
    if len(known) >= REMEMBERED:
        known.clear()
    if len(word) < 64:
        known[word] = count
    return count


class TokenCounter:
    """Counts tokens as a vocabulary file of lower-cased words with word ends defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        if settings["model"].get("end_of_word_suffix") != _END:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        merges = (m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [a + b for a, b in self._ranks]
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")
        self._words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._symbols = byte_symbols()
        self._known: dict[str, int] = {}
        self._known_words: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        symbols = [self._symbols[b] for b in word.encode()]
        symbols[-1] += _END
        return len(symbols) - merge_pairs(symbols, self._ranks, self._merged)

    def _count_chunk(self, chunk: str) -> int:
        """Tokens of a text without white space."""
        if chunk.isascii():
            lower = chunk.lower()
        else:
            lower = "".join(c.lower() for c in unicodedata.normalize("NFC", chunk))  # by character: no final sigma
        total = 0
        for word in self._words.findall(lower):
            if (count := self._known_words.get(word)) is None:
                count = _remember(self._known_words, word, self._count_word(word))
            total += count
        return _remember(self._known, chunk, total)

    def count(self, text: str | None) -> int:
        """Tokens of a text; special tokens written out in it count as one each."""
        if not text:
            return 0
        if "<|" in text and (parts := self._special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.count, parts))
        chunks = text.split() if not _NOT_SPACE.search(text) else _CHUNKS.findall(text)
        known = self._known.get
        total = 0
        for chunk in chunks:
            count = known(chunk)
            total += self._count_chunk(chunk) if count is None else count
        return total


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in slices(batches):
            counts = pa.array([counter.count(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Number of tokens of each text, and whether it exceeds a context of ``limit`` tokens.

    ``vocabulary`` is the path of a tokenizer file that every executor can open. No tokens are
    added for the beginning or end, and nothing is cut off.

    Returns a row for each row of ``documents``: ``doc_id``, ``n_bytes`` (in UTF-8),
    ``n_tokens`` and ``over_limit``. Null and empty texts have 0 of both. Other columns are
    ignored.
    """
    texts = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(_count(vocabulary), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table; tokenizers lie in ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, source_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
