"""Byte-level BPE encoding and decoding in padded matrices.

A text is cut into pieces by the vocabulary's split pattern. The pieces that a worker has not
seen lately are dealt into matrices by length, one row a piece and one symbol a column. In each
round every row merges its leftmost pair of the lowest rank, all pairs being looked up at once
in a hash table, and the matrix closes the gaps; rows without a pair to merge are done. Pieces
of more than ``LONGEST`` bytes, for which whole rounds would cost too much, go through the heap
of ``token_counts``, which merges the same pairs in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from transit_risk.llm.token_counts import merge_pairs
from transit_risk.llm.words import SMALL_SLICE_BYTES, expand, int_list, slices
from transit_risk.sources.tables import read_table

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece, in bytes, that is merged in a matrix.
LONGEST = 256
#: Characters of pieces whose ids a worker remembers, about 100 MB with the ids.
REMEMBERED = 3_000_000

_NONE = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """A hash table of symbol pairs with open addressing, looked up for whole matrices."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        values = np.array(list(pairs.values()), np.int32)
        self._bits = max(4, int(2 * max(1, len(keys))).bit_length())
        self._keys = np.full(1 << self._bits, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.full(1 << self._bits, _NONE, np.int32)
        slot, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self._values[slot[left]] == _NONE]
            self._keys[slot[free]], self._values[slot[free]] = keys[free], values[free]
            left = left[self._keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & ((1 << self._bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the largest integer for pairs that don't merge."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)).ravel()
        slot = self._slots(keys)
        found = self._values[slot]
        again = np.flatnonzero((self._keys[slot] != keys) & (found != _NONE))
        while len(again):
            slot[again] = (slot[again] + 1) & ((1 << self._bits) - 1)
            found[again] = self._values[slot[again]]
            again = again[(self._keys[slot[again]] != keys[again]) & (found[again] != _NONE)]
        return found.reshape(left.shape)


class ByteBpe:
    """Encodes texts to token ids by a file of ranks, and decodes ids to bytes."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:
            rank_of = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        self.tokens = [b""] * (max(rank_of.values()) + 1)
        for token, rank in rank_of.items():
            self.tokens[rank] = token
        cuts = ((token[:k], token[k:], rank) for token, rank in rank_of.items() for k in range(1, len(token)))
        self._pairs = {(rank_of[a], rank_of[b]): rank for a, b, rank in cuts if a in rank_of and b in rank_of}
        self._table = PairTable(self._pairs)
        self._bytes = np.array([rank_of[bytes([b])] for b in range(256)], np.int32)
        self._pattern = regex.compile(pattern)
        self._decimals = [str(i) for i in range(len(self.tokens))]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}  # the number of each piece, under which its ids lie in _ids
        self._characters = 0
        self._ids, self._offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge_matrix(self, pieces: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and symbols, padded with -1, of pieces of at most ``size`` bytes as they get done."""
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(-1, size)
        symbols = np.where(np.arange(size) < lengths[:, None], self._bytes[raw], -1)
        rows = np.arange(len(pieces))
        ranks = np.where(symbols[:, 1:] >= 0, self._table.ranks(symbols[:, :-1], symbols[:, 1:]), _NONE)
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            ended, going = np.flatnonzero(lowest == _NONE), np.flatnonzero(lowest != _NONE)
            yield rows[ended], symbols[ended]
            rows, at, lowest, symbols, ranks = rows[going], at[going], lowest[going], symbols[going], ranks[going]
            width = symbols.shape[1]
            symbols[np.arange(len(rows)), at] = lowest
            kept = np.arange(width) != at[:, None] + 1
            symbols, ranks = symbols[kept].reshape(len(rows), width - 1), ranks[kept[:, 1:]].reshape(len(rows), width - 2)
            for place in (at - 1, at):  # only the pairs around the merged symbol are new
                inside = np.flatnonzero((place >= 0) & (place < width - 2))
                left, right = symbols[inside, place[inside]], symbols[inside, place[inside] + 1]
                ranks[inside, place[inside]] = np.where(right >= 0, self._table.ranks(left, right), _NONE)
        yield rows, symbols

    def _merge_long(self, piece: bytes) -> list[int]:
        symbols = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        merge_pairs(symbols, self._pairs, range(len(self.tokens)))
        return [s for s in symbols if s is not None]

    def _learn(self, pieces: list[str]) -> None:
        """Find the ids of new pieces and remember them."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        names: list[str] = []
        ids, lengths = [self._ids], []
        for piece in pieces:
            data = piece.encode()
            if len(data) > LONGEST:
                names.append(piece)
                ids.append(np.array(self._merge_long(data), np.int32))
                lengths.append([len(ids[-1])])
            else:
                buckets.setdefault((len(data) + 3) // 4 * 4, []).append((piece, data))
        for size, members in buckets.items():
            step = max(1, (1 << 20) // size)
            for start in range(0, len(members), step):
                part = members[start : start + step]
                for rows, symbols in self._merge_matrix([data for _, data in part], size):
                    names += [part[row][0] for row in rows.tolist()]
                    real = symbols >= 0
                    ids.append(symbols[real])
                    lengths.append(real.sum(axis=1))
        self._known.update(zip(names, range(len(self._known), len(self._known) + len(names))))
        self._characters += sum(map(len, names))
        self._ids = np.concatenate(ids)
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and the offsets of each text's part.

        Null is empty, and no text is taken as a special token.
        """
        pieces = [self._pattern.findall(t) if t else [] for t in texts]
        if self._characters > REMEMBERED:
            self._forget()
        if new := [p for p in set().union(*pieces) if p not in self._known]:
            self._learn(new)
        number = np.fromiter(map(self._known.__getitem__, chain.from_iterable(pieces)), np.int64)
        counts = np.diff(self._offsets)[number]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[expand(self._offsets[number], counts)]
        return ids, ends[np.cumsum([0, *map(len, pieces)])]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decimals(self, ids: Iterable[int]) -> str:
        """Token ids as decimal numbers joined by commas."""
        return ",".join(map(self._decimals.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = PATTERN) -> ByteBpe:
    """The encoder of a rank file, read once per worker."""
    return ByteBpe(path, pattern)


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """The token ids of each text, by the rank file at the path ``ranks``.

    Returns ``doc_id`` and ``ids`` (array<int>) for each row of ``documents``. Null and empty
    texts have an empty array; text that looks like a special token is ordinary text. Other
    columns are ignored. Every executor must be able to open the file.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            ids = int_list(*bpe.encode(batch.column("text").to_pylist()), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes of each ``ids`` array, as ``doc_id`` and ``data``; null ids give no bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in batches:
            data = pa.array([bpe.decode(i or ()) for i in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), data], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(rows, "doc_id long, data binary")


def token_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Digests of each text's token ids and of the bytes they decode to, to compare corpora.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` for each row of ``documents``; see ``encode`` for odd rows. Encoding and
    decoding share one pass, so the ids never leave the task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks)
        for batch in slices(batches):
            ids, offsets = bpe.encode(batch.column("text").to_pylist())
            ids = ids.tolist()
            encoded = [ids[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            columns = (
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(bpe.decimals(ids).encode()).hexdigest() for ids in encoded], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded], pa.string()),
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def multilingual_ranks(tokenizer_dir: str | None = None) -> str:
    """Path of the multilingual rank file; tokenizers lie in ``TOKENIZER_DIR`` by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table."""
    return token_digests(read_table(spark, source_dir, "documents"), multilingual_ranks(tokenizer_dir))
