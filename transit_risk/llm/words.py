"""Vectorised splitting of UTF-8 text into hashed words, shared by the operators on words.

Texts arrive as Arrow string arrays, whose bytes numpy can read in place. Words are maximal
runs of the bytes a table marks as word bytes; each gets a 64-bit hash in which, unless asked
otherwise, the ASCII letters A-Z count as a-z. Two different words share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at once in a task; a longer single text is handled alone.
SLICE_BYTES = 4 << 20
#: The same for steps that hold many times the size of the text; two or more tasks share an executor's memory.
SMALL_SLICE_BYTES = SLICE_BYTES // 4
#: Text whose words are hashed at once, which takes about 35 bytes for each of its bytes.
_HASHED_BYTES = 1 << 18
_COLUMNS = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(*spans: tuple[int, int]) -> np.ndarray:
    """A table of the 256 byte values that is true inside the given inclusive spans."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


#: Words separated by ASCII white space.
NON_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = mix(np.arange(1, _COLUMNS * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(_COLUMNS, 256)
_EXACT_CODES = _CODES.ravel().copy()
_CODES[:, 65:91] = _CODES[:, 97:123]
_CODES = _CODES.ravel()


class Words(NamedTuple):
    """The words of consecutive texts; those of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    before = np.concatenate([[0], np.cumsum(lengths)])
    column = np.arange(before[-1], dtype=np.int64) - np.repeat(before[:-1], lengths)
    codes = table[(column % _COLUMNS) * 256 + data[np.repeat(starts, lengths) + column]]
    if len(lengths) and lengths.max() > _COLUMNS:
        codes = codes * (2 * (column // _COLUMNS) + 1).astype(np.uint64)
    return mix(np.add.reduceat(codes, before[:-1])) if len(starts) else np.zeros(0, np.uint64)


def split_words(texts: pa.Array, word_bytes: np.ndarray, keep_case: bool = False) -> Words:
    """Split texts into words and hash them; ``starts`` and ``ends`` count bytes over all texts.

    With ``keep_case``, A-Z differ from a-z.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    step = np.searchsorted(starts, np.arange(0, len(data) + _HASHED_BYTES, _HASHED_BYTES))
    table = _EXACT_CODES if keep_case else _CODES
    parts = [_hash_words(data, starts[a:b], ends[a:b], table) for a, b in zip(step, step[1:]) if b > a]
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
        total ^= total >> np.uint64(32)
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each hold about ``size`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def int_list(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the offsets of each row's part."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + count - 1`` of every pair, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)
