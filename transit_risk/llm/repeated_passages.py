"""Long passages that stand in more than one place, found with a sparse suffix array.

Only some positions of a text start a suffix: in every window of word runs the run with the
smallest hash is an anchor. The choice depends on the window's words alone, so every copy of a
passage of ``min_words`` words has an anchor at the same place. Anchors with equal words all
around are copies of each other, and only the earliest of them goes on. The most common ones are
looked up in every task, where neighbouring copies become one span, instead of being shuffled. Anchors whose run occurs
once are dropped. The suffixes of the others are range-sorted over the cluster by the words that
follow, so that copies become neighbours, and each suffix is compared with its last few
neighbours and with the earliest document of the current series of copies. A match is extended
to the right and to the left; if it spans ``min_words`` words it counts.

Longer passages hold an anchor at least every ``min_words`` words, so the words compared per
anchor are bounded and the matches of successive anchors overlap.

Two copies need not be near each other in the sorted order, when many texts share the words
behind the anchor but not those before it, or when a sort partition ends between them. So where
not all suffixes of a run could be compared with each other, each also reports the windows of
``min_words`` words around it for which it met no earlier copy, as long as a sorted neighbour
shares the part behind the anchor. Equal windows are then brought together by their hashes. Of a
passage that very many documents share, nearly all copies meet an earlier one in the sort and
report nothing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch, likely_among, without
from transit_risk.llm.words import NON_SPACE, SMALL_SLICE_BYTES, mix, run_hashes, slices, split_words, text_bytes
from transit_risk.sources.tables import read_table

#: Words whose hash makes a position an anchor.
RUN = 12
#: Sorted suffixes before its own that a suffix is compared with, until every window has an earlier copy.
NEIGHBOURS = 8
#: Anchors occurring at least this often are looked up in every task; more often, if there would be more than ``LOOKED_UP`` of them.
COMMON, LOOKED_UP = 256, 1 << 16
_WORD = 4

_SUFFIX = "following binary, preceding binary, doc_id long, position int"
_MATCH = "doc_id long, low int, high int, later_low int, later_high int, window long"
#: An odd factor of word hashes and its inverse, modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_WEIGHTS = mix(np.arange(1, 1 << 12, dtype=np.uint64)) | np.uint64(1)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values, in log(size) passes."""
    width = 1
    while width * 2 <= size:
        values, width = pick(values[:-width], values[width:]), width * 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest run hash of every ``window`` consecutive ones, equals included."""
    if len(runs) < window:
        return np.zeros(0, np.int64)
    least = _sliding(runs, window, np.minimum)
    pad = np.zeros(window - 1, runs.dtype)
    return np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), window, np.maximum) == runs)


def _span_hashes(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``low`` to before ``high``, whatever stands before them."""
    powers, inverse = (np.cumprod(np.full(len(words), k, np.uint64), dtype=np.uint64) for k in (_FACTOR, _INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    return mix((total[high] - total[low]) * inverse[low])


def _anchor_rows(min_words: int):
    """Each anchor with hashes of its run and of all words around it, which span ``low`` to ``high``."""
    before = min_words - RUN

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), NON_SPACE)
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), words.first, words.first[1:]):
                if b - a >= min_words and doc_id is not None:
                    runs = run_hashes(words.hashes[a:b], RUN)
                    found = anchors(runs, min_words - RUN + 1)
                    low, high = np.maximum(found - before, 0), np.minimum(found + min_words, b - a)
                    around = mix(_span_hashes(words.hashes[a:b], low, high) + (found - low).astype(np.uint64))
                    values = (np.full(len(found), doc_id, np.int64), *(x.astype(np.int32) for x in (found, low, high)), runs[found].view(np.int64), around.view(np.int64))
                    for column, value in zip(out, values):
                        column.append(value)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["doc_id", "position", "low", "high", "run", "around"])

    return rows


def _suffix_rows(min_words: int):
    """The words after and before each anchor, four bytes of hash a word, nearest word first."""
    before = min_words - RUN

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), NON_SPACE)
            out: tuple[list, ...] = ([], [], [], [])
            for doc_id, positions, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("positions").to_pylist(), words.first, words.first[1:]):
                codes = (words.hashes[a:b] >> np.uint64(32)).astype(">u4")
                onward, back = codes.tobytes(), codes[::-1].tobytes()
                for p in positions:
                    if p < b - a:
                        out[0].append(onward[p * _WORD : (p + min_words) * _WORD])
                        out[1].append(back[(b - a - p) * _WORD : (b - a - p + before) * _WORD])
                        out[2].append(doc_id)
                        out[3].append(p)
            kinds = (pa.binary(), pa.binary(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(out, kinds)], ["following", "preceding", "doc_id", "position"])

    return rows


def _common_words(x: bytes, y: bytes) -> int:
    """How many words two byte strings have in common from their beginning."""
    n = min(len(x), len(y))
    differing = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
    return (n - (differing.bit_length() + 7) // 8) // _WORD


class _Series:
    """The sorted suffixes that begin with the same run: how many so far, and whether a partition ends in it."""

    __slots__ = ("n", "is_cut")

    def __init__(self, is_cut: bool):
        self.n, self.is_cut = 0, is_cut


class _Suffix:
    """A suffix and what is known of its copies.

    ``any`` and ``earlier`` hold how many words to the left and right of the anchor have a copy,
    and an earlier one. ``met`` has a bit for each number of words before the anchor at which a
    window may begin, set if an earlier copy of that window was met. ``reach`` is how many words
    from the anchor on the suffix shares with a sorted neighbour.
    """

    __slots__ = ("following", "preceding", "place", "any", "earlier", "met", "reach", "series")

    def __init__(self, following: bytes, preceding: bytes, doc_id: int, position: int):
        self.following, self.preceding, self.place = following, preceding, (doc_id, position)
        self.any = self.earlier = (0, 0)
        self.met = self.reach = 0
        self.series: _Series | None = None

    def matches(self, other: _Suffix, min_words: int) -> bool:
        """Compare with another suffix, and note on both what they have in common."""
        right = _common_words(self.following, other.following)
        if self.place == other.place or right < RUN or right + (left := _common_words(self.preceding, other.preceding)) < min_words:
            return False
        for x in (self, other):
            x.any = (max(x.any[0], left), max(x.any[1], right))
        x = max(self, other, key=lambda s: s.place)
        x.earlier = (max(x.earlier[0], left), max(x.earlier[1], right))
        x.met |= _bits(min_words - right, left)
        return True

    def open_windows(self, min_words: int) -> int:
        """The windows, as in ``met``, that may have an earlier copy which was not met."""
        if self.series.n <= NEIGHBOURS and not self.series.is_cut:
            return 0  # all were compared with each other
        reach = min(self.reach, len(self.following) // _WORD)
        return _bits(min_words - reach, len(self.preceding) // _WORD) & ~self.met

    def row(self) -> tuple:
        doc_id, p = self.place
        return (doc_id, *(None if not r else v for (l, r) in (self.any, self.earlier) for v in (p - l, p + r)), None)


def _bits(low: int, high: int) -> int:
    """An integer with the bits ``low`` to ``high`` set."""
    return (1 << (high + 1)) - (1 << low) if low <= high else 0


def _beginnings(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of the first 0, 1, ... ``size`` words of each byte string."""
    codes = np.frombuffer(b"".join(w.ljust(size * _WORD, b"\0") for w in words), ">u4").reshape(-1, size)
    hashes = np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[:size], axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros((len(words), 1), np.uint64), hashes], axis=1)


def _window_rows(suffixes: list[_Suffix], min_words: int) -> pa.RecordBatch:
    """The open windows of suffixes: where they lie, and their hashes."""
    before = min_words - RUN
    size = before // 8 + 1
    windows = [(s, w.to_bytes(size, "little")) for s in suffixes if (w := s.open_windows(min_words))]
    bits = np.frombuffer(b"".join(w for _, w in windows), np.uint8).reshape(-1, size)
    row, left = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    onward = _beginnings([s.following for s, _ in windows], min_words)[row, min_words - left]
    back = _beginnings([s.preceding for s, _ in windows], before)[row, left]
    places = np.array([s.place for s, _ in windows], np.int64).reshape(-1, 2)[row]
    low = (places[:, 1] - left).astype(np.int32)
    none = pa.nulls(len(low), pa.int32())
    hashes = mix(onward + mix(back + left.astype(np.uint64))).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(places[:, 0]), pa.array(low), pa.array(low + np.int32(min_words)), none, none, pa.array(hashes)], _COLUMNS)


_COLUMNS = ["doc_id", "low", "high", "later_low", "later_high", "window"]


def _compare_neighbours(min_words: int):
    """Compare sorted suffixes; return their matches, and the windows still open."""
    every = _bits(0, min_words - RUN)
    kinds = (pa.int64(), *[pa.int32()] * 4, pa.int64())

    def rows(done: list[_Suffix]) -> Iterator[pa.RecordBatch]:
        if matched := [s.row() for s in done if s.any[1]]:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*matched), kinds)], _COLUMNS)
        yield _window_rows(done, min_words)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: deque[_Suffix] = deque()
        first = None  # the earliest of the latest copies
        for batch in batches:
            done: list[_Suffix] = []
            for values in zip(*(c.to_pylist() for c in batch.columns)):
                now = _Suffix(*values)
                if recent:
                    now.reach = _common_words(now.following, recent[-1].following)
                    recent[-1].reach = max(recent[-1].reach, now.reach)
                else:
                    now.reach = min_words  # the neighbour is in another partition
                now.series = recent[-1].series if recent and now.reach >= RUN else _Series(is_cut=not recent)
                now.series.n += 1
                copies = [now]
                if now.reach >= RUN:
                    for other in (first, *reversed(recent)):
                        if now.met == every:
                            break
                        if other and now.matches(other, min_words):
                            copies.append(other)
                earliest = min(copies, key=lambda s: s.place)
                if first is not earliest:
                    if first and first not in recent:
                        done.append(first)
                    first = earliest
                recent.append(now)
                if len(recent) > NEIGHBOURS and (old := recent.popleft()) is not first:
                    done.append(old)
            yield from rows(done)
        if recent:
            recent[-1].reach = min_words
            recent[-1].series.is_cut = True
            yield from rows([*recent, *([] if first in recent else [first])])

    return compare


def _merged(spans: Column) -> Column:
    """Overlapping or touching ``(low, high)`` spans joined, in order."""
    empty = F.array().cast("array<struct<low:int,high:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["low"].alias("low"), F.greatest(last["high"], span["high"]).alias("high"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["high"] >= span["low"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def _common_spans(common: pa.Table):
    """Spans of the anchors that ``common`` holds, overlapping ones of a text joined; ``common`` has the first place of each."""
    common = common.sort_by("around")
    classes, first_doc, first_position = (common.column(c).to_numpy() for c in ("around", "doc_id", "position"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, doc_id, position, low, high = (batch.column(c).to_numpy() for c in ("around", "doc_id", "position", "low", "high"))
            at = np.minimum(np.searchsorted(classes, around), len(classes) - 1)
            known = np.flatnonzero(classes[at] == around)
            at, doc_id, position, low, high = at[known], doc_id[known], position[known], low[known], high[known]
            later = (doc_id != first_doc[at]) | (position != first_position[at])
            begins = np.ones(len(known), bool)
            begins[1:] = (doc_id[1:] != doc_id[:-1]) | (later[1:] != later[:-1]) | (low[1:] > high[:-1]) | (low[1:] < low[:-1])
            start = np.flatnonzero(begins)
            low, high, is_first = low[start], high[np.append(start[1:], len(known))[: len(start)] - 1], ~later[start]
            columns = [pa.array(doc_id[start]), pa.array(low), pa.array(high), pa.array(low, mask=is_first), pa.array(high, mask=is_first)]
            yield pa.RecordBatch.from_arrays(columns, _COLUMNS[:5])

    return spans


def _spans(found: DataFrame, is_later: Column) -> DataFrame:
    """Spans with a copy; those with an earlier one have it as ``later_low`` and ``later_high`` too."""
    later = [F.when(is_later, F.col(c)).alias(f"later_{c}") for c in ("low", "high")]
    return found.select("doc_id", "low", "high", *later)


def repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Where documents hold passages of at least ``min_words`` words that also stand elsewhere.

    Words are separated by ASCII white space and A-Z count as a-z. A copy may stand in another
    document or at another place of the same one.

    Returns a row for each document with such a passage: ``doc_id``, ``n_repeated_words``,
    ``passages`` (merged spans ``low`` to ``high``, in words counted from 0, ``high`` excluded)
    and ``later_copies`` (the parts that also stand earlier, by ``doc_id`` and position, which
    ``drop_repeated_passages`` removes). Null, empty and shorter texts have none. Rows with a
    null ``doc_id`` are not searched, and rows that repeat one count as one document. Other
    columns are ignored.
    """
    if not 2 * RUN <= min_words < len(_WEIGHTS):
        raise ValueError(f"min_words must be from {2 * RUN} to {len(_WEIGHTS) - 1}")
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, position int, low int, high int, run long, around long"
    found = scratch.store(texts.mapInArrow(_anchor_rows(min_words), schema), "anchors")
    place = F.struct("doc_id", "position")
    distinct = found.groupBy("around").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min("run").alias("run"), F.count("*").alias("n")
    )
    distinct = scratch.store(distinct, "distinct")
    copied, least = distinct.where("first != last"), max(COMMON, found.count() // LOOKED_UP)
    common = copied.where(F.col("n") >= least).select("around", "first.*").toArrow()  # at most LOOKED_UP rows
    rare = found
    if len(common):
        rare = found.join(F.broadcast(documents.sparkSession.createDataFrame(common.select(["around"]))), "around", "left_anti")
    copies = _spans(rare.join(copied.where(F.col("n") < least).select("around", "first"), "around"), place != F.col("first"))
    if len(common):
        copies = copies.unionAll(found.mapInArrow(_common_spans(common), copies.schema))
    copies = scratch.store(copies, "copies")
    scratch.drop("anchors")

    repeated = distinct.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    places = distinct.join(repeated, "run").groupBy("first.doc_id").agg(F.collect_set("first.position").alias("positions"))
    places = scratch.store(places, "places")
    suffixes = scratch.store(likely_among(texts, places).join(places, "doc_id").mapInArrow(_suffix_rows(min_words), _SUFFIX), "suffixes")
    scratch.drop("distinct")

    order = ["following", "preceding", "doc_id", "position"]
    compared = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours(min_words), _MATCH)
    matches = scratch.store(compared, "matches")
    scratch.drop("suffixes")

    begin = F.struct("doc_id", "low")
    windows = matches.where("window is not null")
    equal = windows.groupBy("window").agg(F.min(begin).alias("first"), F.max(begin).alias("last")).where("first != last").select("window", "first")
    met = _spans(windows.join(equal, "window"), begin != F.col("first"))
    spans = copies.unionAll(matches.where("window is null").drop("window")).unionAll(met)

    span = F.struct(F.col("low"), F.col("high"))
    later = F.when(F.col("later_high").isNotNull(), F.struct(F.col("later_low").alias("low"), F.col("later_high").alias("high")))
    merged = spans.groupBy("doc_id").agg(_merged(F.collect_set(span)).alias("passages"), _merged(F.collect_set(later)).alias("later_copies"))
    n_words = F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return merged.select("doc_id", n_words.alias("n_repeated_words"), "passages", "later_copies")


def _without_spans(text: bytes, starts: np.ndarray, spans: list[dict]) -> bytes:
    """A text without the given word spans; ``starts`` has where each word begins, and the end."""
    kept, at = [], 0
    for span in spans:
        low, high = (starts[min(span[k], len(starts) - 1)] for k in ("low", "high"))
        kept.append(text[at:low])
        at = high
    return b"".join([*kept, text[at:]])


def _cut(column: str):
    """Remove the word spans in ``column`` from each text, and that column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), NON_SPACE)
            _, offsets = text_bytes(batch.column("text"))
            texts = []
            for row, (text, spans) in enumerate(zip(batch.column("text").to_pylist(), batch.column(column).to_pylist())):
                own = words.starts[words.first[row] : words.first[row + 1]]
                starts = np.append(own, offsets[row + 1]) - offsets[row]
                texts.append(text and _without_spans(text.encode(), starts, spans).decode())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns([column])

    return cut


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` without the later copies of repeated passages.

    Each removed word stands, in a passage of at least ``min_words`` words, in an earlier
    document or earlier in the same one. Documents of which only white space is left are
    removed; all others keep every column.
    """
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    column = "later_copies"
    while column in documents.columns:
        column += "_"
    found = repeated_passages(documents, min_words).where(F.size("later_copies") > 0)
    copies = scratch.store(found.select("doc_id", F.col("later_copies").alias(column)), "copies")
    affected = documents.join(copies, "doc_id").select(*documents.columns, column)
    cut = affected.mapInArrow(_cut(column), documents.schema).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return without(documents, copies, scratch).unionAll(cut)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of 50 words or more in the ``documents`` table."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
