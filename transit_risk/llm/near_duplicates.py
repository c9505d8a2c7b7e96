"""Near-duplicate documents by MinHash with one permutation.

A document is its set of distinct word shingles. One hash function deals the shingles to
``BINS`` bins and the smallest hash of each bin is kept; an empty bin borrows from a filled one
chosen at random by the bin's own fixed order (optimal densification), so similar sets keep
agreeing bins. ``ROWS`` neighbouring bins make a band, and documents that agree on a whole band
meet in a bucket.

In a bucket, documents are compared with two centres instead of with each other (a star), so
the number of pairs stays below twice the number of bucket entries however large a group of
copies is. One centre is the member with the most company in all its buckets: edited copies of
one text resemble that text more than each other, so it is the one that meets them all. The
other is drawn anew in each bucket, so members of a loose group are compared with many different
documents. Each candidate pair is then decided on the full shingle sets. Documents with equal
sets are merged beforehand and take part once.

The stars join nearly all copies. Members of a bucket that are still in different groups are
then compared on their full sets inside tasks, a bounded block of documents against another, and
only the groups found in each pair of blocks come out. So no link between documents that share a
bucket is lost, and no list of all pairs arises. Members of the bucket's largest group need no
comparison with each other, so the work grows with the members outside it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.llm.components import components
from transit_risk.llm.scratch import Scratch, likely_among, without
from transit_risk.llm.words import NON_SPACE, SMALL_SLICE_BYTES, mix, run_hashes, slices, split_words
from transit_risk.sources.tables import read_table

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
#: Shingles compared at once in a task; a document counts as ``_LEAST`` shingles at least.
BLOCK_SHINGLES, _LEAST = 1 << 19, 1 << 10
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_ORDER = mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)).reshape(BINS, BINS)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; fewer words than ``size`` make one shingle."""
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a sorted, non-empty shingle set, empty bins densified."""
    at = np.searchsorted(shingles, _EDGES)
    filled = np.diff(at, append=len(shingles)) > 0
    bins = np.where(filled, np.arange(BINS), 0)
    if not filled.all():
        donors, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        bins[empty] = donors[_ORDER[empty][:, donors].argmin(axis=1)]
    return shingles[at[bins]]


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; the same bins in another band give another key."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in signed.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), NON_SPACE)
            sets = [shingle_set(words.hashes[a:b], size) for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([band_keys(signature(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_digest", "bands"],
            )

    return sketch


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            words = split_words(batch.column("text"), NON_SPACE)
            sets = [shingle_set(words.hashes[a:b], size).view(np.int64) for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return full


def _with_company(sketches: DataFrame) -> DataFrame:
    """The documents that share a bucket, with the sizes of their shared buckets added up as ``company``."""
    entries = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    company = entries.join(shared, "band").groupBy("doc_id").agg(F.sum("n").alias("company"))
    return sketches.select("doc_id", "n_shingles", "bands").join(company, "doc_id")


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Star-shaped candidate pairs ``(a, b)`` of documents that share a bucket and whose set sizes allow a link."""
    member = F.struct("doc_id", "n_shingles")
    entries = shared.select("doc_id", "n_shingles", "company", F.explode("bands").alias("bucket"))
    centres = (
        entries.groupBy("bucket")
        .agg(
            F.max(F.struct("company", F.xxhash64("doc_id").alias("h"), member.alias("m"))).alias("common"),
            F.min(F.struct(F.xxhash64("doc_id", "bucket").alias("h"), member.alias("m"))).alias("own"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .select("bucket", F.explode(F.array_distinct(F.array("common.m", "own.m"))).alias("centre"))
    )
    small, large = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    return (
        entries.join(centres, "bucket")
        .where((F.col("doc_id") != F.col("centre.doc_id")) & (small * 100 >= large * percent))
        .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
        .distinct()
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
        .select("a", "b")
    )


def _open_buckets(entries: DataFrame) -> DataFrame:
    """The buckets whose members are in different groups, with the numbers of blocks to compare.

    ``main`` is the largest group of the bucket. Its members are dealt to ``main_blocks`` and the
    others to ``other_blocks``; a bucket that fits into one block has only that. Of buckets
    with the same members one is enough, and the stars compared all members of a pair.
    """
    groups = entries.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    total, largest = F.sum("weight").alias("total"), F.max(F.struct("weight", "root")).alias("largest")
    buckets = groups.groupBy("bucket").agg(total, largest, F.sum("n").alias("n"), F.bit_xor("members").alias("members"), F.count("*").alias("n_groups"))
    one_each = buckets.where("n_groups > 1 and n > 2").groupBy("members", "n").agg(F.min(F.struct("bucket", "largest", "total")).alias("of")).select("of.*")
    fits = F.col("total") <= BLOCK_SHINGLES
    others = F.ceil((F.col("total") - F.col("largest.weight")) / BLOCK_SHINGLES)
    return one_each.select(
        "bucket",
        F.col("largest.root").alias("main"),
        F.when(fits, 1).otherwise(others).alias("other_blocks"),
        F.when(fits, 0).otherwise(F.ceil(F.col("largest.weight") / BLOCK_SHINGLES)).alias("main_blocks"),
    )


def _block_groups(percent: int):
    def groups(table: pa.Table) -> pa.Table:
        """The groups that similar sets form among the documents of two blocks, as links to one member each."""
        ids, sets = table.column("doc_id").to_numpy(), table.column("shingles").combine_chunks()
        sizes = sets.value_lengths().to_numpy()
        _, shingle, found = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        column = np.where(found > 1, np.cumsum(found > 1) - 1, -1)[shingle]
        order = np.argsort(column, kind="stable")
        row, column = np.repeat(np.arange(len(ids)), sizes)[order], column[order]
        common, width = np.zeros((len(ids), len(ids)), np.float32), max(1, (1 << 21) // len(ids))
        for start in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [start, start + width])
            holds = np.zeros((len(ids), width), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            common += holds @ holds.T
        common = common.astype(np.int64)
        similar = common * 100 >= (np.add.outer(sizes, sizes).astype(np.int64) - common) * percent
        np.fill_diagonal(similar, True)
        first = np.arange(len(ids))
        while (lower := np.where(similar, first, len(ids)).min(axis=1)).tolist() != first.tolist():
            first = lower
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return groups


def _remaining_links(shared: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` between members of a bucket that are in different groups so far."""
    grouped = shared.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    weight = F.greatest("n_shingles", F.lit(_LEAST)).alias("weight")
    entries = grouped.select("doc_id", "root", weight, F.explode("bands").alias("bucket"))
    buckets = scratch.store(_open_buckets(entries), "buckets")
    deal = F.xxhash64("doc_id")
    main = (F.col("root") == F.col("main")) & (F.col("main_blocks") > 0)
    block = F.when(main, F.col("other_blocks") + F.pmod(deal, "main_blocks")).otherwise(F.pmod(deal, "other_blocks"))
    # A pair of blocks is compared unless both hold the main group only.
    met = F.sequence(F.lit(0).cast("long"), F.when(main, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("main_blocks")) - 1)
    dealt = entries.join(buckets, "bucket").select("doc_id", "bucket", block.alias("block"), F.explode(met).alias("other"))
    blocks = dealt.select("doc_id", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return blocks.join(sets, "doc_id").groupBy("bucket", "low", "high").applyInArrow(_block_groups(percent), "a long, b long")


def _groups(sketches: DataFrame, texts: DataFrame, shingle_words: int, percent: int, scratch: Scratch) -> DataFrame:
    """Each linked document as ``node`` with the smallest of its group as ``root``, without the roots themselves."""
    shared = scratch.store(_with_company(sketches), "shared")
    ids = shared.select("doc_id").distinct()
    full = likely_among(texts, ids).join(ids, "doc_id").mapInArrow(_full_sets(shingle_words), "doc_id long, shingles array<long>")
    sets = scratch.store(full, "sets")
    roots = components(_linked(_candidates(shared, percent), sets, percent), scratch)
    remaining = scratch.store(_remaining_links(shared, roots, sets, percent, scratch), "remaining")
    scratch.drop("sets")
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(remaining), scratch)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    Two documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a group is everything reachable over links.
    Words are separated by ASCII white space and A-Z count as a-z.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept`` (``doc_id`` is that one).
    A text that is null or has no words has an empty set and is linked with nothing; one with
    fewer words than a shingle has its whole sequence as the only one. Rows with a null
    ``doc_id`` are kept, with a null ``component_id``; rows that repeat a ``doc_id`` count as
    one document. Other columns of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_digest binary, bands array<long>"
    sketches = scratch.store(texts.mapInArrow(_sketches(shingle_words), schema), "sketches")

    equal_sets = sketches.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("same_as"), F.count("*").alias("n"))
    same = scratch.store(equal_sets.where("n > 1 and same_as is not null").select("set_digest", "same_as"), "same")
    members = sketches.select("doc_id", "n_shingles", "set_digest").join(same, "set_digest", "left")
    copies = members.where("same_as != doc_id").select("doc_id").distinct()
    single = sketches.where("doc_id is not null and n_shingles > 0").join(copies, "doc_id", "left_anti")
    roots = _groups(single, texts, shingle_words, percent, scratch)

    class_id = F.coalesce("same_as", "doc_id")
    component = F.coalesce("root", "class_id")
    return (
        members.withColumn("class_id", class_id)
        .join(roots.select(F.col("node").alias("class_id"), "root"), "class_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document left of each group, the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays; all rows with a null ``doc_id`` stay.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    kept = without(documents, near_duplicates(documents, shingle_words, percent).where("not kept"), scratch)
    repeated = scratch.store(documents.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    return without(kept, repeated, scratch).unionAll(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, over shingles of four words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4)
