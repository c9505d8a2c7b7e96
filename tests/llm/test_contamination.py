"""Benchmark phrases in documents against a plain search."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from transit_risk.llm import contamination
from transit_risk.llm.words import ALPHANUMERIC, split_words


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text: str | None, items: list[tuple[str, str | None]]) -> tuple:
    own = words(text)
    hit, found = set(), set()
    for name, item in items:
        wanted = words(item)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(own) - size + 1) if size else ():
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def made_up(rng: random.Random) -> tuple[list, list]:
    items = [(f"item-{i}", " ".join(corpus.prose(rng, rng.choice([3, 12, 13, 14, 60])))) for i in range(40)]
    items += [("null", None), ("none", "?!"), ("again", items[3][1]), ("item-9", items[4][1]), ("loop", "ka lo " * 20)]
    texts = list(corpus.ODD_TEXTS) + ["ka, lo; " * 30, items[0][1].upper(), items[1][1].replace(" ", " - ")]
    for _ in range(80):
        text = corpus.prose(rng, rng.choice([5, 50, 900]))
        for _ in range(rng.choice([0, 1, 3])):
            item = items[rng.randrange(40)][1].split()
            start = rng.randrange(len(item))
            text[rng.randrange(len(text)) :] = item[start : start + rng.choice([12, 13, 30])] + corpus.prose(rng, 20)
        texts.append(" ".join(text))
    return items, texts


@pytest.mark.parametrize("block, candidates", [(500_000, 1 << 20), (500_000, 50), (100, 7)])
def test_hits_equal_plain_search(spark, monkeypatch, block, candidates):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
    monkeypatch.setattr(contamination, "CANDIDATES", candidates)
    items, texts = made_up(random.Random(7))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.contamination(corpus.table(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found] == [searched(t, items) for t in texts]


def test_proximity_matches(spark):
    item = corpus.prose(random.Random(3), 13)
    benchmark = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    swapped = " ".join([*item[:5], item[6], item[5], *item[7:]])
    found = contamination.find_phrases(corpus.table(spark, [" ".join(item), swapped, "x " * 20]), benchmark).orderBy("doc_id").collect()
    assert [(r["items"], r.near_items) for r in found] == [(["a"], []), ([], ["a"]), ([], [])]


def test_items_without_an_id_have_hits_but_no_name(spark):
    item = " ".join(corpus.prose(random.Random(4), 30))
    benchmark = spark.createDataFrame([(None, item)], "item_id string, text string")
    (found,) = contamination.contamination(corpus.table(spark, [item]), benchmark).collect()
    assert (found.n_hit, found.n_items, found.contaminated, found.n_near_items) == (30, 0, True, 0)


def test_contaminated_documents_go_and_empty_tables_work(spark):
    item = " ".join(corpus.prose(random.Random(3), 30))
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    docs = corpus.table(spark, [item, None, "clean text", item + " word" * 1000])
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert contamination.drop_contaminated(corpus.empty(spark), benchmark).count() == 0


def test_repeated_words_make_one_phrase():
    """So the places compared grow with the text, not with the text times the item."""
    word = np.full(1000, 7, np.uint64)
    ((phrases, first, owners),) = contamination.Phrases([("a", word), ("b", word[:500])], 13).groups
    assert len(phrases) == 1 and first.tolist() == [0, 2] and owners.tolist() == [0, 1]


def test_a_task_holds_few_times_the_text_it_searches():
    text = "some words of a plain text " * 400
    phrase = split_words(pa.array(["a phrase that no text has"]), ALPHANUMERIC).hashes
    block = SimpleNamespace(value=contamination.Phrases([("a", phrase)], 13))
    batch = pa.RecordBatch.from_pydict({"row": range(800), "doc_id": range(800), "text": [text] * 800})
    tracemalloc.start()
    try:
        n_rows = sum(found.num_rows for found in contamination._search(block, 1)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_rows == 800 and peak < 6 * batch.nbytes
