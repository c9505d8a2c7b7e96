"""Groups of near-duplicates against the comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm import corpus
from transit_risk.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups(texts: list[str | None], size: int) -> list[tuple[int, int]]:
    """Size of the shingle set and smallest linked document of each text."""
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def edited(rng: random.Random, words: list[str], n_edits: int) -> str:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "edit" + str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(spark, size):
    rng = random.Random(size)
    texts = list(corpus.ODD_TEXTS)
    for _ in range(25):
        base = corpus.prose(rng, rng.choice([30, 120, 600]))
        n = rng.choice([1, 2, 6])
        texts += [edited(rng, base, rng.choice([0, 0, 1])) for _ in range(n)]
    rng.shuffle(texts)
    found = near_duplicates(corpus.table(spark, texts), size).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    assert [(r.n_shingles, r.component_id) for r in found] == groups(texts, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_many_copies_that_resemble_only_their_original_are_one_group(spark):
    rng = random.Random(11)
    base = corpus.prose(rng, 300)
    texts = [edited(rng, base, 6) for _ in range(1000)]
    texts[617] = " ".join(base)
    original = shingles(texts[617], 4)
    assert all(100 * len(original & s) >= 80 * len(original | s) for s in (shingles(t, 4) for t in texts))
    found = near_duplicates(corpus.table(spark, texts), 4).collect()
    assert [r.doc_id for r in found if r.component_id != 0] == []


@pytest.mark.parametrize("block", [1 << 19, 1 << 16])
def test_no_link_is_lost_among_loosely_similar_copies(spark, monkeypatch, block):
    monkeypatch.setattr("transit_risk.llm.near_duplicates.BLOCK_SHINGLES", block)
    rng = random.Random(12)
    base = corpus.prose(rng, 300)
    texts = [edited(rng, base, 6) for _ in range(500)]
    expected = groups(texts, 4)
    assert 100 < len({root for _, root in expected}) < 480
    found = near_duplicates(corpus.table(spark, texts), 4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == expected


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(corpus.prose(random.Random(1), 100))
    docs = corpus.table(spark, [None, re.sub("[a-z]", lambda m: m[0].upper(), text), text, text + " more", "other words here", ""])
    docs = docs.unionByName(docs.where("doc_id = 4")).unionByName(docs.selectExpr("cast(null as long) doc_id", "text", "n", "band", "root").where("n = 1"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 1, 4, 5]
    assert kept.where("doc_id is null").count() == 2


def test_empty_table(spark):
    assert near_duplicates(corpus.empty(spark)).collect() == []
    assert drop_near_duplicates(corpus.empty(spark)).collect() == []
