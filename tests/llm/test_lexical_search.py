"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm import corpus
from transit_risk.llm import lexical_search
from transit_risk.llm.lexical_search import Best, visit


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c < "\x80" else c for c in t) for t in found]


def brute_force(texts: list[str | None], query: str | None, k: int) -> list[tuple[int, int]]:
    counted = [Counter(terms(t)) for t in texts]
    n_all, length = sum(1 for c in counted if c), sum(c.total() for c in counted)
    scores = []
    for doc_id, own in enumerate(counted):
        score = 0
        for term in terms(query):
            df = sum(term in c for c in counted)
            weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
            m = 75 + 25 * own.total() * n_all // length
            score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * m))
        scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:k] if score < 0]


def made_up_texts(rng: random.Random, n: int) -> list[str | None]:
    texts = [" ".join(corpus.prose(rng, rng.randint(1, 60))) for _ in range(n)]
    return [*corpus.ODD_TEXTS, *texts, *texts[:30], *[texts[0]] * 40]


def test_ranks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP_CHARS", 300)
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 1500)
    rng = random.Random(2)
    texts = made_up_texts(rng, 300)
    queries = [*corpus.ODD_TEXTS, *(" ".join(corpus.prose(rng, rng.randint(1, 30))) for _ in range(25)), "KAno kano, kano!"]
    items = spark.createDataFrame([(i, q, 0) for i, q in enumerate(queries)], "item_id long, text string, score int")
    found = lexical_search.lexical_search(corpus.table(spark, texts), items, k=7).orderBy("item_id", "rank").collect()
    expected = [(i, rank, *hit) for i, q in enumerate(queries) for rank, hit in enumerate(brute_force(texts, q, 7), 1)]
    assert [tuple(r) for r in found] == expected


def test_bounds_leave_out_poor_documents_only():
    rng = np.random.default_rng(1)
    vectors = np.zeros((3000, 40))
    vectors[np.arange(3000), rng.integers(0, 40, 3000)] = rng.integers(1, 1000, 3000)
    weights = np.eye(40)[:5] * 1000
    best = Best(5, 3)
    scored = visit(vectors, np.arange(3000), weights, best)
    scores = (weights @ vectors.T).astype(int)
    assert best.ids.tolist() == [np.lexsort((np.arange(3000), -row))[:3].tolist() for row in scores]
    assert scored < scores.size / 2


def test_nothing_to_find(spark):
    items = spark.createDataFrame([(1, "one two"), (2, None)], "item_id long, text string")
    assert lexical_search.lexical_search(corpus.empty(spark), items).collect() == []
    assert lexical_search.lexical_search(corpus.table(spark, ["one"]), items.where("false")).collect() == []
    assert lexical_search.lexical_search(corpus.table(spark, [None, " "]), items).collect() == []
