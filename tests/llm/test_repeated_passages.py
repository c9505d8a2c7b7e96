"""Repeated passages against a table of all word windows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm import corpus
from transit_risk.llm import repeated_passages as module
from transit_risk.llm.repeated_passages import drop_repeated_passages, repeated_passages

SIZE = 50


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(texts: list[str | None]) -> dict[int, list[int]]:
    """For each document, the words inside windows that occur more than once."""
    places = defaultdict(list)
    for doc, text in enumerate(texts):
        own = [w.lower() for w in words(text)]
        for i in range(len(own) - SIZE + 1):
            places[tuple(own[i : i + SIZE])].append((doc, i))
    covered = defaultdict(set)
    for found in places.values():
        for doc, i in found if len(found) > 1 else ():
            covered[doc] |= set(range(i, i + SIZE))
    return {doc: sorted(covered[doc]) for doc in covered}


def with_passages(rng: random.Random, n: int) -> list[str | None]:
    passages = [corpus.prose(rng, k) for k in (49, 50, 51, 70, 200, 900)]
    texts = list(corpus.ODD_TEXTS)
    for _ in range(n):
        text = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            start = rng.choice([0, 0, rng.randrange(len(passage))])
            text += [*corpus.prose(rng, rng.randrange(60)), *passage[start:]]
        texts.append(rng.choice([" ", "\n", "  "]).join(text + corpus.prose(rng, 30)))
    return texts


def spans_as_words(spans) -> list[int]:
    return [i for s in spans for i in range(s.low, s.high)]


@pytest.mark.parametrize("common", [2, 12, module.COMMON])
def test_spans_equal_repeated_windows(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON", common)
    texts = with_passages(random.Random(5), 120)
    found = repeated_passages(corpus.table(spark, texts)).collect()
    assert {r.doc_id: spans_as_words(r.passages) for r in found} == repeated(texts)
    assert all(r.n_repeated_words == len(spans_as_words(r.passages)) for r in found)


def test_passage_around_a_phrase_that_many_documents_share(spark):
    """The phrase alone is too short to count; only two documents repeat the words around it."""
    rng = random.Random(11)
    phrase = corpus.prose(rng, 30)
    texts = [" ".join([*corpus.prose(rng, 40), *phrase, *corpus.prose(rng, 40)]) for _ in range(400)]
    for cut in (0, 5, 10, 15, 20):
        shared = [*corpus.prose(rng, cut), *phrase, *corpus.prose(rng, 20 - cut)]
        texts += [" ".join([*corpus.prose(rng, 40), *shared, *corpus.prose(rng, 40)]) for _ in range(2)]
    found = repeated_passages(corpus.table(spark, texts)).collect()
    assert {r.doc_id: spans_as_words(r.passages) for r in found} == repeated(texts)


@pytest.mark.parametrize("common", [5, module.COMMON])
def test_later_copies_go_and_the_first_stays(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON", common)
    texts = with_passages(random.Random(6), 60)
    docs = corpus.table(spark, texts)
    cut = drop_repeated_passages(docs)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert all(left[i] == t for i, t in enumerate(texts[:6]))
    assert repeated([left.get(i) for i in range(len(texts))]) == {}
    windows = {tuple(w[i : i + SIZE]) for t in left.values() for w in [words(t)] for i in range(len(w) - SIZE + 1)}
    first = words(next(t for i, t in enumerate(texts) if i in repeated(texts)))
    assert tuple(first[:SIZE]) in windows


def test_empty_table(spark):
    assert repeated_passages(corpus.empty(spark)).collect() == []
    assert drop_repeated_passages(corpus.empty(spark)).collect() == []
