"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm import corpus
from transit_risk.llm.periodic_runs import find_runs, periodic_runs, run_report


def brute_force(words: list[str], min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    runs, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            smaller = any(s <= start and start + period < end <= s + size and period % p == 0 for s, size, p in runs)
            if end - start >= max(min_words, min_repeats * period) and not smaller:
                runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Texts with planted, nested and touching runs of many periods."""
    texts: list[str | None] = [*corpus.ODD_TEXTS, "a " * 3000, "A a " * 9, "x y " * 4 + "x", "a a a a a b " * 5]
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            unit = [rng.choice("abC") for _ in range(rng.randint(1, 40))]
            words += corpus.prose(rng, rng.randint(0, 9)) + (unit * 12)[: int(len(unit) * rng.uniform(1, 9))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + [" ".join(rng.choice("ab") for _ in range(400)) for _ in range(30)]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts(random.Random(5))
    found = periodic_runs(corpus.table(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = brute_force(words)
        assert [tuple(r) for r in row.runs] == expected
        assert (row.n_words, row.collapsed) == (len(words), collapsed(words, expected))


@pytest.mark.parametrize("min_words, min_repeats", [(2, 2), (6, 2), (3, 3), (20, 5)])
def test_other_thresholds(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randint(1, 120))]
        marked = np.array([2, *(ord(w) for w in words), 3], np.uint64)
        found = find_runs(marked, len(words), min_words, min_repeats)
        assert sorted((s - 1, n, p) for s, n, p in found) == sorted(brute_force(words, min_words, min_repeats))


def test_report(spark):
    texts = ["go on go on go on go on stop", "one two three", None]
    one, none, null = run_report(corpus.table(spark, texts)).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (0, 1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("go on stop"))
    assert tuple(none) == (1, 0, None, None, None, None, sha(""), sha("one two three"))
    assert tuple(null) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_no_documents(spark):
    assert run_report(corpus.empty(spark)).collect() == []
