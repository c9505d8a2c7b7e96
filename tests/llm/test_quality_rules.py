"""Text statistics of the quality rules against plain Python."""

from __future__ import annotations

import random
import re

from tests.llm import corpus
from transit_risk.llm.quality_rules import quality_rules


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_equal_plain_python(spark):
    rng = random.Random(4)
    texts = list(corpus.ODD_TEXTS) + ["😀 # * $ % & | < >" * 3, "a b\n\n a b\na b\n\x0b\n", "same " * 100]
    for _ in range(60):
        part = corpus.prose(rng, rng.choice([7, 8, 9, 40]))
        texts.append(rng.choice([" ", "\n"]).join([*part, *corpus.prose(rng, rng.randrange(80)), *part, *part[: rng.randrange(9)]]))
    found = quality_rules(corpus.table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found] == list(map(statistics, texts))
    assert not any(r.kept and (r.base_failed or r.failed_rules) for r in found)


def test_each_rule_names_what_it_rejects(spark):
    prose = "The river of the old town is wide and it runs to the sea with many boats that wait for the tide {}".format
    texts = [prose(i) for i in ("today", "# " * 9, "! " * 9)] + ["qwrt " * 3 + " ".join(corpus.prose(random.Random(1), 40)), "\n".join([prose("")] * 3)]
    found = quality_rules(corpus.table(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in found] == [True, False, False, False, False]
    assert ["symbols" in found[1].failed_rules, "exclamations" in found[2].failed_rules, "stop_words" in found[3].failed_rules] == [True] * 3


def test_empty_table(spark):
    assert quality_rules(corpus.empty(spark)).collect() == []
