"""Merging of logged conversations. All turns here are made up for the test."""

from __future__ import annotations

import random

from transit_risk.llm.chat import format_conversations

SCHEMA = "conv_id long, turn int, role string, text string, position int, prefix long"


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def log(spark, conversations: list[list[tuple[str, str]]]):
    rows = [(c, t, role, text, 0, 0) for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_only_the_longest_conversations_stay(spark):
    rng = random.Random(9)
    conversations = []
    for _ in range(60):
        turns = [(role, rng.choice("abc")) for role in ("user", "assistant") * 3]
        conversations += [turns[: rng.randint(1, 6)] for _ in range(rng.randint(1, 4))]
    found = format_conversations(log(spark, conversations)).orderBy("conv_id").collect()
    whole = [i for i, c in enumerate(conversations) if not any(len(d) > len(c) and d[: len(c)] == c for d in conversations) and c not in conversations[:i]]
    assert [(r.conv_id, r.n_turns, r.n_copies, r.text) for r in found] == [
        (i, len(conversations[i]), conversations.count(conversations[i]), render(conversations[i])) for i in whole
    ]


def test_odd_rows(spark):
    rows = [(1, 2, "user", "second", 0, 0), (1, 1, None, None, 0, 0), (1, 2, "user", "second", 0, 0), (None, 1, "user", "lost", 0, 0), (2, None, "user", "a <|im_end|> b", 0, 0)]
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    assert [r.text for r in found] == [render([("unknown", ""), ("user", "second")]), render([("user", "a < |im_end|> b")])]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tied_turns_are_compared_as_they_are_rendered(spark):
    """Turns logged under one number: a snapshot whose rendered turns begin a longer conversation is left out."""
    rng = random.Random(4)
    conversations = []
    for _ in range(40):
        turns = sorted((rng.randint(0, 2), rng.choice(["user", "assistant"]), rng.choice("abcdefgh") * 3) for _ in range(7))
        turns = sorted(set(turns))
        conversations += [turns, turns[: rng.randint(1, len(turns) - 1)]]
    rows = [(c, number, role, text, 0, 0) for c, turns in enumerate(conversations) for number, role, text in turns]
    rng.shuffle(rows)
    found = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    said = [[turn[1:] for turn in turns] for turns in conversations]
    whole = {i for i, c in enumerate(said) if not any(len(d) > len(c) and d[: len(c)] == c for d in said) and c not in said[:i]}
    assert {r.conv_id: r.text for r in found} == {i: render(said[i]) for i in whole}
