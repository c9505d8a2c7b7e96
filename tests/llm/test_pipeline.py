"""The corpus pipeline over a small made-up folder of tables with planted copies, passages and benchmark texts."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm import corpus
from transit_risk.llm import byte_bpe

SENTENCES = "The town lies on a wide river and people walk there. Old houses stand by the market and the school. "
EMPTY_TABLE = {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}


def store(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: SENTENCES + " ".join(corpus.prose(rng, n))
    clean = [prose(rng.randint(80, 200)) for _ in range(120)]
    passage, question = " ".join(corpus.prose(rng, 70)), " ".join(corpus.prose(rng, 30))
    planted = {
        "poor": ["$$$ !!! 777 ### " * rng.randint(5, 40) for _ in range(60)],
        "copy": [clean[0] + " extra", clean[1].replace(" ", "\n")],
        "passage": [f"{prose(60)} {passage} {prose(60)}" for _ in range(2)],
        "benchmark": [f"{prose(20)} {question}"],
    }
    texts, kind = list(clean), ["clean"] * len(clean)
    for name, some in planted.items():
        texts += some
        kind += [name] * len(some)
    folder = str(tmp_path)
    documents = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    store(spark, folder, "documents", documents, "doc_id long, text string, lang string, source string, n_chars long")
    store(spark, folder, "labels", [(i, int(k != "poor"), 0) for i, k in enumerate(kind)], EMPTY_TABLE["labels"])
    store(spark, folder, "benchmark", [(1, question)], EMPTY_TABLE["benchmark"])

    tokens = corpus_pipeline.run(spark, folder)
    left = {r.doc_id: r.data.decode() for r in byte_bpe.decode(tokens, byte_bpe.multilingual_ranks()).collect()}
    passages = [i for i, k in enumerate(kind) if k == "passage"]
    assert set(left) == {i for i, k in enumerate(kind) if k == "clean"} | set(passages)
    assert all(left[i] == text for i, text in enumerate(clean))
    assert left[passages[0]] == texts[passages[0]] and passage not in left[passages[1]]


def test_empty_tables(spark, tmp_path):
    store(spark, str(tmp_path), "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    for name, schema in EMPTY_TABLE.items():
        store(spark, str(tmp_path), name, [], schema)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
