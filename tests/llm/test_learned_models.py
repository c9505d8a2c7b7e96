"""Held-out accuracy of the quality and language models, and their odd rows."""

from __future__ import annotations

import bisect
import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm import corpus
from transit_risk.llm import languages, quality_model
from transit_risk.sources.tables import read_table


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    found = quality_model.run_quality_scores(spark, sf001).collect()
    assert len(found) == read_table(spark, sf001, "documents").count()
    assert all(r.held_out == (remainder(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    judged = [(r.predicted, labels[r.doc_id]) for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(p == q for p, q in judged) >= 0.9 * len(judged) > 0


def test_language_of_held_out_documents(spark, sf001):
    known = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    found = languages.run_languages(spark, sf001).collect()
    assert len(found) == len(known)
    judged = [(r.lang_pred, known[r.doc_id]) for r in found if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert sum(p == q for p, q in judged) >= 0.95 * len(judged) > 0


def test_quality_model_without_labels_and_odd_texts(spark):
    docs = corpus.table(spark, corpus.ODD_TEXTS)
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = quality_model.quality_scores(docs, model)
    assert scored.columns == [*docs.columns, "quality_score"]
    assert {r.quality_score for r in scored.collect()} == {0.5}
    assert quality_model.drop_poor(corpus.empty(spark), model).collect() == []


def test_poor_documents_go(spark):
    good = ["The town lies on a wide river and people walk there. " * (i + 1) for i in range(30)]
    poor = ["$$$ !!! 777 ### " * (i + 1) for i in range(30)]
    docs = corpus.table(spark, good + poor + [None])
    model = quality_model.train(docs, docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") < 30).cast("int").alias("quality")))
    kept = {r.doc_id for r in quality_model.drop_poor(docs, model).collect()}
    assert set(range(30)) <= kept and not kept & set(range(30, 60))


def test_languages_of_odd_texts(spark):
    docs = corpus.table(spark, [*corpus.ODD_TEXTS, "123 456"])
    lang = F.when(F.col("doc_id") % 2 == 0, "a").when(F.col("doc_id") != 5, "b")
    found = languages.identify(docs, languages.train(docs.withColumn("lang", lang))).orderBy("doc_id").collect()
    unknown = [0, 1, 2, 8, 11, 12]
    assert [r.doc_id for r in found if r.lang_pred == "und"] == unknown
    assert all(r.score == 0 and not r.accepted for r in found if r.doc_id in unknown)
    nothing = languages.train(corpus.empty(spark).withColumn("lang", F.lit("a")))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_text_unlike_every_language_is_not_accepted(spark):
    rows = [(i, f"the old house by the river number {i} stands in the town and the people like it", "en") for i in range(40)]
    rows += [(100 + i, f"das alte haus am fluss nummer {i} steht in der stadt und die leute mögen es", "de") for i in range(40)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = languages.identify(corpus.table(spark, ["the house in the town by the old river and the people stands", "zxq vkj pqx wzx " * 9]), model)
    near, far = found.orderBy("doc_id").collect()
    assert near.lang_pred == "en" and near.score > far.score and not far.accepted


def test_quality_scores_equal_plain_table_lookups():
    rng = np.random.default_rng(5)
    features = rng.normal(0, 1, (400, len(quality_model.FEATURES)))
    model = quality_model.AdditiveModel(features, (features[:, 0] * features[:, 1] + features[:, 2] > 0).astype(float))
    for row, score in zip(features[:50], model.score(features[:50])):
        bins = [bisect.bisect_right(edges.tolist(), value) for edges, value in zip(model._edges, row)]
        total = model._base + sum(table[b] for table, b in zip(model._tables, bins))
        total += sum(table[bins[i]][bins[j]] for (i, j), table in model._pairs.items())
        assert math.isclose(score, 1 / (1 + math.exp(-total)), rel_tol=1e-9)


def plain_terms(text: str) -> Counter:
    """Hashed runs of three bytes, in which ASCII letters are lower-cased and other ASCII characters are spaces."""
    folded = [b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in text.encode()]
    runs = [a | b << 8 | c << 16 for a, b, c in zip(folded, folded[1:], folded[2:])]
    return Counter((run * 2654435761 % 2**32) >> 21 for run in runs)


def test_languages_equal_plain_cosines(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(corpus.WORDS[i % 2 :: 2]) for _ in range(rng.randint(3, 40))) for i in range(80)]
    docs = corpus.table(spark, texts)
    model = languages.train(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b")))
    for row in languages.identify(docs, model).collect():
        vector = {term: math.log1p(n) * float(model.weights[term]) for term, n in plain_terms(texts[row.doc_id]).items()}
        length = math.sqrt(sum(v * v for v in vector.values()))
        cosines = [sum(v * float(centre[term]) for term, v in vector.items()) / length for centre in model.vectors]
        assert math.isclose(row.score, max(cosines), abs_tol=1e-5)
        assert row.lang_pred in {name for name, c in zip(model.languages, cosines) if c > max(cosines) - 1e-5}
