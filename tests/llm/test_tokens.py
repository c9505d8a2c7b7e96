"""Token counts and token ids against the libraries that the vocabulary files are made for."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm import corpus
from transit_risk.llm import byte_bpe
from transit_risk.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    alphabet = ["a", "B", "é", "é", "Σ", "ς", "İ", "ß", "ﬁ", "한", "漢", "字", "😀", "‍", "̀", "'s", "'LL", "’", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "7", "٣", "½", ".", "_", "<|endoftext|>", "<|startoftext|>", "</w>", "\0"]
    noise = ["".join(rng.choices(alphabet, k=rng.choice([3, 20, 200]))) for _ in range(300)]
    return corpus.ODD_TEXTS + noise + [" ".join(corpus.prose(rng, 3000)), "ab" * 20_000, "\n" * 700, "!" * 900]


def test_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = token_counts(corpus.table(spark, texts), path, limit=100).orderBy("doc_id").collect()
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in found] == expected
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in found] == [n > 100 for n in expected]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    path = byte_bpe.multilingual_ranks()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = corpus.table(spark, texts)
    encoded = byte_bpe.encode(docs, path)
    expected = [library.encode_ordinary(t or "") for t in texts]
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == expected
    assert [bytes(r.data) for r in byte_bpe.decode(encoded, path).orderBy("doc_id").collect()] == [(t or "").encode() for t in texts]
    digests = byte_bpe.token_digests(docs, path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in digests] == list(map(len, expected))
    assert [r.ids_sha256 for r in digests] == [hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in expected]
    assert [r.decoded_sha256 for r in digests] == [hashlib.sha256((t or "").encode()).hexdigest() for t in texts]


def test_empty_table(spark):
    path = byte_bpe.multilingual_ranks()
    assert byte_bpe.encode(corpus.empty(spark), path).count() == 0
    assert token_counts(corpus.empty(spark), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
