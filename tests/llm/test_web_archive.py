"""Archives of made-up pages, written and read back."""

from __future__ import annotations

import gzip
import hashlib
import random
import uuid
from collections import Counter

import pytest

from tests.llm import corpus
from transit_risk.llm.web_archive import parse_records, read_archive, write_archive
from transit_risk.sources.warehouse import shared_folder

SCHEMA = "page_id long, url string, html string, size int"


def pages() -> list[tuple]:
    rng = random.Random(8)
    bodies = [None, "", "short", "é" * 49, "é" * 50, "a\r\n\r\nb" * 30, "WARC/1.1\r\n" * 30, *(" ".join(corpus.prose(rng, 400)) for _ in range(20))]
    return [(i * 7 - 20, rng.choice([None, f"http://example.org/{i} é"]), rng.choice(bodies), i) for i in range(200)]


def expected(rows: list[tuple]) -> list[tuple]:
    out, first = [], {}
    for page_id, _, html, _ in sorted(rows):
        data = (html or "").encode()
        before = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        again = before != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", before if again else None))
    return out


@pytest.fixture
def folder(spark) -> str:
    return f"{shared_folder(spark)}/test-archive-{uuid.uuid4().hex}"


@pytest.mark.parametrize("roll_bytes", [32 << 20, 3000])
def test_round_trip(spark, folder, roll_bytes):
    rows = pages()
    write_archive(spark.createDataFrame(rows, SCHEMA).repartition(5), folder, roll_bytes)
    assert [tuple(r) for r in read_archive(spark, folder).orderBy("page_id").collect()] == expected(rows)
    files = {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect()}
    assert (len(files) > 1) == (roll_bytes == 3000)
    ids = [h["WARC-Record-ID"] for name in sorted(files) for h, _ in parse_records(files[name])]
    assert ids == [f"<urn:page:{r[0]}>" for r in sorted(rows)]
    listed = {r.name: r.sha256 for r in spark.read.json(f"{folder}/manifest").collect()}
    assert listed == {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files.values())


def test_same_pages_give_the_same_files(spark, folder):
    table = spark.createDataFrame(pages(), SCHEMA)
    write_archive(table.repartition(7), f"{folder}-a", 3000)
    write_archive(table.coalesce(1), f"{folder}-b", 3000)
    manifests = [sorted(map(tuple, spark.read.json(f"{folder}-{x}/manifest").collect())) for x in "ab"]
    assert manifests[0] == manifests[1]


def test_null_and_repeated_page_ids(spark, folder):
    text = "some page " * 20
    write_archive(spark.createDataFrame([(None, None, text, 1), (5, "u", text, 1), (5, "u", text, 1), (6, "u", text, 1)], SCHEMA), folder)
    found = sorted(((r.page_id, r.record_type, r.refers_to) for r in read_archive(spark, folder).collect()), key=str)
    assert found == [(5, "response", None), (5, "response", None), (6, "revisit", 5), (None, "response", None)]


def test_pages_with_one_id_or_none_fill_several_files(spark, folder):
    rng = random.Random(9)
    bodies = [" ".join(corpus.prose(rng, 400)) for _ in range(60)]
    rows = [(page_id, None, html, 1) for page_id in (None, 5) for html in bodies + bodies[:1] * 60] + [(6, None, bodies[0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    write_archive(table.repartition(7), f"{folder}-a", 10_000)
    write_archive(table.coalesce(1), f"{folder}-b", 10_000)
    manifests = [sorted(map(tuple, spark.read.json(f"{folder}-{x}/manifest").collect())) for x in "ab"]
    assert manifests[0] == manifests[1]
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{folder}-a/*.warc.gz").select("length").collect()]
    assert max(sizes) < 40_000 < sum(sizes) / 4
    found = Counter((r.page_id, r.payload_digest, r.record_type) for r in read_archive(spark, f"{folder}-a").collect())
    kinds = {None: "response", 5: "response", 6: "revisit"}
    assert found == Counter((i, hashlib.sha256(html.encode()).hexdigest(), kinds[i]) for i, _, html, _ in rows)


def test_no_pages_and_an_existing_folder(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    write_archive(none, folder)
    assert read_archive(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(none, folder)
