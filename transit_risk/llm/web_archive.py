"""Writing web pages as WARC archives, and reading them back.

Records are sorted by page id and rolled into files by compressed size. File numbers follow
from running totals over all pages, so the same pages give the same files, byte for byte,
however many tasks or retries it takes. Every record is a gzip member of its own, as archive
tools expect. Records that share a page id, or have none, can fill more than one file: they are
dealt to parts by their content, and the further parts follow the block of neighbouring ids.

Files are written by Spark's own writer, which works on every file system that Spark reaches
and publishes only the output of tasks that finished. They first lie under a temporary name.
The archive is complete once they have their final names and a manifest lists them; readers
open only what the manifest lists.

A payload that occurs before, under a smaller page id, is not stored again: its record is a
``revisit`` that refers to the first one. Payloads below ``MIN_SHARED`` bytes are always stored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.llm.scratch import Scratch
from transit_risk.llm.words import slices
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import shared_folder

#: Smallest payload, in bytes, that a revisit can stand for.
MIN_SHARED = 100
#: Compressed bytes after which a new file begins.
ROLL_BYTES = 32 << 20

_DATE = "2000-01-01T00:00:00Z"
_PAGE, _UNNAMED = "urn:page:", "urn:page-content:"
_BLOCK = 1 << 12
#: Stands at the end of each file; a gzip file may end in zero bytes.
_LINE_END = "\0"
_FIRST = -(1 << 63)
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _header(*lines: str) -> bytes:
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def make_record(page_id: int | None, url: str | None, digest: str, length: int, payload: bytes | None, first: int | None = None) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a revisit of page ``first``.

    ``digest`` and ``length`` are those of the full payload; the HTTP header of a revisit keeps
    the length. A page without an id is named by its content.
    """
    name = f"{_UNNAMED}{digest}" if page_id is None else f"{_PAGE}{page_id}"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or name)
    http = _header("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {length}")
    block = http if payload is None else http + payload
    again = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_PAGE}{first}>"]
    warc = _header(
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {target}",
        *(again if payload is None else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    )
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(warc + block + b"\r\n\r\n") + packer.flush()


def _responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A response record for each page, with what a revisit in its place would need."""
    for batch in slices(batches, "html"):
        ids, urls = batch.column("page_id").to_pylist(), batch.column("url").to_pylist()
        payloads = [(html or "").encode() for html in batch.column("html").to_pylist()]
        digests = [hashlib.sha256(p).hexdigest() for p in payloads]
        records = [make_record(i, url, d, len(p), p) for i, url, d, p in zip(ids, urls, digests, payloads)]
        lengths = (pa.array(map(len, x), pa.int64()) for x in (payloads, records))
        values = [batch.column("page_id"), batch.column("url"), pa.array(digests), *lengths, pa.array(records, pa.binary())]
        yield pa.RecordBatch.from_arrays(values, ["page_id", "url", "digest", "length", "size", "record"])


def _revisits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "length", "first")))
        records = [make_record(i, url, digest, length, None, first) for i, url, digest, length, first in rows]
        values = [*(batch.column(c) for c in ("page_id", "url", "digest")), pa.array(map(len, records), pa.int64()), pa.array(records, pa.binary())]
        yield pa.RecordBatch.from_arrays(values, ["page_id", "url", "digest", "size", "record"])


def _repeats(described: DataFrame) -> DataFrame:
    """Revisit records of the pages whose payload a page with a smaller id has."""
    known = described.where((F.col("length") >= MIN_SHARED) & F.col("page_id").isNotNull())
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = known.join(first, "digest").where("page_id != first").select("page_id", "url", "digest", "length", "first")
    return again.mapInArrow(_revisits, "page_id long, url string, digest string, size long, record binary")


def _place() -> Column:
    return F.coalesce("page_id", F.lit(_FIRST)).alias("place")


def _large_places(sizes: DataFrame, roll_bytes: int) -> DataFrame:
    """The page ids whose records fill more than a file, with the number of ``parts`` to deal them to."""
    totals = sizes.groupBy(_place()).agg(F.sum("size").alias("total"), F.count("*").alias("n"))
    return totals.where((F.col("total") > roll_bytes) & (F.col("n") > 1)).select("place", F.ceil(F.col("total") / roll_bytes).alias("parts"))


def _placed(records: DataFrame, large: DataFrame | None, repeated: DataFrame | None) -> DataFrame:
    """``records`` with their ``place``, ``block`` and ``part``.

    Equal records of a large place are reduced to one and numbered anew, so that they too are
    dealt to all parts, and to the same ones each time.
    """
    columns = [*records.columns, "place"]
    records = records.withColumns({"place": _place(), "copy": F.lit(0)})
    if repeated is not None:
        counted = records.join(repeated, ["place", "url", "digest"], "left")
        equal = counted.where("n is not null").dropDuplicates([c for c in columns if c != "record"])
        copies = equal.select(*columns, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        records = counted.where("n is null").select(*columns, "copy").unionAll(copies)
    part = F.lit(0).cast("long")
    if large is not None:
        records = records.join(large, "place", "left")
        part = F.coalesce(F.pmod(F.xxhash64("url", "digest", "copy"), F.col("parts")), part)
    return records.select(*columns, F.floor(F.col("place") / _BLOCK).alias("block"), part.alias("part"))


def _file_begins(placed: DataFrame, roll_bytes: int) -> DataFrame:
    """Where files begin, for each part of a block of neighbouring page ids, by the compressed bytes that go before.

    Totals are taken over the blocks first, so only one row for each part of a block goes
    through the running sum over all pages.
    """
    block = ["block", "part"]
    totals = placed.groupBy(block).agg(F.sum("size").alias("total"))
    before = totals.select(*block, (F.sum("total").over(Window.orderBy(block)) - F.col("total")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy(block).orderBy("place")) - F.col("size")
    sizes = placed.groupBy(*block, "place").agg(F.sum("size").alias("size"))
    files = sizes.withColumn("inside", inside).join(before, block).withColumn("file", F.floor((F.col("before") + F.col("inside")) / roll_bytes))
    begins = files.groupBy(*block, "file").agg(F.min("place").alias("begin"))
    return begins.groupBy(block).agg(F.collect_list(F.struct("begin", "file")).alias("files"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content of each file in one row, from records sorted by file.

    A revisit comes before the response in whose place it stands, which is left out.
    """

    def row(file: int, parts: list[bytes]) -> pa.RecordBatch:
        data = b"".join(parts)
        digest = hashlib.sha256(data + _LINE_END.encode()).hexdigest()
        values = (pa.array([file]), pa.array([len(parts)]), pa.array([digest]), pa.array([data], pa.binary()))
        return pa.RecordBatch.from_arrays(list(values), ["file", "n_records", "sha256", "data"])

    last, parts, revisit = None, [], None
    for batch in batches:
        for file, page_id, digest, full, record in zip(*(batch.column(c).to_pylist() for c in ("file", "page_id", "digest", "full", "record"))):
            if not full:
                revisit = page_id, digest
            elif revisit == (page_id, digest):
                continue
            if file != last and parts:
                yield row(last, parts)
                parts = []
            last = file
            parts.append(record)
    if parts:
        yield row(last, parts)


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as an archive in ``folder``, which must not exist.

    The payload is the HTML in UTF-8; a null one is empty. A null ``url`` becomes a name made of
    the page id. Pages with a null ``page_id`` come first and are always stored in full; rows
    that repeat a ``page_id`` are records of their own. Other columns are ignored, and an empty
    table gives an archive without files.
    """
    spark = pages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path(folder)):
        raise FileExistsError(folder)
    scratch = Scratch(spark, "web-archive")
    schema = "page_id long, url string, digest string, length long, size long, record binary"
    responses = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), "html").mapInArrow(_responses, schema)
    # Records are made twice, once for their sizes and once to be written, rather than stored in between.
    described = scratch.store(responses.drop("record"), "described")
    revisits = scratch.store(_repeats(described), "revisits")
    stored = described.join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
    columns = ["page_id", "url", "digest", "size"]
    sizes = stored.select(columns).unionAll(revisits.select(columns))
    large, repeated = scratch.store(_large_places(sizes, roll_bytes), "large"), None
    if large.isEmpty():
        large = None
    else:
        equal = described.select(_place(), "url", "digest").join(large, "place", "left_semi").groupBy("place", "url", "digest").agg(F.count("*").alias("n"))
        repeated = scratch.store(equal.where("n > 1"), "repeated")
    begins = scratch.store(_file_begins(_placed(sizes, large, repeated), roll_bytes), "begins")
    columns = ["page_id", "url", "digest", "record"]
    records = responses.select(*columns, F.lit(True).alias("full")).unionAll(revisits.select(*columns, F.lit(False)))
    own = F.array_max(F.transform(F.filter("files", lambda f: f["begin"] <= F.col("place")), lambda f: f["file"]))
    joined = (
        _placed(records, large, repeated)
        .join(begins, ["block", "part"])
        .select(own.alias("file"), "place", "full", "page_id", "digest", "record")
        .repartition("file")
        .sortWithinPartitions("file", "place", "digest", "full", "record")
        .mapInArrow(_joined, "file long, n_records long, sha256 string, data binary")
    )
    # The text writer puts out bytes as they are, and a line end behind them.
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"
    named = joined.select(F.format_string("pages-%06d-%s-%d", "file", "sha256", "n_records").alias("name"), F.col("data").cast("string"))
    named.write.partitionBy("name").option("lineSep", _LINE_END).text(temporary)
    for name in ("described", "revisits", "begins"):
        scratch.drop(name)

    manifest = []
    for entry in files.listStatus(path(temporary)):
        if entry.isDirectory():
            stem, digest, n_records = entry.getPath().getName().removeprefix("name=").rsplit("-", 2)
            (part,) = (f for f in files.listStatus(entry.getPath()) if f.getPath().getName().startswith("part-"))
            files.rename(part.getPath(), path(f"{folder}/{stem}.warc.gz"))
            manifest.append((f"{stem}.warc.gz", int(n_records), digest))
    files.delete(path(temporary), True)
    spark.createDataFrame(sorted(manifest), "name string, n_records long, sha256 string").coalesce(1).write.json(f"{folder}/manifest")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an archive file."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(data))
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _page(name: str | None) -> int | None:
    return int(name[len(_PAGE) + 1 : -1]) if name and name.startswith(f"<{_PAGE}") else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for data in batch.column("content"):
            rows = []
            for headers, block in parse_records(data.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
                length = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
                rows.append((_page(headers["WARC-Record-ID"]), length, digest, kind, _page(headers.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of an archive: ``page_id``, ``payload_bytes``, ``payload_digest``
    (SHA-256 of the full payload), ``record_type`` and ``refers_to``.

    Stored payloads are checked against their digests; a damaged one is an error.
    """
    names = [row.name for row in spark.read.schema("name string").json(f"{folder}/manifest").collect()]
    if not names:
        return spark.createDataFrame([], _RECORD)
    contents = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names])
    return contents.select("content").mapInArrow(_read, _RECORD)


def run_archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ``pages`` table as an archive in the shared folder and read it back."""
    folder = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(read_table(spark, source_dir, "pages"), folder)
    return read_archive(spark, folder)
