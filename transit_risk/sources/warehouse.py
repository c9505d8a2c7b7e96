"""A warehouse of named tables over a shared folder, in two layers: ``raw`` and ``analytics``.

Each table is a folder of versions. Replacing a table writes a new version folder; only a
version whose write finished (Spark's ``_SUCCESS`` marker is present) is ever read or
registered in the session catalog. That gives the guarantees a rebuild needs:

* a failed or interrupted write never hides the previous complete table;
* a table can be replaced from a query over itself, since the old version stays readable
  while the new one is written;
* a new session, or a new application, finds the latest complete version from the folder
  alone, without any catalog state surviving.

The folder may be on any file system Hadoop can reach (HDFS, object stores, local disk), so
all listing goes through Hadoop's ``FileSystem`` API.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("raw", "analytics")
_NAME = re.compile(r"^[A-Za-z0-9_]+$")
_VERSION = re.compile(r"^v[0-9]{20}-[0-9a-f]{8}$")
_APPEND = re.compile(r"^a[0-9]{20}-([0-9a-f]{8}|[0-9a-f]{32})$")
_MERGED = re.compile(r"^m([0-9]{20})-([0-9]{20})-[0-9a-f]{8}$")
_SUCCESS = "_SUCCESS"
_BUILD_MARK = "_BUILD-"

_local_fallback: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, the folder given to ``setCheckpointDir`` is used. A local
    session without either gets a fresh local folder, set as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` and the warehouse agree on one place; on a cluster, where
    executors could not read such a folder, it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if folder := spark.sparkContext.getCheckpointDir():
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _local_fallback:
        _local_fallback[key] = tempfile.mkdtemp(prefix="transit-risk-")
        spark.sparkContext.setCheckpointDir(_local_fallback[key])
    return _local_fallback[key]


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder another name, under which nothing exists yet."""
    fs, p = _fs(spark, path)
    if fs.exists(_jvm_path(spark, target)) or not fs.rename(p, _jvm_path(spark, target)):
        raise OSError(f"cannot rename {path} to {target}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (a failed version)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def validate_table_name(name: str) -> str:
    """Table names hold letters, digits and ``_`` only, and are stored in lower case."""
    if not _NAME.match(name or ""):
        raise ValueError(f"invalid table name {name!r}: use letters, digits and '_' only")
    return name.lower()


def _span(part: str) -> tuple[str, str]:
    """The times of the first and the last append that a part holds."""
    merged = _MERGED.match(part)
    return (merged[1], merged[2]) if merged else (part[1:21], part[1:21])


def _within(span: tuple[str, str], merged: list[str], spans: dict[str, tuple[str, str]]) -> bool:
    return any(spans[m][0] <= span[0] and span[1] <= spans[m][1] for m in merged)


class Warehouse:
    """Versioned Parquet tables in layers ``raw`` and ``analytics`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source_dir: str) -> Warehouse:
        """The warehouse a named job keeps for one source folder, inside the shared folder."""
        key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_folder(spark)}/transit-risk/{validate_table_name(job)}/{key}")

    # -- layout -----------------------------------------------------------------------------

    def setup(self) -> Warehouse:
        """Create the layers as catalog databases if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        return self

    def table_dir(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root}/{layer}/{validate_table_name(name)}"

    def _is_complete(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/{_SUCCESS}")

    def complete_versions(self, layer: str, name: str) -> list[str]:
        """Complete full versions of a table, oldest first."""
        base = self.table_dir(layer, name)
        return [f"{base}/{v}" for v in list_children(self.spark, base) if _VERSION.match(v) and self._is_complete(f"{base}/{v}")]

    def current_parts(self, layer: str, name: str) -> list[str]:
        """The folders that make up the table now: the latest full version and later appends.

        Versions are checked from the newest down, so the cost does not grow with the number
        of versions kept. Appends that were merged into one part are read from that part.
        """
        base = self.table_dir(layer, name)
        children = list_children(self.spark, base)
        latest = next(
            (v for v in reversed(children) if _VERSION.match(v) and self._is_complete(f"{base}/{v}")), None
        )
        stamp = latest[1:] if latest else ""
        spans = {m: _span(m) for m in children if _MERGED.match(m) or _APPEND.match(m)}
        merged: list[str] = []  # widest first, so that one that was merged again is left out
        for m in sorted((m for m in spans if _MERGED.match(m) and spans[m][0] > stamp[:20]), key=lambda m: (spans[m][0], -int(spans[m][1]))):
            if not _within(spans[m], merged, spans) and self._is_complete(f"{base}/{m}"):
                merged.append(m)
        appends = [
            a
            for a in spans
            if _APPEND.match(a) and a[1:] > stamp and not _within(spans[a], merged, spans) and self._is_complete(f"{base}/{a}")
        ]
        later = sorted([*merged, *appends], key=lambda p: spans[p])
        return ([f"{base}/{latest}"] if latest else []) + [f"{base}/{p}" for p in later]

    def latest_version(self, layer: str, name: str) -> str | None:
        parts = self.current_parts(layer, name)
        return parts[0] if parts and _VERSION.match(parts[0].rsplit("/", 1)[1]) else None

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.current_parts(layer, name))

    def pending_appends(self, layer: str, name: str) -> int:
        """How many appended parts lie on top of the latest full version."""
        parts = self.current_parts(layer, name)
        return sum(1 for p in parts if not _VERSION.match(p.rsplit("/", 1)[1]))

    def built_by(self, layer: str, name: str) -> set[str]:
        """Build ids recorded on the latest full version (see ``replace(build_id=...)``)."""
        latest = self.latest_version(layer, name)
        if latest is None:
            return set()
        return {n[len(_BUILD_MARK):] for n in list_children(self.spark, latest) if n.startswith(_BUILD_MARK)}

    # -- writing ----------------------------------------------------------------------------

    def _new_dir(self, layer: str, name: str, kind: str = "v", mark: str | None = None) -> str:
        return f"{self.table_dir(layer, name)}/{kind}{time.time_ns():020d}-{mark or uuid.uuid4().hex[:8]}"

    def _write(
        self, df: DataFrame, target: str, partition_by: list[str] | None, cluster_by: list[str] | None = None
    ) -> None:
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(target)
        except BaseException:
            _remove_own(self.spark, target)
            raise

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        build_id: str | None = None,
        register: bool = True,
        cluster_by: list[str] | None = None,
    ) -> DataFrame:
        """Store ``df`` as ``layer.name``, replacing an earlier table only once the write is complete.

        Returns the stored table read back. If the write fails, the half-written version is
        removed and the earlier table stays registered and readable. ``build_id`` is recorded
        on the new version, so that an interrupted build can tell which tables it already
        stored. ``register=False`` skips the catalog entry (readers by folder see the new
        version at once), for loops that replace a table many times in a row.
        """
        self.setup()
        target = self._new_dir(layer, name, "v")
        self._write(df, target, partition_by, cluster_by)
        if build_id:
            _touch(self.spark, f"{target}/{_BUILD_MARK}{build_id}")
        if register:
            self._register(layer, name)
        return self.spark.read.parquet(target)

    def append(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
        register: bool = True,
        batch_id: str | None = None,
    ) -> None:
        """Add rows to ``layer.name`` without rewriting it: a new complete part is laid on top.

        Readers see the part only once it is complete; a later ``replace`` supersedes it. The
        part's name carries ``batch_id``, so appending the same batch again adds nothing, unless
        the table was replaced in between.
        """
        self.setup()
        mark = hashlib.sha256(batch_id.encode()).hexdigest()[:32] if batch_id else None
        if not mark or not any(part.endswith(f"-{mark}") for part in self.current_parts(layer, name)):
            self._write(df, self._new_dir(layer, name, "a", mark), partition_by, cluster_by)
        if register:
            self._register(layer, name)

    def merge_appends(self, layer: str, name: str, parts: list[str]) -> None:
        """Store neighbouring appended ``parts`` of :meth:`current_parts` as one part, with the same rows.

        The earlier parts stay readable, and are left out once the new one is complete.
        """
        spans = [_span(p.rsplit("/", 1)[1]) for p in parts]
        target = f"{self.table_dir(layer, name)}/m{spans[0][0]}-{spans[-1][1]}-{uuid.uuid4().hex[:8]}"
        self._write(self.spark.read.parquet(*parts), target, None)

    def _register(self, layer: str, name: str) -> None:
        qualified = f"{layer}.{validate_table_name(name)}"
        parts = self.current_parts(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(qualified):
            kind = "VIEW" if self.spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {qualified}")
        if len(parts) == 1:
            self.spark.catalog.createTable(qualified, path=parts[0], source="parquet")
        else:
            columns = ", ".join(f"`{c}`" for c in self.read(layer, name).columns)
            union = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{part}`" for part in parts)
            self.spark.sql(f"CREATE VIEW {qualified} AS {union}")

    # -- reading ----------------------------------------------------------------------------

    def read(self, layer: str, name: str) -> DataFrame:
        """The current content of ``layer.name``, found from the folder alone."""
        parts = self.current_parts(layer, name)
        if not parts:
            raise FileNotFoundError(f"no complete table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(*parts)

    def table_names(self, layer: str) -> list[str]:
        """Names of the tables of a layer that have a complete version, sorted."""
        base = f"{self.root}/{layer}"
        return [n for n in list_children(self.spark, base) if _NAME.match(n) and self.exists(layer, n)]

    def list_tables(self, layer: str = "analytics") -> DataFrame:
        """The stored tables of a layer as a one-column ``table_name`` DataFrame."""
        schema = T.StructType([T.StructField("table_name", T.StringType())])
        return self.spark.createDataFrame([(n,) for n in self.table_names(layer)], schema)

    def attach(self) -> Warehouse:
        """Register the latest complete version of every stored table in the session catalog.

        This is how a new session picks up the warehouse before running SQL over it.
        """
        for layer in LAYERS:
            for name in self.table_names(layer):
                self._register(layer, name)
        return self

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a caller's SQL (one statement, CTEs allowed) over the warehouse's tables."""
        self.attach()
        return self.spark.sql(query, args=args) if args else self.spark.sql(query)
