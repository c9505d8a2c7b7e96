"""Landing CSV snapshots as raw tables named after their files."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.sources.csv import csv_scan
from transit_risk.sources.schemas import MODEL_INPUTS, RAW_SCHEMAS
from transit_risk.sources.warehouse import Warehouse, validate_table_name

LOAD_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

_log = logging.getLogger(__name__)
_SNAPSHOT_SUFFIX = re.compile(r"_[0-9]{8}$")


def table_name_for(path: str) -> str:
    """The file name without folder and extension: ``.../collisions_20250205.csv`` -> ``collisions_20250205``."""
    return os.path.splitext(os.path.basename(path.rstrip("/")))[0]


def declared_types(name: str, schemas: Mapping[str, T.StructType] = RAW_SCHEMAS) -> T.StructType | None:
    """The declared schema of a snapshot, matched by its name without the ``_YYYYMMDD`` date."""
    return schemas.get(_SNAPSHOT_SUFFIX.sub("", name.lower()))


def failure_reason(error: Exception) -> str:
    """Why a load failed, in one line.

    When tasks failed, the innermost cause says what was wrong with the file.
    """
    message = str(error)
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.getMessage() or cause.toString()
    return (message.strip() or type(error).__name__).splitlines()[0]


def raw_load(
    warehouse: Warehouse,
    paths: Sequence[str],
    schemas: Mapping[str, T.StructType] = RAW_SCHEMAS,
    scan_options: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Land each CSV snapshot as ``raw.<file stem>``, keeping every column, and report per file.

    Files are loaded one after another; a file that cannot be read or stored is reported as
    ``failed`` and the others still load. Because a table is only replaced once its new
    version is complete, a failed file leaves any earlier table of that name as it was.
    ``scan_options`` gives further arguments of ``csv_scan`` by path, for files with their own
    separator, date format, column names, line breaks in quotes or grouped digits.
    Returns ``table_name, status, rows, reason``; ``rows`` counts the stored table, and
    ``reason`` says why a file failed.
    """
    spark = warehouse.spark
    warehouse.setup()
    report = []
    for path in paths:
        name = table_name_for(path)
        try:
            stored_name = validate_table_name(name)
            df = csv_scan(spark, path, types=declared_types(stored_name, schemas), **(scan_options or {}).get(path, {}))
            stored = warehouse.replace(df, "raw", stored_name)
            report.append((name, "loaded", stored.count(), None))
        except Exception as error:
            _log.warning("could not load %s: %s", path, error)
            report.append((name, "failed", None, failure_reason(error)))
    return spark.createDataFrame(report, LOAD_REPORT).orderBy(F.col("table_name"))


def landed_inputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The four feeds of the monthly models, each from its newest snapshot among the raw tables.

    Snapshots are told apart by the ``_YYYYMMDD`` date at the end of their names; a table
    without a date counts as the oldest. A feed that was never landed is an error.
    """
    landed = warehouse.table_names("raw")
    found = {}
    for feed in MODEL_INPUTS:
        snapshots = [n for n in landed if _SNAPSHOT_SUFFIX.sub("", n) == feed]
        if not snapshots:
            raise FileNotFoundError(f"no snapshot of {feed} among the raw tables under {warehouse.root}")
        found[feed] = warehouse.read("raw", max(snapshots))
    return found
