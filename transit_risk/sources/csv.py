"""Reading CSV snapshots by their header, with declared types where the table is known.

The header gives the column names and their order. A declared schema is then built in
header order, so a type can never be bound to the wrong column, and Spark reads the file
once with no inference pass; columns that have no declared type are inferred. Malformed
lines fail the read instead of turning values into NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the snapshots write values: RFC 4180 quoting with doubled inner quotes, ISO dates and
# timestamps with an optional fraction of a second.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Types that inferred columns get instead: numbers may grow, and the texts name no time zone.
_WIDER = {T.IntegerType(): T.LongType(), T.TimestampType(): T.TimestampNTZType()}


def header_columns(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> list[str]:
    """Column names from the header line (Spark reads only the first line for this)."""
    opts = {**CSV_OPTIONS, **(options or {})}
    return spark.read.options(**opts).csv(path).columns


def csv_scan(
    spark: SparkSession,
    path: str,
    types: T.StructType | Mapping[str, T.DataType] | None = None,
    multi_line: bool = False,
    options: Mapping[str, str] | None = None,
    grouped_digits: Sequence[str] = (),
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file (or a folder of CSV parts) with a header into a DataFrame.

    ``types`` declares the type of known columns by name. When every header column has a
    declared type the file is read once with that schema; otherwise a first pass infers the
    types of the remaining columns (whole numbers as 64-bit integers, ISO dates as dates, timestamps
    as timestamps without time zone, the rest as text). Declared text is never converted. An empty field
    reads as NULL. ``multi_line`` allows quoted line breaks at the price of not splitting
    a file across tasks. Columns named in ``grouped_digits`` hold numbers written with
    thousands separators (``1,234``); they are read as text and converted to their declared
    type with the separators removed, failing on anything that is not a number. ``names``
    maps names in the header to the names that columns get; ``types`` and ``grouped_digits``
    go by the latter.
    """
    opts = {**CSV_OPTIONS, **(options or {})}
    if multi_line:
        opts["multiLine"] = "true"
    if isinstance(types, T.StructType):
        declared = {f.name: f.dataType for f in types.fields}
    else:
        declared = dict(types or {})
    grouped = set(grouped_digits)
    header = header_columns(spark, path, opts)
    columns = [(names or {}).get(c, c) for c in header]
    if any(c not in declared for c in columns):
        inferred = spark.read.options(**opts).option("inferSchema", "true").option("preferDate", "true").csv(path).schema
        declared = {c: _WIDER.get(f.dataType, f.dataType) for c, f in zip(columns, inferred)} | declared
    schema = T.StructType(
        [T.StructField(h, T.StringType() if c in grouped else declared[c]) for h, c in zip(header, columns)]
    )
    df = spark.read.options(**opts).option("enforceSchema", "false").schema(schema).csv(path).toDF(*columns)
    return df.select(*[_convert(df, c, declared.get(c), c in grouped) for c in df.columns])


def _convert(df: DataFrame, c: str, dtype: T.DataType | None, grouped: bool):
    col = df[c]
    if grouped:
        col = F.regexp_replace(col.cast("string"), ",", "")
    if dtype is not None and (grouped or df.schema[c].dataType != dtype):
        col = col.cast(dtype)
    return col.alias(c)
