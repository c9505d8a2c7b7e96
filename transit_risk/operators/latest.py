"""Keeping the latest version of each row, and merging new versions into a stored table.

The winner of each key is chosen by one ``max`` (or ``min``) aggregate over a struct whose leading fields
encode the ordering, so that one direction is better for every field. Unlike a window with
``row_number``, this aggregate is combined on the map side: a key that holds a large share of
the rows is reduced within each input partition before anything is shuffled, and no task
ever holds all rows of one key.

Ordering fields are given as ``(column, "desc" | "asc")``: ``desc`` means the largest value
wins and ``asc`` the smallest; NULL always loses. Every column of the row follows the
ordering fields inside the struct, so a full tie is still broken the same way on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FAR_DATE = dt.date(9999, 12, 31)
_FAR_TIMESTAMP = "9999-12-31 23:59:59"

# Hex digits and their complements: reading a string's UTF-8 bytes through this map reverses
# their byte order, which is the order Spark compares strings in.
_HEX = "0123456789ABCDEF"
_HEX_COMPLEMENT = "FEDCBA9876543210"


def _smaller_is_larger(c: Column, dtype: T.DataType) -> Column:
    """An order-reversing key: the smallest input gives the largest key; NULL stays NULL."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.bitwise_not(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.DateType):
        return F.datediff(F.lit(_FAR_DATE), c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(_FAR_TIMESTAMP).cast("timestamp_ntz") - c
    if isinstance(dtype, T.TimestampType):
        return F.lit(_FAR_TIMESTAMP).cast("timestamp") - c
    if isinstance(dtype, T.StringType):
        # Complemented hex of the bytes, closed by a character above every hex digit, so a
        # prefix ranks above its extensions.
        return F.concat(F.translate(F.hex(F.encode(c, "UTF-8")), _HEX, _HEX_COMPLEMENT), F.lit("G"))
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"cannot order by {dtype.simpleString()} smallest-first")


def _larger_is_smaller(c: Column, dtype: T.DataType) -> Column:
    """An order-reversing key for ``min``: the largest input gives the smallest key."""
    return _smaller_is_larger(c, dtype)


def _use_min(df: DataFrame, order: Sequence[tuple[str, str]]) -> bool:
    """Pick the aggregate that needs the fewest reversed strings (reversing text is the costly part)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    strings = [d for n, d in order if isinstance(types[n], T.StringType)]
    return strings.count("asc") > strings.count("desc")


def ordering_key(df: DataFrame, order: Sequence[tuple[str, str]], for_min: bool = False) -> Column:
    """A struct that compares larger (or, ``for_min``, smaller) for the row that should win.

    NULL must lose either way. Spark orders NULL below every value, which already makes it
    lose under ``max``; under ``min`` each field is preceded by its NULL flag.
    """
    fields = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, (name, direction) in enumerate(order):
        if direction not in ("asc", "desc"):
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
        c = F.col(name)
        if for_min:
            key = c if direction == "asc" else _larger_is_smaller(c, types[name])
            fields.append(c.isNull().alias(f"_n{i}"))
        else:
            key = c if direction == "desc" else _smaller_is_larger(c, types[name])
        fields.append(key.alias(f"_k{i}"))
    return F.struct(*fields)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per key: the row that ranks first by ``order``; exact repeats collapse.

    NULL key values form groups of their own, as in ``GROUP BY``. A full tie on the ordering
    is broken by the remaining columns in table order, so every run picks the same row. Keys and
    columns that the ordering holds as they are travel once, which keeps the shuffled rows small.
    """
    for_min = _use_min(df, order)
    as_is = {name: f"_w._order._k{i}" for i, (name, direction) in enumerate(order) if direction == ("asc" if for_min else "desc")}
    rest = [c for c in df.columns if c not in keys and c not in as_is]
    packed = F.struct(ordering_key(df, order, for_min).alias("_order"), *rest)
    pick = F.min(packed) if for_min else F.max(packed)
    latest = df.groupBy(*keys).agg(pick.alias("_w"))
    return latest.select(*(F.col(c if c in keys else as_is.get(c, f"_w.{c}")).alias(c) for c in df.columns))


def merge_latest(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key, the better row by ``order`` winning.

    An unseen key is inserted, a stored row is replaced only by an incoming row that beats
    it, and nothing is deleted. Because the winner is a pure function of the candidate rows,
    merging the same rows twice changes nothing, and so does merging in another order.
    """
    return latest_by_key(stored.unionByName(incoming.select(*stored.columns)), keys, order)


def changed_keys(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str], stamp: str
) -> DataFrame:
    """Keys of ``new`` that ``old`` lacks (``added``) or holds with other values (``changed``).

    Rows are compared column by column with NULL equal to NULL. Both inputs hold one row per
    key; they are joined on the key with a full shuffle join, never broadcast blindly.
    Output: ``key, change, <stamp>_before, <stamp>_after``.
    """
    o = old.select(key, F.struct(*compare_cols).alias("_old"), F.col(stamp).alias(f"{stamp}_before"))
    n = new.select(key, F.struct(*compare_cols).alias("_new"), F.col(stamp).alias(f"{stamp}_after"))
    j = n.join(o, key, "left")
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(
        ~F.col("_old").eqNullSafe(F.col("_new")), F.lit("changed")
    )
    return j.select(key, change.alias("change"), f"{stamp}_before", f"{stamp}_after").where(
        F.col("change").isNotNull()
    )


# Winner orders of the two current tables.
RIDERSHIP_KEY = ("Date", "unit_id", "Fare_Class")
RIDERSHIP_ORDER = (("as_of", "desc"), ("Count", "desc"), ("Mode", "asc"), ("point_id", "asc"))
COLLISION_KEY = ("unique_id",)
COLLISION_ORDER = (("reported_at", "desc"), ("PERSON_INJURY", "desc"), ("CRASH_DATE", "desc"))
