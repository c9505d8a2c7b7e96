"""Estimating unmeasured categories from fixed shares of a measured total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_across(
    df: DataFrame, keys: Sequence[str], value: str, category: str, label: str
) -> DataFrame:
    """One row per key combining every category: ``keys``, ``category = label``, ``value = sum``.

    NULL values are skipped and a key whose values are all NULL gets NULL, as ``sum`` does.
    """
    return df.groupBy(*keys).agg(
        F.lit(label).alias(category), F.sum(value).cast("double").alias(value)
    )


def estimate_by_share(
    measured: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    shares: Mapping[str, float],
    base_share: float,
) -> DataFrame:
    """Append estimated categories to measured rows: ``total * (share / base_share)``.

    ``measured`` holds one row per key and measured category. For every key with a measured
    row, the total of its measured values (NULL when all are NULL) is multiplied by each
    category's ratio, computed first as a double, and the estimates are appended to the
    measured rows. The total itself is not part of the output.

    ``measured`` is read once: a window over the key gives each measured row its key's
    total, and one ``inline`` emits the measured row plus, on the first row of each key, the
    estimated rows. The window only sees the already aggregated rows (a handful per key),
    so the plan has a single scan of the raw input whatever the optimizer reuses.
    """
    w = Window.partitionBy(*keys)
    rows = measured.select(
        *keys,
        F.col(category),
        F.col(value).cast("double").alias(value),
        F.sum(F.col(value).cast("double")).over(w).alias("_total"),
        (F.row_number().over(w.orderBy(F.asc_nulls_last(category))) == 1).alias("_first"),
    )
    entries = [F.struct(F.col(category).alias(category), F.col(value).alias(value), F.lit(True).alias("_keep"))]
    for name, share in shares.items():
        ratio = float(share) / float(base_share)
        entries.append(
            F.struct(
                F.lit(name).alias(category),
                (F.col("_total") * F.lit(ratio)).alias(value),
                F.col("_first").alias("_keep"),
            )
        )
    kept = F.filter(F.array(*entries), lambda e: e["_keep"])
    return rows.select(*keys, F.inline(kept)).drop("_keep")
