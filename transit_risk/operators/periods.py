"""Filling periods that a feed did not publish."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_forward_period(
    df: DataFrame,
    period_col: str,
    source: dt.date,
    target: dt.date,
    categories: Sequence[str] | None = None,
    category_col: str | None = None,
    only_if_missing: bool = False,
    group_cols: Sequence[str] | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Append a copy of the ``source`` period's rows under the ``target`` period.

    ``categories`` (values of ``category_col``) limits which rows are copied. With
    ``only_if_missing`` a group (``group_cols``, by default the category column) is copied
    only when it has no row of its own in the target period. ``flag_col``, when given, marks
    the rows as given false and the copies true.

    The input is read once: every row emits itself and, when it qualifies, its copy, through
    one ``inline``. The "missing" check is a window over the group, so the plan never
    duplicates the input's subplan (which would scan its sources twice).
    """
    is_source = F.col(period_col) == F.lit(source)
    if categories is not None:
        is_source = is_source & F.col(category_col).isin(*categories)
    rows = df
    if only_if_missing:
        groups = list(group_cols or ([category_col] if category_col else []))
        w = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
        has_target = F.max((F.col(period_col) == F.lit(target)).cast("int")).over(w)
        rows = rows.withColumn("_has_target", F.coalesce(has_target, F.lit(0)))
        is_source = is_source & (F.col("_has_target") == 0)
    out_cols = list(df.columns) + ([flag_col] if flag_col else [])

    def entry(copy: bool):
        fields = [
            (F.lit(target).cast(df.schema[period_col].dataType) if (copy and c == period_col) else F.col(c)).alias(c)
            for c in df.columns
        ]
        if flag_col:
            fields.append(F.lit(copy).alias(flag_col))
        return F.struct(*fields)

    both = F.array(entry(False), F.when(F.coalesce(is_source, F.lit(False)), entry(True)))
    return rows.select(F.inline(F.filter(both, lambda e: e.isNotNull()))).select(*out_cols)


def forward_fill_months(
    values: DataFrame,
    group_col: str,
    month_col: str,
    value_col: str,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Complete monthly series per group, filling a missing month with the latest earlier value.

    ``values`` holds at most one non-NULL value per group and month (months before
    ``first_month`` may serve as the source of a fill). The calendar of the requested months
    is built with ``sequence`` on the executors and joined per group; the fill is a window
    ``last(..., ignorenulls)`` over each group's months in order, which touches one row per
    group and month.

    Output: ``month_col, group_col, value, filled, source_month``.
    """
    groups = values.select(group_col).distinct()
    calendar = groups.select(
        group_col,
        F.explode(
            F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias(month_col),
    )
    known = values.where(F.col(value_col).isNotNull()).select(
        group_col, month_col, value_col, F.col(month_col).alias("_source")
    )
    timeline = calendar.join(known, [group_col, month_col], "full_outer")
    w = Window.partitionBy(group_col).orderBy(month_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.select(
        group_col,
        month_col,
        F.col("_source").isNull().alias("filled"),
        F.last(value_col, ignorenulls=True).over(w).alias("value"),
        F.last("_source", ignorenulls=True).over(w).alias("source_month"),
    )
    in_range = (F.col(month_col) >= F.lit(first_month)) & (F.col(month_col) <= F.lit(last_month))
    return filled.where(in_range).select(month_col, group_col, "value", "filled", "source_month")
