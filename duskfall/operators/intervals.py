"""Assign points to the half-open interval that contains them.

Intervals are chained within their keys: each starts at a position and lasts
until the next one starts (the last is open-ended). A point belongs to the
interval with equal keys whose start is strictly before it and whose end is
null or strictly after it. This is a backward as-of join expressed as an
equi-join plus a range residual, so Spark plans a sort-merge join on the keys
and never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chain_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Add ``end`` = the ``start`` of the next row with equal keys (null-safe), or null."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(start)
    return df.withColumn(end, F.lead(start).over(w))


def assign_to_interval(points: DataFrame, intervals: DataFrame,
                       equal: Sequence[tuple[str, str]],
                       null_safe: Sequence[tuple[str, str]],
                       point_pos: str, start: str, end: str) -> DataFrame:
    """Left-join each point to its containing interval.

    ``equal`` pairs (point column, interval column) must match exactly; pairs in
    ``null_safe`` match with null equal to null. Interval columns must not clash
    with point columns. Points without an interval keep nulls.
    """
    cond: list[Column] = [points[p] == intervals[i] for p, i in equal]
    cond += [points[p].eqNullSafe(intervals[i]) for p, i in null_safe]
    cond += [points[point_pos] > intervals[start],
             intervals[end].isNull() | (points[point_pos] < intervals[end])]
    return points.join(intervals, cond, "left")
