"""Top-1 per group and competition ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def keep_first(df: DataFrame, partition_by: Sequence[ColumnLike],
               order_by: Sequence[ColumnLike]) -> DataFrame:
    """Keep the first row of each group under ``order_by``.

    Written as ``row_number() == 1`` so Catalyst plans a WindowGroupLimit
    that drops losing rows before the full window sort. Null keys group together.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn("__first", F.row_number().over(w))
              .where(F.col("__first") == 1)
              .drop("__first"))


def competition_rank(df: DataFrame, partition_by: Sequence[str], metric: str,
                     name: str = "rank") -> DataFrame:
    """``1 + number of rows in the group with a strictly higher metric``; ties share a rank."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(metric).desc())
    return df.withColumn(name, F.rank().over(w))
