"""Rounds inferred from a repeating turn order.

Within a session, rows are ordered and each carries the slot its actor holds
in the announced order. A shared counter starts at 0 and rises by one at each
row whose slot is at most the previous row's slot (the order wrapped). A null
on either side does not raise; rows without a slot get a null round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wrap_rounds(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                slot: str, name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_by)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wrapped = F.when(F.col(slot) <= F.lag(slot).over(w), 1).otherwise(0)
    with_wrap = df.withColumn("__wrap", wrapped)
    return (with_wrap
            .withColumn(name, F.when(F.col(slot).isNotNull(),
                                     F.sum("__wrap").over(running).cast("bigint")))
            .drop("__wrap"))
