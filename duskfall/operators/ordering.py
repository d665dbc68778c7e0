"""Positions and source order.

A position is a ``(batch, entry)`` pair compared lexicographically; it, not
any timestamp, defines order inside an episode. The operators here number or
scan rows in that order without sending one hot key to one task: rows are cut
into blocks of the leading order column, each block is handled by its own task,
and only per-block totals (a few rows per key) cross blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width, in units of the leading order column (a batch index), of one block.
DEFAULT_BLOCK = 256


def position(batch: str | Column, entry: str | Column) -> Column:
    """An orderable ``struct<batch, entry>``."""
    b = F.col(batch) if isinstance(batch, str) else batch
    e = F.col(entry) if isinstance(entry, str) else entry
    return F.struct(b.alias("batch"), e.alias("entry"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def ordinal_within(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   name: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Zero-based place of each row within ``keys`` under ``order_by``.

    ``order_by[0]`` must be a non-negative integer column (a batch index). The
    result equals ``row_number() - 1`` over ``partitionBy(keys).orderBy(order_by)``
    but a key with many rows is spread over many tasks.
    """
    lead = order_by[0]
    blocked = df.withColumn("__blk", F.floor(F.col(lead) / F.lit(block)))
    sizes = blocked.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__blk",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    joined = _null_safe_join(blocked, offsets, [*keys, "__blk"])
    inside = Window.partitionBy(*keys, "__blk").orderBy(*order_by)
    return (joined.withColumn(name, (F.col("__off") + F.row_number().over(inside) - 1).cast("int"))
                  .drop("__blk", "__off"))


def max_before(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
               value: str, name: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Largest ``value`` among rows of the same key strictly earlier under ``order_by``.

    Null when no earlier row has a value. Blocked like ``ordinal_within``.
    """
    lead = order_by[0]
    blocked = df.withColumn("__blk", F.floor(F.col(lead) / F.lit(block)))
    block_max = blocked.groupBy(*keys, "__blk").agg(F.max(value).alias("__bmax"))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select(*keys, "__blk", F.max("__bmax").over(before).alias("__carry"))
    joined = _null_safe_join(blocked, carried, [*keys, "__blk"])
    inside = (Window.partitionBy(*keys, "__blk").orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = F.max(value).over(inside)
    return (joined.withColumn(name, F.greatest(local, F.col("__carry")))
                  .drop("__blk", "__carry"))
