"""Running aggregates in a fixed order, computed in blocks.

A running count or maximum over one long ordered sequence (all records of a
topic partition, all occurrences of a common word) cannot be a single window
partition: one task would sort the whole sequence. Instead the sequence is cut
into blocks along the order. A small table of per-block totals gives, by a
window over blocks, the aggregate of everything before each block; the rows
of a block then only need a window inside their own block. The block
expression must never decrease along the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEFORE = Window.unboundedPreceding


def running_count(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  block: Column, name: str = "n") -> DataFrame:
    """Adds ``name``: rows of the same ``group`` up to and including this one in ``order``."""
    group = list(group)
    in_block = Window.partitionBy(*group, "_block")
    inside = (df.withColumn("_block", block)
              .withColumn("_rank", F.row_number().over(in_block.orderBy(*order)))
              .withColumn("_rows", F.count(F.lit(1)).over(in_block)))
    per_block = inside.groupBy(*group, "_block").agg(F.max("_rows").alias("_rows"))
    earlier = (per_block
               .withColumn("_before", F.coalesce(
                   F.sum("_rows").over(Window.partitionBy(*group).orderBy("_block").rowsBetween(BEFORE, -1)),
                   F.lit(0)))
               .drop("_rows"))
    return (inside.drop("_rows").join(earlier, [*group, "_block"])
            .withColumn(name, (F.col("_before") + F.col("_rank")).cast("bigint"))
            .drop("_block", "_before", "_rank"))


def running_max_before(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       value: str, block: Column, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` of earlier rows of the same ``group``; null if none."""
    group = list(group)
    in_block = Window.partitionBy(*group, "_block")
    inside = (df.withColumn("_block", block)
              .withColumn("_in", F.max(value).over(in_block.orderBy(*order).rowsBetween(BEFORE, -1)))
              .withColumn("_block_max", F.max(value).over(in_block)))
    per_block = inside.groupBy(*group, "_block").agg(F.max("_block_max").alias("_block_max"))
    earlier = (per_block
               .withColumn("_before", F.max("_block_max").over(
                   Window.partitionBy(*group).orderBy("_block").rowsBetween(BEFORE, -1)))
               .drop("_block_max"))
    return (inside.drop("_block_max").join(earlier, [*group, "_block"])
            .withColumn(name, F.greatest(F.col("_before"), F.col("_in")))
            .drop("_block", "_before", "_in"))
