"""Edit counts and top-k rankings.

Ties between equal counts go to the key whose first edit came first (the
smaller ``first_seq``), so every ranking is a total order and ``rank`` is never
shared. Global top-k runs as a per-partition top-k and a merge of k rows per
partition. Per-group top-k must never rank a hot group (the busiest host) in
one task: Spark keeps only the top k of each group in every task before the
shuffle (a partial window group limit), so at most ``k`` rows per task reach
the group's final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP = 5


def edit_counts(changes: DataFrame, keys: Sequence[str], order_col: str = "seq") -> DataFrame:
    """Edits per key: ``*keys, n_edits, first_seq``; rows with a null key are left out.

    Edits are changes whose type is exactly ``edit``, bots included; repeated
    deliveries count again.
    """
    cond = F.col("type") == F.lit("edit")
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (changes.where(cond)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_edits"), F.min(order_col).alias("first_seq")))


def _ranking_order(count_col: str, tie_cols: Sequence[str]) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(c).asc() for c in tie_cols]


def top_k(counts: DataFrame, k: int = DEFAULT_TOP, count_col: str = "n_edits",
          tie_cols: Sequence[str] = ("first_seq",)) -> DataFrame:
    """The ``k`` rows with the largest count, numbered 1..k in ``rank``."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    order = _ranking_order(count_col, tie_cols)
    head = counts.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(counts: DataFrame, group: Sequence[str], item: Sequence[str],
                    k: int = DEFAULT_TOP, count_col: str = "n_edits",
                    tie_cols: Sequence[str] = ("first_seq",)) -> DataFrame:
    """Per group, the ``k`` rows with the largest count, numbered 1..k in ``rank``.

    Every task keeps the top ``k`` of each group before the shuffle, as long as
    ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``; raise
    that setting for a larger ``k``.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    order = _ranking_order(count_col, tie_cols + tuple(item))
    return (counts
            .withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col("rank") <= k))
