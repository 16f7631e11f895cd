"""Frequent items with bounded memory, from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of m counters errs by at most this many m-ths of the number of items.
SKETCH_ERROR = 3.5
MAX_TRACKED = 1_000_000


def tracked_for(error: float) -> int:
    """Counters needed so that every estimate is within ``error x N`` of the truth, for ``N`` items."""
    if not SKETCH_ERROR / MAX_TRACKED <= error < 1:
        raise ValueError(f"error must lie between {SKETCH_ERROR / MAX_TRACKED} and 1, got {error}")
    return math.ceil(SKETCH_ERROR / error)


def frequent_items(items: DataFrame, item_col: str, k: int, error: float) -> DataFrame:
    """``item, n_est, total``: the ``k`` items with the largest estimates, and the number of non-null items."""
    tracked = max(k, tracked_for(error))
    top = F.call_function("approx_top_k", F.col(item_col), F.lit(k), F.lit(tracked))
    found = items.where(F.col(item_col).isNotNull()).agg(top.alias("top"), F.count("*").alias("total"))
    return found.select(F.explode("top").alias("t"), "total").select(
        F.col("t.item").alias("item"), F.col("t.count").alias("n_est"), "total")
