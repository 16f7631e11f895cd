"""Changelog of the windowed counts: each window's new total after every record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.labels import user_type
from changepulse.operators.activity import WINDOW_SIZES
from changepulse.operators.prefix import running_count

OFFSET_BLOCK = 1 << 20


def count_changelog(class_recs: DataFrame, sizes: tuple[str, ...] = tuple(WINDOW_SIZES),
                    block_rows: int = OFFSET_BLOCK) -> DataFrame:
    """One row per size and class record: the count of its window up to and including it.

    Records of a host are taken in (partition, offset) order; a window's
    running count is computed in offset blocks so that a hot host's 30-day
    window is numbered by many tasks.
    """
    sizes_arr = F.array(*[
        F.struct(F.lit(s).alias("size"), F.lit(WINDOW_SIZES[s]).cast("bigint").alias("seconds")) for s in sizes
    ])
    us = F.unix_micros("ts")
    per_size = class_recs.select(
        "partition", "offset", "server_name", "type", "bot", "ts", F.explode(sizes_arr).alias("s")
    ).select(
        F.col("s.size").alias("window_size"), "partition", "offset", "server_name", "type", "bot",
        F.timestamp_micros(us - F.pmod(us, F.col("s.seconds") * 1_000_000)).alias("window_start"),
    )
    block = F.struct(F.col("partition"), F.floor(F.col("offset") / F.lit(block_rows)).alias("b"))
    counted = running_count(per_size, ["window_size", "type", "bot", "server_name", "window_start"],
                            [F.col("partition"), F.col("offset")], block)
    return counted.select("window_size", "partition", "offset", "server_name", "type",
                          user_type(F.col("bot")).alias("user_type"), "window_start", "n")
