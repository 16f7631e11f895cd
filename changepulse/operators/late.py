"""Late cut-off of the windowed counts, replayed exactly on a batch.

A live windowed count accepts a record while its window is open: the window
end plus the grace of its size must lie after the stream time, the largest
timestamp seen so far. The stream time here is kept per topic partition and
per class, over the earlier records of that class that carry a key.

Only records that were counted move the stream time, but a dropped record is
older than its window end, hence older than the stream time that dropped it,
so it could never have moved it. The stream time of a record is therefore the
largest timestamp of all earlier class records of its partition, whatever was
dropped, which makes the replay one running maximum (computed in offset
blocks) instead of a record-by-record loop.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.labels import user_type
from changepulse.operators.activity import DEFAULT_GRACE, WINDOW_SIZES
from changepulse.operators.prefix import running_max_before

# Records per offset block of the running maximum.
OFFSET_BLOCK = 1 << 20


def with_stream_time(class_recs: DataFrame, block_rows: int = OFFSET_BLOCK) -> DataFrame:
    """Adds ``seen``: the largest timestamp of earlier records of the same partition and class."""
    block = F.floor(F.col("offset") / F.lit(block_rows))
    return running_max_before(class_recs, ["partition", "type", "bot"], [F.col("offset")],
                              "ts", block, "seen")


def mark_late(recs: DataFrame, grace: Mapping[str, int]) -> DataFrame:
    """Each record with ``seen`` once per window size: its window and whether it is ``late``."""
    sizes = F.array(*[
        F.struct(F.lit(name).alias("size"), F.lit(WINDOW_SIZES[name]).cast("bigint").alias("seconds"),
                 F.lit(grace[name]).cast("bigint").alias("grace"))
        for name in grace
    ])
    us = F.unix_micros("ts")
    size_us = F.col("s.seconds") * 1_000_000
    start_us = us - F.pmod(us, size_us)
    return recs.select(
        "*", F.explode(sizes).alias("s")
    ).select(
        F.col("s.size").alias("window_size"), "partition", "offset", "server_name", "type", "bot", "ts", "seen",
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + size_us).alias("window_end"),
        (F.timestamp_micros(start_us + size_us + F.col("s.grace") * 1_000_000) <= F.col("seen")).alias("late"),
    ).withColumn("late", F.coalesce(F.col("late"), F.lit(False)))


def marked_records(class_recs: DataFrame, grace: Mapping[str, int] | None = None,
                   block_rows: int = OFFSET_BLOCK) -> DataFrame:
    """Each class record once per window size, with its window and whether it is ``late``."""
    grace = dict(DEFAULT_GRACE if grace is None else grace)
    return mark_late(with_stream_time(class_recs, block_rows), grace)


def cutoff_counts(marked: DataFrame) -> DataFrame:
    """Counts of the records that were not late, per size, window, host and class."""
    return (marked.where(~F.col("late"))
            .groupBy("window_size", "window_start", "window_end", "server_name", "type", "bot")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("window_size", "window_start", "window_end", "server_name", "type",
                    user_type(F.col("bot")).alias("user_type"), "n"))


def late_records(marked: DataFrame) -> DataFrame:
    """The dropped records, per size, with the stream time ``seen`` that dropped them."""
    return (marked.where(F.col("late"))
            .select("window_size", "partition", "offset", "server_name", "type",
                    user_type(F.col("bot")).alias("user_type"), F.col("ts").alias("timestamp"),
                    "window_end", "seen"))
