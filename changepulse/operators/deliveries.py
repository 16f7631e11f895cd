"""Deliveries of the change feed: which upstream offsets its frames cover.

The cursor of a frame (``frame_id``) is a JSON list of objects with a topic,
a partition and an offset. Each object marks its offset as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.json_fields import parse_json_text, typed_field, with_parsed
from changepulse.operators.prefix import running_max_before
from changepulse.sources.workspace import stage

# Offsets per block in which gaps are looked for.
OFFSET_BLOCK = 1 << 20


def delivered_offsets(frames: DataFrame) -> DataFrame:
    """``topic, partition, offset``: every delivered upstream offset once.

    A null or malformed cursor, or an entry without one of the three fields,
    marks nothing.
    """
    cursors = with_parsed(frames.select("frame_id"), parse_json_text(F.col("frame_id")))
    entries = cursors.select(F.explode(F.try_variant_get("body", "$", "array<variant>")).alias("entry"))
    entry = F.col("entry")
    return (entries.select(typed_field(entry, "$.topic", "string").alias("topic"),
                           typed_field(entry, "$.partition", "int").alias("partition"),
                           typed_field(entry, "$.offset", "bigint").alias("offset"))
            .dropna().distinct())


def missing_offsets(delivered: DataFrame, block_offsets: int = OFFSET_BLOCK) -> DataFrame:
    """Unbroken runs of offsets never delivered, between the first and the last delivered one.

    Offsets are compared with the one before them in blocks, so a topic
    partition of any length is searched by many tasks. Columns: ``topic,
    partition, first_missing, last_missing, n_missing``.
    """
    block = F.floor(F.col("offset") / F.lit(block_offsets))
    before = running_max_before(stage(delivered), ["topic", "partition"], [F.col("offset")], "offset", block, "before")
    return (before.where(F.col("offset") > F.col("before") + 1)
            .select("topic", "partition", (F.col("before") + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - F.col("before") - 1).alias("n_missing")))
