"""Read positions of the resumable jobs: what to read next, and what was read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_SCHEMA = "partition INT, next_offset BIGINT"


def _known(positions: DataFrame) -> dict[int, int]:
    """Positions by topic partition; there is one row per partition of the topic."""
    return {row["partition"]: row["next_offset"] for row in positions.select("partition", "next_offset").collect()}


def from_positions(positions: DataFrame) -> Column:
    """Condition on ``partition`` and ``offset``: at or after the partition's position, or of an unknown partition.

    The positions enter as literals, so the scan skips what was read before.
    """
    known = _known(positions)
    rest = ~F.col("partition").isin(list(known)) if known else F.lit(True)
    return reduce(Column.__or__, [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in known.items()], rest)


def unread(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; every record of an unknown partition."""
    return records.where(from_positions(positions))


def advanced(positions: DataFrame, read: DataFrame) -> DataFrame:
    """Positions after reading ``read``: one past the largest offset read, per partition."""
    moved = read.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    return (positions.unionByName(moved)
            .groupBy("partition").agg(F.max("next_offset").alias("next_offset")))


def in_range(records: DataFrame, start: DataFrame, end: DataFrame) -> DataFrame:
    """Records from the ``start`` positions (inclusive) to the ``end`` positions (exclusive).

    A job first fixes its end positions and then reads exactly this range, so
    records landing while it runs wait for the next run instead of slipping
    past the committed position uncounted. The bounds reach the scan.
    """
    first, ends = _known(start), _known(end)
    ranges = [(F.col("partition") == p) & (F.col("offset") >= first.get(p, 0)) & (F.col("offset") < o)
              for p, o in ends.items()]
    return records.where(reduce(Column.__or__, ranges, F.lit(False)))
