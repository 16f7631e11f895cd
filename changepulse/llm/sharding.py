"""Reproducible shuffle of a corpus into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
MAX_WALK = 64
ROWS_PER_BUCKET = 50_000


def with_row_numbers(rows: DataFrame, into: str = "row_number") -> DataFrame:
    """Number all rows from 0 without a gap, in a fixed order of their contents.

    Rows are put into buckets by a hash of all their columns and numbered
    inside their bucket; a small table of bucket sizes gives each bucket its
    first number. The same rows get the same numbers however they are split
    over files and tasks. Equal rows take neighbouring numbers.
    """
    columns = [F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind and name != into]
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    total = rows.count()
    bucket = F.pmod("_hash", F.lit(max(1, math.ceil(total / ROWS_PER_BUCKET)))).cast("int")
    hashed = hashed.withColumn("_bucket", bucket)
    sizes = hashed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *columns)) - 1
    return (hashed.withColumn("_inside", inside).join(firsts, "_bucket")
            .withColumn(into, F.col("_first") + F.col("_inside")).drop("_hash", "_bucket", "_inside", "_first"))


def _feistel(value: Column, left_size: int, right_size: int, seed: int) -> Column:
    """One pass of a Feistel network over the numbers below ``left_size * right_size``."""
    left, right = F.floor(value / right_size), F.pmod(value, F.lit(right_size))
    state = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    rounds = F.array(*[F.lit(seed * ROUNDS + k) for k in range(ROUNDS)])

    def turn(now: Column, key: Column) -> Column:
        moved = F.pmod(now.left + F.pmod(F.xxhash64(now.right, key), F.lit(left_size)), F.lit(left_size))
        return F.struct(moved.alias("left"),
                        F.pmod(now.right + F.pmod(F.xxhash64(moved, -key - 1), F.lit(right_size)),
                               F.lit(right_size)).alias("right"))

    return F.aggregate(rounds, state, turn, lambda now: now.left * right_size + now.right)


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """Pseudo-random permutation of the numbers 0 to ``total - 1``, computed from the number alone.

    The network permutes a range of ``a * b`` numbers, the smallest near-square
    one that holds ``total``. A result outside the wanted numbers is permuted
    again until it falls inside (cycle walking). Fewer than ``a`` numbers lie
    outside, so few rows walk at all; 64 steps suffice for certain up to 4,000
    rows and beyond that but for odds below 1e-100, which would raise an error.
    """
    left_size = max(1, math.isqrt(max(total, 1) - 1) + 1)
    right_size = max(1, -(-total // left_size))
    once = _feistel(number, left_size, right_size, seed)
    if left_size * right_size == total:
        return once
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), once, lambda now, _: F.when(now < total, now).otherwise(
        _feistel(now, left_size, right_size, seed)))
    checked = F.when(walked < total, walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))
    return F.when(once < total, once).otherwise(checked)


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (INT, from 0) and ``slot`` (LONG, from 0 without gaps in its shard).

    Shard and slot follow from the shuffled row number by a division, so the
    row counts of any two shards differ by one at most, and a reader can
    compute where a row lies. Null keys and repeated rows are rows like any
    others. Columns named ``shard`` or ``slot`` are replaced.
    """
    numbered = with_row_numbers(rows.drop("shard", "slot"), "_number")
    place = permuted(F.col("_number"), rows.count(), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_number", "_place"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as Parquet below ``folder``, its rows in the order of their slots."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(folder))
