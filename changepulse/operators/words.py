"""Running word count over raw topic values.

The whole value text is tokenized, field names and all, as the word-count job
of the change topic does. Counting is one aggregation: the tokens of each
task are combined before the shuffle, so the few tokens that occur in every
record (field names, the leading empty token) never flood one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changepulse.functions.json_fields import utf8_text
from changepulse.functions.tokens import tokens
from changepulse.functions.wire import long_to_bytes

# Records per block of the word changelog. One task numbers the words of a block (and
# of one more minute) and holds its different words in memory.
CHANGELOG_BLOCK_RECORDS = 20_000

WORD_TOPIC = "out-pop"


def value_text(records: DataFrame) -> DataFrame:
    """Adds ``text``: the record value as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.withColumn("text", utf8_text(F.col("value")))


def token_occurrences(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token of ``text_col``: the other columns, ``position`` (from 1) and ``word``."""
    keep = [c for c in texts.columns if c != text_col]
    return texts.select(*keep, F.posexplode(tokens(F.col(text_col))).alias("position", "word")) \
        .withColumn("position", (F.col("position") + 1).cast("int"))


def word_counts(texts: DataFrame, text_col: str = "text", keep_empty: bool = True) -> DataFrame:
    """``word, n``: occurrences of every token over all texts, the empty token included unless it is not wanted."""
    return (texts
            .select(F.explode(tokens(F.col(text_col), keep_empty)).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def topic_word_counts(records: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``word, n`` over the values of topic records; null values give no token."""
    return word_counts(value_text(records.select("value")), keep_empty=keep_empty)


def word_count_wire(counts: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """Word counts as sent to the count topic: ``key`` the word, ``value`` n as 8 big-endian bytes."""
    return counts.select(F.lit(topic).alias("topic"), F.col("word").alias("key"),
                         long_to_bytes(F.col("n")).alias("value"))


def minute_blocks(records: DataFrame, block_records: int = CHANGELOG_BLOCK_RECORDS) -> DataFrame:
    """``minute, block``: minutes in order, grouped so that a block holds about ``block_records`` records.

    The bounds follow the record counts, so a few records with a stray
    timestamp do not change the size of the other blocks.
    """
    counts = records.groupBy(F.floor(F.unix_seconds("timestamp") / 60).alias("minute")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select("minute", F.floor(F.coalesce(before, F.lit(0)) / F.lit(block_records)).alias("block"))


NUMBERED_SCHEMA = "partition INT, offset BIGINT, position INT, word STRING, n BIGINT"


def _number_words():
    """A function that numbers the words of a block's records, which arrive in order; shipped to the workers by value."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            for known in batch.column("earlier").drop_null():  # comes first
                seen.update(zip(known.values.field("word").to_pylist(), known.values.field("before").to_pylist()))
            words = batch.column("words")
            found = words.flatten().dictionary_encode()
            names, code = found.dictionary.to_pylist(), found.indices.to_numpy()
            before = np.fromiter((seen.get(name, 0) for name in names), np.int64, len(names))
            times = np.bincount(code, minlength=len(names))
            rank = np.empty(len(code), np.int64)
            by_word = np.argsort(code, kind="stable")
            rank[by_word] = np.arange(len(code)) - np.repeat(np.cumsum(times) - times, times)
            seen.update(zip(names, (before + times).tolist()))
            lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
            record = np.repeat(np.arange(len(lengths)), lengths)
            position = np.arange(len(code)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("partition").take(pa.array(record)), batch.column("offset").take(pa.array(record)),
                 pa.array(position, pa.int32()), words.flatten(), pa.array(before[code] + rank + 1, pa.int64())],
                ["partition", "offset", "position", "word", "n"])

    return numbered


def word_changelog(records: DataFrame, block_records: int = CHANGELOG_BLOCK_RECORDS) -> DataFrame:
    """Running count of each word after every occurrence.

    Occurrences are ordered by record ``(timestamp, partition, offset)`` and by
    position inside the value. Columns: ``partition, offset, position, word, n``.
    The counts of each block tell how often its words occurred in the blocks
    before; from there, one pass over its records in order numbers them. So
    records are shuffled and sorted, never their many more occurrences.
    """
    minute = F.floor(F.unix_seconds("timestamp") / 60).alias("minute")
    blocked = (records.select("partition", "offset", "timestamp", minute, "value")
               .join(F.broadcast(minute_blocks(records, block_records)), "minute").drop("minute"))
    counts = (value_text(blocked.select("block", "value").repartition("block"))
              .select("block", F.explode(tokens(F.col("text"))).alias("word"))
              .groupBy("block", "word").agg(F.count(F.lit(1)).alias("rows")))
    before = F.sum("rows").over(Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    earlier = (counts.select("block", "word", before.alias("before")).where(F.col("before").isNotNull())
               .groupBy("block").agg(F.collect_list(F.struct("word", "before")).alias("earlier")))
    # What came before a block has no timestamp, so it is sorted ahead of the block's records.
    ordered = (blocked.unionByName(earlier, allowMissingColumns=True).repartition("block")
               .sortWithinPartitions("block", "timestamp", "partition", "offset"))
    return (value_text(ordered).select("block", "partition", "offset", "earlier", tokens(F.col("text")).alias("words"))
            .groupBy("block").applyInArrow(_number_words(), NUMBERED_SCHEMA))
