"""Writers of topic-shaped files and report tables.

A topic-shaped file holds the columns a message-broker sink takes: ``topic``,
``key`` and ``value`` as UTF-8 or raw bytes, plus any bookkeeping columns the
job carries along. Writes go to folders the caller names; a folder that
exists already is an error, so one run never replaces another's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.wire import text_to_bytes
from changepulse.sources.tables import TIME_HEADER


def as_topic_records(df: DataFrame, key: str = "key", value: str = "value",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``topic, key, value`` as a broker sink takes them; strings become UTF-8 bytes."""
    def as_bytes(name: str):
        c = F.col(name)
        return c if dict(df.dtypes)[name] == "binary" else text_to_bytes(c)

    return df.select(*extra, "topic", as_bytes(key).alias("key"), as_bytes(value).alias("value"))


def write_topic_files(df: DataFrame, path: str, split_by_topic: bool = False) -> None:
    """Append-free write of topic records as Parquet; optionally one folder per topic."""
    writer = df.write.mode("errorifexists")
    if split_by_topic:
        writer = writer.partitionBy("topic")
    writer.parquet(path)


def write_topic_broker(df: DataFrame, servers: str) -> None:
    """Send topic records to a live broker through Spark's Kafka sink (needs the connector).

    The sink stamps records with the time of sending. A ``timestamp`` column
    travels as the header :data:`TIME_HEADER`, in microseconds, which the
    topic's reader puts back in place of that time. A ``partition`` column
    chooses the topic's partition.
    """
    columns = ["topic", "key", "value", *(c for c in ("partition",) if c in df.columns)]
    if "timestamp" in df.columns:
        micros = F.encode(F.unix_micros("timestamp").cast("string"), "UTF-8")
        df = df.withColumn("headers", F.array(F.struct(F.lit(TIME_HEADER).alias("key"), micros.alias("value"))))
        columns.append("headers")
    df.select(columns).write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet into a new folder."""
    df.write.mode("errorifexists").parquet(path)


def read_topic_files_as_text(spark, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic-shaped files read back with key and value as UTF-8 text."""
    written = spark.read.parquet(path)
    return written.select(*keep, "topic", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
