"""Declared schemas of the raw inputs and how to load them.

Every reader declares its schema: nothing is inferred from the data, so a
column of the wrong type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed server-sent frames of the change feed.
FRAME_SCHEMA = "seq BIGINT, received_at TIMESTAMP, event STRING, frame_id STRING, data STRING"

# Records of a keyed topic, with the column names of Spark's message-broker source.
TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Committed read positions of consumer groups.
COMMIT_SCHEMA = (
    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, "
    "committed_at TIMESTAMP, metadata STRING"
)

# Header that carries a record's time to a broker, in microseconds since 1970.
TIME_HEADER = "time"

SCHEMAS = {
    "feed_frames": FRAME_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_frames(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed frames (Parquet or JSON lines) with the declared frame schema."""
    return spark.read.schema(FRAME_SCHEMA).format(fmt).load(path)


def read_topic_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read topic records landed as files with the broker source's columns."""
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).load(path)


def read_topic_broker(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read every record of a live topic through Spark's Kafka source.

    Needs the Kafka connector on the classpath; the columns equal those of
    :data:`TOPIC_SCHEMA`, so every operator works on either reader. A record
    time sent as the header :data:`TIME_HEADER` replaces the time of sending.
    """
    records = (spark.read.format("kafka")
               .option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .option("includeHeaders", "true")
               .load())
    return with_sent_time(records)


def with_sent_time(records: DataFrame) -> DataFrame:
    """Put the record time from the header :data:`TIME_HEADER`, if there is one, in ``timestamp``."""
    header = F.get(F.filter("headers", lambda h: h["key"] == TIME_HEADER), 0)["value"]
    sent = F.timestamp_micros(header.cast("string").cast("bigint"))
    return records.withColumn("timestamp", F.coalesce(sent, F.col("timestamp"))).drop("headers")
