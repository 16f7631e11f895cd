"""Streaming readers: landed frame files and change-topic records (files or broker)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changepulse.sources.tables import FRAME_SCHEMA, TOPIC_SCHEMA


def landed_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``folder``, oldest first.

    ``file_glob`` keeps only matching files, and the files inside matching
    folders (a table written by many tasks is a folder of part files);
    ``files_per_batch`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}" if file_glob else folder)


def frame_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed feed frames."""
    return landed_stream(spark, folder, FRAME_SCHEMA, file_glob, files_per_batch)


def topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream of change-topic records landed as files."""
    return landed_stream(spark, folder, TOPIC_SCHEMA, file_glob, files_per_batch)


def broker_stream(spark: SparkSession, servers: str, topic: str,
                  starting_offsets: str = "earliest") -> DataFrame:
    """Stream of a live topic through Spark's Kafka source (needs the connector)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def read_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The state a stateful stream keeps in its checkpoint, as rows ``key, value, partition_id``.

    For the word count the key holds the word and the value the aggregate
    buffer with its running total (``count``): what the stream would resume
    from after a stop.
    """
    return spark.read.format("statestore").load(checkpoint_dir)
