"""Streaming queries over a folder of raw tables, run until the landed data is consumed.

Each function streams one table of ``tables_dir`` (``files_per_batch`` files
per micro-batch; by default one, or more where a table has many files),
writes under a fresh folder beneath the shared base folder
unless ``out_dir`` is given, waits until everything available is processed
and returns the final state of the output: what a reader of the sink sees.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.operators import late
from changepulse.operators.activity import DEFAULT_GRACE, SIZE_SUFFIX, WINDOW_SIZES
from changepulse.operators.totals import TOTAL_COLUMNS
from changepulse.plans.feed import DEFAULT_FIRST_N
from changepulse.plans.feed_jobs import clean_changes
from changepulse.plans.topic_jobs import window_levels
from changepulse.sources.levels import CountLevels
from changepulse.sources.sinks import write_table
from changepulse.sources.state import JobState
from changepulse.sources.tables import FRAME_SCHEMA, TOPIC_SCHEMA
from changepulse.sources.workspace import new_run_folder
from changepulse.streaming import jobs
from changepulse.streaming.sources import frame_stream, landed_stream, topic_stream

FRAMES_FILE = "feed_frames*.parquet"
TOPIC_FILE = "topic_records*.parquet"

# A run takes at most this many micro-batches unless told otherwise: each has a fixed cost, and one file keeps few cores busy.
MOST_BATCHES = 16


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()


def _files_per_batch(spark, tables_dir, file_glob, schema) -> int:
    files = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{file_glob}").inputFiles()
    return math.ceil(len(files) / MOST_BATCHES) or 1


# The rows of a batch are dealt to all cores: the bodies take long to parse, and a batch can be a single file.
def _frames(spark, tables_dir, files_per_batch):
    files = files_per_batch or _files_per_batch(spark, tables_dir, FRAMES_FILE, FRAME_SCHEMA)
    return frame_stream(spark, tables_dir, FRAMES_FILE, files).repartition(_cores(spark))


def _topic(spark, tables_dir, files_per_batch):
    files = files_per_batch or _files_per_batch(spark, tables_dir, TOPIC_FILE, TOPIC_SCHEMA)
    return topic_stream(spark, tables_dir, TOPIC_FILE, files).repartition(_cores(spark))


def stream_ingest_frames(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Streaming ingest of landed frames into the typed change table and a quarantine."""
    folder = out_dir or new_run_folder(spark, "stream-ingest")
    _run([jobs.start_ingest(_frames(spark, tables_dir, files_per_batch), f"{folder}/frames",
                            f"{folder}/checkpoint")])
    return clean_changes(spark, f"{folder}/frames")


def stream_publish_keyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Streaming publish of every valid message keyed by host; returns the records sent."""
    folder = out_dir or new_run_folder(spark, "stream-publish")
    _run([jobs.start_publish(_frames(spark, tables_dir, files_per_batch), f"{folder}/topic",
                             f"{folder}/checkpoint")])
    sent = spark.read.schema(jobs.PUBLISHED_SCHEMA).parquet(f"{folder}/topic")
    return sent.select("seq", "topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"))
assert set(SIZE_SUFFIX) == set(WINDOW_SIZES)


def _decoded(spark: SparkSession, topic_dir: str, folder: str, files_per_batch: int) -> DataFrame:
    """Stream of the class records of ``topic_dir``, with the same micro-batches; every value is parsed once, on all cores."""
    records = topic_stream(spark, topic_dir, files_per_batch=files_per_batch).repartition(_cores(spark))
    _run([jobs.start_class_records(records, f"{folder}/records", f"{folder}/checkpoint/records")])
    return landed_stream(spark, f"{folder}/records", jobs.CLASS_SCHEMA, files_per_batch=1)


def _counted(spark: SparkSession, decoded: DataFrame, folder: str, state_partitions: int | None) -> DataFrame:
    _run(jobs.start_all_window_counts(decoded, f"{folder}/counts", f"{folder}/checkpoint",
                                      n_state_partitions=state_partitions or _cores(spark)))
    return jobs.live_counts(spark, f"{folder}/counts")


def live_windows(spark: SparkSession, topic_dir: str, out_dir: str | None = None,
                 files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """All sixteen live counts over the topic files landed in ``topic_dir``: the last count of every window.

    Called again with the same ``out_dir``, it counts the files landed since.
    ``state_partitions`` (default: the number of cores) is fixed by the first call.
    """
    folder = out_dir or new_run_folder(spark, "live-windows")
    return _counted(spark, _decoded(spark, topic_dir, folder, files_per_batch), folder, state_partitions)


def exact_live_windows(spark: SparkSession, topic_dir: str, out_dir: str | None = None, files_per_batch: int = 1) -> CountLevels:
    """All sixteen live counts over the topic files in ``topic_dir``, with the record-by-record late cut-off.

    Called again with the same ``out_dir``, it counts the files landed since.
    Micro-batch b is run b + 1 of the counts that are returned.
    """
    folder = out_dir or new_run_folder(spark, "exact-live-windows")
    _run([jobs.start_exact_window_counts(topic_stream(spark, topic_dir, files_per_batch=files_per_batch),
                                         f"{folder}/state", f"{folder}/checkpoint")])
    return window_levels(JobState(spark, f"{folder}/state"))
