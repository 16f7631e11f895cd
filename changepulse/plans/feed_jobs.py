"""Jobs over the landed feed: the producer run and the cleaning ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.functions.json_fields import change_columns
from changepulse.operators import activity, editors
from changepulse.operators import messages as msg
from changepulse.operators.classes import class_records
from changepulse.operators.prefix import running_count
from changepulse.operators.rankings import DEFAULT_TOP
from changepulse.operators.totals import statistics_report
from changepulse.plans.feed import DEFAULT_FIRST_N, DEFAULT_TOPIC, keyed_messages
from changepulse.sources.sinks import as_topic_records, write_table, write_topic_broker, write_topic_files
from changepulse.plans.topic_jobs import Send, run_window_counts
from changepulse.sources.event_stream import read_event_stream
from changepulse.sources.state import JobState
from changepulse.sources.tables import (FRAME_SCHEMA, TOPIC_SCHEMA, read_frames, read_topic_broker, read_topic_files,
                                        table_path)
from changepulse.sources.workspace import drop_staged, new_run_folder, stage

CHANGE_TABLE_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, id BIGINT, type STRING, bot BOOLEAN, user_name STRING, "
    "server_name STRING, domain STRING, event_dt STRING, namespace INT, title STRING, "
    "old_length BIGINT, new_length BIGINT"
)
INGEST_SCHEMA = CHANGE_TABLE_SCHEMA + ", event STRING, data STRING, reason STRING, outcome STRING"


def run_producer(spark: SparkSession, frames: DataFrame, out_dir: str, n: int = DEFAULT_FIRST_N,
                 topic: str = DEFAULT_TOPIC, k: int = DEFAULT_TOP) -> DataFrame:
    """Publish the first ``n`` valid messages keyed by host, then report on them.

    Writes the published records to ``out_dir/topic`` (topic-shaped files) and
    the report to ``out_dir/report``; returns the report as written. The
    report is computed from the published records, so it describes exactly
    what was sent. With ``n`` 0 nothing is sent and the report has no rows.
    """
    chosen = msg.first_messages(frames, n)
    published = keyed_messages(chosen, topic)
    write_topic_files(as_topic_records(published, extra=("seq",)), f"{out_dir}/topic")
    sent = spark.read.parquet(f"{out_dir}/topic").select(
        "seq", F.lit(None).cast("timestamp").alias("received_at"), F.col("value").cast("string").alias("data"))
    report = statistics_report(msg.decode_messages(sent), k)
    if n == 0:
        report = report.limit(0)
    write_table(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def producer_run(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FIRST_N,
                 topic: str = DEFAULT_TOPIC, out_dir: str | None = None) -> DataFrame:
    """Producer job over the landed frames of ``tables_dir``; outputs go to a new run folder."""
    if n < 0:
        raise ValueError(f"the number of messages must not be negative, got {n}")
    folder = out_dir or new_run_folder(spark, "producer")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    return run_producer(spark, frames, folder, n, topic)


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


CLEAN = "clean"
QUARANTINE = "quarantine"


def clean_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed change table held by an ingest table."""
    return (spark.read.schema(INGEST_SCHEMA).parquet(table_dir).where(F.col("outcome") == CLEAN)
            .select(*[c.split()[0] for c in CHANGE_TABLE_SCHEMA.split(", ")]))


def quarantined_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined frames held by an ingest table, with their reason."""
    return (spark.read.schema(INGEST_SCHEMA).parquet(table_dir).where(F.col("outcome") == QUARANTINE)
            .select("seq", "event", "data", "reason"))


def ingest_rows(frames: DataFrame) -> DataFrame:
    """Rows of an ingest table for ``frames``: typed fields, the frame for quarantined rows, ``outcome``."""
    judged = msg.frame_reason(frames)
    rejected = F.col("reason").isNotNull()
    return judged.select(
        F.col("seq"), F.col("received_at").alias("ts"), *change_columns(F.col("body")),
        F.col("event"), F.when(rejected, F.col("data")).alias("data"), F.col("reason"),
        F.when(rejected, F.lit(QUARANTINE)).otherwise(F.lit(CLEAN)).alias("outcome"))


def unstored(frames: DataFrame, stored: DataFrame) -> DataFrame:
    """Frames whose ``seq`` is not in ``stored``; of that table only the range of ``frames`` is read.

    The frames are not parsed yet, so known ones cost no more than their ``seq``.
    """
    span = frames.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).first()
    known = stored.where(F.col("seq").between(span["first"], span["last"])).select("seq")
    return frames.join(known, "seq", "left_anti")


def ingest_frames(spark: SparkSession, frames: DataFrame, table_dir: str) -> DataFrame:
    """Append ``frames`` to an ingest table: valid messages typed, the rest quarantined.

    One pass parses each body once and writes both parts in one job, as the
    ``outcome=clean`` and ``outcome=quarantine`` partitions of one table.
    Frames whose ``seq`` is already stored are skipped, so ingesting the same
    files again adds no rows. Returns the typed change table as stored.
    """
    stored = _existing(spark, table_dir, INGEST_SCHEMA)
    fresh = frames if stored is None else unstored(frames, stored)
    ingest_rows(fresh).write.mode("append").partitionBy("outcome").parquet(table_dir)
    return clean_changes(spark, table_dir)


def feed_ingest_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: landed frames to the typed change table and a quarantine, in a new run folder."""
    folder = out_dir or new_run_folder(spark, "ingest")
    frames = spark.read.schema(FRAME_SCHEMA).parquet(table_path(tables_dir, "feed_frames"))
    return ingest_frames(spark, frames, f"{folder}/frames")


ONCE_SCHEMA = CHANGE_TABLE_SCHEMA + ", frame_id STRING"


def ingest_once(spark: SparkSession, frames: DataFrame, table_dir: str) -> DataFrame:
    """Append the changes of ``frames`` that the table in ``table_dir`` does not hold yet, each once.

    Valid messages with one ``frame_id`` are deliveries of one change, of which
    the one with the smallest ``seq`` is stored; a message without ``frame_id``
    is a change of its own. A change that is stored never changes. Returns the
    typed change table as stored.
    """
    stored = _existing(spark, table_dir, ONCE_SCHEMA)
    if stored is not None:
        frames = unstored(frames, stored).join(stored.select("frame_id").dropna(), "frame_id", "left_anti")
    parsed = msg.valid_bodies(frames).select(
        "seq", F.col("received_at").alias("ts"), *change_columns(F.col("body")), "frame_id")
    own_key = F.when(F.col("frame_id").isNull(), F.col("seq"))
    first = parsed.groupBy("frame_id", own_key.alias("own_key")).agg(
        F.min_by(F.struct(*[c for c in parsed.columns if c != "frame_id"]), "seq").alias("change"))
    first.select("change.*", "frame_id").write.mode("append").parquet(table_dir)
    return spark.read.schema(CHANGE_TABLE_SCHEMA).parquet(table_dir)


def ingest_once_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job without repeats: every change of the feed once, however often it was delivered."""
    folder = out_dir or new_run_folder(spark, "ingest-once")
    return ingest_once(spark, read_frames(spark, table_path(tables_dir, "feed_frames")), f"{folder}/changes")


def feed_to_windows_run(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                        out_dir: str | None = None, servers: str | None = None) -> DataFrame:
    """Publish the feed's valid messages to ``topic``, then count new pages and edits from that topic.

    The topic is a folder of topic-shaped files, or a live one of the broker at
    ``servers``. A message is keyed by its host and its record time is when its
    frame landed. Returns the counts at all window sizes, by published key.
    """
    folder = out_dir or new_run_folder(spark, "feed-to-windows")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    records = as_topic_records(msg.keyed_records(frames, topic, keep=("received_at",)), extra=("received_at",))
    timed = records.withColumnRenamed("received_at", "timestamp")
    if servers:
        write_topic_broker(timed, servers)
        published = read_topic_broker(spark, servers, topic)
    else:
        write_topic_files(timed, f"{folder}/{topic}")
        published = read_topic_files(spark, f"{folder}/{topic}")
    return activity.all_window_counts(class_records(published))


PUBLISHED_SCHEMA = f"seq BIGINT, {TOPIC_SCHEMA}"
NEXT_OFFSET_SCHEMA = "partition INT, next_offset BIGINT, last_seq BIGINT"
TOPIC_PARTITIONS = 4
# Frames per block in which offsets are counted.
SEQ_BLOCK = 1 << 20


def published_topic(spark: SparkSession, state_dir: str) -> DataFrame:
    """The topic that :func:`run_publish` writes: the columns of a broker source, and each record's ``seq``."""
    return JobState(spark, state_dir).read_all("topic", PUBLISHED_SCHEMA)


def run_publish(spark: SparkSession, frames: DataFrame, state_dir: str, topic: str = DEFAULT_TOPIC,
                partitions: int = TOPIC_PARTITIONS, send: Send | None = None) -> DataFrame:
    """Append the valid messages landed since the last run to a partitioned topic; returns the whole topic.

    Messages with one key go to one partition, in all runs. Offsets follow
    ``seq`` in each partition, without gaps, and go on where the last run
    stopped, so jobs with stored positions can follow the topic. New frames
    must have a larger ``seq`` than all before. ``send`` gets the new records
    as well, for a live topic: each partition sorted in one task, as a broker
    keeps the order in which it receives them. The number of partitions is
    fixed by the first run.
    """
    state = JobState(spark, state_dir)
    known = {row["partition"]: row for row in state.read("offsets", NEXT_OFFSET_SCHEMA).collect()}
    if known and len(known) != partitions:
        raise ValueError(f"the topic has {len(known)} partitions, not {partitions}")
    last_seq = max((row["last_seq"] for row in known.values()), default=None)
    unread = frames if last_seq is None else frames.where(F.col("seq") > last_seq)
    end = unread.agg(F.max("seq")).first()[0]
    if end is None:
        return published_topic(spark, state_dir)
    attempt = state.begin()
    spread = F.when(F.col("key").isNull(), F.col("seq")).otherwise(F.xxhash64("key"))
    records = msg.keyed_records(unread.where(F.col("seq") <= end), topic, keep=("received_at",))
    keyed = stage(records.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int")))
    starts = spark.createDataFrame([(p, known[p]["next_offset"] if known else 0) for p in range(partitions)],
                                   "partition INT, first BIGINT")
    counted = running_count(keyed, ["partition"], [F.col("seq")], F.floor(F.col("seq") / SEQ_BLOCK), "place")
    # One row per topic partition.
    placed = counted.join(F.broadcast(starts), "partition")
    written = state.write(attempt, "topic", placed.select(
        "seq", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", "partition",
        (F.col("first") + F.col("place") - 1).alias("offset"), F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType")))
    added = written.groupBy("partition").agg(F.count("*").alias("added"))
    state.write(attempt, "offsets", starts.join(added, "partition", "left").select(
        "partition", (F.col("first") + F.coalesce("added", F.lit(0))).alias("next_offset"), F.lit(end).cast("long").alias("last_seq")))
    drop_staged(keyed)
    if send:
        send(written.repartition(partitions, "partition").sortWithinPartitions("partition", "offset"))
    state.finish(attempt)
    return published_topic(spark, state_dir)


def publish_topic_run(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, partitions: int = TOPIC_PARTITIONS,
                      out_dir: str | None = None, send: Send | None = None) -> DataFrame:
    """Publish the feed in two runs, each followed by the windowed-count job on what the topic then holds.

    The first run sees the frames landed up to the middle of the feed. The
    topic is kept in ``out_dir/topic``, the counts in ``out_dir/windows``.
    """
    folder = out_dir or new_run_folder(spark, "publish")
    frames = read_frames(spark, table_path(tables_dir, "feed_frames"))
    middle = frames.agg(F.floor((F.min("seq") + F.max("seq")) / 2)).first()[0]
    for landed in (frames.where(F.col("seq") <= F.lit(middle)), frames):
        published = run_publish(spark, landed, f"{folder}/topic", topic, partitions, send)
        run_window_counts(spark, published.drop("seq"), f"{folder}/windows")
    return published.select("seq", "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                            F.col("value").cast("string").alias("value"), "timestamp")


def ingest_capture(spark: SparkSession, text_dir: str, table_dir: str) -> DataFrame:
    """Land captured event-stream text as a table of frames in a new folder; returns the table."""
    write_table(read_event_stream(spark, text_dir), table_dir)
    return spark.read.parquet(table_dir)


def top_users_by_period(spark: SparkSession, tables_dir: str, periods: list[tuple] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """The five most active users of each period, from hourly summaries that are stored first.

    ``periods`` are pairs of start and end at full hours (UTC); by default
    every window of the four sizes with an edit. With the ``out_dir`` of an
    earlier call its summaries answer, and the feed is not read again.
    """
    folder = out_dir or new_run_folder(spark, "hourly-users")
    summary = _existing(spark, f"{folder}/summary", "hour TIMESTAMP, user_name STRING, n BIGINT")
    if summary is None:
        changes = msg.change_table(read_frames(spark, table_path(tables_dir, "feed_frames")))
        write_table(editors.hourly_user_summary(changes.where(F.col("type") == "edit")), f"{folder}/summary")
        summary = spark.read.parquet(f"{folder}/summary")
    wanted = (editors.summary_windows(summary) if periods is None
              else spark.createDataFrame(periods, "period_start TIMESTAMP, period_end TIMESTAMP"))
    return editors.top_users_of(summary, wanted)
