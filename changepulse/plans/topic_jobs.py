"""Resumable jobs over the change topic: windowed counts, word count, copy, restarts.

Jobs that produce records for other topics write them as topic-shaped tables.
With ``send`` they also hand each run's records to that function just before
the run commits, for example ``functools.partial(write_topic_broker,
servers="host:9092")`` for a live topic. A run that fails after sending sends
again when it is repeated, so delivery is at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.functions.json_fields import change_columns, parse_json_bytes, typed_field, with_parsed
from changepulse.functions.labels import host_language, update_message
from changepulse.operators import activity, classes, late, offsets, words
from changepulse.operators.positions import POSITION_SCHEMA, advanced, in_range, unread
from changepulse.plans.topic import pipe_topic
from changepulse.sources.levels import CountLevels
from changepulse.sources.sinks import as_topic_records, write_table
from changepulse.sources.state import JobState
from changepulse.sources.tables import COMMIT_SCHEMA, read_table
from changepulse.sources.workspace import new_run_folder

COUNT_KEYS = ["window_size", "window_start", "window_end", "server_name", "type", "user_type"]
COUNT_SCHEMA = (
    "window_size STRING, window_start TIMESTAMP, window_end TIMESTAMP, server_name STRING, "
    "type STRING, user_type STRING, n BIGINT"
)
STREAM_TIME_SCHEMA = "partition INT, type STRING, bot BOOLEAN, seen TIMESTAMP"
WORD_SCHEMA = "word STRING, n BIGINT"
COPY_TOPIC = "my-out"

Send = Callable[[DataFrame], None]

WINDOWS_GROUP = "change-stats-windows"
WORDS_GROUP = "change-stats-words"


def _claim_range(state: JobState, attempt: str, records: DataFrame) -> DataFrame:
    """Fix this run's end positions (written with the attempt) and return the records up to them."""
    start = state.read("positions", POSITION_SCHEMA)
    end = state.write(attempt, "positions", advanced(start, unread(records, start).select("partition", "offset")))
    return in_range(records, start, end)


def window_levels(state: JobState) -> CountLevels:
    """The windowed counts that a job keeps in its state."""
    return CountLevels(state, "counts", COUNT_SCHEMA)


def count_windows(state: JobState, attempt: str, fresh: DataFrame, send: Send | None = None) -> CountLevels:
    """Count ``fresh`` records in windows and commit the attempt.

    Applies the late cut-off with the stream time carried over from earlier
    runs, stores the new counts, logs one line per changed count and routes the
    changes to topics ``pipe-1`` .. ``pipe-16``. The raw records are decoded
    once: the class records of the run are written first and every later step
    reads them.
    """
    recs = state.write(attempt, "class_records", classes.class_records(fresh))
    carried = state.read("stream_time", STREAM_TIME_SCHEMA).withColumnRenamed("seen", "carried")
    timed = (late.with_stream_time(recs)
             .join(F.broadcast(carried), ["partition", "type", "bot"], "left")
             .withColumn("seen", F.greatest("seen", "carried")).drop("carried"))
    counts = window_levels(state)
    added = counts.add(attempt, late.cutoff_counts(late.mark_late(timed, dict(activity.DEFAULT_GRACE))))
    bot = F.col("user_type") == F.lit("bot")
    changed = state.write(attempt, "messages", counts.grown(added).select(*COUNT_KEYS, "n", update_message(
        F.col("type"), bot, host_language(F.col("server_name")), F.col("n")).alias("message")))
    routed = changed.select(pipe_topic(F.col("window_size"), F.col("type"), F.col("user_type")).alias("topic"),
                            "window_start", F.col("server_name").alias("key"), F.col("server_name").alias("value"))
    sent = state.write(attempt, "routed", as_topic_records(routed, extra=("window_start",)))
    state.write(attempt, "stream_time", state.read("stream_time", STREAM_TIME_SCHEMA)
                .unionByName(recs.groupBy("partition", "type", "bot").agg(F.max("ts").alias("seen")))
                .groupBy("partition", "type", "bot").agg(F.max("seen").alias("seen")))
    if send:
        send(sent)
    state.finish(attempt)
    return counts


def run_window_counts(spark: SparkSession, records: DataFrame, state_dir: str, send: Send | None = None) -> DataFrame:
    """One run of the windowed-count job: read from the stored positions, count, commit.

    Returns the counts after the run.
    """
    state = JobState(spark, state_dir)
    attempt = state.begin()
    return count_windows(state, attempt, _claim_range(state, attempt, records), send).totals()


def window_counts_run(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Windowed-count job over the topic of ``tables_dir``; state in a new folder unless given."""
    folder = state_dir or new_run_folder(spark, "window-counts")
    return run_window_counts(spark, read_table(spark, tables_dir, "topic_records"), folder)


def run_word_count(spark: SparkSession, records: DataFrame, state_dir: str, send: Send | None = None) -> DataFrame:
    """One run of the word-count job: count new values, send changed totals, commit.

    Changed totals go to topic ``out-pop`` as 8-byte big-endian longs.
    Returns the totals after the run.
    """
    state = JobState(spark, state_dir)
    attempt = state.begin()
    fresh = _claim_range(state, attempt, records)
    counts = CountLevels(state, "counts", WORD_SCHEMA)
    added = counts.add(attempt, words.topic_word_counts(fresh))
    sent = state.write(attempt, "out_pop", as_topic_records(words.word_count_wire(counts.grown(added))))
    if send:
        send(sent)
    state.finish(attempt)
    return counts.totals()


def add_words(spark: SparkSession, run: int, records: DataFrame, state_dir: str) -> CountLevels:
    """Store the words of ``records`` as run number ``run`` (from 1) of a word store; a stored run is skipped.

    Only the words that the run met are written.
    """
    state = JobState(spark, state_dir)
    counts = CountLevels(state, "counts", WORD_SCHEMA)
    if run > state.run + 1:
        raise ValueError(f"run {run} cannot follow run {state.run}")
    if run > state.run:
        attempt = state.begin()
        counts.add(attempt, words.topic_word_counts(records))
        state.finish(attempt)
    return counts


def word_count_run(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Word-count job over the topic of ``tables_dir``; state in a new folder unless given."""
    folder = state_dir or new_run_folder(spark, "word-count")
    return run_word_count(spark, read_table(spark, tables_dir, "topic_records"), folder)


COPY_SCHEMA = (
    "source_partition INT, source_offset BIGINT, topic STRING, key BINARY, value BINARY, timestamp TIMESTAMP"
)


def run_topic_copy(spark: SparkSession, records: DataFrame, state_dir: str, topic: str = COPY_TOPIC,
                   send: Send | None = None) -> DataFrame:
    """Copy the records not yet copied to ``topic``, byte for byte, and commit the positions.

    Returns every record copied by the committed runs.
    """
    state = JobState(spark, state_dir)
    attempt = state.begin()
    fresh = _claim_range(state, attempt, records)
    copied = state.write(attempt, "copied", fresh.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(topic).alias("topic"), "key", "value", "timestamp"))
    if send:
        send(copied)
    state.finish(attempt)
    done = state.committed_attempts().select("attempt")
    every = spark.read.schema(COPY_SCHEMA + ", attempt STRING").parquet(f"{state_dir}/copied")
    return (every.join(done, "attempt", "left_semi")
            .select("source_partition", "source_offset", "key", "value", "timestamp"))


def topic_copy_run(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Copy job: every record of the change topic to ``my-out``; state in a new folder unless given."""
    folder = state_dir or new_run_folder(spark, "topic-copy")
    return run_topic_copy(spark, read_table(spark, tables_dir, "topic_records"), folder)


def _known_commits(spark: SparkSession, tables_dir: str, commit_log: str) -> DataFrame:
    """The consumer commits of ``tables_dir`` and those that earlier restarts added to ``commit_log``."""
    commits = read_table(spark, tables_dir, "consumer_commits")
    try:
        return commits.unionByName(spark.read.schema(COMMIT_SCHEMA).parquet(commit_log))
    except AnalysisException:
        return commits


def _resume_range(spark: SparkSession, group_id: str, records: DataFrame, commits: DataFrame,
                  out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The group's pending records, up to end positions fixed (and written) before reading them.

    Returns ``(pending, ends)``; ``ends`` is one row per topic partition with
    the position after the last pending record.
    """
    start = offsets.resume_positions(commits, group_id).select(
        "partition", F.col("resume_offset").alias("next_offset"))
    write_table(advanced(start, unread(records, start).select("partition", "offset")), f"{out_dir}/ends")
    ends = spark.read.schema(POSITION_SCHEMA).parquet(f"{out_dir}/ends")
    return in_range(records, start, ends), ends


def _commit_positions(group_id: str, records: DataFrame, ends: DataFrame, commits: DataFrame, commit_log: str) -> None:
    """Add the group's new committed positions to the log once its pending records are done.

    The latest commit counts, so none is dated before the group's earlier ones, even where clocks differ.
    """
    last = commits.where(F.col("group_id") == group_id).agg(F.max("committed_at")).first()[0]
    topics = records.groupBy("partition").agg(F.max("topic").alias("topic"))
    new_commits = ends.join(F.broadcast(topics), "partition", "left")
    rows = new_commits.select(F.lit(group_id).alias("group_id"), "topic", "partition",
                              F.col("next_offset").alias("committed_offset"),
                              F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp")).alias("committed_at"),
                              F.lit(None).cast("string").alias("metadata"))
    rows.coalesce(1).write.mode("append").parquet(commit_log)


def restart_window_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          group_id: str = WINDOWS_GROUP, commit_log: str | None = None) -> DataFrame:
    """Counts a stopped windowed-count job adds when it resumes from its committed positions.

    Writes the counts to a new run folder and then adds the group's new
    positions to ``commit_log`` (default: ``commits`` in that folder). Another
    restart with the same log goes on behind them.
    """
    folder = out_dir or new_run_folder(spark, "restart-windows")
    log = commit_log or f"{folder}/commits"
    records = read_table(spark, tables_dir, "topic_records")
    commits = _known_commits(spark, tables_dir, log)
    pending, ends = _resume_range(spark, group_id, records, commits, folder)
    counts = activity.all_window_counts(classes.class_records(pending), with_language=False)
    write_table(counts, f"{folder}/counts")
    _commit_positions(group_id, records, ends, commits, log)
    return spark.read.parquet(f"{folder}/counts")


def restart_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       group_id: str = WORDS_GROUP, commit_log: str | None = None) -> DataFrame:
    """Token counts a stopped word-count job adds when it resumes; ``commit_log`` as for the windowed counts."""
    folder = out_dir or new_run_folder(spark, "restart-words")
    log = commit_log or f"{folder}/commits"
    records = read_table(spark, tables_dir, "topic_records")
    commits = _known_commits(spark, tables_dir, log)
    pending, ends = _resume_range(spark, group_id, records, commits, folder)
    write_table(words.topic_word_counts(pending), f"{folder}/counts")
    _commit_positions(group_id, records, ends, commits, log)
    return spark.read.parquet(f"{folder}/counts")


def upsert_counts(spark: SparkSession, state_dir: str, records: DataFrame) -> DataFrame:
    """Merge the windowed counts of ``records`` into the stored count table.

    Only records past the stored positions are merged and the positions move
    with the merge, so merging the same records again adds nothing.
    """
    state = JobState(spark, state_dir)
    attempt = state.begin()
    fresh = _claim_range(state, attempt, records)
    counts = window_levels(state)
    counts.add(attempt, activity.all_window_counts(classes.class_records(fresh), with_language=False))
    state.finish(attempt)
    return counts.totals()


def upsert_window_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         group_id: str = WINDOWS_GROUP) -> DataFrame:
    """Store the counts of the records a group has done, then merge in those still pending."""
    folder = state_dir or new_run_folder(spark, "upsert-windows")
    records = read_table(spark, tables_dir, "topic_records")
    commits = read_table(spark, tables_dir, "consumer_commits")
    done, pending = offsets.split_at_positions(records, commits, group_id)
    upsert_counts(spark, folder, done)
    upsert_counts(spark, folder, pending)
    return upsert_counts(spark, folder, pending)


PAGE_KEYS = ["server_name", "title"]
PAGE_SCHEMA = ("server_name STRING, title STRING, revision BIGINT, partition INT, offset BIGINT, "
               "length BIGINT, user_name STRING, changed_at TIMESTAMP")


def page_revisions(records: DataFrame) -> DataFrame:
    """Every known page revision in topic records: edits and new pages with a host, title and revision."""
    body = F.col("body")
    revision = typed_field(body, "$.revision.new", "bigint").alias("revision")
    parsed = with_parsed(records, parse_json_bytes(F.col("value")))
    return (parsed.select("partition", "offset", F.col("timestamp").alias("changed_at"),
                          *change_columns(body), revision)
            .where(F.col("type").isin("edit", "new")).dropna(subset=[*PAGE_KEYS, "revision"])
            .select(*PAGE_KEYS, "revision", "partition", "offset", F.col("new_length").alias("length"),
                    "user_name", "changed_at"))


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """Per page the row with the largest revision; among equal ones the largest partition, then offset."""
    values = [c for c in revisions.columns if c not in PAGE_KEYS]
    return (revisions.groupBy(*PAGE_KEYS).agg(F.max(F.struct(*values)).alias("newest"))
            .select(*PAGE_KEYS, "newest.*"))


def run_page_table(spark: SparkSession, records: DataFrame, state_dir: str) -> DataFrame:
    """Merge the records not yet read into the page table and commit the positions.

    A page keeps its newest revision, in whatever order the records arrive.
    Returns the page table after the run.
    """
    state = JobState(spark, state_dir)
    attempt = state.begin()
    fresh = newest_revisions(page_revisions(_claim_range(state, attempt, records)))
    pages = state.write(attempt, "pages", newest_revisions(state.read("pages", PAGE_SCHEMA).unionByName(fresh)))
    state.finish(attempt)
    return pages.select(*PAGE_KEYS, "revision", "length", "user_name", "changed_at")


def page_table_run(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Page table job: the newest revision of every page; state in a new folder unless given."""
    folder = state_dir or new_run_folder(spark, "page-table")
    return run_page_table(spark, read_table(spark, tables_dir, "topic_records"), folder)
