"""Queries over the change topic: decoding, windowed counts, late cut-off, words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.functions.labels import host_language, namespace_label, update_message, user_type
from changepulse.operators import activity, changelog, classes, editors, late, offsets, sketches, words
from changepulse.operators import topic as topic_ops
from changepulse.operators.rankings import DEFAULT_TOP, top_k_per_group
from changepulse.sources.sinks import as_topic_records, read_topic_files_as_text, write_topic_files
from changepulse.sources.tables import read_table
from changepulse.sources.workspace import new_run_folder, stage


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change-topic records of ``tables_dir``."""
    return read_table(spark, tables_dir, "topic_records")


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer groups' committed positions of ``tables_dir``."""
    return read_table(spark, tables_dir, "consumer_commits")


def class_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records in one of the four action/actor classes that carry a host key."""
    return classes.class_records(records(spark, tables_dir))


def scan_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key and value as text."""
    return topic_ops.scan_topic(records(spark, tables_dir))


def decode_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into a typed change row."""
    return topic_ops.decode_records(records(spark, tables_dir))


def action_actor_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded record in a class, with its type and actor."""
    return classes.action_actor_classes(topic_ops.decode_records(records(spark, tables_dir)))


def hourly_activity_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour: pages created and edited by bots and humans, with the host's language."""
    counts = activity.window_counts(class_records(spark, tables_dir), "1 hour")
    return counts.select("window_start", "window_end", "server_name",
                         host_language(F.col("server_name")).alias("language"),
                         "type", user_type(F.col("bot")).alias("user_type"), "n")


def activity_all_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sixteen windowed counts: four classes at 1 h, 24 h, 7 d and 30 d, with language."""
    return activity.all_window_counts(class_records(spark, tables_dir))


def event_time_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All windowed counts by the time changes happened, next to the counts by the time they were sent."""
    return activity.happened_and_sent_counts(
        classes.class_records(records(spark, tables_dir), fields=("event_dt",)))


def active_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different bots and humans edited each host, at the four window sizes."""
    return activity.active_editors(classes.class_records(records(spark, tables_dir), fields=("user_name",)))


def activity_against_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's hourly number of new pages and edits next to its average over the week before."""
    return activity.activity_against_usual(class_records(spark, tables_dir))


def editing_sessions(spark: SparkSession, tables_dir: str, pause_seconds: int = activity.HOUR_SECONDS) -> DataFrame:
    """The stretches in which each user keeps editing, with their start, end, edits and hosts."""
    changes = topic_ops.decode_records(records(spark, tables_dir), keep=("key",))
    edits = changes.where(F.col("type") == "edit").select("ts", "user_name", F.col("key").alias("host"))
    return editors.editing_sessions(edits, pause_seconds)


def editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the people whose first edit fell in a week, how many edited in that and each later week."""
    changes = topic_ops.decode_records(records(spark, tables_dir))
    return editors.editor_retention(changes.where((F.col("type") == "edit") & ~F.col("bot")).select("ts", "user_name"))


def class_window_counts(spark: SparkSession, tables_dir: str, size: str, change_type: str,
                        bot: bool) -> DataFrame:
    """One of the sixteen fixed counts: one class at one window size, per host."""
    return activity.class_window_counts(class_records(spark, tables_dir), size, change_type, bot)


def _sixteen(size: str, change_type: str, bot: bool):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return class_window_counts(spark, tables_dir, size, change_type, bot)
    actor = "bot" if bot else "human"
    query.__name__ = f"{change_type}_{actor}_{activity.SIZE_SUFFIX[size]}"
    query.__doc__ = f"Per host, {size} counts of class {change_type}-{actor}."
    return query


new_bot_1h = _sixteen("1 hour", "new", True)
new_human_1h = _sixteen("1 hour", "new", False)
edit_bot_1h = _sixteen("1 hour", "edit", True)
edit_human_1h = _sixteen("1 hour", "edit", False)
new_bot_24h = _sixteen("24 hours", "new", True)
new_human_24h = _sixteen("24 hours", "new", False)
edit_bot_24h = _sixteen("24 hours", "edit", True)
edit_human_24h = _sixteen("24 hours", "edit", False)
new_bot_7d = _sixteen("7 days", "new", True)
new_human_7d = _sixteen("7 days", "new", False)
edit_bot_7d = _sixteen("7 days", "edit", True)
edit_human_7d = _sixteen("7 days", "edit", False)
new_bot_30d = _sixteen("30 days", "new", True)
new_human_30d = _sixteen("30 days", "new", False)
edit_bot_30d = _sixteen("30 days", "edit", True)
edit_human_30d = _sixteen("30 days", "edit", False)


def with_messages(counts: DataFrame) -> DataFrame:
    """Adds the readable update line of each count."""
    bot = F.col("user_type") == F.lit("bot")
    language = host_language(F.col("server_name"))
    return counts.select("window_size", "window_start", "server_name", "type", "user_type", "n",
                         update_message(F.col("type"), bot, language, F.col("n")).alias("message"))


def activity_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable update line per windowed count."""
    return with_messages(activity_all_windows(spark, tables_dir))


def pipe_topic(window_size, change_type, user_type_col):
    """Output topic ``pipe-K`` of a count: K = 4 x size index + class number."""
    size_index = F.coalesce(*[F.when(window_size == F.lit(s), F.lit(i))
                              for i, s in enumerate(activity.WINDOW_SIZES)])
    class_no = classes.class_number(change_type, user_type_col == F.lit("bot"))
    return F.concat(F.lit("pipe-"), (size_index * 4 + class_no).cast("string"))


def routed(counts: DataFrame) -> DataFrame:
    """Each count as a record of its own topic, with the host as both key and value."""
    return counts.select(pipe_topic(F.col("window_size"), F.col("type"), F.col("user_type")).alias("topic"),
                         "window_start", F.col("server_name").alias("key"), F.col("server_name").alias("value"))


def routed_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each windowed count sent to its own topic (one folder per topic), host as key and value."""
    folder = out_dir or new_run_folder(spark, "routed")
    records = as_topic_records(routed(activity_all_windows(spark, tables_dir)), extra=("window_start",))
    write_topic_files(records, folder, split_by_topic=True)
    return read_topic_files_as_text(spark, folder, keep=("window_start",)).select(
        "topic", "window_start", "key", "value")


def activity_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts per language label, over all hosts sharing it."""
    return activity.activity_by_language(class_records(spark, tables_dir))


def bot_share_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the four class counts over all time and the bots' share of edits."""
    return activity.bot_share_per_host(class_records(spark, tables_dir))


def busiest_hour_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the hour with the most class records; ties to the earliest hour."""
    return activity.busiest_hour_per_host(class_records(spark, tables_dir))


def top_wikis_per_day(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Per UTC day, the hosts with the most edits; ties to the earlier first edit of the day."""
    decoded = topic_ops.decode_records(records(spark, tables_dir), keep=("host",))
    edits = (decoded.where((F.col("type") == F.lit("edit")) & F.col("host").isNotNull())
             .select(activity.window_start(F.col("ts"), 86400).alias("window_start"),
                     F.col("host").alias("server_name"),
                     F.struct("ts", "partition", "offset").alias("first_edit")))
    counts = (edits.groupBy("window_start", "server_name")
              .agg(F.count(F.lit(1)).alias("n_edits"), F.min("first_edit").alias("first_edit")))
    return (top_k_per_group(counts, ["window_start"], ["server_name"], k, tie_cols=("first_edit",))
            .select("window_start", "rank", "server_name", "n_edits"))


def staged_class_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class records decoded once and staged, for plans that read them twice."""
    return stage(class_records(spark, tables_dir))


def late_cutoff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed class counts after the per-record late cut-off."""
    return late.cutoff_counts(late.marked_records(staged_class_records(spark, tables_dir)))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the late cut-off drops, per window size."""
    return late.late_records(late.marked_records(staged_class_records(spark, tables_dir)))


def count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's new total after every class record."""
    return changelog.count_changelog(staged_class_records(spark, tables_dir))


def window_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The updates the windowed-count job sends, one per size and class record, in record order.

    Each update names its output topic, the host (key), the window, the new
    total and the log line of the update.
    """
    updates = changelog.count_changelog(staged_class_records(spark, tables_dir))
    bot = F.col("user_type") == F.lit("bot")
    return updates.select(
        "window_size", "partition", "offset",
        pipe_topic(F.col("window_size"), F.col("type"), F.col("user_type")).alias("topic"),
        F.col("server_name").alias("key"), "window_start", "type", "user_type", "n",
        update_message(F.col("type"), bot, host_language(F.col("server_name")), F.col("n")).alias("message"),
    )


def word_count(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    """Occurrences of every token of the raw topic values, the empty token included unless it is not wanted."""
    return words.topic_word_counts(records(spark, tables_dir), keep_empty)


def word_count_wire(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts sent to the count topic: the word as key, n as an 8-byte big-endian long."""
    folder = out_dir or new_run_folder(spark, "out-pop")
    write_topic_files(as_topic_records(words.word_count_wire(word_count(spark, tables_dir))), folder)
    return spark.read.parquet(folder).select(F.col("key").cast("string").alias("key"), "value")


def word_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each word after every occurrence."""
    return words.word_changelog(records(spark, tables_dir))


def pending_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: where a stopped job resumes and how much it has left."""
    return offsets.pending_after_stop(records(spark, tables_dir), commits(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str, share: float = 0.001,
                          error: float = 0.0001) -> DataFrame:
    """Tokens above ``share`` of all token occurrences, with estimated counts.

    Every token with a count of at least ``share x T`` is reported, none below
    ``(share - error) x T``, and each estimate is within ``error x T``, where
    ``T`` is the number of token occurrences.
    """
    texts = words.value_text(records(spark, tables_dir).select("value"))
    occurrences = texts.select(F.explode(words.tokens(F.col("text"))).alias("word"))
    found = sketches.frequent_items(occurrences, "word", math.ceil(1 / (share - error)), error / 2)
    return (found.where(F.col("n_est") >= F.col("total") * F.lit(share - error / 2))
            .select(F.col("item").alias("word"), "n_est"))


def late_share_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window size and topic partition: class records with a key, how many the late cut-off drops, and the share.

    Shows where a live windowed count loses data: the hot partition, or the
    short windows whose grace a delayed sender outruns.
    """
    marked = late.marked_records(staged_class_records(spark, tables_dir))
    return (marked.groupBy("window_size", "partition")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("late")).alias("n_late"))
            .withColumn("late_share", F.col("n_late").cast("double") / F.col("n_records").cast("double")))


def activity_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts per host and namespace label: where bots and humans create and edit.

    Records decoded once; hosts are record keys (null keys left out); the
    namespace label is ``unknown`` for unlisted or missing codes.
    """
    decoded = topic_ops.decode_records(records(spark, tables_dir), keep=("host",))
    recs = decoded.where(classes.in_class(F.col("type"), F.col("bot")) & F.col("host").isNotNull())
    return (recs.groupBy(activity.window_start(F.col("ts"), 86400).alias("window_start"),
                         F.col("host").alias("server_name"),
                         namespace_label(F.col("namespace")).alias("namespace"), "type", "bot")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("window_start", "server_name", "namespace", "type",
                    user_type(F.col("bot")).alias("user_type"), "n"))
