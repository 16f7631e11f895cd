"""Queries over the landed feed frames: cleaning, publishing, totals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.functions.json_fields import typed_field
from changepulse.functions.labels import namespace_label, user_type
from changepulse.functions.tokens import script_words
from changepulse.operators import deliveries, editors, sketches
from changepulse.operators import messages as msg
from changepulse.operators.rankings import DEFAULT_TOP, edit_counts, top_k, top_k_per_group
from changepulse.operators.totals import action_totals as totals_of
from changepulse.operators.totals import statistics_report as report_of
from changepulse.sources.sinks import as_topic_records, read_topic_files_as_text, write_table, write_topic_files
from changepulse.sources.tables import read_table
from changepulse.sources.workspace import new_run_folder

DEFAULT_FIRST_N = 2000
DEFAULT_TOPIC = "recent-changes"


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed frames of ``tables_dir``."""
    return read_table(spark, tables_dir, "feed_frames")


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed change table of all valid feed messages."""
    return msg.change_table(frames(spark, tables_dir))


def valid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that are messages with a JSON body, as landed."""
    return msg.valid_messages(frames(spark, tables_dir))


def rejected_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every frame that is not a valid message, with its reason."""
    return msg.rejected_frames(frames(spark, tables_dir))


def published_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid messages the producer publishes, of every type."""
    return valid_messages(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def first_n_events(spark: SparkSession, tables_dir: str, n: int = DEFAULT_FIRST_N) -> DataFrame:
    """The first ``n`` valid messages by ``seq``, of any type."""
    return msg.first_messages(frames(spark, tables_dir), n)


def keyed_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Valid messages (``seq, received_at, data``) as records for a topic, keyed by JSON host."""
    framed = messages.withColumn("event", F.lit("message"))
    return msg.keyed_records(framed, topic)


def publish_keyed(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                  out_dir: str | None = None) -> DataFrame:
    """Publish every valid message, whole and of any type, keyed by its host.

    Writes topic-shaped files (key and value as UTF-8 bytes) to ``out_dir`` or
    a new run folder and returns the records as written, as text.
    """
    folder = out_dir or new_run_folder(spark, "publish")
    records = msg.keyed_records(frames(spark, tables_dir), topic)
    write_topic_files(as_topic_records(records, extra=("seq",)), folder)
    return read_topic_files_as_text(spark, folder, keep=("seq",))


def typed_records(change_rows: DataFrame) -> DataFrame:
    """Typed change rows as JSON records keyed by host; nulls are written as JSON null."""
    fields = [c for c in msg.CHANGE_TABLE_COLUMNS if c != "seq"]
    value = F.to_json(F.struct(*fields), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    })
    return change_rows.select("seq", F.col("server_name").alias("key"), value.alias("value"))


def republish_typed(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                    out_dir: str | None = None) -> DataFrame:
    """Republish the cleaned, typed changes as JSON records keyed by host.

    Writes topic-shaped files to ``out_dir`` or a new run folder and returns
    ``seq, key, value`` as written.
    """
    folder = out_dir or new_run_folder(spark, "republish")
    records = typed_records(changes(spark, tables_dir)).withColumn("topic", F.lit(topic))
    write_topic_files(as_topic_records(records, extra=("seq",)), folder)
    return read_topic_files_as_text(spark, folder, keep=("seq",)).drop("topic")


def flat_edit_records(change_rows: DataFrame) -> DataFrame:
    """Flat, labelled record of every edit (type exactly ``edit``, bots included)."""
    return (change_rows.where(F.col("type") == F.lit("edit"))
            .select("seq", "id", "domain", namespace_label(F.col("namespace")).alias("namespace"),
                    "title", F.col("event_dt").alias("timestamp"), "user_name",
                    user_type(F.col("bot")).alias("user_type"), "old_length", "new_length"))


def flat_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat, labelled record of every edit: id, domain, namespace label, title, time, user and actor."""
    return flat_edit_records(changes(spark, tables_dir))


def action_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pages and edits by bots and humans over all valid messages."""
    return totals_of(changes(spark, tables_dir))


def edits_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per user across all hosts, with the ``seq`` of the user's first edit."""
    return edit_counts(changes(spark, tables_dir), ["user_name"])


def edits_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per host, with the ``seq`` of the host's first edit."""
    return edit_counts(changes(spark, tables_dir), ["server_name"])


def edits_per_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per host and namespace label."""
    labelled = changes(spark, tables_dir).withColumn("label", namespace_label(F.col("namespace")))
    return (edit_counts(labelled, ["server_name", "label"])
            .select("server_name", F.col("label").alias("namespace"), "n_edits"))


def top_users(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` users with the most edits, ties to the earlier first edit."""
    return top_k(edit_counts(changes(spark, tables_dir), ["user_name"]), k).select("rank", "user_name", "n_edits")


def top_wikis(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` hosts with the most edits, ties to the earlier first edit."""
    return top_k(edit_counts(changes(spark, tables_dir), ["server_name"]), k).select("rank", "server_name", "n_edits")


def top_titles(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The most edited pages, a page being a (host, title) pair."""
    counts = edit_counts(changes(spark, tables_dir), ["server_name", "title"])
    return top_k(counts, k).select("rank", "server_name", "title", "n_edits")


def top_users_per_wiki(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """Per host, the users with the most edits there."""
    counts = edit_counts(changes(spark, tables_dir), ["server_name", "user_name"])
    return (top_k_per_group(counts, ["server_name"], ["user_name"], k)
            .select("server_name", "rank", "user_name", "n_edits"))


def statistics_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP,
                      out_dir: str | None = None) -> DataFrame:
    """Action totals, top users and top hosts over all valid messages, written as a report table."""
    folder = out_dir or new_run_folder(spark, "report")
    write_table(report_of(changes(spark, tables_dir), k), folder)
    return spark.read.parquet(folder)


def missing_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps in the upstream offsets of the landed frames: changes to fetch again."""
    return deliveries.missing_offsets(deliveries.delivered_offsets(frames(spark, tables_dir)))


def comment_words_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs in the comments of a host's edits, repeated deliveries included."""
    body = F.col("body")
    edits = (msg.valid_bodies(frames(spark, tables_dir))
             .where(typed_field(body, "$.type", "string") == "edit")
             .select(typed_field(body, "$.server_name", "string").alias("server_name"),
                     typed_field(body, "$.comment", "string").alias("comment")))
    return (edits.where(F.col("server_name").isNotNull())
            .select("server_name", F.explode(script_words(F.col("comment"))).alias("word"))
            .groupBy("server_name", "word").agg(F.count(F.lit(1)).alias("n")))


def approx_top_users(spark: SparkSession, tables_dir: str, error: float = 0.001,
                     k: int = DEFAULT_TOP) -> DataFrame:
    """Approximate most active editors, from a bounded-memory summary of edit counts.

    Each estimate is within ``error x E`` of the user's edit count, ``E`` being
    the number of edits with a user, and every reported user has at least the
    ``k``-th largest count minus ``error x E``.
    """
    edits = changes(spark, tables_dir).where((F.col("type") == F.lit("edit")) & F.col("user_name").isNotNull())
    found = sketches.frequent_items(edits, "user_name", k, error / 2)
    return (top_k(found, k, count_col="n_est", tie_cols=("item",))
            .select("rank", F.col("item").alias("user_name"), "n_est"))


def length_change_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day (of landing), host and actor: how much page text edits and new pages added or removed.

    A change counts when its type is ``edit`` or ``new``, its ``bot`` flag is a
    boolean and its new length is known; a new page starts from length 0.
    ``bytes_added`` sums the growths, ``bytes_removed`` the shrinkages (as a
    positive number), ``net_bytes`` their difference.
    """
    rows = changes(spark, tables_dir).where(
        F.col("type").isin("edit", "new") & F.col("bot").isNotNull()
        & F.col("server_name").isNotNull() & F.col("new_length").isNotNull())
    delta = F.col("new_length") - F.coalesce(F.col("old_length"), F.lit(0))
    day_us = F.lit(86400 * 1_000_000)
    day = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), day_us))
    return (rows.groupBy(day.alias("window_start"), "server_name", user_type(F.col("bot")).alias("user_type"))
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.sum(F.greatest(delta, F.lit(0))).alias("bytes_added"),
                 F.sum(F.greatest(-delta, F.lit(0))).alias("bytes_removed"),
                 F.sum(delta).alias("net_bytes")))


def shared_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of hosts, how many users edited both and how many edited either."""
    return editors.shared_editors(changes(spark, tables_dir).where(F.col("type") == "edit"))
