"""Streaming jobs: each ``start_*`` function starts a query and returns it.

All of them keep their progress in a checkpoint folder and resume from it
after a stop. Stateless jobs (ingest, publish) use Spark's file sink, whose
commit log makes every row appear exactly once. Stateful jobs (windowed
counts, word count, producer report) emit their changed rows each batch
through ``foreachBatch`` into per-batch folders (see
:mod:`changepulse.streaming.batches`).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changepulse.functions.labels import host_language, update_message, user_type
from changepulse.functions.tokens import tokens
from changepulse.functions.wire import long_to_bytes
from changepulse.operators import classes, late, messages as msg
from changepulse.operators.activity import DEFAULT_GRACE, SIZE_SUFFIX
from changepulse.operators.rankings import DEFAULT_TOP, top_k_per_group
from changepulse.operators.totals import ACTION_LABELS, TOTAL_COLUMNS
from changepulse.operators.words import WORD_TOPIC, value_text
from changepulse.plans.feed import DEFAULT_TOPIC
from changepulse.plans.feed_jobs import ingest_rows
from changepulse.plans.topic import pipe_topic
from changepulse.plans.topic_jobs import Send, count_windows
from changepulse.sources.sinks import as_topic_records
from changepulse.sources.state import JobState
from changepulse.streaming.batches import latest_per_key, read_batch, read_batches, write_batch


def _writer(df: DataFrame, checkpoint: str, once: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w


# State store for keys that never expire (every word, every user).
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark, n: int | None, unbounded_keys: bool = False):
    """Start a stateful query with ``n`` state partitions and, for unbounded keys, RocksDB state.

    Spark fixes both when a query first starts and keeps them in the
    checkpoint, so the session settings are restored once the query runs.
    """
    wanted = {}
    if n is not None:
        wanted["spark.sql.shuffle.partitions"] = str(n)
    if unbounded_keys:
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_ingest(frames: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Ingest table from a stream of landed frames: typed changes and quarantine in one file sink.

    Each frame is parsed once; the sink's commit log makes every row appear
    exactly once, whatever the batch sizes or restarts. The two parts are the
    ``outcome`` partitions of the table.
    """
    return (_writer(ingest_rows(frames), checkpoint_dir, once).format("parquet")
            .partitionBy("outcome").option("path", table_dir).start())


PUBLISHED_METRIC = "published"
PUBLISHED_SCHEMA = "seq BIGINT, topic STRING, key BINARY, value BINARY"


def start_publish(frames: DataFrame, topic_dir: str, checkpoint_dir: str, topic: str = DEFAULT_TOPIC,
                  once: bool = True) -> StreamingQuery:
    """Every valid message keyed by host, as topic-shaped files (a file sink).

    Each batch reports how many messages it published as the observed metric
    ``published`` (``n``) of the query's progress.
    """
    records = (as_topic_records(msg.keyed_records(frames, topic), extra=("seq",))
               .observe(PUBLISHED_METRIC, F.count(F.lit(1)).alias("n")))
    return _writer(records, checkpoint_dir, once).format("parquet").option("path", topic_dir).start()


def start_topic_copy(records: DataFrame, out_dir: str, checkpoint_dir: str, topic: str = "my-out",
                     once: bool = True) -> StreamingQuery:
    """Copy every record of a topic stream, byte for byte, to ``topic`` (topic-shaped files)."""
    copied = records.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                            F.lit(topic).alias("topic"), "key", "value", "timestamp")
    return _writer(copied, checkpoint_dir, once).format("parquet").option("path", out_dir).start()


CLASS_SCHEMA = "partition INT, offset BIGINT, ts TIMESTAMP, server_name STRING, type STRING, bot BOOLEAN"


def start_class_records(records: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Decode a topic stream for several live jobs: the class records of each micro-batch, as one file.

    A stream of these files (:data:`CLASS_SCHEMA`), one for each micro-batch,
    has the batches of ``records`` and takes their place in the live counts.
    """
    return (_writer(classes.class_records(records).repartition(1), checkpoint_dir, once)
            .format("parquet").option("path", out_dir).start())


def _class_records(records: DataFrame) -> DataFrame:
    """Class records of topic records, or ``records`` if they are decoded already."""
    return records if "server_name" in records.columns else classes.class_records(records)


def window_count_updates(records: DataFrame, size: str, grace_seconds: int) -> DataFrame:
    """Live class counts per host and window, with a watermark of ``grace_seconds``."""
    recs = _class_records(records)
    return (recs.withWatermark("ts", f"{grace_seconds} seconds")
            .groupBy(F.window("ts", size), "server_name", "type", "bot")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "server_name", "type", user_type(F.col("bot")).alias("user_type"), "n"))


UPDATE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, server_name STRING, type STRING, "
                 "user_type STRING, n BIGINT, message STRING")


def start_window_counts(records: DataFrame, size: str, out_dir: str, checkpoint_dir: str,
                        grace_seconds: int | None = None, once: bool = True,
                        n_state_partitions: int | None = None, routed_dir: str | None = None) -> StreamingQuery:
    """Live windowed counts of one size; each batch writes its changed counts with log lines.

    With ``routed_dir`` each changed count is also sent to its topic
    ``pipe-K``, host as key and value, as topic-shaped files split by topic.
    """
    grace = DEFAULT_GRACE[size] if grace_seconds is None else grace_seconds
    updates = window_count_updates(records, size, grace)

    def emit(batch: DataFrame, batch_id: int) -> None:
        bot = F.col("user_type") == F.lit("bot")
        written = write_batch(batch.withColumn("message", update_message(
            F.col("type"), bot, host_language(F.col("server_name")), F.col("n"))), out_dir, batch_id)
        if routed_dir:  # from the written rows: reading the batch again would update the state again
            routed = written.select(pipe_topic(F.lit(size), F.col("type"), F.col("user_type")).alias("topic"),
                                  "window_start", F.col("server_name").alias("key"),
                                  F.col("server_name").alias("value"))
            write_batch(as_topic_records(routed, extra=("window_start",)), routed_dir, batch_id)

    with state_settings(records.sparkSession, n_state_partitions):
        return _writer(updates, checkpoint_dir, once).outputMode("update").foreachBatch(emit).start()


def start_all_window_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True,
                            n_state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start all sixteen windowed counts: one query for each window size, each for all four classes.

    A query has one watermark and every size its own grace, hence a query for
    each size. Started again with the same folders, all go on where they
    stopped. :func:`live_counts` reads the counts.
    """
    return [start_window_counts(records, size, f"{out_dir}/{suffix}/updates", f"{checkpoint_dir}/{suffix}", once=once,
                                n_state_partitions=n_state_partitions, routed_dir=f"{out_dir}/{suffix}/routed")
            for size, suffix in SIZE_SUFFIX.items()]


def live_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last count of every window that :func:`start_all_window_counts` has sent, all sizes together."""
    keys = ["window_start", "window_end", "server_name", "type", "user_type"]
    return reduce(DataFrame.unionByName, [
        latest_per_key(read_batches(spark, f"{out_dir}/{suffix}/updates", UPDATE_SCHEMA).drop("message"), keys)
        .select(F.lit(size).alias("window_size"), *keys, "n") for size, suffix in SIZE_SUFFIX.items()])


def start_exact_window_counts(records: DataFrame, state_dir: str, checkpoint_dir: str, once: bool = True,
                              send: Send | None = None) -> StreamingQuery:
    """Live counts of all sizes and classes whose late cut-off advances record by record.

    A record is late by the records of its class before it in its partition,
    in this batch or an earlier one, so the counts do not depend on how the
    stream is cut. Each batch is parsed once and committed as one run of the
    job state in ``state_dir``; a batch that is repeated after a failure is
    skipped if it was committed. ``send`` gets the records for the topics
    ``pipe-1`` to ``pipe-16`` of each batch. Checkpoint and state belong together.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        state = JobState(batch.sparkSession, state_dir)
        if batch_id > state.run:
            raise ValueError(f"the state in {state_dir} ends before batch {state.run}, but the stream is at batch {batch_id}")
        if batch_id == state.run:
            count_windows(state, state.begin(), batch, send)

    return _writer(records, checkpoint_dir, once).foreachBatch(emit).start()


CLOCK_SCHEMA = "seen TIMESTAMP, before TIMESTAMP"
LATE_SCHEMA = ("window_size STRING, partition INT, offset BIGINT, server_name STRING, type STRING, user_type STRING, "
               "timestamp TIMESTAMP, window_end TIMESTAMP, seen TIMESTAMP")
# Where the watermark of a new query stands.
CLOCK_START = datetime(1970, 1, 1, tzinfo=timezone.utc)


def start_late_records(records: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """The class records that live windowed counts over the same batches drop, per window size.

    A live count drops a record when its window plus grace had closed by the
    watermark of the batch before, which follows the largest timestamp of the
    batches before that one. That clock is kept with every batch, so a
    restart goes on with it.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark, clock = batch.sparkSession, f"{out_dir}/clock"
        last = read_batch(spark, clock, CLOCK_SCHEMA, batch_id - 1).first()
        seen, before = last or (CLOCK_START, CLOCK_START)
        newest = Observation()
        timed = batch.observe(newest, F.max("ts").alias("ts")).withColumn("seen", F.lit(before))
        write_batch(late.late_records(late.mark_late(timed, DEFAULT_GRACE)), f"{out_dir}/late", batch_id)
        latest = F.greatest(F.lit(newest.get["ts"]).cast("timestamp"), F.lit(seen))
        now = spark.range(0, 1, 1, 1).select(latest.alias("seen"), F.lit(seen).alias("before"))
        write_batch(now, clock, batch_id)

    return _writer(_class_records(records), checkpoint_dir, once).foreachBatch(emit).start()


WORD_UPDATE_SCHEMA = "word STRING, n BIGINT, topic STRING, key BINARY, value BINARY"


def start_word_count(records: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True,
                     n_state_partitions: int | None = None) -> StreamingQuery:
    """Live word count; each batch sends the changed totals as 8-byte big-endian longs."""
    counts = (value_text(records.select("value"))
              .select(F.explode(tokens(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("word", "n", F.lit(WORD_TOPIC).alias("topic"),
                                 F.encode("word", "UTF-8").alias("key"), long_to_bytes(F.col("n")).alias("value")),
                    out_dir, batch_id)

    with state_settings(records.sparkSession, n_state_partitions, unbounded_keys=True):
        return _writer(counts, checkpoint_dir, once).outputMode("update").foreachBatch(emit).start()


SUMMARY_SCHEMA = ("kind STRING, key STRING, n_edits BIGINT, first_seq BIGINT, new_bot BIGINT, "
                  "new_human BIGINT, edit_bot BIGINT, edit_human BIGINT")
REPORT_SCHEMA = "section STRING, position INT, label STRING, n BIGINT"


def producer_summary(frames: DataFrame) -> DataFrame:
    """Running per-user and per-host edit counts and the four totals, as one streaming aggregate.

    Each change counts toward its user (``kind`` 'users'), its host ('wikis')
    and the grand total ('actions', empty key).
    """
    changes = msg.change_table(frames)
    owners = F.array(
        F.struct(F.lit("users").alias("kind"), F.col("user_name").alias("key")),
        F.struct(F.lit("wikis").alias("kind"), F.col("server_name").alias("key")),
        F.struct(F.lit("actions").alias("kind"), F.lit("").alias("key")),
    )
    is_edit = F.col("type") == F.lit("edit")

    def cls(t, b):
        return F.count_if((F.col("type") == F.lit(t)) & (F.col("bot") == F.lit(b)))

    return (changes.select("seq", "type", "bot", F.explode(owners).alias("o"))
            .select("seq", "type", "bot", "o.kind", "o.key")
            .where(F.col("key").isNotNull())
            .groupBy("kind", "key")
            .agg(F.count_if(is_edit).alias("n_edits"), F.min(F.when(is_edit, F.col("seq"))).alias("first_seq"),
                 cls("new", True).alias("new_bot"), cls("new", False).alias("new_human"),
                 cls("edit", True).alias("edit_bot"), cls("edit", False).alias("edit_human")))


def refresh_report(spark, changed: DataFrame, previous: DataFrame, k: int = DEFAULT_TOP) -> tuple[DataFrame, DataFrame]:
    """New leaders and report from the previous leaders and this batch's changed totals.

    Totals only grow, so a key that neither led before nor changed now cannot
    lead now: the top ``k`` of (previous leaders + changed keys) is exact.
    """
    both = (previous.withColumn("_src", F.lit(0)).unionByName(changed.withColumn("_src", F.lit(1))))
    values = [c for c in both.columns if c not in ("kind", "key", "_src")]
    newest = (both.groupBy("kind", "key").agg(F.max_by(F.struct(*values), "_src").alias("_v"))
              .select("kind", "key", *[F.col(f"_v.{c}").alias(c) for c in values]))
    ranked = newest.where((F.col("kind") != "actions") & (F.col("n_edits") > 0))
    leaders = top_k_per_group(ranked, ["kind"], ["key"], k)
    totals = newest.where(F.col("kind") == "actions")
    stacked = ", ".join(f"{i + 1}, '{label}', {col}" for i, (col, label) in enumerate(ACTION_LABELS))
    actions = (totals.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in TOTAL_COLUMNS])
               .selectExpr(f"stack({len(ACTION_LABELS)}, {stacked}) AS (position, label, n)")
               .select(F.lit("actions").alias("section"), F.col("position").cast("int"), "label", "n"))
    report = actions.unionByName(leaders.select(F.col("kind").alias("section"), F.col("rank").cast("int").alias("position"),
                                                F.col("key").alias("label"), F.col("n_edits").alias("n")))
    keep = leaders.drop("rank").unionByName(totals)
    return keep, report


def start_producer_report(frames: DataFrame, out_dir: str, checkpoint_dir: str, k: int = DEFAULT_TOP,
                          once: bool = True, n_state_partitions: int | None = None) -> StreamingQuery:
    """Live producer report: totals, top users and top hosts, rewritten after every batch."""
    summary = producer_summary(frames)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = read_batch(spark, f"{out_dir}/leaders", SUMMARY_SCHEMA, batch_id - 1)
        changed = write_batch(batch, f"{out_dir}/changed", batch_id)  # the state is updated once, by this write
        leaders, report = refresh_report(spark, changed, previous, k)
        write_batch(leaders, f"{out_dir}/leaders", batch_id)
        write_batch(report, f"{out_dir}/report", batch_id)

    with state_settings(frames.sparkSession, n_state_partitions, unbounded_keys=True):
        return _writer(summary, checkpoint_dir, once).outputMode("update").foreachBatch(emit).start()


def start_first_n(frames: DataFrame, n: int, out_dir: str, checkpoint_dir: str) -> tuple[StreamingQuery, Callable[[], bool]]:
    """Take valid messages as batches arrive until ``n`` are taken.

    Returns the query and a function that tells whether ``n`` messages are
    taken, so the caller can stop the stream.
    """
    if n < 0:
        raise ValueError(f"the number of messages must not be negative, got {n}")
    state = {"done": n == 0}
    schema = "seq BIGINT, received_at TIMESTAMP, data STRING"

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        taken = read_batches(spark, out_dir, schema).where(F.col("batch") < batch_id).count()
        left = n - taken
        if left > 0:
            written = write_batch(batch.orderBy("seq").limit(left), out_dir, batch_id)
            taken += written.count()
        state["done"] = taken >= n

    valid = msg.valid_messages(frames)
    query = _writer(valid, checkpoint_dir, once=True).foreachBatch(emit).start()
    return query, lambda: state["done"]
