"""Jobs write their outputs, resume from their state and never count twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changepulse.operators import activity, classes
from changepulse.plans import feed, feed_jobs, feed_sql, topic, topic_jobs
from changepulse.sources.state import JobState
from changepulse.sources.tables import FRAME_SCHEMA, read_table
from tests.builders import event, topic_records, ts
from tests.conftest import assert_same_rows, duckdb_result, rows_of, tables_dir

SF = tables_dir("sf0.01")


def same(a, b):
    assert rows_of(a.toPandas(), a.columns) == rows_of(b.select(*a.columns).toPandas(), a.columns)


def test_producer_run_reports_first_n(spark, scratch_dir):
    report = feed_jobs.producer_run(spark, SF, n=2000, out_dir=os.path.join(scratch_dir, "p"))
    first = feed_sql.FEED_CHANGES_CTE.replace(
        "WHERE event = 'message' AND coalesce(json_valid(data), false)",
        "WHERE event = 'message' AND coalesce(json_valid(data), false) ORDER BY seq LIMIT 2000")
    expected = duckdb_result(SF, first + feed_sql.STATISTICS_REPORT_SQL[len(feed_sql.FEED_CHANGES_CTE):])
    assert_same_rows(report.select("section", "position", "label", "n"), expected)
    published = spark.read.parquet(os.path.join(scratch_dir, "p", "topic"))
    assert published.count() == 2000
    assert published.select(F.min("seq")).first()[0] == feed.valid_messages(spark, SF).agg(F.min("seq")).first()[0]


def test_producer_run_with_large_n_equals_statistics_report(spark, scratch_dir):
    report = feed_jobs.producer_run(spark, SF, n=10**9, out_dir=os.path.join(scratch_dir, "p"))
    same(feed.statistics_report(spark, SF), report)


def test_producer_run_zero_gives_no_rows(spark, scratch_dir):
    report = feed_jobs.producer_run(spark, SF, n=0, out_dir=os.path.join(scratch_dir, "p"))
    assert report.count() == 0


def test_ingest_is_idempotent(spark, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    first = feed_jobs.feed_ingest_clean(spark, SF, out_dir=out)
    n = first.count()
    again = feed_jobs.feed_ingest_clean(spark, SF, out_dir=out)
    assert again.count() == n
    same(feed.changes(spark, SF), again)
    same(feed.rejected_frames(spark, SF), feed_jobs.quarantined_frames(spark, os.path.join(out, "frames")))


def test_window_counts_run_equals_late_cutoff(spark, scratch_dir):
    state = os.path.join(scratch_dir, "w")
    counts = topic_jobs.window_counts_run(spark, SF, state_dir=state)
    same(topic.late_cutoff_counts(spark, SF), counts)
    # A second run finds nothing new and changes nothing.
    again = topic_jobs.window_counts_run(spark, SF, state_dir=state)
    same(counts, again)


def test_window_counts_resume_in_two_runs(spark, scratch_dir):
    state = os.path.join(scratch_dir, "w2")
    records = read_table(spark, SF, "topic_records")
    topic_jobs.run_window_counts(spark, records.where("offset < 500"), state)
    final = topic_jobs.run_window_counts(spark, records, state)
    same(topic.late_cutoff_counts(spark, SF), final)


def test_word_count_run_resumes_without_double_counting(spark, scratch_dir):
    state = os.path.join(scratch_dir, "words")
    records = read_table(spark, SF, "topic_records")
    topic_jobs.run_word_count(spark, records.where("offset < 300"), state)
    final = topic_jobs.run_word_count(spark, records, state)
    same(topic.word_count(spark, SF), final)
    wire = spark.read.parquet(os.path.join(state, "out_pop"))
    assert wire.select("topic").distinct().collect()[0][0] == "out-pop"


def test_topic_copy_run_copies_every_record_once(spark, scratch_dir):
    state = os.path.join(scratch_dir, "copy")
    records = read_table(spark, SF, "topic_records")
    topic_jobs.run_topic_copy(spark, records.where("offset < 100"), state)
    copied = topic_jobs.run_topic_copy(spark, records, state)
    expected = records.select(F.col("partition").alias("source_partition"),
                              F.col("offset").alias("source_offset"), "key", "value", "timestamp")
    same(expected, copied)


def test_restart_counts_add_up_to_all(spark, scratch_dir):
    restarted = topic_jobs.restart_window_counts(spark, SF, out_dir=os.path.join(scratch_dir, "r"))
    records = read_table(spark, SF, "topic_records")
    commits = read_table(spark, SF, "consumer_commits")
    from changepulse.operators import offsets
    done, _ = offsets.split_at_positions(records, commits, "change-stats-windows")
    done_counts = activity.all_window_counts(classes.class_records(done), with_language=False)
    keys = ["window_size", "window_start", "window_end", "server_name", "type", "user_type"]
    total = done_counts.unionByName(restarted).groupBy(*keys).agg(F.sum("n").alias("n"))
    same(topic.activity_all_windows(spark, SF).drop("language"), total)
    positions = spark.read.parquet(os.path.join(scratch_dir, "r", "commits"))
    assert positions.where("group_id = 'change-stats-windows'").count() == 4


def test_restart_word_count_adds_up(spark, scratch_dir):
    restarted = topic_jobs.restart_word_count(spark, SF, out_dir=os.path.join(scratch_dir, "rw"))
    records = read_table(spark, SF, "topic_records")
    commits = read_table(spark, SF, "consumer_commits")
    from changepulse.operators import offsets, words
    done, _ = offsets.split_at_positions(records, commits, "change-stats-words")
    total = words.topic_word_counts(done).unionByName(restarted).groupBy("word").agg(F.sum("n").alias("n"))
    same(topic.word_count(spark, SF), total)


def test_second_restart_goes_on_behind_the_first(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    for restart in (topic_jobs.restart_window_counts, topic_jobs.restart_word_count):
        first = restart(spark, SF, out_dir=os.path.join(scratch_dir, restart.__name__, "1"), commit_log=log)
        assert first.count() > 0
        again = restart(spark, SF, out_dir=os.path.join(scratch_dir, restart.__name__, "2"), commit_log=log)
        assert again.count() == 0


def test_jobs_send_what_they_write_for_other_topics(spark, scratch_dir):
    rows = [(0, 0, "2026-03-01 00:00:01", "de.wikinet.example", event("edit", False, "Ann", "de.wikinet.example")),
            (0, 1, "2026-03-01 00:00:02", None, None)]
    records, sent = topic_records(spark, rows), []

    def send(batch):
        assert dict(batch.dtypes)["key"] == dict(batch.dtypes)["value"] == "binary"
        sent.append(sorted((r.topic, bytes(r.key or b""), bytes(r.value or b"")) for r in batch.collect()))

    topic_jobs.run_window_counts(spark, records, os.path.join(scratch_dir, "w"), send)
    host = b"de.wikinet.example"
    assert sent.pop() == sorted((f"pipe-{k}", host, host) for k in (4, 8, 12, 16))
    topic_jobs.run_topic_copy(spark, records, os.path.join(scratch_dir, "c"), send=send)
    assert sent.pop() == [("my-out", b"", b""), ("my-out", host, bytes(records.first().value))]
    counts = topic_jobs.run_word_count(spark, records, os.path.join(scratch_dir, "n"), send)
    assert sent.pop() == sorted(("out-pop", r.word.encode(), r.n.to_bytes(8, "big")) for r in counts.collect())
    topic_jobs.run_topic_copy(spark, records, os.path.join(scratch_dir, "c"), send=send)
    assert sent.pop() == []


def test_window_counts_run_writes_messages_and_routed_records_of_changed_counts(spark, scratch_dir):
    state, host = os.path.join(scratch_dir, "w"), "de.wikinet.example"
    rows = [(0, 0, "2026-03-01 00:00:01", host, event("edit", False, "Ann", host)),
            (0, 1, "2026-03-01 00:00:02", "fr.wikinet.example", event("new", True, "Bot", "fr.wikinet.example")),
            (0, 2, "2026-03-01 00:00:03", host, event("edit", False, "Ann", host))]
    topic_jobs.run_window_counts(spark, topic_records(spark, rows[:2]), state)
    topic_jobs.run_window_counts(spark, topic_records(spark, rows), state)
    last = JobState(spark, state)
    messages = last.read("messages", topic_jobs.COUNT_SCHEMA + ", message STRING").collect()
    assert {(r.window_size, r.server_name, r.n) for r in messages} == {
        (size, host, 2) for size in ("1 hour", "24 hours", "7 days", "30 days")}
    assert all("2" in r.message for r in messages)
    routed = last.read("routed", "topic STRING, key BINARY, value BINARY").collect()
    assert sorted((r.topic, r.key.decode(), r.value.decode()) for r in routed) == sorted(
        (f"pipe-{k}", host, host) for k in (4, 8, 12, 16))


def test_upsert_equals_all_windows(spark, scratch_dir):
    merged = topic_jobs.upsert_window_counts(spark, SF, state_dir=os.path.join(scratch_dir, "u"))
    same(topic.activity_all_windows(spark, SF).drop("language"), merged)


def test_word_count_wire_round_trip(spark, scratch_dir):
    wire = {r["key"]: int.from_bytes(bytes(r["value"]), "big", signed=True)
            for r in topic.word_count_wire(spark, SF, out_dir=os.path.join(scratch_dir, "w")).collect()}
    exact = {r["word"]: r["n"] for r in topic.word_count(spark, SF).collect()}
    assert wire == exact
    files = spark.read.parquet(os.path.join(scratch_dir, "w"))
    assert {r[0] for r in files.select("topic").distinct().collect()} == {"out-pop"}


def test_republish_typed_values_equal_change_rows(spark, scratch_dir):
    import datetime as dt
    import json

    sent = {r["seq"]: (r["key"], json.loads(r["value"]))
            for r in feed.republish_typed(spark, SF, out_dir=os.path.join(scratch_dir, "t")).collect()}
    rows = feed.changes(spark, SF).collect()
    assert len(sent) == len(rows)
    for r in rows[:500]:
        key, value = sent[r["seq"]]
        assert key == r["server_name"]
        expected = r.asDict()
        del expected["seq"]
        expected["ts"] = expected["ts"].replace(tzinfo=dt.timezone.utc)
        value["ts"] = dt.datetime.fromisoformat(value["ts"])
        assert value == expected


def test_routed_updates_split_by_topic(spark, scratch_dir):
    out = os.path.join(scratch_dir, "routed")
    routed = topic.routed_updates(spark, SF, out_dir=out)
    assert routed.count() == topic.activity_all_windows(spark, SF).count()
    assert {d for d in os.listdir(out) if d.startswith("topic=")} == {f"topic=pipe-{i}" for i in range(1, 17)}


def test_topic_copy_keeps_null_keys_and_values(spark, scratch_dir):
    odd = tables_dir("odd")
    copied = topic_jobs.topic_copy_run(spark, odd, state_dir=os.path.join(scratch_dir, "odd-copy"))
    source = read_table(spark, odd, "topic_records").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value",
        "timestamp")
    assert source.where("key IS NULL OR value IS NULL").count() > 0
    same(source, copied)


def test_window_counts_run_on_odd_rows(spark, scratch_dir):
    odd = tables_dir("odd")
    counts = topic_jobs.window_counts_run(spark, odd, state_dir=os.path.join(scratch_dir, "odd-w"))
    same(topic.late_cutoff_counts(spark, odd), counts)


def test_ingest_once_keeps_the_first_delivery_over_runs(spark, scratch_dir):
    # Frames made up for the test: cursor "a" is delivered three times, the second time with another body.
    def frames(*rows):
        return spark.createDataFrame([(seq, ts("2026-03-01 00:00:00"), "message", cursor, data)
                                      for seq, cursor, data in rows], FRAME_SCHEMA)

    out = os.path.join(scratch_dir, "once")
    early = frames((1, "a", "{oops"), (2, "a", '{"title": "first"}'), (3, "a", '{"title": "second"}'),
                   (4, None, '{"title": "x"}'), (5, None, '{"title": "x"}'))
    stored = feed_jobs.ingest_once(spark, early, out)
    assert {(r.seq, r.title) for r in stored.collect()} == {(2, "first"), (4, "x"), (5, "x")}
    feed_jobs.ingest_once(spark, early, out)
    later = frames((6, "a", '{"title": "third"}'), (7, "b", '{"title": "first"}'))
    stored = feed_jobs.ingest_once(spark, later, out)
    assert sorted((r.seq, r.title) for r in stored.collect()) == [(2, "first"), (4, "x"), (5, "x"), (7, "first")]


def test_page_table_never_goes_back_to_an_older_revision(spark, scratch_dir):
    state = os.path.join(scratch_dir, "pages")

    def edit(offset, revision, length):
        return (0, offset, f"2026-03-01 00:00:0{offset}", "de.wikinet.example",
                event("edit", None, "Ann", "de.wikinet.example", title="T",
                      revision={"new": revision}, length={"new": length}))

    rows = [edit(0, 5, 50), edit(1, 7, 70), edit(2, 6, 60), edit(3, 7, 71)]
    topic_jobs.run_page_table(spark, topic_records(spark, rows[:2]), state)
    page = topic_jobs.run_page_table(spark, topic_records(spark, rows[:3]), state).collect()
    assert [(r.revision, r.length) for r in page] == [(7, 70)]
    page = topic_jobs.run_page_table(spark, topic_records(spark, rows), state).collect()
    assert [(r.revision, r.length, r.changed_at) for r in page] == [(7, 71, ts("2026-03-01 00:00:03"))]


def test_page_table_in_parts_equals_one_run(spark, scratch_dir):
    state = os.path.join(scratch_dir, "parts")
    records = read_table(spark, SF, "topic_records")
    topic_jobs.run_page_table(spark, records.where("offset < 400"), state)
    same(topic_jobs.page_table_run(spark, SF), topic_jobs.run_page_table(spark, records, state))
