"""Publishing to a partitioned topic over several runs, and jobs that follow it."""

import os

import pytest

from changepulse.operators.messages import valid_messages
from changepulse.plans import feed_jobs, topic_jobs
from changepulse.sources.tables import read_table
from tests.builders import frames
from tests.conftest import assert_same_rows, tables_dir

SF = tables_dir("sf0.001")


def published_rows(df):
    return sorted((r.partition, r.offset, r.seq, r.key and r.key.decode(), r.value.decode()) for r in df.collect())


def test_offsets_go_on_over_runs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(feed_jobs, "SEQ_BLOCK", 7)
    table, sent = read_table(spark, SF, "feed_frames"), []
    landed = [r.seq for r in table.select("seq").orderBy("seq").collect()]
    for last in (landed[50], landed[50], landed[60], landed[-1]):
        topic = feed_jobs.run_publish(spark, table.where(table.seq <= last), scratch_dir, partitions=3, send=sent.append)
    rows = published_rows(topic)
    assert len(sent) == 3  # the second run had no new frames
    assert sorted(r[2] for r in rows) == sorted(r.seq for r in valid_messages(table).collect())
    for partition in range(3):
        own = [r for r in rows if r[0] == partition]
        assert [r[1] for r in own] == list(range(len(own)))
        assert [r[2] for r in own] == sorted(r[2] for r in own)
    assert all(len({r[0] for r in rows if r[3] == key}) == 1 for key in {r[3] for r in rows} - {None})
    with pytest.raises(ValueError):
        feed_jobs.run_publish(spark, table, scratch_dir, partitions=4)


def test_one_partition_numbers_all_messages(spark, scratch_dir):
    rows = [(5, "message", '{"server_name":"b.example"}'), (9, "error", "{}"), (7, "message", "[1]"), (12, "message", "{"), (20, "message", "null")]
    topic = feed_jobs.run_publish(spark, frames(spark, rows), scratch_dir, partitions=1)
    assert published_rows(topic) == [(0, 0, 5, "b.example", '{"server_name":"b.example"}'), (0, 1, 7, None, "[1]"), (0, 2, 20, None, "null")]
    assert feed_jobs.run_publish(spark, frames(spark, []), os.path.join(scratch_dir, "none")).count() == 0


def test_counts_that_follow_the_topic_equal_one_run_over_all(spark, scratch_dir):
    published = feed_jobs.publish_topic_run(spark, SF, out_dir=scratch_dir)
    topic = feed_jobs.published_topic(spark, f"{scratch_dir}/topic")
    assert published.count() == topic.count() > 0
    followed = topic_jobs.run_window_counts(spark, topic, f"{scratch_dir}/windows")  # nothing new any more
    at_once = topic_jobs.run_window_counts(spark, topic, f"{scratch_dir}/at-once")
    assert_same_rows(followed, at_once.toPandas())
