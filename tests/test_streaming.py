"""Streams over data landed in several files end where the batch queries are."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changepulse.operators.activity import DEFAULT_GRACE, WINDOW_SIZES
from changepulse.plans import feed, topic
from changepulse.sources.tables import read_table
from changepulse.streaming import queries as sq
from tests.conftest import assert_same_rows, rows_of, tables_dir

SF = tables_dir("sf0.01")
PIECES = 4


def land(source: str, name: str, folder: str, order: list[str], pieces: int, start: int = 0, stop=None) -> None:
    """Copy a table into ``folder`` as ``pieces`` files in ``order``, landing files start..stop-1."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, pieces if stop is None else stop):
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}-{i:04d}.parquet")
        time.sleep(0.05)


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    land(SF, "feed_frames", folder, ["seq"], PIECES)
    land(SF, "topic_records", folder, ["timestamp", "partition", "offset"], PIECES)
    return folder


def same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_ingest_stream_equals_batch(spark, landed, scratch_dir):
    same(feed.changes(spark, SF), sq.stream_ingest_frames(spark, landed, out_dir=scratch_dir))
    from changepulse.plans.feed_jobs import quarantined_frames

    same(feed.rejected_frames(spark, SF), quarantined_frames(spark, f"{scratch_dir}/frames"))


def test_ingest_stream_resumes_without_duplicates(spark, scratch_dir, tmp_path):
    folder = str(tmp_path / "frames")
    land(SF, "feed_frames", folder, ["seq"], PIECES, 0, 2)
    sq.stream_ingest_frames(spark, folder, out_dir=scratch_dir)
    land(SF, "feed_frames", folder, ["seq"], PIECES, 2, PIECES)
    final = sq.stream_ingest_frames(spark, folder, out_dir=scratch_dir)
    assert final.count() == final.select("seq").distinct().count()
    same(feed.changes(spark, SF), final)


def test_publish_stream_equals_batch(spark, landed, scratch_dir):
    same(feed.publish_keyed(spark, SF), sq.stream_publish_keyed(spark, landed, out_dir=scratch_dir))


def test_frame_streams_without_frames_give_no_rows(spark, tmp_path):
    table = tmp_path / "feed_frames.parquet"
    table.mkdir()
    for _ in range(2):  # first without any part file, then with one that has no rows
        assert sq.stream_publish_keyed(spark, str(tmp_path)).collect() == []
        assert sq.stream_ingest_frames(spark, str(tmp_path)).collect() == []
        pq.write_table(pq.read_table(f"{SF}/feed_frames.parquet").slice(0, 0), table / "part-0.parquet")


def test_publish_stream_reports_published_per_batch(spark, landed, scratch_dir):
    from changepulse.streaming import jobs
    from changepulse.streaming.sources import frame_stream

    query = jobs.start_publish(frame_stream(spark, landed, "feed_frames*.parquet", 1), f"{scratch_dir}/t",
                               f"{scratch_dir}/c")
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p.get("observedMetrics")]
    assert len(batches) == PIECES
    total = sum(p["observedMetrics"][jobs.PUBLISHED_METRIC]["n"] for p in batches)
    assert total == feed.valid_messages(spark, SF).count()


def test_topic_copy_stream_is_byte_exact(spark, landed, scratch_dir):
    from changepulse.streaming import jobs
    from changepulse.streaming.sources import topic_stream

    jobs.start_topic_copy(topic_stream(spark, landed, "topic_records*.parquet", 1), f"{scratch_dir}/out",
                          f"{scratch_dir}/ck").awaitTermination()
    copied = spark.read.parquet(f"{scratch_dir}/out").drop("topic")
    source = spark.read.parquet(f"{SF}/topic_records.parquet").select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value",
        "timestamp")
    same(source, copied)


def _land_one_per_file(folder, times):
    import datetime as dt
    import json as js

    import pyarrow as pa

    os.makedirs(folder, exist_ok=True)
    host = "en.wikipedia.org"
    for i, when in enumerate(times):
        # One made-up human edit per file, all on one host and partition.
        value = js.dumps({"type": "edit", "bot": False, "user": "Zoe", "server_name": host}).encode()
        stamp = dt.datetime.fromisoformat(f"2024-{when}:00").replace(tzinfo=dt.timezone.utc)
        table = pa.table({
            "key": pa.array([host.encode()], pa.binary()), "value": pa.array([value], pa.binary()),
            "topic": ["recent-changes"], "partition": pa.array([0], pa.int32()), "offset": pa.array([i], pa.int64()),
            "timestamp": pa.array([stamp], pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0], pa.int32()),
        })
        pq.write_table(table, f"{folder}/topic_records-{i:04d}.parquet")
        time.sleep(0.05)


def test_exact_live_counts_do_not_depend_on_the_batches(spark, scratch_dir):
    records = read_table(spark, SF, "topic_records")
    expected = topic.late_cutoff_counts(spark, SF).toPandas()
    for files in (1, 3):
        landed, out = os.path.join(scratch_dir, f"in{files}"), os.path.join(scratch_dir, f"out{files}")
        for part in range(files):  # every run of the stream starts anew from its checkpoint
            low, high = part * 150, (part + 1) * 150 if part < files - 1 else 1 << 40
            records.where(f"offset >= {low} and offset < {high}").coalesce(1).write.mode("append").parquet(landed)
            counts = sq.exact_live_windows(spark, landed, out)
        assert counts.state.run == files
        assert_same_rows(counts.totals(), expected)
