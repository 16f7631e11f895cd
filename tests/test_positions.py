"""Read positions: the range a run claims and how positions advance."""

from __future__ import annotations

from changepulse.operators.positions import POSITION_SCHEMA, advanced, in_range, unread


def test_range_between_positions(spark):
    records = spark.createDataFrame([(p, o) for p in (0, 1, 2) for o in range(6)], "partition INT, offset BIGINT")
    start = spark.createDataFrame([(0, 2), (1, 6)], POSITION_SCHEMA)
    end = spark.createDataFrame([(0, 4), (1, 6), (2, 3)], POSITION_SCHEMA)
    got = sorted(tuple(r) for r in in_range(records, start, end).collect())
    assert got == [(0, 2), (0, 3), (2, 0), (2, 1), (2, 2)]


def test_positions_advance_past_what_was_read(spark):
    records = spark.createDataFrame([(0, o) for o in range(5)] + [(3, 0)], "partition INT, offset BIGINT")
    start = spark.createDataFrame([(0, 2), (1, 9)], POSITION_SCHEMA)
    moved = {r["partition"]: r["next_offset"] for r in advanced(start, unread(records, start)).collect()}
    assert moved == {0: 5, 1: 9, 3: 1}


def test_pending_counts_do_not_depend_on_bucket_size(spark):
    import os

    from changepulse.operators.offsets import pending_after_stop
    from changepulse.sources.tables import read_table

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    records = read_table(spark, folder, "topic_records")
    commits = read_table(spark, folder, "consumer_commits")
    a = pending_after_stop(records, commits, bucket_rows=7)
    b = pending_after_stop(records, commits)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bounds_reach_the_scan(spark):
    from changepulse.sources.tables import read_table
    from tests.conftest import tables_dir

    records = read_table(spark, tables_dir("sf0.001"), "topic_records")
    start = spark.createDataFrame([(0, 40), (1, 7)], POSITION_SCHEMA)
    end = spark.createDataFrame([(0, 90), (1, 80), (2, 5)], POSITION_SCHEMA)
    for read in (unread(records, start), in_range(records, start, end)):
        plan = read._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(offset,40)" in plan.split("PushedFilters")[1]
