"""The late cut-off equals a record-by-record replay of the rule."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from changepulse.operators import classes, late
from changepulse.operators.activity import DEFAULT_GRACE, WINDOW_SIZES
from changepulse.sources.tables import read_table
from tests.builders import event, topic_records
from tests.conftest import tables_dir


def replay(rows, grace):
    """Brute force: per partition in offset order, stream time per class over counted records."""
    kept, dropped = Counter(), set()
    seen = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        cls = (r["partition"], r["type"], r["bot"])
        us = int(r["ts"].timestamp() * 1_000_000)
        for size, seconds in WINDOW_SIZES.items():
            start = us - us % (seconds * 1_000_000)
            end = start + seconds * 1_000_000
            stream_time = seen.get((size,) + cls)
            if stream_time is not None and end + grace[size] * 1_000_000 <= stream_time:
                dropped.add((size, r["partition"], r["offset"]))
                continue
            kept[(size, start, r["server_name"], r["type"], r["bot"])] += 1
            seen[(size,) + cls] = max(stream_time or us, us)
    return kept, dropped


def test_cutoff_equals_replay_on_table(spark):
    recs = classes.class_records(read_table(spark, tables_dir("sf0.01"), "topic_records"))
    kept, dropped = replay(recs.collect(), DEFAULT_GRACE)
    marked = late.marked_records(recs, block_rows=97)
    got = Counter()
    for r in late.cutoff_counts(marked).collect():
        key = (r["window_size"], int(r["window_start"].timestamp() * 1_000_000), r["server_name"], r["type"],
               r["user_type"] == "bot")
        got[key] = r["n"]
    assert got == kept
    got_dropped = {(r["window_size"], r["partition"], r["offset"]) for r in late.late_records(marked).collect()}
    assert got_dropped == dropped
    assert dropped


def test_handmade_late_edits(spark):
    times = ["01-01 00:10", "01-01 23:59", "01-01 23:59", "01-01 00:20", "01-02 00:00",
             "01-01 00:30", "01-01 00:40", "01-01 01:10"]
    host = "en.wikipedia.org"
    rows = [(0, i, f"2024-{t}:00", host, event("edit", False, "Zoe", host)) for i, t in enumerate(times)]
    marked = late.marked_records(classes.class_records(topic_records(spark, rows)), block_rows=3)
    counts = {(r["window_size"]): r["n"] for r in late.cutoff_counts(marked)
              .where(F.col("window_start") == F.lit("2024-01-01 00:00:00").cast("timestamp")).collect()}
    assert counts["1 hour"] == 2
    assert counts["24 hours"] == 4
    dropped = defaultdict(set)
    for r in late.late_records(marked).collect():
        dropped[r["window_size"]].add(r["offset"] + 1)
    assert dropped["1 hour"] == {6, 7}
    assert dropped["24 hours"] == {6, 7, 8}


def test_blocked_running_max_independent_of_block_size(spark):
    recs = classes.class_records(read_table(spark, tables_dir("sf0.01"), "topic_records"))
    a = late.with_stream_time(recs, block_rows=50).select("partition", "offset", "seen")
    b = late.with_stream_time(recs, block_rows=1 << 30).select("partition", "offset", "seen")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
