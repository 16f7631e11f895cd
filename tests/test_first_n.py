"""First-N by seq is exact for any N and parses only what it needs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from changepulse.operators import messages as msg


@pytest.mark.parametrize("n", [1, 7, 333, 999, 1000, 5000])
def test_range_narrowing_equals_sort(spark, monkeypatch, n):
    monkeypatch.setattr(msg, "RANGES_PER_STEP", 4)
    # Unique, unevenly spread keys with large gaps.
    df = spark.range(1000).select((F.col("id") * F.col("id") * 37 + 11).alias("seq"))
    got = sorted(r["seq"] for r in msg.first_by(df, n, "seq").collect())
    want = sorted(r["seq"] for r in df.collect())[:n]
    assert got == want


def test_negative_n_is_an_error(spark):
    with pytest.raises(ValueError):
        msg.first_messages(spark.range(3).withColumnRenamed("id", "seq"), -1)


def test_later_bodies_are_not_parsed(spark):
    rows = [(i, None, "error" if i % 5 == 0 else "message", None, "{" if i % 7 == 0 else "{}") for i in range(1, 2001)]
    frames = spark.createDataFrame(rows, "seq long, received_at timestamp, event string, frame_id string, data string")
    valid = [r[0] for r in rows if r[2] == "message" and r[4] == "{}"]
    first = msg.first_messages(frames, 100)
    assert sorted(r["seq"] for r in first.collect()) == valid[:100]
    bounds = [int(b) for b in re.findall(r"seq#\d+L? <= (\d+)", first._jdf.queryExecution().optimizedPlan().toString())]
    assert bounds and min(bounds) < 2 * valid[99]
    assert msg.first_messages(frames, 0).count() == 0 and msg.first_messages(frames, 10**6).count() == len(valid)
