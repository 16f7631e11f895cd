"""Gaps in the upstream offsets, words in any script, and times given as text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changepulse.functions.times import iso_time
from changepulse.functions.tokens import script_words
from changepulse.operators.deliveries import delivered_offsets, missing_offsets


def cursor(*offsets, topic="t", partition=0):
    return "[" + ",".join(f'{{"topic":"{topic}","partition":{partition},"offset":{o}}}' for o in offsets) + "]"


@pytest.mark.parametrize("block_offsets", [1, 4, 1 << 20])
def test_gaps_between_the_first_and_last_delivered_offset(spark, block_offsets):
    cursors = [cursor(3), cursor(9, 4), cursor(4), cursor(20), cursor(1, topic="u"), None, "", "[1]", "{}", "null",
               '[{"topic":"t","partition":0,"offset":"12"}]', '[{"topic":"t","offset":13}]', cursor(15) + "x"]
    frames = spark.createDataFrame([(c,) for c in cursors], "frame_id STRING")
    gaps = missing_offsets(delivered_offsets(frames), block_offsets).collect()
    assert sorted(map(tuple, gaps)) == [("t", 0, 5, 8, 4), ("t", 0, 10, 19, 10)]


def test_script_words(spark):
    cases = {" Café, OK": ["café", "ok"], "": [], "--": [], "編集 été_1 x²": ["編集", "été_1", "x"]}
    rows = spark.createDataFrame([(t,) for t in cases], "t STRING").select("t", script_words(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == cases


def test_iso_time_needs_a_zone(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    cases = {"2026-03-01T12:00:00Z": noon, "2026-03-01T12:00:00.000Z": noon, "2026-03-01T14:00+02:00": noon,
             "2026-03-01T14:00:00+0200": noon, "2026-03-01T12:00:00": None, "2026-03-01": None, "noon": None,
             "2026-13-01T12:00:00Z": None, "": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t STRING").select("t", iso_time(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == cases
