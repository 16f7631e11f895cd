"""Captured event-stream text, read in one piece and in many."""

import os

import pytest

from changepulse.sources.event_stream import read_event_stream, write_event_stream

# Made-up frames: kind, cursor, body.
FRAMES = [("message", '[{"offset":1}]', '{"a":1}'), (None, None, None), ("error", None, "one\r\ntwo\rthree\n\nfive\n"),
          ("mes\nsage", "", ""), (None, "x", None), ("message", None, ": data: é 日本"), (None, None, "event: message")]
READ = [("message", '[{"offset":1}]', '{"a":1}'), (None, None, None), ("error", None, "one\ntwo\nthree\n\nfive\n"),
        ("mes sage", "", ""), (None, "x", None), ("message", None, ": data: é 日本"), (None, None, "event: message")]


@pytest.mark.parametrize("part_bytes", ["128m", "100b"])
def test_frames_come_back_in_order(spark, scratch_dir, part_bytes):
    rows = [(n, *f) for n, f in enumerate(FRAMES * 40)]
    frames = spark.createDataFrame(rows, "seq int, event string, frame_id string, data string")
    write_event_stream(frames, os.path.join(scratch_dir, "text"))
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, part_bytes)
        found = sorted(map(tuple, read_event_stream(spark, os.path.join(scratch_dir, "text")).collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == [(n, *f) for n, f in enumerate(READ * 40, 1)]


def test_foreign_text(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.txt"), "w", encoding="utf-8") as text:
        text.write("event:first\nevent: last\nretry: 5\ndata\ndata:  x\n\n: note\ndatax: 1")
    rows = sorted(map(tuple, read_event_stream(spark, scratch_dir).collect()))
    assert rows == [(1, "last", None, "\n x"), (2, None, None, None)]
