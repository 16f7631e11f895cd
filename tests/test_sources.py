"""Readers of landed files, and staged tables with their removal."""

from __future__ import annotations

import os

from changepulse.operators import messages as msg
from changepulse.sources.tables import read_frames, read_table, table_path
from changepulse.sources.workspace import drop_staged, stage, temporary_tables
from tests.conftest import rows_of, tables_dir

SF = tables_dir("sf0.01")


def test_json_landed_frames_decode_like_parquet(spark, tmp_path):
    folder = str(tmp_path / "frames-json")
    read_table(spark, SF, "feed_frames").write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    from_json = msg.change_table(read_frames(spark, folder, fmt="json"))
    from_parquet = msg.change_table(read_frames(spark, table_path(SF, "feed_frames")))
    cols = from_parquet.columns
    assert rows_of(from_json.toPandas(), cols) == rows_of(from_parquet.toPandas(), cols)


def test_topic_files_reader_equals_table_reader(spark):
    from changepulse.sources.tables import read_topic_files

    by_path = read_topic_files(spark, table_path(SF, "topic_records"))
    by_name = read_table(spark, SF, "topic_records")
    assert by_path.schema == by_name.schema
    assert by_path.exceptAll(by_name).count() == 0 and by_name.exceptAll(by_path).count() == 0


def test_staged_tables_are_removed_and_nothing_else(spark):
    def folder(table):
        return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))

    kept = stage(spark.range(3))
    with temporary_tables():
        inner = stage(spark.range(5))
        gone = folder(inner)
        assert inner.count() == 5 and os.path.exists(gone)
    assert not os.path.exists(gone) and kept.count() == 3
    own = folder(kept)
    drop_staged(spark.read.parquet(own))  # a table that stage() did not return
    assert os.path.exists(own)
    drop_staged(kept)
    drop_staged(kept)
    assert not os.path.exists(own)
