"""Blocked running counts equal the single-window result, whatever the block size."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from changepulse.operators import changelog, classes, words
from changepulse.sources.tables import read_table
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_count_changelog_blocks(spark):
    recs = classes.class_records(read_table(spark, SF, "topic_records"))
    same(changelog.count_changelog(recs, block_rows=37), changelog.count_changelog(recs))


def test_word_changelog_blocks(spark):
    records = read_table(spark, SF, "topic_records").where("offset < 400")
    whole = words.word_changelog(records)
    same(words.word_changelog(records, block_records=50), whole)
    same(words.word_changelog(records, block_records=1), whole)


def test_word_changelog_sorts_records_not_words(spark):
    texts = [f"b a{i % 3} b a{i % 3}" for i in range(40)]
    records = spark.createDataFrame([(0, i, i * 30, t.encode()) for i, t in enumerate(texts)],
                                    "partition INT, offset BIGINT, s BIGINT, value BINARY") \
        .select("partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "value")
    seen, expected = Counter(), []
    for offset, text in enumerate(texts):
        for position, word in enumerate(text.split(), 1):
            seen[word] += 1
            expected.append((0, offset, position, word, seen[word]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        numbered = words.word_changelog(records, block_records=10)
        assert sorted(map(tuple, numbered.collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert "row_number" not in numbered._jdf.queryExecution().toString()


def test_stray_timestamp_leaves_the_blocks_small(spark):
    records = read_table(spark, SF, "topic_records").select("timestamp", "offset")
    stray = records.union(spark.sql("SELECT TIMESTAMP '1970-01-01 00:00:00', 0L"))

    def largest(rows):
        minutes = rows.withColumn("minute", F.floor(F.unix_seconds("timestamp") / 60))
        return minutes.join(words.minute_blocks(rows, 100), "minute").groupBy("block").count().agg(F.max("count")).first()[0]

    assert abs(largest(stray) - largest(records)) <= 50


def test_running_counts_are_bigint(spark):
    recs = classes.class_records(read_table(spark, SF, "topic_records"))
    for blocks in (37, 1 << 40):
        assert dict(changelog.count_changelog(recs, block_rows=blocks).dtypes)["n"] == "bigint"
