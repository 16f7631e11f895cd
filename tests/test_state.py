"""Versioned job state: only committed runs are visible; a crashed attempt leaves no trace for readers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from changepulse.sources.state import JobState

SCHEMA = "k STRING, n BIGINT"


def test_uncommitted_attempt_is_ignored(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "state")
    first = JobState(spark, folder)
    assert first.run == 0 and first.read("counts", SCHEMA).count() == 0
    first.commit({"counts": spark.createDataFrame([("a", 1)], SCHEMA)})

    crashed = JobState(spark, folder)
    attempt = crashed.begin()
    crashed.write(attempt, "counts", spark.createDataFrame([("a", 99)], SCHEMA))
    # No finish(): the run died after writing its tables.

    resumed = JobState(spark, folder)
    assert resumed.run == 1
    assert [tuple(r) for r in resumed.read("counts", SCHEMA).collect()] == [("a", 1)]
    resumed.commit({"counts": spark.createDataFrame([("a", 2)], SCHEMA)})
    again = JobState(spark, folder)
    assert again.run == 2
    assert [tuple(r) for r in again.read("counts", SCHEMA).collect()] == [("a", 2)]
    assert again.committed_attempts().count() == 2


def test_of_two_runs_at_once_only_one_commits(spark, scratch_dir):
    one, other = JobState(spark, scratch_dir), JobState(spark, scratch_dir)
    one.commit({"t": spark.range(1)})
    with pytest.raises(AnalysisException):
        other.commit({"t": spark.range(2)})
    assert JobState(spark, scratch_dir).read("t", "id BIGINT").count() == 1
