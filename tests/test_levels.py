"""Counts stored in levels: totals, changes and history against plain sums; files written by a run."""

import random
from collections import Counter

import pytest

from changepulse.plans import topic_jobs
from changepulse.sources.levels import CountLevels
from changepulse.sources.state import JobState
from tests.builders import topic_records


def as_counter(df, n="n"):
    return Counter({row["word"]: row[n] for row in df.collect()})


def test_totals_changes_and_history_of_every_run(spark, scratch_dir):
    source, state = random.Random(1), JobState(spark, scratch_dir)
    levels = CountLevels(state, "counts", "word STRING, n BIGINT", fan_out=2)
    assert levels.totals().count() == 0
    runs = [Counter(source.choices("abcdef", k=source.randint(0, 4))) for _ in range(9)]
    for number, added in enumerate(runs):
        attempt = state.begin()
        written = levels.add(attempt, spark.createDataFrame(list(added.items()), "word STRING, n BIGINT"))
        before = sum(runs[:number], Counter())
        assert as_counter(levels.grown(written)) == Counter({w: before[w] + n for w, n in added.items()})
        state.finish(attempt)
    for run in range(10):
        assert as_counter(levels.totals(run)) == sum(runs[:run], Counter())
        assert len(levels._blocks(0, run)) <= 4
    for since, until in ((0, 9), (3, 3), (3, 8), (1, 9), (7, 8)):
        added = sum(runs[since:until], Counter())
        changes = levels.changes(since, until)
        assert as_counter(changes, "n_after") - as_counter(changes, "n_before") == added
        assert {r.word for r in changes.collect()} == set(added)
        assert as_counter(changes, "n_before") == Counter({w: n for w, n in sum(runs[:since], Counter()).items() if w in added})
    with pytest.raises(ValueError):
        levels.changes(0, 10)
    history = {(r.run, r.word): (r.n_added, r.n) for r in levels.history().collect()}
    assert history == {(k, w): (n, sum(runs[:k], Counter())[w]) for k, added in enumerate(runs, 1) for w, n in added.items()}


def test_a_small_run_writes_only_its_own_words(spark, scratch_dir):
    many = topic_records(spark, [(0, k, "2024-01-01 00:00:00", "a", f"word{k} common".encode()) for k in range(500)])
    few = topic_records(spark, [(0, k, "2024-01-01 00:00:00", "a", f"word{k} common".encode()) for k in (499, 500)])
    topic_jobs.add_words(spark, 1, many, scratch_dir)
    counts = topic_jobs.add_words(spark, 2, few, scratch_dir)
    again = topic_jobs.add_words(spark, 2, many, scratch_dir)  # run 2 is stored already
    newest = JobState(spark, scratch_dir).read("counts-0", "word STRING, n BIGINT")
    assert as_counter(newest) == {"word499": 1, "word500": 1, "common": 2}
    assert as_counter(counts.totals()) == as_counter(again.totals()) == {
        "common": 502, "word499": 2, **{f"word{k}": 1 for k in range(501) if k != 499}}
    with pytest.raises(ValueError):
        topic_jobs.add_words(spark, 5, few, scratch_dir)
