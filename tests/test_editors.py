"""Hourly user summaries answer any period within their error."""

import random
from collections import Counter
from datetime import datetime, timedelta

from changepulse.operators import editors
from changepulse.plans import feed, feed_jobs
from tests.conftest import assert_same_rows, tables_dir


def test_any_period_within_the_error(spark):
    source, start, share = random.Random(6), datetime(2024, 1, 1), 40
    names = [f"user{k}" for k in range(300)] + [None]
    rows = [(start + timedelta(minutes=source.randrange(60 * 72)), names[min(int(source.paretovariate(0.4)), 300)]) for _ in range(6000)]
    rows += [(start + timedelta(hours=80), f"rare{k}") for k in range(300)]  # an hour without any frequent user
    summary = editors.hourly_user_summary(spark.createDataFrame(rows, "ts timestamp, user_name string"), share=share)
    assert summary.groupBy("hour").count().agg({"count": "max"}).first()[0] <= share + 5
    periods = [(start + timedelta(hours=a), start + timedelta(hours=b)) for a, b in ((0, 72), (5, 6), (10, 40), (80, 81), (75, 90), (200, 300), (9, 9))]
    found = editors.top_users_of(summary, spark.createDataFrame(periods, "period_start timestamp, period_end timestamp")).collect()
    for low, high in periods:
        exact = Counter(name for ts, name in rows if low <= ts < high and name)
        own = sorted((r.rank, r.user_name, r.n_est) for r in found if (r.period_start, r.period_end) == (low, high))
        error, fifth = exact.total() / share, min([n for _, n in exact.most_common(5)], default=0)
        assert [r[0] for r in own] == list(range(1, min(5, len(exact)) + 1)) and len({r[1] for r in own}) == len(own)
        assert all(exact[name] - error <= n <= exact[name] and exact[name] >= fifth - error for _, name, n in own)


def test_stored_summaries_answer_without_the_feed(spark, scratch_dir):
    first = feed_jobs.top_users_by_period(spark, tables_dir("sf0.001"), out_dir=scratch_dir).toPandas()
    assert_same_rows(feed_jobs.top_users_by_period(spark, "/no/such/folder", out_dir=scratch_dir), first)
    days = [(datetime(2026, 3, 1), datetime(2026, 5, 1))]
    top = feed_jobs.top_users_by_period(spark, "/no/such/folder", days, scratch_dir).orderBy("rank")
    exact = dict(feed.edits_per_user(spark, tables_dir("sf0.001")).select("user_name", "n_edits").collect())
    assert [r.n_est for r in top.collect()] == sorted(exact.values(), reverse=True)[:5]


def test_sessions_end_after_the_pause(spark):
    source, start = random.Random(8), datetime(2024, 1, 1)
    times = {"exact": [0, 3600, 7200, 10801], "single": [5], "same": [7, 7, 7], "bot": [source.randrange(90 * 3600) for _ in range(400)],
             "rare": [source.randrange(90 * 3600) for _ in range(60)]}
    rows = [(start + timedelta(seconds=s), user, source.choice(["a", "A", "b", None])) for user, own in times.items() for s in own]
    expected = []
    for user in times:
        own = sorted((ts, host or "") for ts, name, host in rows if name == user)
        cuts = [0, *[k for k in range(1, len(own)) if own[k][0] - own[k - 1][0] > timedelta(hours=1)], len(own)]
        expected += [(user, own[a][0], own[b - 1][0], b - a, len({h for _, h in own[a:b]} - {""})) for a, b in zip(cuts, cuts[1:])]
    edits = spark.createDataFrame([*rows, (start, None, "a")], "ts timestamp, user_name string, host string")
    assert sorted(map(tuple, editors.editing_sessions(edits).collect())) == sorted(expected)
    assert editors.editing_sessions(edits.limit(0)).count() == 0
