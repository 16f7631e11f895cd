"""Physical plans: one scan, one JSON parse, no Python evaluation where it matters."""

from __future__ import annotations

import pytest

from changepulse.plans import feed, topic
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    topic.activity_all_windows, topic.hourly_activity_by_wiki, topic.decode_changes, topic.bot_share_per_wiki,
    topic.top_wikis_per_day, topic.word_count, feed.action_totals, feed.top_users_per_wiki,
    topic.activity_by_namespace, feed.length_change_per_wiki, feed.edits_per_namespace,
])
def test_one_scan_one_parse_no_python(spark, query):
    plan = physical(query(spark, SF))
    assert plan.count("FileScan parquet") == 1, plan
    assert plan.count("parseJson") <= 1, plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_report_is_one_pass(spark):
    from changepulse.operators.totals import statistics_report

    plan = physical(statistics_report(feed.changes(spark, SF)))
    assert plan.count("FileScan parquet") == 1, plan
    assert plan.count("parseJson") == 1, plan


def test_all_sizes_shuffle_raw_records_once(spark):
    plan = physical(topic.activity_all_windows(spark, SF))
    # The spread of the single-split scan, the hourly counts and the roll-up.
    assert plan.count("Exchange hashpartitioning") <= 3, plan
