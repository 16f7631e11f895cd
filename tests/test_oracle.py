"""Every query with a SQL statement of its result equals DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from changepulse.plans import feed, feed_jobs, feed_sql, topic, topic_jobs, topic_sql
from tests.conftest import assert_same_rows, duckdb_result, tables_dir

CASES = {
    "valid_messages": (feed.valid_messages, feed_sql.VALID_MESSAGES_SQL),
    "rejected_frames": (feed.rejected_frames, feed_sql.REJECTED_FRAMES_SQL),
    "published_count": (feed.published_count, feed_sql.PUBLISHED_COUNT_SQL),
    "first_n_events": (feed.first_n_events, feed_sql.FIRST_N_EVENTS_SQL),
    "publish_keyed": (feed.publish_keyed, feed_sql.PUBLISH_KEYED_SQL),
    "flat_edits": (feed.flat_edits, feed_sql.FLAT_EDITS_SQL),
    "action_totals": (feed.action_totals, feed_sql.ACTION_TOTALS_SQL),
    "edits_per_user": (feed.edits_per_user, feed_sql.EDITS_PER_USER_SQL),
    "edits_per_wiki": (feed.edits_per_wiki, feed_sql.EDITS_PER_WIKI_SQL),
    "edits_per_namespace": (feed.edits_per_namespace, feed_sql.EDITS_PER_NAMESPACE_SQL),
    "top_users": (feed.top_users, feed_sql.TOP_USERS_SQL),
    "top_wikis": (feed.top_wikis, feed_sql.TOP_WIKIS_SQL),
    "top_titles": (feed.top_titles, feed_sql.TOP_TITLES_SQL),
    "top_users_per_wiki": (feed.top_users_per_wiki, feed_sql.TOP_USERS_PER_WIKI_SQL),
    "statistics_report": (feed.statistics_report, feed_sql.STATISTICS_REPORT_SQL),
    "scan_topic": (topic.scan_topic, topic_sql.SCAN_TOPIC_SQL),
    "decode_changes": (topic.decode_changes, topic_sql.DECODE_CHANGES_SQL),
    "action_actor_classes": (topic.action_actor_classes, topic_sql.ACTION_ACTOR_CLASSES_SQL),
    "hourly_activity_by_wiki": (topic.hourly_activity_by_wiki, topic_sql.HOURLY_ACTIVITY_BY_WIKI_SQL),
    "activity_all_windows": (topic.activity_all_windows, topic_sql.ACTIVITY_ALL_WINDOWS_SQL),
    "activity_messages": (topic.activity_messages, topic_sql.ACTIVITY_MESSAGES_SQL),
    "routed_updates": (topic.routed_updates, topic_sql.ROUTED_UPDATES_SQL),
    "activity_by_language": (topic.activity_by_language, topic_sql.ACTIVITY_BY_LANGUAGE_SQL),
    "bot_share_per_wiki": (topic.bot_share_per_wiki, topic_sql.BOT_SHARE_PER_WIKI_SQL),
    "busiest_hour_per_wiki": (topic.busiest_hour_per_wiki, topic_sql.BUSIEST_HOUR_PER_WIKI_SQL),
    "top_wikis_per_day": (topic.top_wikis_per_day, topic_sql.TOP_WIKIS_PER_DAY_SQL),
    "late_cutoff_counts": (topic.late_cutoff_counts, topic_sql.LATE_CUTOFF_COUNTS_SQL),
    "late_records": (topic.late_records, topic_sql.LATE_RECORDS_SQL),
    "count_changelog": (topic.count_changelog, topic_sql.COUNT_CHANGELOG_SQL),
    "word_count": (topic.word_count, topic_sql.WORD_COUNT_SQL),
    "word_changelog": (topic.word_changelog, topic_sql.WORD_CHANGELOG_SQL),
    "pending_after_stop": (topic.pending_after_stop, topic_sql.PENDING_AFTER_STOP_SQL),
    "length_change_per_wiki": (feed.length_change_per_wiki, feed_sql.LENGTH_CHANGE_PER_WIKI_SQL),
    "late_share_per_partition": (topic.late_share_per_partition, topic_sql.LATE_SHARE_PER_PARTITION_SQL),
    "activity_by_namespace": (topic.activity_by_namespace, topic_sql.ACTIVITY_BY_NAMESPACE_SQL),
    "event_time_counts": (topic.event_time_counts, topic_sql.EVENT_TIME_COUNTS_SQL),
    "active_editors": (topic.active_editors, topic_sql.ACTIVE_EDITORS_SQL),
    "activity_against_usual": (topic.activity_against_usual, topic_sql.ACTIVITY_AGAINST_USUAL_SQL),
    "editing_sessions": (topic.editing_sessions, topic_sql.EDITING_SESSIONS_SQL),
    "editor_retention": (topic.editor_retention, topic_sql.EDITOR_RETENTION_SQL),
    "page_table_run": (topic_jobs.page_table_run, topic_sql.PAGE_TABLE_SQL),
    "missing_frames": (feed.missing_frames, feed_sql.MISSING_FRAMES_SQL),
    "comment_words_per_wiki": (feed.comment_words_per_wiki, feed_sql.COMMENT_WORDS_PER_WIKI_SQL),
    "ingest_once_run": (feed_jobs.ingest_once_run, feed_sql.INGEST_ONCE_SQL),
    "shared_editors": (feed.shared_editors, feed_sql.SHARED_EDITORS_SQL),
    "feed_to_windows_run": (feed_jobs.feed_to_windows_run, feed_sql.FEED_TO_WINDOWS_SQL),
}

for _size, _suffix in (("1 hour", "1h"), ("24 hours", "24h"), ("7 days", "7d"), ("30 days", "30d")):
    for _type in ("new", "edit"):
        for _actor in ("bot", "human"):
            _name = f"{_type}_{_actor}_{_suffix}"
            CASES[_name] = (getattr(topic, _name), topic_sql.class_window_sql(_size, _type, _actor))

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, name, folder):
    query, sql = CASES[name]
    where = tables_dir(folder)
    assert_same_rows(query(spark, where), duckdb_result(where, sql))
