"""The approximate queries keep their stated error bounds against exact counts."""

from __future__ import annotations

from changepulse.plans import feed, topic
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def test_frequent_words_bounds(spark):
    exact = {r["word"]: r["n"] for r in topic.word_count(spark, SF).collect()}
    total = sum(exact.values())
    found = {r["word"]: r["n_est"] for r in topic.approx_frequent_words(spark, SF).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in found, word
    for word, est in found.items():
        assert exact[word] >= 0.0009 * total
        assert abs(est - exact[word]) <= 0.0001 * total


def test_frequent_words_with_coarse_error_still_bounded(spark):
    exact = {r["word"]: r["n"] for r in topic.word_count(spark, SF).collect()}
    total = sum(exact.values())
    found = {r["word"]: r["n_est"] for r in topic.approx_frequent_words(spark, SF, share=0.01, error=0.005).collect()}
    for word, n in exact.items():
        if n >= 0.01 * total:
            assert word in found
    for word, est in found.items():
        assert abs(est - exact[word]) <= 0.005 * total


def test_approx_top_users_bounds(spark):
    exact = {r["user_name"]: r["n_edits"] for r in feed.edits_per_user(spark, SF).collect()}
    edits = sum(exact.values())
    fifth = sorted(exact.values(), reverse=True)[4]
    rows = feed.approx_top_users(spark, SF).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    for r in rows:
        assert exact[r["user_name"]] >= fifth - 0.001 * edits
        assert abs(r["n_est"] - exact[r["user_name"]]) <= 0.001 * edits
