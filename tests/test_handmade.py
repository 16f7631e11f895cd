"""Window edges, ties, totals and bad frames on small hand-made inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changepulse.operators import activity, classes, messages as msg, rankings, totals
from changepulse.plans import topic
from tests.builders import event, frames, topic_records

# seq, time, host, type, bot, user: edits around window edges (made-up hosts and users).
EDGE_ROWS = [
    (1, "2024-01-03 23:00:00", "en.wikipedia.org", "new", True, "B1"),
    (2, "2024-01-03 23:10:00", "en.wikipedia.org", "edit", False, "Zoe"),
    (3, "2024-01-03 23:59:59.999", "en.wikipedia.org", "edit", False, "Ann"),
    (4, "2024-01-04 00:00:00", "en.wikipedia.org", "edit", False, "Ann"),
    (5, "2024-01-04 00:05:00", "en.wiktionary.org", "edit", False, "Zoe"),
    (6, "2024-01-04 00:10:00", "ceb.wikipedia.org", "edit", True, "B1"),
    (7, "2024-01-04 00:15:00", "www.wikidata.org", "new", False, "Max"),
    (8, "2024-01-04 00:20:00", "de.wikipedia.org", "log", False, "Abe"),
    (9, "2024-01-04 00:25:00", "commons.wikimedia.org", "categorize", True, "B1"),
    (10, "2024-01-04 01:00:00", "en.wikipedia.org", "edit", False, "Max"),
    (11, "2024-01-17 23:59:59", "de.wikipedia.org", "edit", False, "Kim"),
    (12, "2024-01-18 00:00:00", "de.wikipedia.org", "edit", False, "Abe"),
]


def edge_records(spark):
    return topic_records(spark, [(0, seq - 1, when, host, event(t, b, u, host))
                                 for seq, when, host, t, b, u in EDGE_ROWS])


def edge_changes(spark):
    return msg.change_table(frames(spark, [(seq, "message", json.dumps(event(t, b, u, host)))
                                           for seq, _, host, t, b, u in EDGE_ROWS]))


def test_window_rows_and_edges(spark):
    counts = activity.all_window_counts(classes.class_records(edge_records(spark)))
    per_size = {r["window_size"]: r["count"] for r in counts.groupBy("window_size").count().collect()}
    assert per_size == {"1 hour": 9, "24 hours": 8, "7 days": 8, "30 days": 7}
    human_en = (counts.where("server_name = 'en.wikipedia.org' AND type = 'edit' AND user_type = 'human'")
                .select("window_size", F.date_format("window_start", "yyyy-MM-dd HH:mm").alias("s"), "n")
                .collect())
    got = sorted((r["window_size"], r["s"], r["n"]) for r in human_en)
    assert got == sorted([
        ("1 hour", "2024-01-03 23:00", 2), ("1 hour", "2024-01-04 00:00", 1), ("1 hour", "2024-01-04 01:00", 1),
        ("24 hours", "2024-01-03 00:00", 2), ("24 hours", "2024-01-04 00:00", 2),
        ("7 days", "2023-12-28 00:00", 2), ("7 days", "2024-01-04 00:00", 2),
        ("30 days", "2023-12-19 00:00", 4),
    ])


def test_sizes_sum_to_class_totals(spark):
    counts = activity.all_window_counts(classes.class_records(edge_records(spark)))
    sums = {r["window_size"]: r["n"] for r in counts.groupBy("window_size").agg(F.sum("n").alias("n")).collect()}
    assert set(sums.values()) == {10}


def test_totals_and_rankings_with_ties(spark):
    changes = edge_changes(spark)
    assert tuple(totals.action_totals(changes).first()) == (1, 1, 1, 7)
    users = rankings.top_k(rankings.edit_counts(changes, ["user_name"]), 5).orderBy("rank").collect()
    assert [(r["user_name"], r["n_edits"]) for r in users] == [("Zoe", 2), ("Ann", 2), ("B1", 1), ("Max", 1), ("Kim", 1)]
    hosts = rankings.top_k(rankings.edit_counts(changes, ["server_name"]), 5).orderBy("rank").collect()
    assert [(r["server_name"], r["n_edits"]) for r in hosts] == [
        ("en.wikipedia.org", 4), ("de.wikipedia.org", 2), ("en.wiktionary.org", 1), ("ceb.wikipedia.org", 1)]
    report = totals.statistics_report(changes).collect()
    assert len(report) == 13


def test_first_nine_counts_other_types_toward_n(spark):
    nine = msg.first_messages(frames(spark, [
        (seq, "message", json.dumps(event(t, b, u, host))) for seq, _, host, t, b, u in EDGE_ROWS]), 9)
    assert tuple(totals.action_totals(msg.decode_messages(nine)).first()) == (1, 1, 1, 4)


def test_empty_input_gives_zero_totals(spark):
    changes = edge_changes(spark).limit(0)
    assert tuple(totals.action_totals(changes).first()) == (0, 0, 0, 0)
    report = totals.statistics_report(changes).collect()
    assert [(r["section"], r["n"]) for r in report] == [("actions", 0)] * 4


def test_bad_frames(spark):
    good = json.dumps(event("edit", False, "Zoe", "en.wikipedia.org", title="Talk:Tea", namespace=1))
    # Made-up frames as a broken feed would deliver them.
    rows = [
        (1, "message", good), (2, "error", good), (3, "message", ""), (4, "message", '{"type":'),
        (5, "message", good.replace("false", "1")), (6, "message", '{"type": "new"}'), (7, "message", "[1]"),
        (8, None, None), (9, "Message", good),
    ]
    f = frames(spark, rows)
    assert sorted(r["seq"] for r in msg.valid_messages(f).collect()) == [1, 5, 6, 7]
    reasons = {r["seq"]: r["reason"] for r in msg.rejected_frames(f).collect()}
    assert reasons == {2: "not_message", 3: "bad_json", 4: "bad_json", 8: "not_message", 9: "not_message"}
    decoded = {r["seq"]: r for r in msg.change_table(f).collect()}
    assert decoded[5]["bot"] is None and decoded[5]["type"] == "edit"
    assert decoded[6]["type"] == "new" and decoded[6]["user_name"] is None
    assert all(decoded[7][c] is None for c in ("type", "bot", "user_name", "server_name"))


def test_top_k_per_group_matches_full_sort(spark):
    rows = [("h1", f"u{i}", i % 7, i) for i in range(200)] + [("h2", "solo", 3, 1)]
    counts = spark.createDataFrame(rows, "server_name string, user_name string, n_edits bigint, first_seq bigint")
    got = rankings.top_k_per_group(counts, ["server_name"], ["user_name"], 5).collect()
    expected = sorted(rows, key=lambda r: (r[0], -r[2], r[3]))
    want = {}
    for r in expected:
        want.setdefault(r[0], [])
        if len(want[r[0]]) < 5:
            want[r[0]].append(r[1])
    have = {}
    for r in sorted(got, key=lambda r: (r["server_name"], r["rank"])):
        have.setdefault(r["server_name"], []).append(r["user_name"])
    assert have == want


def test_update_stream_holds_every_new_total_of_every_window_size(spark, scratch_dir):
    host, other = "de.wikinet.example", "fr.wikinet.example"
    rows = [(0, 0, "2026-03-01 00:10:00", host, event("edit", False, "Ann", host)),
            (0, 1, "2026-03-01 00:20:00", other, event("new", True, "Bot", other)),
            (0, 2, "2026-03-01 00:30:00", host, event("log", False, "Ann", host)),
            (0, 3, "2026-03-01 01:10:00", host, event("edit", False, "Ann", host)),
            (1, 0, "2026-03-01 01:20:00", host, event("edit", False, "Zoe", host))]
    topic_records(spark, rows).write.parquet(f"{scratch_dir}/topic_records.parquet")
    updates = topic.window_update_stream(spark, scratch_dir)
    got = {(r.window_size, r.partition, r.offset): (r.topic, r.key, r.type, r.user_type, r.n) for r in updates.collect()}
    totals_at = {(0, 0): (1, 1), (0, 3): (1, 2), (1, 0): (2, 3)}  # in its hour, in any longer window
    expected = {}
    for k, size in enumerate(("1 hour", "24 hours", "7 days", "30 days")):
        expected[size, 0, 1] = (f"pipe-{4 * k + 1}", other, "new", "bot", 1)
        for at, (hour, longer) in totals_at.items():
            expected[size, *at] = (f"pipe-{4 * k + 4}", host, "edit", "human", longer if k else hour)
    assert got == expected and updates.count() == len(expected)
    assert all(str(r.n) in r.message for r in updates.collect())
