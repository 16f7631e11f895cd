"""Column functions on hand-made values: tokens, labels, JSON typing, wire bytes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changepulse.functions.json_fields import change_columns, parse_json_text
from changepulse.functions.labels import host_language, namespace_label, namespace_labels, update_message
from changepulse.functions.tokens import tokens
from changepulse.functions.wire import long_to_bytes


@pytest.mark.parametrize("text, expected", [
    ("Hello, hello WORLD", ["hello", "hello", "world"]),
    ('{"bot": true}', ["", "bot", "true"]),
    ("a_b-c 42", ["a_b", "c", "42"]),
    ("Café über", ["caf", "ber"]),
    ("?!", []),
    ("", [""]),
    ("caf\\u00e9", ["caf", "u00e9"]),
    ("  x  ", ["", "x"]),
    (None, []),
])
def test_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")), tokens(F.col("t"), keep_empty=False)).first()
    assert row[0] == expected
    assert row[1] == [token for token in expected if token]


@pytest.mark.parametrize("host, language", [
    ("en.wikipedia.org", "en"), ("en.wiktionary.org", "en"), ("EN.x", "EN"), ("12.x", "12"),
    ("ceb.wikipedia.org", None), ("zh-yue.wikipedia.org", None), ("www.wikidata.org", None),
    ("a..org", None), ("en", None), ("", None), (None, None),
])
def test_host_language(spark, host, language):
    got = spark.createDataFrame([(host,)], "h string").select(host_language(F.col("h"))).first()[0]
    assert got == language


def test_update_message(spark):
    df = spark.createDataFrame([("new", True, "en", 12), ("edit", False, "de", 3), ("edit", True, None, 5)],
                               "t string, b boolean, l string, n bigint")
    got = [r[0] for r in df.select(update_message(F.col("t"), F.col("b"), F.col("l"), F.col("n"))).collect()]
    assert got == [
        "number of NEW pages of BOT user-type with url of LANGUAGE en: 12",
        "number of EDITED pages of HUMAN user-type with url of LANGUAGE de: 3",
        "no language found",
    ]


def test_namespace_labels(spark):
    labels = namespace_labels()
    assert len(labels) == 34
    assert labels[-2] == "Media" and labels[1] == "Talk" and labels[3] == "User Talk"
    assert labels[2303] == "Gadget definition Talk" and labels[447] == "Education Program Talk"
    df = spark.createDataFrame([(0,), (119,), (104,), (None,)], "ns int")
    got = [r[0] for r in df.select(namespace_label(F.col("ns"))).collect()]
    assert got == ["main namespace", "Draft Talk", "unknown", "unknown"]


def test_long_to_bytes(spark):
    df = spark.createDataFrame([(1,), (256,), (-1,), (0,)], "n bigint")
    got = [bytes(r[0]).hex() for r in df.select(long_to_bytes(F.col("n"))).collect()]
    assert got == ["0000000000000001", "0000000000000100", "ffffffffffffffff", "0000000000000000"]


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    body = parse_json_text(F.col("data"))
    return df.select(body.isNotNull().alias("valid"), *change_columns(body)).collect()


def test_fields_count_only_with_their_json_type(spark):
    rows = _decode(spark, [
        json.dumps({"bot": 1, "type": "new", "user": 5, "namespace": "3", "id": 1.5}),
        json.dumps({"bot": "true", "type": ["new"], "user": "Ann", "namespace": 3.0, "id": 12}),
        json.dumps({"bot": None, "type": "edit", "namespace": -2, "length": {"old": None, "new": 7},
                    "meta": {"domain": "d.example", "dt": "2024-01-03T23:10:00Z"}}),
        json.dumps({"bot": False, "namespace": 2**40, "title": "Té"}),
    ])
    assert [r["bot"] for r in rows] == [None, None, None, False]
    assert [r["type"] for r in rows] == ["new", None, "edit", None]
    assert [r["user_name"] for r in rows] == [None, "Ann", None, None]
    assert [r["namespace"] for r in rows] == [None, None, -2, None]
    assert [r["id"] for r in rows] == [None, 12, None, None]
    assert rows[2]["old_length"] is None and rows[2]["new_length"] == 7
    assert rows[2]["domain"] == "d.example" and rows[2]["event_dt"] == "2024-01-03T23:10:00Z"
    assert rows[3]["title"] == "Té"


def test_bodies_that_are_not_objects(spark):
    # Made-up broken bodies, as a failing upstream would send them.
    rows = _decode(spark, ["[1]", "null", "", '{"type":', "<html><body>timeout</body></html>", None])
    assert [r["valid"] for r in rows] == [True, True, False, False, False, False]
    for r in rows:
        assert all(r[c] is None for c in r.asDict() if c != "valid")


def test_only_one_whole_json_value_counts(spark):
    from changepulse.functions.json_fields import parse_json_text

    # Made-up bodies as a broken feed would deliver them.
    cases = {'{"a":1}': True, ' [1] ': True, "null": True, '"x"': True, '{"a":1,"a":2}': True, '{"a":1} x': False,
             '{"a":1}{"b":2}': False, "1,2": False, "1]": False, "[1],[2": False, "": False, " ": False, "{": False,
             '1,"end of the frame"],["x"': False, '{"comment":"fix the end of the frame"}': True,
             '"end of the frame"': True, '"end of the frame" x': False, '["end of the frame"': False, None: False}
    rows = spark.createDataFrame([(k,) for k in cases], "data string")
    found = {r[0]: r[1] for r in rows.select("data", parse_json_text(F.col("data")).isNotNull()).collect()}
    assert {k: bool(v) for k, v in found.items()} == cases
