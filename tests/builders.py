"""Small hand-built inputs for the tests. All hosts, users and titles are made up."""

from __future__ import annotations

import datetime as dt
import json

from changepulse.sources.tables import FRAME_SCHEMA, TOPIC_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def event(type_=None, bot=None, user=None, host=None, **extra) -> dict:
    body = {"type": type_, "bot": bot, "user": user, "server_name": host}
    body.update(extra)
    return {k: v for k, v in body.items() if v is not None or k in extra}


def topic_records(spark, rows):
    """rows: (partition, offset, timestamp text, host or None, event dict or raw bytes/None)."""
    out = []
    for partition, offset, when, host, value in rows:
        if isinstance(value, dict):
            value = json.dumps(value).encode()
        out.append((host.encode() if host is not None else None, value, "recent-changes", partition, offset,
                    ts(when), 0))
    return spark.createDataFrame(out, TOPIC_SCHEMA)


def frames(spark, rows):
    """rows: (seq, event kind, data text)."""
    return spark.createDataFrame([(seq, ts("2024-01-01 00:00:00"), kind, None, data) for seq, kind, data in rows],
                                 FRAME_SCHEMA)
