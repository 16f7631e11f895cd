"""Reading change-topic records: text view and typed decode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.json_fields import change_columns, parse_json_bytes, utf8_text, with_parsed

DECODED_COLUMNS = [
    "partition", "offset", "ts", "id", "type", "bot", "user_name", "server_name",
    "domain", "event_dt", "namespace", "title", "old_length", "new_length",
]


def scan_topic(records: DataFrame) -> DataFrame:
    """Every record with key and value read as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed change row per record, kept even when nothing decodes.

    Values that are null, not valid UTF-8, not JSON or not a JSON object give
    all-null fields. ``ts`` is the record timestamp. ``keep`` names extra
    record columns to carry along (``host`` gives the key as text).
    """
    extra = [utf8_text(F.col("key")).alias("host") if c == "host" else F.col(c) for c in keep]
    parsed = with_parsed(records, parse_json_bytes(F.col("value")))
    return parsed.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("ts"),
        *change_columns(F.col("body")), *extra,
    )
