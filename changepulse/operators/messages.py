"""Valid feed messages, quarantined frames and the typed change table.

A frame is a valid message when its kind is exactly ``message`` and its body
parses as one JSON value (an object, but also ``[1]`` or ``null``). Every
other frame goes to quarantine with its reason. Repeated deliveries are kept:
they are separate frames with their own ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.functions.json_fields import change_columns, parse_json_text, typed_field, with_parsed

NOT_MESSAGE = "not_message"
BAD_JSON = "bad_json"

# Columns of the typed change table built from feed messages.
CHANGE_TABLE_COLUMNS = [
    "seq", "ts", "id", "type", "bot", "user_name", "server_name", "domain",
    "event_dt", "namespace", "title", "old_length", "new_length",
]


def _is_message(event):
    return F.coalesce(event == F.lit("message"), F.lit(False))


def with_body(frames: DataFrame) -> DataFrame:
    """Adds ``body``: the VARIANT of the frame's data, null when it is not JSON; parsed once."""
    return with_parsed(frames, parse_json_text(F.col("data")))


def frame_reason(frames: DataFrame) -> DataFrame:
    """Adds ``body`` and ``reason``: null for a valid message, else why the frame is dropped.

    Only frames of kind ``message`` are parsed; the others need no body.
    """
    body = F.when(_is_message(F.col("event")), parse_json_text(F.col("data")))
    return with_parsed(frames, body).withColumn(
        "reason",
        F.when(~_is_message(F.col("event")), F.lit(NOT_MESSAGE))
        .when(F.col("body").isNull(), F.lit(BAD_JSON)),
    )


def valid_bodies(frames: DataFrame) -> DataFrame:
    """Valid messages with their parsed ``body``.

    The kind filter is a plain equality ahead of the parse, so the scan can
    skip other frames and only messages are parsed.
    """
    messages = frames.where(F.col("event") == F.lit("message"))
    return with_body(messages).where(F.col("body").isNotNull())


def valid_messages(frames: DataFrame) -> DataFrame:
    """Frames that are messages with a JSON body: ``seq, received_at, data`` as landed."""
    return (frames
            .where((F.col("event") == F.lit("message")) & parse_json_text(F.col("data")).isNotNull())
            .select("seq", "received_at", "data"))


def rejected_frames(frames: DataFrame) -> DataFrame:
    """The frames :func:`valid_messages` drops, with ``reason`` ``not_message`` or ``bad_json``."""
    return (frame_reason(frames)
            .where(F.col("reason").isNotNull())
            .select("seq", "event", "data", "reason"))


def decode_bodies(rows: DataFrame) -> DataFrame:
    """Typed change rows from rows with ``seq``, ``received_at`` and a parsed ``body``."""
    return rows.select(F.col("seq"), F.col("received_at").alias("ts"), *change_columns(F.col("body")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed change rows of valid messages (``seq, received_at, data``).

    ``ts`` is the landing time; the other fields come from the JSON body and are
    null when missing, of another JSON type, or when the body is not an object.
    """
    return decode_bodies(with_body(messages))


def change_table(frames: DataFrame) -> DataFrame:
    """Feed frames to the typed change table: valid messages, decoded; each body parsed once."""
    return decode_bodies(valid_bodies(frames))


def keyed_records(frames: DataFrame, topic: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid messages as records for ``topic``: key the JSON ``server_name`` text, value the data.

    ``keep`` names further frame columns to carry along.
    """
    return valid_bodies(frames).select(
        "seq", *keep, F.lit(topic).alias("topic"),
        typed_field(F.col("body"), "$.server_name", "string").alias("key"),
        F.col("data").alias("value"))


# Value ranges per narrowing step of :func:`nth_smallest`.
RANGES_PER_STEP = 1024


def nth_smallest(df: DataFrame, n: int, col: str) -> int | None:
    """The ``n``-th smallest value (from 1) of the unique integer column ``col``; None if there are fewer.

    The value span is cut into ranges; their counts, at most
    ``RANGES_PER_STEP`` rows, tell which range holds the value, and the search
    goes on inside it. Only ``col`` is read and nothing is sorted.
    """
    span = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("rows")).first()
    if span["rows"] < n:
        return None
    lo, hi, left = span["lo"], span["hi"], n
    while lo < hi:
        width = -(-(hi - lo + 1) // RANGES_PER_STEP)
        inside = df.where(F.col(col).between(lo, hi))
        counts = inside.groupBy(F.floor((F.col(col) - lo) / width).alias("range")).agg(F.count("*").alias("rows"))
        for row in sorted(counts.collect()):
            if row["rows"] >= left:
                lo, hi = lo + row["range"] * width, min(hi, lo + (row["range"] + 1) * width - 1)
                break
            left -= row["rows"]
    return lo


def first_by(df: DataFrame, n: int, col: str = "seq") -> DataFrame:
    """The ``n`` rows with the smallest values of the unique integer column ``col`` (all if fewer)."""
    if n < 0:
        raise ValueError(f"the number of rows must not be negative, got {n}")
    if n == 0:
        return df.limit(0)
    last = nth_smallest(df, n, col)
    return df if last is None else df.where(F.col(col) <= last)


def first_messages(frames: DataFrame, n: int) -> DataFrame:
    """The ``n`` valid messages of ``frames`` with the smallest ``seq`` (all if fewer).

    Bodies are parsed only up to the place where ``n`` message frames have
    been sent; as few of those are invalid, a step or two beyond it suffice.
    """
    if n < 0:
        raise ValueError(f"the number of messages must not be negative, got {n}")
    sent, wanted, found = frames.where(F.col("event") == F.lit("message")), n, 0
    while n and found < n:
        last = nth_smallest(sent, wanted, "seq")
        if last is None:
            return first_by(valid_messages(frames), n)
        head = valid_messages(frames.where(F.col("seq") <= last))
        found = head.count()
        wanted += 2 * (n - found)
    return first_by(head if n else valid_messages(frames), n)
