"""Times given as text in change events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date and time with a zone: 2026-03-01T10:00:00.123Z, 2026-03-01T12:00+02:00.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_time(text: Column) -> Column:
    """The moment an ISO 8601 text with a zone names; null for any other text."""
    with_seconds = F.regexp_replace(text, "^(.{16})([Z+-])", "$1:00$2")  # the cast wants seconds
    return F.when(text.rlike(ISO_WITH_ZONE), with_seconds.try_cast("timestamp"))
