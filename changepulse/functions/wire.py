"""Wire encodings of topic values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement (1 gives 00 .. 00 01).

    ``hex`` of a negative BIGINT already gives its 16-digit two's complement.
    """
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def text_to_bytes(text: Column) -> Column:
    """UTF-8 bytes of text; null stays null."""
    return F.encode(text, "UTF-8")
