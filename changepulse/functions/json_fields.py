"""Strict, failure-free access to fields of JSON text.

A body is parsed once into a VARIANT; fields are then read from the binary
variant without parsing the text again. A field counts only when it holds
the JSON type the field is declared with: ``"bot": 1`` or ``"bot": "true"``
give a null ``bot``, a string given for a number gives null, and so on.
A missing field, a non-object body or a body that is not JSON yields nulls,
never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that ``schema_of_variant`` gives to each JSON scalar kind we accept.
_VARIANT_KIND = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "int": "BIGINT",
}


# Stands behind the text while it is parsed, to tell one whole value from a value with more text behind it.
END_MARK = "end of the frame"


def parse_json_text(text: Column) -> Column:
    """VARIANT of ``text`` when all of it parses as one JSON value (``null`` too), else NULL.

    Spark's parser stops after the first complete value, so the text is put
    in a list in front of a mark: the mark is the second entry only if the
    text is exactly one value. A text that holds the mark itself gets its own
    SHA-256 as mark, which it cannot hold. Of repeated keys in an object the
    last counts, for which the session's ``spark.sql.variant.allowDuplicateKeys``
    is set. Numbers of over 1,000 digits are beyond the parser and give NULL.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.when(F.contains(text, F.lit(END_MARK)), F.sha2(text, 256)).otherwise(F.lit(END_MARK))
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    whole = F.transform(F.array(framed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == mark, F.variant_get(v, "$[0]", "variant")))
    return F.get(whole, 0)


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def parse_json_bytes(raw: Column) -> Column:
    """VARIANT of UTF-8 JSON bytes; NULL when the bytes are not valid UTF-8 or not JSON."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), parse_json_text(text))


def with_parsed(df: DataFrame, variant: Column, name: str = "body") -> DataFrame:
    """Adds the VARIANT ``variant`` as column ``name``, parsed once per row.

    The parse is held in an outer generator (one row in, one row out). The
    optimizer copies a projected expression into every filter and projection
    that reads it, which would parse the text once per field read; it cannot
    move work across a generator, so the text is parsed exactly once.
    """
    return df.select("*", F.explode_outer(F.array(variant)).alias(name))


def typed_field(variant: Column, path: str, kind: str) -> Column:
    """The field at JSON ``path`` when it holds a JSON value of ``kind``, else NULL.

    ``kind`` is one of ``string``, ``boolean``, ``bigint`` or ``int``. An
    integer that does not fit ``int`` gives NULL.
    """
    node = F.variant_get(variant, path, "variant")
    return F.when(
        F.schema_of_variant(node) == F.lit(_VARIANT_KIND[kind]),
        F.try_variant_get(variant, path, kind),
    )


# Fields of a change event that the jobs read: output column, JSON path, kind.
CHANGE_FIELDS = [
    ("id", "$.id", "bigint"),
    ("type", "$.type", "string"),
    ("bot", "$.bot", "boolean"),
    ("user_name", "$.user", "string"),
    ("server_name", "$.server_name", "string"),
    ("domain", "$.meta.domain", "string"),
    ("event_dt", "$.meta.dt", "string"),
    ("namespace", "$.namespace", "int"),
    ("title", "$.title", "string"),
    ("old_length", "$.length.old", "bigint"),
    ("new_length", "$.length.new", "bigint"),
]


def change_columns(variant: Column) -> list[Column]:
    """Typed columns of a change event held in ``variant``, in the canonical order."""
    return [typed_field(variant, path, kind).alias(name) for name, path, kind in CHANGE_FIELDS]
