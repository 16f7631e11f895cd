"""The four action and actor classes: new page or edit, by a bot or a human.

A record is in a class when its ``type`` is exactly ``new`` or ``edit`` and
its ``bot`` flag is a boolean. Other types, other spellings (``Edit``) and a
null flag put a record in no class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changepulse.functions.json_fields import CHANGE_FIELDS, parse_json_bytes, typed_field, with_parsed
from changepulse.functions.labels import user_type

ACTIONS = ("new", "edit")

# Order of the classes wherever they are numbered (routing topics, reports).
CLASS_ORDER = (("new", True), ("new", False), ("edit", True), ("edit", False))


def in_class(change_type: Column, bot: Column) -> Column:
    """True for a record of one of the four classes."""
    return change_type.isin(*ACTIONS) & bot.isNotNull()


def class_number(change_type: Column, bot: Column) -> Column:
    """1 to 4 for new-bot, new-human, edit-bot, edit-human."""
    return (F.when(change_type == "new", F.lit(1)).otherwise(F.lit(3))
            + F.when(bot, F.lit(0)).otherwise(F.lit(1)))


def action_actor_classes(decoded: DataFrame) -> DataFrame:
    """``partition, offset, type, user_type`` of each decoded record in a class."""
    return (decoded
            .where(in_class(F.col("type"), F.col("bot")))
            .select("partition", "offset", "type", user_type(F.col("bot")).alias("user_type")))


def class_records(records: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Class records of raw topic records that carry a key: the input of every windowed count.

    Only the fields the counts need are read from each value. Columns:
    ``partition, offset, ts, server_name`` (the key as text), ``type``, ``bot``
    and the further change-event columns named in ``fields``.
    """
    body = F.col("body")
    cols = [
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("server_name"),
        typed_field(body, "$.type", "string").alias("type"),
        typed_field(body, "$.bot", "boolean").alias("bot"),
        *[typed_field(body, path, kind).alias(name) for name, path, kind in CHANGE_FIELDS if name in fields],
    ]
    with_key = records.where(F.col("key").isNotNull())
    return (with_parsed(with_key, parse_json_bytes(F.col("value")))
            .select(*cols)
            .where(in_class(F.col("type"), F.col("bot")))
            .withColumn("server_name", F.make_valid_utf8(F.col("server_name"))))
