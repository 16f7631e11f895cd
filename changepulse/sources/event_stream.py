"""Raw captures of the feed: event-stream text, as a server sends it, read as frames.

A frame is a block of lines closed by an empty line; lines end with a line
feed. Each line holds a field: ``event``, ``id`` or ``data``. Lines that start
with a colon are comments, other fields are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.operators.prefix import running_count
from changepulse.sources.workspace import stage


def _values(lines: Column, field: str) -> Column:
    """What the lines of one field say, without the one space behind the colon."""
    own = F.filter(lines, lambda line: (line == field) | line.startswith(f"{field}:"))
    return F.transform(own, lambda line: F.regexp_replace(line, f"^{field}:? ?", ""))


def read_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """``position, event, frame_id, data`` of every block of the captured text files in ``path``.

    ``position`` counts the blocks from 1 in text order, file by file in the
    order of their names. Several ``data`` lines are joined by line feeds, of
    several ``event`` or ``id`` lines the last counts, and a field without a
    line is null. Large files are read in parts: a part begins behind the
    first empty line in it, so no block is cut.
    """
    blocks = spark.read.text(path, lineSep="\n\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"))
    lines = F.split("value", "\n")
    event, frame_id, data = (_values(lines, field) for field in ("event", "id", "data"))
    frames = stage(blocks.select("file", "part", "line", F.get(event, F.size(event) - 1).alias("event"),
                                 F.get(frame_id, F.size(frame_id) - 1).alias("frame_id"),
                                 F.when(F.size(data) > 0, F.array_join(data, "\n")).alias("data")))
    numbered = running_count(frames, [], [F.col("line")], F.struct("file", "part"), "position")
    return numbered.select("position", "event", "frame_id", "data")


def capture_text(event: Column, frame_id: Column, data: Column) -> Column:
    """The block of one frame without its closing empty line; null fields have no line.

    A line break in ``event`` or ``frame_id`` becomes a space; each piece of
    ``data`` between line breaks gets a line of its own.
    """
    line_break = "\r\n|\r|\n"
    fields = F.concat_ws("\n", F.concat(F.lit("event: "), F.regexp_replace(event, line_break, " ")),
                         F.concat(F.lit("id: "), F.regexp_replace(frame_id, line_break, " ")),
                         F.concat(F.lit("data: "), F.regexp_replace(data, line_break, "\ndata: ")))
    return F.when(F.coalesce(event, frame_id, data).isNull(), F.lit(":")).otherwise(fields)


def write_event_stream(frames: DataFrame, path: str, order: str = "seq") -> None:
    """Write frames as event-stream text into a new folder, in the order of ``order`` over all its files."""
    text = frames.select(order, capture_text(F.col("event"), F.col("frame_id"), F.col("data")).alias("value"))
    (text.repartitionByRange(order).sortWithinPartitions(order).select("value")
     .write.mode("errorifexists").text(path, lineSep="\n\n"))
