"""Windowed activity counts per host and class.

Windows are tumbling, half-open ``[start, start + size)`` and aligned to
1970-01-01 UTC; "7 days" and "30 days" are fixed spans, never calendar weeks
or months. A window with no record gives no row. Counts include re-sent
copies: nothing is de-duplicated.

All sizes are whole hours, so the batch job counts each hour once and sums
the hourly counts into the larger windows: the raw records are shuffled a
single time, already reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changepulse.functions.labels import host_language, user_type
from changepulse.functions.times import iso_time

HOUR_SECONDS = 3600

# The four window sizes of the windowed-count job, with their length in seconds.
WINDOW_SIZES = {
    "1 hour": 3600,
    "24 hours": 86400,
    "7 days": 7 * 86400,
    "30 days": 30 * 86400,
}

# Default grace per size: late records are accepted until window end + grace.
DEFAULT_GRACE = {
    "1 hour": 23 * 3600,
    "24 hours": 0,
    "7 days": 0,
    "30 days": 0,
}

# Short names of the sizes, used in query names.
SIZE_SUFFIX = {"1 hour": "1h", "24 hours": "24h", "7 days": "7d", "30 days": "30d"}

GROUP_KEYS = ["server_name", "type", "bot"]


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` that holds ``ts``."""
    size_us = F.lit(seconds * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, size_us))


def window_end(start: Column, seconds: int) -> Column:
    """End (exclusive) of the window that starts at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000))


def _labelled(counts: DataFrame, size: str | None, with_language: bool) -> DataFrame:
    seconds = WINDOW_SIZES[size] if size else None
    cols = []
    if size is not None and "window_size" not in counts.columns:
        cols.append(F.lit(size).alias("window_size"))
    elif "window_size" in counts.columns:
        cols.append(F.col("window_size"))
    cols += [F.col("window_start")]
    if "window_end" in counts.columns:
        cols.append(F.col("window_end"))
    else:
        cols.append(window_end(F.col("window_start"), seconds).alias("window_end"))
    cols.append(F.col("server_name"))
    if with_language:
        cols.append(host_language(F.col("server_name")).alias("language"))
    cols += [F.col("type"), user_type(F.col("bot")).alias("user_type"), F.col("n")]
    return counts.select(*cols)


def window_counts(class_recs: DataFrame, size: str) -> DataFrame:
    """Counts of one window size: ``window_start, window_end, server_name, type, bot, n``."""
    seconds = WINDOW_SIZES[size]
    return (class_recs
            .groupBy(window_start(F.col("ts"), seconds).alias("window_start"), *GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("window_end", window_end(F.col("window_start"), seconds)))


def class_window_counts(class_recs: DataFrame, size: str, change_type: str, bot: bool) -> DataFrame:
    """One fixed instance: per host, counts of one class at one size."""
    one_class = class_recs.where((F.col("type") == change_type) & (F.col("bot") == F.lit(bot)))
    return (window_counts(one_class, size)
            .select("window_start", "window_end", "server_name", "n"))


def hourly_counts(class_recs: DataFrame) -> DataFrame:
    """Hourly counts per host and class: ``window_start, server_name, type, bot, n``."""
    return (class_recs
            .groupBy(window_start(F.col("ts"), HOUR_SECONDS).alias("window_start"), *GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("n")))


def rolled_up(hourly: DataFrame, keys: list[str], sums: list[str],
              sizes: tuple[str, ...] = tuple(WINDOW_SIZES)) -> DataFrame:
    """Hourly sums per ``window_start`` and ``keys``, summed into the windows of every size.

    Columns: ``window_size, window_start, window_end``, the keys and the sums.
    """
    per_size = with_sizes(hourly, F.col("window_start"), sizes)
    return (per_size.groupBy("window_size", "window_start", "window_end", *keys)
            .agg(*[F.sum(c).alias(c) for c in sums]))


def with_sizes(rows: DataFrame, ts: Column, sizes: tuple[str, ...] = tuple(WINDOW_SIZES)) -> DataFrame:
    """Each row once per window size, with ``window_size`` and the bounds of its window at ``ts``."""
    size_table = F.array(*[
        F.struct(F.lit(name).alias("size"), F.lit(WINDOW_SIZES[name] * 1_000_000).cast("bigint").alias("us"))
        for name in sizes
    ])
    start_us = F.col("_us") - F.pmod(F.col("_us"), F.col("_size.us"))
    return (rows.withColumn("_us", F.unix_micros(ts)).withColumn("_size", F.explode(size_table))
            .withColumn("window_size", F.col("_size.size"))
            .withColumn("window_start", F.timestamp_micros(start_us))
            .withColumn("window_end", F.timestamp_micros(start_us + F.col("_size.us")))
            .drop("_us", "_size"))


def all_window_counts(class_recs: DataFrame, sizes: tuple[str, ...] = tuple(WINDOW_SIZES),
                      with_language: bool = True) -> DataFrame:
    """Counts at every size in one job: hourly counts, summed into the larger windows.

    Columns: ``window_size, window_start, window_end, server_name, [language,]
    type, user_type, n``.
    """
    return _labelled(rolled_up(hourly_counts(class_recs), GROUP_KEYS, ["n"], sizes), None, with_language)


def happened_and_sent_counts(class_recs: DataFrame) -> DataFrame:
    """Windowed counts by the time a change happened, next to those by the time it was sent.

    ``class_recs`` carry ``ts`` (sent) and ``event_dt`` (happened). A change
    whose ``event_dt`` is no ISO 8601 time with a zone counts as sent only.
    Columns: ``window_size, window_start, window_end, server_name, type,
    user_type, n_happened, n_sent``.
    """
    def at(ts: Column, happened: int) -> Column:
        return F.struct(ts.alias("ts"), F.lit(happened).alias("n_happened"), F.lit(1 - happened).alias("n_sent"))

    times = F.array(at(iso_time(F.col("event_dt")), 1), at(F.col("ts"), 0))
    hourly = (class_recs.select(*GROUP_KEYS, F.inline(times)).where(F.col("ts").isNotNull())
              .groupBy(window_start(F.col("ts"), HOUR_SECONDS).alias("window_start"), *GROUP_KEYS)
              .agg(F.sum("n_happened").alias("n_happened"), F.sum("n_sent").alias("n_sent")))
    return (rolled_up(hourly, GROUP_KEYS, ["n_happened", "n_sent"])
            .select("window_size", "window_start", "window_end", "server_name", "type",
                    user_type(F.col("bot")).alias("user_type"), "n_happened", "n_sent"))


def active_editors(class_recs: DataFrame) -> DataFrame:
    """Exact number of different users who edited each host per window, bots and humans apart.

    ``class_recs`` carry ``user_name``; records without one are left out.
    Repeated edits of a user fall together per hour before they are spread
    over the window sizes. Columns: ``window_size, window_start, window_end,
    server_name, user_type, n_users``.
    """
    edits = class_recs.where((F.col("type") == "edit") & F.col("user_name").isNotNull())
    hourly = edits.select(window_start(F.col("ts"), HOUR_SECONDS).alias("window_start"),
                          "server_name", "bot", "user_name").distinct()
    return (with_sizes(hourly, F.col("window_start"))
            .groupBy("window_size", "window_start", "window_end", "server_name",
                     user_type(F.col("bot")).alias("user_type"))
            .agg(F.count_distinct("user_name").alias("n_users")))


def activity_against_usual(class_recs: DataFrame, hours: int = 168) -> DataFrame:
    """Each host's hourly activity next to its average over the ``hours`` before, to find unusual hours.

    Hours without records count as 0 in the average. ``usual`` is null until a
    host has been known for that long, and ``times_usual`` also where nothing
    happened before. The window runs over hourly counts, so a busy host costs
    it one row per hour. Columns: ``server_name, hour_start, n, usual,
    times_usual``.
    """
    hourly = (class_recs.groupBy("server_name", window_start(F.col("ts"), HOUR_SECONDS).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first")))
    host = Window.partitionBy("server_name").orderBy(F.unix_seconds("hour_start"))
    before = F.coalesce(F.sum("n").over(host.rangeBetween(-hours * HOUR_SECONDS, -HOUR_SECONDS)), F.lit(0))
    known = F.unix_micros("hour_start") - F.unix_micros(F.first("first").over(host)) >= hours * HOUR_SECONDS * 1_000_000
    compared = hourly.select("server_name", "hour_start", "n", F.when(known, before / F.lit(float(hours))).alias("usual"))
    return compared.withColumn("times_usual", F.when(F.col("usual") > 0, F.col("n") / F.col("usual")))


def activity_by_language(class_recs: DataFrame, size: str = "24 hours") -> DataFrame:
    """Class counts per window and language label, summed over hosts sharing the label."""
    seconds = WINDOW_SIZES[size]
    return (class_recs
            .withColumn("language", host_language(F.col("server_name")))
            .where(F.col("language").isNotNull())
            .groupBy(window_start(F.col("ts"), seconds).alias("window_start"), "language", "type", "bot")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("window_start", "language", "type", user_type(F.col("bot")).alias("user_type"), "n"))


def bot_share_per_host(class_recs: DataFrame) -> DataFrame:
    """Per host, the four class counts over all time and the share of edits made by bots."""
    def count_class(t: str, b: bool) -> Column:
        return F.count_if((F.col("type") == t) & (F.col("bot") == F.lit(b)))

    counts = class_recs.groupBy("server_name").agg(
        count_class("new", True).alias("new_bot"),
        count_class("new", False).alias("new_human"),
        count_class("edit", True).alias("edit_bot"),
        count_class("edit", False).alias("edit_human"),
    )
    edits = F.col("edit_bot") + F.col("edit_human")
    return counts.withColumn(
        "bot_edit_share",
        F.when(edits > 0, F.col("edit_bot").cast("double") / edits.cast("double")),
    )


def busiest_hour_per_host(class_recs: DataFrame) -> DataFrame:
    """Per host, the hour with the most class records; ties go to the earliest hour.

    Both steps are plain aggregations: the pick per host is a ``max`` over
    ``(n, -start)``, which Spark combines map-side, so a host with very many
    hours never lands whole in one task.
    """
    per_hour = (class_recs
                .groupBy("server_name", window_start(F.col("ts"), HOUR_SECONDS).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("n")))
    best = per_hour.groupBy("server_name").agg(
        F.max(F.struct(F.col("n"), (-F.unix_micros("window_start")).alias("neg_start"))).alias("best"))
    return best.select(
        "server_name",
        F.timestamp_micros(-F.col("best.neg_start")).alias("window_start"),
        F.col("best.n").alias("n"),
    )
