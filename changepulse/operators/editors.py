"""Who edits where and when: shared editors, the most active users of any period, editing sessions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changepulse.operators.activity import HOUR_SECONDS, WINDOW_SIZES, window_start, with_sizes
from changepulse.operators.rankings import DEFAULT_TOP, top_k_per_group

# A user enters an hour's summary with at least one of this many edits of the hour.
SUMMARY_SHARE = 2000


def shared_editors(edits: DataFrame) -> DataFrame:
    """``host_a, host_b, n_shared, n_either`` for each two hosts that a user edited both of.

    ``edits`` has ``server_name`` and ``user_name``; rows without one of them
    are left out. Users of exactly the same hosts are counted together before
    their hosts are paired, so a host set gives its pairs once, not per user.
    """
    known = edits.select("server_name", "user_name").dropna().distinct()
    hosts = known.groupBy("user_name").agg(F.sort_array(F.collect_set("server_name")).alias("hosts"))
    sets = hosts.where(F.size("hosts") > 1).groupBy("hosts").agg(F.count("*").alias("n"))
    pairs = (sets.select("n", "hosts", F.posexplode("hosts").alias("at", "host_a"))
             .select("n", "host_a", F.explode(F.slice("hosts", F.col("at") + 2, F.size("hosts"))).alias("host_b"))
             .groupBy("host_a", "host_b").agg(F.sum("n").alias("n_shared")))
    users = known.groupBy("server_name").agg(F.count("*").alias("users"))
    both = (pairs.join(users.select(F.col("server_name").alias("host_a"), F.col("users").alias("users_a")), "host_a")
            .join(users.select(F.col("server_name").alias("host_b"), F.col("users").alias("users_b")), "host_b"))
    return both.select("host_a", "host_b", "n_shared", (F.col("users_a") + F.col("users_b") - F.col("n_shared")).alias("n_either"))


def hourly_user_summary(edits: DataFrame, k: int = DEFAULT_TOP, share: int = SUMMARY_SHARE) -> DataFrame:
    """``hour, user_name, n``: exact edit counts of the users who matter in each hour of ``edits`` (``ts, user_name``).

    These are the ``k`` most active users and everyone with at least one in
    ``share`` of the hour's edits: at most ``share + k`` rows an hour, however
    many users there are.
    """
    counts = (edits.where(F.col("user_name").isNotNull())
              .groupBy(window_start(F.col("ts"), HOUR_SECONDS).alias("hour"), "user_name").agg(F.count("*").alias("n")))
    totals = counts.groupBy("hour").agg(F.sum("n").alias("total"))
    heavy = counts.join(totals, "hour").where(F.col("n") * share >= F.col("total"))
    leaders = top_k_per_group(counts, ["hour"], ["user_name"], k, "n", ())
    return heavy.select("hour", "user_name", "n").unionByName(leaders.select("hour", "user_name", "n")).distinct()


def summary_windows(summary: DataFrame) -> DataFrame:
    """``period_start, period_end`` of every window of the four sizes that the summary has an hour of."""
    return (with_sizes(summary.select("hour").distinct(), F.col("hour"))
            .select(F.col("window_start").alias("period_start"), F.col("window_end").alias("period_end")).distinct())


def top_users_of(summary: DataFrame, periods: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """``period_start, period_end, rank, user_name, n_est``: the ``k`` most active users of each period.

    ``periods`` lie between full hours, start included and end not. A count
    misses only hours in which the user made less than one in
    ``SUMMARY_SHARE`` of the edits, so it is too small by at most that share of
    the period's edits, and never too large.
    """
    hours = F.sequence("period_start", F.col("period_end") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    counts = (periods.where("period_start < period_end").distinct().withColumn("hour", F.explode(hours)).join(summary, "hour")
              .groupBy("period_start", "period_end", "user_name").agg(F.sum("n").alias("n_est")))
    order = Window.partitionBy("period_start", "period_end").orderBy(F.desc("n_est"), "user_name")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("period_start", "period_end", "rank", "user_name", "n_est"))


def editing_sessions(edits: DataFrame, pause_seconds: int = HOUR_SECONDS) -> DataFrame:
    """The stretches in which a user keeps editing, with pauses of at most ``pause_seconds``.

    ``edits`` has ``ts``, ``user_name`` and ``host``; edits without a user are
    left out, a null host counts as none. Edits in one slot of ``pause_seconds``
    always belong together, so they are summed up first: the step that orders
    a user's edits sees one row per slot, however many edits a bot makes.
    Columns: ``user_name, session_start, session_end, n_edits, n_hosts``.
    """
    pause = pause_seconds * 1_000_000
    slots = (edits.where(F.col("user_name").isNotNull())
             .groupBy("user_name", F.floor(F.unix_micros("ts") / F.lit(pause)).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"), F.collect_set("host").alias("hosts")))
    user = Window.partitionBy("user_name").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user))
    numbered = (slots.withColumn("opens", (gap > pause).cast("int"))
                .withColumn("session", F.coalesce(F.sum("opens").over(user), F.lit(0))))
    hosts = numbered.select("user_name", "session", "first", "last", "n", F.posexplode_outer("hosts").alias("at", "host"))
    return (hosts.groupBy("user_name", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("n_edits"),
                 F.count_distinct("host").alias("n_hosts"))
            .drop("session"))


def editor_retention(edits: DataFrame) -> DataFrame:
    """``cohort_start, week_start, n_users``: how many of the users who began in one week edited in each week.

    ``edits`` has ``ts`` and ``user_name``; edits without a user are left out.
    A user is shuffled once, with the set of their weeks.
    """
    week = window_start(F.col("ts"), WINDOW_SIZES["7 days"])
    users = edits.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.collect_set(week).alias("weeks"))
    return (users.select(F.array_min("weeks").alias("cohort_start"), F.explode("weeks").alias("week_start"))
            .groupBy("cohort_start", "week_start").agg(F.count("*").alias("n_users")))
