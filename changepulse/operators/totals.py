"""Global action totals and the producer's statistics report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.operators.rankings import DEFAULT_TOP, top_k_per_group

TOTAL_COLUMNS = ("new_bot", "new_human", "edit_bot", "edit_human")

# Report labels of the four totals, in report order.
ACTION_LABELS = (
    ("new_bot", "new pages by bots"),
    ("new_human", "new pages by human"),
    ("edit_bot", "pages edited by bot"),
    ("edit_human", "pages edited by human"),
)


def _class_count(change_type: str, bot: bool):
    return F.count_if((F.col("type") == F.lit(change_type)) & (F.col("bot") == F.lit(bot)))


def action_totals(changes: DataFrame) -> DataFrame:
    """One row of four counts; each is 0 when nothing matches, also on empty input."""
    return changes.agg(
        _class_count("new", True).alias("new_bot"),
        _class_count("new", False).alias("new_human"),
        _class_count("edit", True).alias("edit_bot"),
        _class_count("edit", False).alias("edit_human"),
    )


def activity_summary(changes: DataFrame) -> DataFrame:
    """Totals, edits per user and edits per host in one aggregation.

    The three groupings share one scan and one shuffle (grouping sets).
    ``gid`` is Spark's grouping id over ``(user_name, server_name)``: 1 for the
    per-user rows, 2 for the per-host rows and 3 for the grand total.
    """
    is_edit = F.col("type") == F.lit("edit")
    return (changes
            .groupingSets([["user_name"], ["server_name"], []], "user_name", "server_name")
            .agg(
                F.grouping_id().alias("gid"),
                F.count_if(is_edit).alias("n_edits"),
                F.min(F.when(is_edit, F.col("seq"))).alias("first_seq"),
                _class_count("new", True).alias("new_bot"),
                _class_count("new", False).alias("new_human"),
                _class_count("edit", True).alias("edit_bot"),
                _class_count("edit", False).alias("edit_human"),
            ))


def statistics_report(changes: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The producer's report: ``section, position, label, n``.

    Section ``actions`` holds the four totals in fixed order, ``users`` the top
    ``k`` users by edits and ``wikis`` the top ``k`` hosts, ties to the earlier
    first edit. Null users and hosts are left out of the rankings.

    The whole report is one plan over one scan: a grouping-sets aggregate, a
    top-k per section (the grand-total row is alone in its section) and a fold
    of the four totals into report rows. Four zero rows merged in at the end
    keep the totals present when the input is empty.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    summary = activity_summary(changes)
    section = (F.when(F.col("gid") == 1, F.lit("users"))
               .when(F.col("gid") == 2, F.lit("wikis"))
               .otherwise(F.lit("actions")))
    label = (F.when(F.col("gid") == 1, F.col("user_name"))
             .when(F.col("gid") == 2, F.col("server_name"))
             .otherwise(F.lit("")))
    named = (summary.select(section.alias("section"), label.alias("label"), "n_edits", "first_seq", *TOTAL_COLUMNS)
             .where((F.col("section") == "actions") | (F.col("label").isNotNull() & (F.col("n_edits") > 0))))
    if k == 0:
        ranked = named.where(F.col("section") == "actions").withColumn("rank", F.lit(1))
    else:
        ranked = top_k_per_group(named, ["section"], ["label"], k)
    action_rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(text).alias("label"), F.col(col).alias("n"))
        for i, (col, text) in enumerate(ACTION_LABELS)])
    ranking_row = F.array(F.struct(F.col("rank").cast("int").alias("position"), F.col("label").alias("label"),
                                   F.col("n_edits").alias("n")))
    rows = ranked.select("section", F.explode(
        F.when(F.col("section") == "actions", action_rows).otherwise(ranking_row)).alias("r")
    ).select("section", "r.position", "r.label", "r.n")
    zeros = changes.sparkSession.createDataFrame(
        [("actions", i + 1, text, 0) for i, (_, text) in enumerate(ACTION_LABELS)],
        "section STRING, position INT, label STRING, n BIGINT")
    return (rows.unionByName(zeros)
            .groupBy("section", "position")
            .agg(F.max("label").alias("label"), F.max("n").alias("n")))
