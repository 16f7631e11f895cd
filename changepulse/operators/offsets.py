"""Consumer-group positions: where a stopped job resumes and what it still has to read.

A commit is a group's position from its ``committed_at`` until the next one.
The latest commit per group and partition is the resume position; commits at
the same instant resolve to the larger offset, and identical rows are one
commit. A partition a group never committed is read from offset 0. Offsets
are per partition and never compared across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.operators.positions import from_positions
from changepulse.sources.workspace import stage

def resume_positions(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """``group_id, partition, resume_offset`` of every committed (group, partition)."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    latest = (commits
              .groupBy("group_id", "partition")
              .agg(F.max(F.struct("committed_at", "committed_offset")).alias("latest")))
    return latest.select("group_id", "partition", F.col("latest.committed_offset").alias("resume_offset"))


def split_at_positions(records: DataFrame, commits: DataFrame, group_id: str) -> tuple[DataFrame, DataFrame]:
    """Records a group has done (offset below its position) and those still pending."""
    positions = resume_positions(commits, group_id).withColumnRenamed("resume_offset", "next_offset")
    pending = from_positions(positions)
    return records.where(~pending), records.where(pending)


# Offsets per bucket when counting pending records: whole buckets are counted
# from a small table, only each group's boundary bucket is read record by record.
PENDING_BUCKET = 1 << 20


def pending_after_stop(records: DataFrame, commits: DataFrame, bucket_rows: int = PENDING_BUCKET) -> DataFrame:
    """Per group and topic partition: ``resume_offset``, ``log_end`` and ``pending`` records.

    One row per group named in the commits and partition present in the
    records. The list of groups enters as a scalar subquery, so the partition
    statistics are paired with the groups without a join. Records are counted
    per (partition, offset bucket); buckets wholly past a resume position are
    summed from that small table, and only the bucket holding the position is
    matched record by record.
    """
    groups = commits.select(F.sort_array(F.collect_set("group_id"))).scalar()
    bucket = F.floor(F.col("offset") / F.lit(bucket_rows))
    offsets = records.select("partition", "offset").withColumn("bucket", bucket)
    per_bucket = stage(offsets.groupBy("partition", "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.max("offset").alias("top")))
    logs = per_bucket.groupBy("partition").agg((F.max("top") + 1).alias("log_end"))
    pairs = (logs.select("partition", "log_end", F.explode(groups).alias("group_id"))
             .join(resume_positions(commits), ["group_id", "partition"], "left")
             .withColumn("resume_offset", F.coalesce(F.col("resume_offset"), F.lit(0).cast("bigint")))
             .withColumn("resume_bucket", F.floor(F.col("resume_offset") / F.lit(bucket_rows))))
    whole = (per_bucket.join(pairs.select("group_id", "partition", "resume_bucket"), "partition")
             .where(F.col("bucket") > F.col("resume_bucket"))
             .groupBy("group_id", "partition").agg(F.sum("rows").alias("whole")))
    edge = pairs.select("group_id", "partition", F.col("resume_bucket").alias("bucket"), "resume_offset")
    boundary = (offsets.join(edge, ["partition", "bucket"])
                .where(F.col("offset") >= F.col("resume_offset"))
                .groupBy("group_id", "partition").agg(F.count(F.lit(1)).alias("edge")))
    return (pairs.join(whole, ["group_id", "partition"], "left")
            .join(boundary, ["group_id", "partition"], "left")
            .select("group_id", "partition", "resume_offset", "log_end",
                    (F.coalesce(F.col("whole"), F.lit(0)) + F.coalesce(F.col("edge"), F.lit(0))).alias("pending")))
