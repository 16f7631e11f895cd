"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``. :func:`run` writes
what a stage returns as Parquet and reads it back as the next stage's
documents, so a lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.llm import decontamination, packing, quality_rules, secret_ledger, simhash
from changepulse.sources.tables import table_path
from changepulse.sources.workspace import new_run_folder, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the boosted trees."""
    trees = quality_rules.fit_rules(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return quality_rules.judge(docs, trees, into="_verdict").where("_verdict.kept").drop("_verdict")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Different texts under one id are different documents; of repeated rows
    with the same id and text a single row stays. Documents without an id rank
    behind all others.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"),
                                             F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")))
    chosen = simhash.near_duplicates(keyed, key="_key").where("_key = component_id").select("_key").distinct()
    return keyed.join(chosen, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.with_leaks(docs, benchmark, into="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secret_ledger.scan(docs, new_run_folder(spark, "secret-ledger"), into="_secrets")
    masked = found.withColumn("text", secret_ledger.mask(F.col("text"), F.col("_secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    windows = packing.token_windows(docs.select("doc_id", "text"), packing.read_ranks())
    return packing.pack(windows, packing.group_count(docs))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the packed token windows."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_tables():
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
