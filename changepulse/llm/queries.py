"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changepulse.llm import (decontamination, packing, quality_classifier, quality_rules, secret_ledger, sharding,
                             simhash, source_divergence, token_counts, url_filter)
from changepulse.sources.tables import table_path
from changepulse.sources.workspace import new_run_folder

HELD_OUT_REMAINDER = 2
MIN_QUALITY = 0.7
BASE_KINDS = ("assign", "access", "hex")
SHARDS = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes the base rules and the boosted trees, with the counts behind it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    trees = quality_rules.fit_rules(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.judge(docs, trees).select(
        "doc_id", *[f"verdict.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "score")])


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of each document under a unigram vocabulary."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, token_counts.read_pieces()).select("doc_id", "counts.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its word edits and place."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.with_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    windows = packing.token_windows(docs, packing.read_ranks())
    windows = windows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(windows, packing.group_count(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the common kinds, a digest of their places, and all places."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_ledger.scan(docs, new_run_folder(spark, "secret-ledger")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "judged.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document of its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from a classifier that never saw the held-out documents' labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER
    known = _table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_classifier.score(docs, quality_classifier.fit_classifier(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle with equal row counts."""
    whole = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_word_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their use of words, and by which words."""
    return source_divergence.source_differences(_table(spark, tables_dir, "documents"))
