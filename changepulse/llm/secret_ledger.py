"""Secret scans that read each distinct text once: a ledger of scanned contents.

Every version of a file is addressed by the hash of its content. The ledger
remembers which rules have scanned which content and what they found; a scan
reads only contents and rules that are new, and joins the findings back to
all files that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changepulse.sources.workspace import stage

LEDGER_SCHEMA = ("blob binary, rules array<string>, "
                 "spans array<struct<rule: string, kind: string, start: int, end: int>>")


@dataclass(frozen=True)
class Rule:
    """A secret pattern. Matches whose ``group`` is shorter than ``min_length`` are no secrets."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key runs from its BEGIN line through its END line, whatever joins the lines (line ends, escaped ones, quotes,
# headers of encrypted keys). A key without an END line runs as far as its characters do. All loops are possessive, so
# long texts cost one pass and no stack.
_KEY = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = r"(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): [^\n\\]*+|[\s\"'+]|\\++[nrt/]?)*+"
PRIVATE_KEY = (
    f"-----BEGIN {_KEY}(?:"
    r"(?:[^A-Za-z0-9+/-]++|[A-Za-z0-9+/]{1,15}+(?![A-Za-z0-9+/])|-(?!----))*+[A-Za-z0-9+/]{16}"
    rf"[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY}"
    rf"|{_KEY_HEADERS}[A-Za-z0-9+/]{{16}}[A-Za-z0-9+/=\s\"'\\]*+"
    r"|[A-Za-z0-9+/=\s]*+)")

# A signed web token starts where no token character stands before it, or right behind an escaped one (%3D, \\n). So
# a long run of token characters is read once and not from each of its places.
SIGNED_TOKEN = (r"eyJ(?:(?<![A-Za-z0-9_-]eyJ)|(?<=%[0-9A-Fa-f]{2}eyJ)|(?<=\\[nrt]eyJ))"
                r"[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+")

# Assignments of passwords and tokens, cloud access keys, long hexadecimal strings, and, beyond those, private
# key blocks, signed web tokens and access tokens of code hosts.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private", PRIVATE_KEY, 40, version=2),
    Rule("signed", SIGNED_TOKEN, 36, version=2),
    Rule("host", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Code-point spans of a rule's matches, leftmost first and never overlapping.

    The text between two matches is what a split leaves, so the lengths of
    gaps and matches add up to the positions. Texts without a match, nearly
    all of them, stop after the first search.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    rows = F.zip_with(F.zip_with(gaps, matches, lambda gap, found: F.struct(F.length(gap).alias("gap"),
                                                                            F.length(found).alias("size"))),
                      secrets, lambda row, secret: F.struct(row.gap, row.size, F.length(secret).alias("secret")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,secret:int>>)").alias("spans"))
    added = F.aggregate(
        F.filter(rows, lambda row: row.size.isNotNull()), start,
        lambda done, row: F.struct(
            (done.at + row.gap + row.size).alias("at"),
            F.concat(done.spans, F.array(F.struct((done.at + row.gap).alias("start"),
                                                  (done.at + row.gap + row.size).alias("end"),
                                                  row.secret.alias("secret")))).alias("spans")),
        lambda done: done.spans)
    long_enough = F.filter(added, lambda span: span.secret >= rule.min_length)
    named = F.transform(long_enough, lambda span: F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"),
                                                           span.start.alias("start"), span.end.alias("end")))
    return F.when(text.rlike(rule.pattern), named).otherwise(F.array())


def read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """The ledger in folder ``ledger``, a row per scan of a content; empty before the first scan."""
    spark = docs.sparkSession
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Scan what is new in ``docs`` and append it to the ledger.

    Copies of a text meet in their task first and once more by hash, so each
    content is scanned once. Contents known to the ledger are scanned only by
    the rules, or versions of rules, that have not seen them yet.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    blobs = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
             .groupBy(F.unhex(F.sha2("_text", 256)).alias("blob")).agg(F.first("_text").alias("_text")))
    known = read_ledger(docs, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("_known"))
    fresh = (blobs.join(known, "blob", "left")
             .withColumn("rules", F.array_except(names, F.coalesce("_known", F.array().cast("array<string>"))))
             .where(F.size("rules") > 0))
    spans = [F.when(F.array_contains("rules", rule.name), rule_spans(F.col("_text"), rule)).otherwise(F.array())
             for rule in rules]
    fresh.select("blob", "rules", F.concat(*spans).alias("spans")).write.mode("append").parquet(ledger)


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text",
         into: str = "secrets") -> DataFrame:
    """Add the array column ``into``: ``kind, start, end`` of every secret in the whole text.

    Positions are code points, the end is exclusive, and spans are sorted by
    start, then by the order of ``rules``. A null text counts as empty and
    holds none. ``ledger`` is a folder that all executors reach; it may hold
    earlier scans. Every row of ``docs`` stays with its columns, except a
    column named like ``into``.
    """
    update_ledger(docs, ledger, rules, text)
    names = [rule.name for rule in rules]
    rank = F.array_position(F.array(*[F.lit(name) for name in names]), F.col("span.rule"))
    found = (read_ledger(docs, ledger).where(F.size("spans") > 0)
             .select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin(names))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
                 F.col("span.start").alias("start"), rank.alias("rank"), F.col("span.end").alias("end"),
                 F.col("span.kind").alias("kind")))).alias("_found")))
    # Written out, the findings join as a plain table, and Spark can split a content that very many files share.
    found = stage(found.withColumnRenamed("blob", "_found_blob"))
    spans = F.transform(F.coalesce("_found", F.array()), lambda s: F.struct(s.kind, s.start, s.end))
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    return (docs.drop(into).withColumn("_blob", blob).join(found, F.col("_blob") == F.col("_found_blob"), "left")
            .withColumn(into, spans).drop("_blob", "_found_blob", "_found"))


def mask(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done.at, span.end).alias("at"),
        F.when(span.start >= done.at, F.concat(done.parts, F.array(
            F.substring(text, done.at + 1, span.start - done.at), F.lit(mark)))).otherwise(done.parts).alias("parts")))
    cut = F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
