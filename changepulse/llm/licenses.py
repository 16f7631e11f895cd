"""Licence of every file: by its own notice, else by the nearest licence file above it."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changepulse.llm.license_texts import NOTICES
from changepulse.sources.workspace import stage

LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
# Possessive, so that a long chain of joined words takes no stack.
TERM = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+"
BETWEEN_TERMS = r"(?:[^a-z0-9.-]|(?<![a-z0-9])[.-]|[.-](?![a-z0-9]))++"
MIN_COSINE = 0.75

# Every template holds one of these, and long ones hold many.
LICENSE_WORDS = r"licen[sc]|copyright|permission|redistribut|warrant|(?<![a-z0-9])cc by|(?<![a-z0-9])mozilla public"
CHARACTERS_PER_WORD = 300


def template_weights(notices: dict[str, list[str]]) -> tuple[dict[tuple[str, int], dict[str, tuple[float, int]]], float]:
    """TF-IDF weight and count of each term of each template, and the weight of a term that no template has."""
    terms = {(name, k): Counter(re.findall(TERM, text.lower())) for name, texts in notices.items() for k, text in enumerate(texts)}
    spread = Counter(term for found in terms.values() for term in found)
    idf = {term: math.log((1 + len(terms)) / (1 + n)) + 1 for term, n in spread.items()}
    return ({key: {term: (n * idf[term], n) for term, n in found.items()} for key, found in terms.items()},
            math.log(1 + len(terms)) + 1)


def similar_notices(lines: DataFrame, notices: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """``line, license, cosine``: the licence with the template most like each distinct passage, where the cosine suffices.

    ``lines`` holds the passage in ``text`` and its hash in ``line``, so no term carries its passage along. Of equally similar
    licences the first by name wins.
    """
    vectors, unknown = template_weights(notices)
    rows = []
    for (name, number), terms in vectors.items():
        norm = math.sqrt(sum(weight**2 for weight, _ in terms.values()))
        rows += [(term, weight / count, name, number, weight / norm) for term, (weight, count) in terms.items()]
    known = F.broadcast(lines.sparkSession.createDataFrame(  # a row per term of a template
        rows, "term string, idf double, license string, number int, share double"))
    terms = (lines.dropDuplicates(["line"])
             .select(F.explode(F.split("text", BETWEEN_TERMS)).alias("term"), "line").where("term != ''")
             .groupBy("line", "term").agg(F.count("*").alias("n")))
    lengths = (terms.join(known.groupBy("term").agg(F.max("idf").alias("idf")), "term", "left").groupBy("line")
               .agg(F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(unknown)), 2))).alias("length")))
    dots = (terms.join(known, "term").groupBy("line", "license", "number")
            .agg(F.sum(F.col("n") * F.col("idf") * F.col("share")).alias("dot")))
    cosine = F.round(F.col("dot") / F.col("length"), 6)
    return (dots.join(lengths, "line").select("line", "license", cosine.alias("cosine")).where(F.col("cosine") >= min_cosine)
            .groupBy("line").agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("_best"))
            .select("line", "_best.license", (-F.col("_best.distance")).alias("cosine")))


def passages(text: Column) -> Column:
    """The passages of a lower-cased text that may be notices.

    These are its lines, its blocks between empty lines, its blocks between
    lines without a word, and all of it, as far as they hold a word of
    licensing, and one in every 300 characters.
    """
    parts = F.concat(F.split(text, "\n"), F.split(text, r"\n(?:[^\S\n]*+\n)++"), F.split(text, r"\n(?:[^a-z0-9\n]*+\n)++"), F.array(text))
    found = F.filter(parts, lambda part: (F.size(F.split(part, LICENSE_WORDS)) - 1) * CHARACTERS_PER_WORD
                     >= F.greatest(F.length(part), F.lit(1)))
    return F.when(text.rlike(LICENSE_WORDS), F.array_distinct(found))


def own_licenses(files: DataFrame, notices: dict[str, list[str]] | None = None, path: str = "path", text: str = "text",
                 into: str = "notice", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Replace the text by the struct column ``into``: ``license`` and ``cosine`` of its clearest notice, or null.

    Lines, blocks of lines and the whole text are compared, so a name, a file
    header and a full licence text all count. Equal passages are compared
    once. Null and empty texts have no notice.
    """
    notices = notices or NOTICES
    content = F.xxhash64(path, text)
    lines = (files.select(content.alias("_content"), F.explode(passages(F.lower(text))).alias("text"))
             .withColumn("line", F.xxhash64("text")).dropDuplicates(["_content", "line"]))
    lines = stage(lines)  # the texts are searched once, not for each use of the passages
    best = (lines.drop("text").join(similar_notices(lines, notices, min_cosine), "line").groupBy("_content")
            .agg(F.min(F.struct((-F.col("cosine")).alias("distance"), "license")).alias("_best")))
    found = F.when(F.col("_best").isNotNull(), F.struct(F.col("_best.license").alias("license"),
                                                        (-F.col("_best.distance")).alias("cosine")))
    return (files.withColumn("_content", content).drop(text).join(best, "_content", "left")
            .withColumn(into, found).drop("_content", "_best"))


def directory(path: Column) -> Column:
    """The folder part of a path without its closing slash; empty at the top."""
    return F.regexp_replace(F.regexp_replace(path, "[^/]*$", ""), "/$", "")


def license_scan(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, list[str]] | None = None,
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Replace the text by ``license``, ``cosine`` and ``license_from``: ``notice``, ``directory`` or null.

    A file without a notice of its own takes the licence of the nearest
    folder above it that holds a licence file with a notice; of several such
    files in a folder the clearest counts. The search runs once per folder,
    not per file. Files with a null path have only their own notice. Other
    columns stay; columns with the names of the result are replaced.
    """
    taken = ("license", "cosine", "license_from")
    files = own_licenses(files.drop(*taken), notices, path, text, "_own", min_cosine).withColumn(
        "_folder", directory(F.col(path)))
    granted = (files.where(F.col(path).rlike(LICENSE_FILE) & F.col("_own").isNotNull())
               .groupBy(F.col("_folder").alias("_above"))
               .agg(F.min(F.struct((-F.col("_own.cosine")).alias("distance"), F.col("_own.license").alias("license")))
                    .alias("_granted")))
    parts = F.split("_folder", "/")
    levels = F.when(F.col("_folder") == "", F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.size(parts)))
    above = (files.where("_folder is not null").select("_folder").distinct()
             .select("_folder", F.explode(levels).alias("_level"))
             .withColumn("_above", F.array_join(F.slice(parts, F.lit(1), F.col("_level")), "/")))
    inherited = (above.join(granted, "_above").groupBy("_folder")
                 .agg(F.max_by("_granted", "_level").alias("_granted")))
    source = F.when(F.col("_own").isNotNull(), "notice").when(F.col("_granted").isNotNull(), "directory")
    return (files.join(inherited, "_folder", "left")
            .withColumn("license", F.coalesce("_own.license", "_granted.license"))
            .withColumn("cosine", F.coalesce(F.col("_own.cosine"), -F.col("_granted.distance")))
            .withColumn("license_from", source).drop("_folder", "_own", "_granted"))
