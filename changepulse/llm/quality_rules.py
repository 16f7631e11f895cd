"""Rule-like quality filter: boosted trees over statistics of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from changepulse.llm import boosted_trees
from changepulse.llm.text_hashes import (LINE_END, WHITE_SPACE, byte_set, count_bytes, mixed, pieces, repeats, runs,
                                         slices, text_bytes)

CHARACTER_STARTS = ~byte_set(bytes(range(0x80, 0xC0)))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits",
          "n_stops", "n_marks")

# Features of the trees, each with the direction in which it may move the score (0: free).
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "upper_share": -1, "digit_share": 0, "stop_share": 0, "mark_share": 0, "line_words": 0}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of :data:`COUNTS` for each text; a null text counts as empty.

    Words are runs of anything but ASCII white space. ``word_chars`` counts
    code points. ``n_dup_lines`` counts lines that hold a word and equal an
    earlier line of the text; ``n_repeat_words`` counts the words that lie in
    a window of three words found twice or more in the text.
    """
    data, offsets = text_bytes(texts)
    words, lines = pieces(data, offsets, WHITE_SPACE), pieces(data, offsets, LINE_END)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owners = lines.owners()[worded]
    _, earlier = repeats(mixed(lines.hashes[worded] + owners.astype(np.uint64)))
    windows, firsts = runs(words, 3)
    again, _ = repeats(mixed(windows + words.owners()[firsts].astype(np.uint64)))
    covered = np.zeros(len(words.hashes), bool)
    for k in range(3):
        covered[firsts[again] + k] = True
    n = len(texts)
    return {
        "n_words": words.counts(),
        "word_chars": count_bytes(data, offsets, CHARACTER_STARTS & ~WHITE_SPACE),
        "n_symbols": count_bytes(data, offsets, byte_set(b"#*$%&|<>")),
        "n_lines": np.bincount(owners, minlength=n),
        "n_dup_lines": np.bincount(owners[earlier], minlength=n),
        "n_repeat_words": np.bincount(words.owners()[covered], minlength=n),
        "n_upper": count_bytes(data, offsets, byte_set(bytes(range(65, 91)))),
        "n_digits": count_bytes(data, offsets, byte_set(b"0123456789")),
        "n_stops": count_bytes(data, offsets, byte_set(b".")),
        "n_marks": count_bytes(data, offsets, byte_set(b"!?")),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of :data:`FEATURES` for each document."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_digits"] / chars, c["n_stops"] / words,
                     c["n_marks"] / words, words / lines], axis=1)


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics",
                    trees: boosted_trees.Trees | None = None) -> DataFrame:
    """Add the struct column ``into``: the counts of :func:`count_statistics` and the trees' ``score`` (or null)."""
    @F.arrow_udf(StructType([*[StructField(c, LongType()) for c in COUNTS], StructField("score", DoubleType())]))
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [count_statistics(part) for part in slices(texts)]
        counts = {c: np.concatenate([p[c] for p in parts]) if parts else np.zeros(0, np.int64) for c in COUNTS}
        score = [None] * len(texts) if trees is None else trees.probability(feature_matrix(counts))
        return pa.StructArray.from_arrays([*[pa.array(counts[c], pa.int64()) for c in COUNTS],
                                           pa.array(score, pa.float64())], [*COUNTS, "score"])

    return docs.withColumn(into, statistics(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``text, label`` of at most ``size`` labelled documents, chosen by a hash of their key.

    Only the sampled keys, ``size`` at most, are broadcast. Of several texts
    under one key the first in order counts. Null keys and null labels teach
    nothing and are left out.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_key"), "_key", "label").limit(size))
    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "_key").groupBy("_key", "label").agg(F.min("text").alias("text")).select("text", "label"))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_size: int = 20_000,
              text: str = "text", key: str = "doc_id") -> boosted_trees.Trees | None:
    """Fit the trees on at most ``sample_size`` labelled documents.

    Only their counts reach the driver. Without documents of both labels
    there is nothing to learn and the result is None.
    """
    sample = with_statistics(labelled_sample(docs, labels, label, sample_size, text, key))
    rows = sample.select("statistics.*", "label").toPandas().sort_values([*COUNTS, "label"])
    if rows["label"].nunique() < 2:
        return None
    return boosted_trees.fit(feature_matrix(rows), rows["label"].to_numpy(float), tuple(FEATURES.values()))


def judge(docs: DataFrame, trees: boosted_trees.Trees | None, min_score: float = 0.5, text: str = "text",
          into: str = "verdict") -> DataFrame:
    """Add the struct column ``into``: the counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated windows. It is kept if it passes them and
    the trees give it ``min_score`` or more. Without trees the score is null
    and the base rules alone decide. Null and empty texts fail; every row of
    ``docs`` stays, repeated ones too, with all its columns (a column named
    like ``into`` is replaced).
    """
    found = with_statistics(docs, text, into, trees)
    words, repeated = F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
    found = found.withColumn(into, F.col(into).withField("base_failed", failed))
    passed = ~F.col(f"{into}.base_failed") & F.coalesce(F.col(f"{into}.score") >= min_score, F.lit(True))
    return found.withColumn(into, F.col(into).withField("kept", passed))
