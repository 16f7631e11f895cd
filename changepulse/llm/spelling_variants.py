"""Spelling variants: words one typing error apart, each led back to its common form.

Two words are a single edit apart exactly when their common prefix and common
suffix together reach the longer word's length less one. Words are laid out as
rows of padded code-point matrices, and blocks of such rows are compared whole.
One of the two common parts always covers half the longer word, so only words
that share their first or their last half meet in a block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changepulse.sources.workspace import drop_staged, stage

# Latin letters: those of ASCII (lower-cased before the search) and those of the Latin-1 block with its two signs.
LETTERS = "a-zÀ-ÿ"
PART_CHARACTERS = 1 << 20
DISTINCT_WORDS = 200_000
TILE_CHARACTERS = 1 << 15
TILE_CELLS = 1 << 22
MIN_LENGTH, MIN_COUNT, MIN_RATIO = 6, 5, 5


def words_of(text: str) -> Iterator[list[str]]:
    """All runs of Latin letters of a text, with A-Z in lower case, in lists of bounded size."""
    word, gap = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
    text, low = text.encode().lower().decode(), 0
    while low < len(text):
        high = low + PART_CHARACTERS
        found = gap.search(text, high)
        high = found.start() if found else len(text)
        yield word.findall(text, low, high)
        low = high


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words of at least ``min_length`` characters that occur ``min_count`` times or more.

    Whole texts are read; null and empty ones have no words. Counts are summed
    in each task before they are shuffled.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            rows = [(word, n) for word, n in counts.items() if len(word) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()),
                                               pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for words in words_of(value.as_py()):
                    counts.update(words)
                    if len(counts) > DISTINCT_WORDS:
                        yield taken()
        yield taken()

    parts = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rows_of_codes(words: list[str], width: int) -> np.ndarray:
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def single_edits(left: list[str], right: list[str], longest: int, by_suffix: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words of ``left`` and ``right`` that are one edit apart.

    All words have ``longest`` characters or one less, and one word of each
    pair has ``longest``. Pairs that share the first half of their characters
    belong to the search by prefix, all others to the search by suffix, so the
    two searches together give each pair once.
    """
    first, second = _rows_of_codes(left, longest), _rows_of_codes(right, longest)
    first_short, second_short = (np.array([len(w) < longest for w in words], bool) for words in (left, right))

    def right_aligned(rows: np.ndarray, short: np.ndarray) -> np.ndarray:
        rows = rows.copy()
        rows[short] = np.roll(rows[short], 1, axis=1)
        return rows[:, ::-1]

    first_ends, second_ends = right_aligned(first, first_short), right_aligned(second, second_short)
    step = max(1, TILE_CELLS // max(1, len(right) * longest))
    for low in range(0, len(left), step):
        rows = slice(low, low + step)
        prefix = (first[rows, None] == second[None]).argmin(axis=2)
        suffix = (first_ends[rows, None] == second_ends[None]).argmin(axis=2)
        near = (prefix + suffix >= longest - 1) & ~(first_short[rows, None] & second_short[None])
        near &= (prefix < longest // 2) if by_suffix else (prefix >= longest // 2)
        i, j = np.nonzero(near)
        yield i + low, j


def _tile_result(words: list[str], counts: list[int], parts: list[int], longest: int, by_suffix: bool,
                 part: int, other: int) -> list[dict]:
    """For each word with near words in the tile: their number, and the commonest of them."""
    mine = [k for k, p in enumerate(parts) if p == part]
    theirs = mine if other == part else [k for k, p in enumerate(parts) if p == other]
    best: dict[int, tuple[int, tuple[int, str]]] = {}

    def add(k: int, near: int) -> None:
        number, chosen = best.get(k, (0, (1, "")))
        best[k] = number + 1, min(chosen, (-counts[near], words[near]))

    for left, right in single_edits([words[k] for k in mine], [words[k] for k in theirs], longest, by_suffix):
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            add(mine[i], theirs[j])
            if other != part:
                add(theirs[j], mine[i])
    return [{"word": words[k], "n_near": number, "near_n": -n, "near": near} for k, (number, (n, near)) in best.items()]


def near_words(words: DataFrame, tile_characters: int = TILE_CHARACTERS) -> DataFrame:
    """``word, n_near, near_n, near`` for words with a word one edit away; a word may have several rows.

    ``words`` holds distinct ``word`` with its count ``n``. Rows of one word
    cover different near words; ``near`` is the commonest of those (``near_n``
    times), the first in code-point order among equals. Words that share half
    their characters are dealt into blocks of about ``tile_characters``, and
    each pair of blocks is compared in a row of its own, so neither a common
    prefix nor a very long word gathers much in one place.
    """
    result = pa.list_(pa.struct([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]))

    @F.arrow_udf("array<struct<word: string, n_near: bigint, near_n: bigint, near: string>>")
    def compared(tiles: pa.Array) -> pa.Array:
        return pa.array([_tile_result([m["word"] for m in tile["members"]], [m["n"] for m in tile["members"]],
                                      [m["part"] for m in tile["members"]], tile["longest"], tile["by_suffix"],
                                      tile["pair"]["i"], tile["pair"]["j"])
                         for tile in (t.as_py() for t in tiles)], result)

    length = F.length("word")

    def shared(longest: Column, by_suffix: bool) -> Column:
        half = (F.right if by_suffix else F.left)(F.col("word"), F.floor(longest / 2).cast("int"))
        return F.struct(longest.alias("longest"), F.lit(by_suffix).alias("by_suffix"), F.xxhash64(half).alias("half"))

    keys = F.array(*[shared(length + more, by_suffix) for more in (0, 1) for by_suffix in (False, True)])
    keyed = words.select("word", "n", F.explode(keys).alias("_k")).select("word", "n", "_k.*")
    key = ["longest", "by_suffix", "half"]
    groups = (keyed.groupBy(*key).agg(F.count("*").alias("n_words"))
              .where((F.col("n_words") > 1))
              .select(*key, F.ceil(F.col("n_words") * F.col("longest") / tile_characters).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    tiles = (keyed.join(groups, key).withColumn("part", own).withColumn("pair", F.explode(pairs))
             .groupBy(*key, "pair").agg(F.collect_list(F.struct("word", "n", "part")).alias("members"))
             .where(F.size("members") > 1))
    return tiles.select(F.inline(compared(F.struct("longest", "by_suffix", "pair", "members"))))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain that starts with each ``word, form``.

    Every round doubles the steps followed. As a form is several times as
    common as its word, chains are short and a few rounds end them all.
    """
    now = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = stage(now.join(ahead, F.col("root") == F.col("_at"), "left")
                      .select("word", F.coalesce("_next", "root").alias("root"), F.col("_at").isNotNull().alias("_moved")))
        drop_staged(now)
        now = moved.select("word", "root")
        if moved.where("_moved").isEmpty():
            return now
        now = stage(now)
        drop_staged(moved)


def spelling_forms(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``form`` is the commonest word one inserted, deleted or replaced character
    away (the first in code-point order among equals), if it occurs at least
    ``min_ratio`` times (2 or more) as often as the word itself, else null.
    ``root`` follows the forms to the last one. ``n_near`` counts all words one
    edit away. Words are distinct and not null; without rows the result is empty.
    """
    words = stage(words.select("word", "n"))
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("near_n"),
                        F.lit(None).cast("string").alias("near"))
    found = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", "near_n", "near")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), F.col("near"))))
    joined = (none.unionByName(found).groupBy("word")
              .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("_best")))
    common = -F.col("_best.order") >= min_ratio * F.col("n")
    formed = stage(joined.select("word", F.when(common, F.col("_best.near")).alias("form"), "n", "n_near",
                                 F.when(common, -F.col("_best.order")).alias("form_n")))
    roots = last_forms(formed.where(F.col("form").isNotNull()))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
