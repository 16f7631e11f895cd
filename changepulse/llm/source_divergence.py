"""How the sources of a language differ in the words they use.

Each task takes a pointer to every word start in the text bytes it holds and
sorts the pointers by the words they point to, eight bytes at a time. Equal
words then lie in one run, which gives the word's occurrences and documents
without a hash table or a copy of the text. The runs of all tasks are summed,
and the word shares of the sources are compared in exact whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changepulse.llm.text_hashes import byte_set, slices, text_bytes
from changepulse.sources.workspace import stage

# Words are runs of ASCII letters and of all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = byte_set(bytes(b for b in range(256) if b > 127 or chr(b).isalpha()))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SORTED_BYTES = 32
SHARD_BYTES = 8 << 20
MIN_DOCUMENTS = 30
SHARE_UNIT, PRIOR = 1_000_000_000, 5
TILE_SOURCES, TILE_WORDS = 64, 1 << 11


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the concatenated texts starts and ends; no word reaches into the next text."""
    inside = np.concatenate(([False], WORD_BYTES[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut)))


def sorted_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pointers by the words they point to, and the number of each one's run of equal words.

    Runs are split by the next eight bytes of their words until those end; the
    few words that agree beyond 32 bytes are compared as a whole. Equal words
    keep the order of their places.
    """
    padded = np.concatenate((data, np.zeros(SORTED_BYTES + 8, np.uint8)))
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    sizes, order, runs = ends - starts, np.arange(len(starts)), np.zeros(len(starts), np.int64)
    open_places = order.copy()  # places in the order whose run may still hold different words
    for depth in range(0, SORTED_BYTES, 8):
        which = order[open_places]
        unused = (8 * (8 - np.clip(sizes[which] - depth, 0, 8))).astype(np.uint64)
        keys = eight[starts[which] + depth].byteswap() >> unused << unused
        inner = np.lexsort((keys, runs[open_places])) if depth else np.argsort(keys, kind="stable")
        order[open_places], keys = which[inner], keys[inner]
        first = np.ones(len(runs), bool)
        first[1:] = runs[1:] != runs[:-1]
        first[open_places[1:]] |= keys[1:] != keys[:-1]
        runs = np.cumsum(first) - 1
        many = np.bincount(runs)[runs[open_places]] > 1
        open_places = open_places[many & (sizes[order[open_places]] >= depth + 8)]
        if not len(open_places):
            return order, runs
    # Words that end before the last sorted byte are in runs of their own, so a run is open as a whole.
    raw, which = data.tobytes(), order[open_places]
    words = [raw[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]
    inner = sorted(range(len(words)), key=words.__getitem__)
    order[open_places] = which[inner]
    first = np.diff(runs, prepend=-1) > 0
    first[open_places[1:]] |= [words[a] != words[b] for a, b in zip(inner[1:], inner[:-1], strict=True)]
    return order, np.cumsum(first) - 1


def run_counts(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, bytes, int, int]]:
    """``group, word, occurrences, documents`` for the words of texts that are sorted by their ``groups``."""
    data = LOWER[data]
    starts, ends = word_pointers(data, offsets)
    if not len(starts):
        return
    order, runs = sorted_pointers(data, starts, ends)
    texts = np.searchsorted(offsets, starts[order], "right") - 1
    owners = groups[texts]
    new_run = np.concatenate(([True], (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])))
    new_text = new_run | np.concatenate(([True], texts[1:] != texts[:-1]))
    firsts = np.flatnonzero(new_run)
    raw, which = data.tobytes(), order[firsts]
    yield from zip(owners[firsts].tolist(), (raw[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)),
                   np.diff(firsts, append=len(runs)).tolist(), np.add.reduceat(new_text.astype(np.int64), firsts).tolist(),
                   strict=True)


def long_text_counts(data: np.ndarray, group: int) -> Iterator[tuple[int, bytes, int, int]]:
    """The same for one long text, sorted in shards to bound the memory."""
    counts: Counter[bytes] = Counter()
    low = 0
    while low < len(data):
        high = min(low + SHARD_BYTES, len(data))
        while high < len(data) and WORD_BYTES[data[high]]:
            high += 1
        for _, word, n, _ in run_counts(data[low:high], np.array([0, high - low]), np.zeros(1, np.int64)):
            counts[word] += n
        low = high
    yield from ((group, word, n, 1) for word, n in counts.items())


def word_use(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, word, n, n_docs``: occurrences and documents of every word in each source of a language.

    Each source also has one row with a null word and zeros, so sources
    without words are seen. Null languages, sources and texts count as empty.
    """
    names = ["lang", "source", "word", "n", "n_docs"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            langs, sources = table["lang"].to_pylist(), table["source"].to_pylist()
            changes = [k == 0 or (langs[k], sources[k]) != (langs[k - 1], sources[k - 1]) for k in range(len(langs))]
            groups, firsts = np.cumsum(changes) - 1, np.flatnonzero(changes)
            known = [(g, None, 0, 0) for g in range(len(firsts))]
            low = 0
            for part in [known, *slices(table["text"].combine_chunks())]:
                if part is not known:
                    data, offsets = text_bytes(part)
                    owners = groups[low : low + len(part)]
                    low += len(part)
                    part = (long_text_counts(data, int(owners[0])) if len(part) == 1 and len(data) > SHARD_BYTES
                            else run_counts(data, offsets, owners))
                rows = list(part)
                if rows:
                    owner, words, n, n_docs = zip(*rows, strict=True)
                    at = pa.array(firsts[list(owner)])
                    yield pa.RecordBatch.from_arrays(
                        [pc.take(table["lang"].combine_chunks(), at), pc.take(table["source"].combine_chunks(), at),
                         pa.array(words, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(n_docs, pa.int64())],
                        names)

    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    schema = pa.schema(list(zip(names, types, strict=True)))
    parts = read.mapInArrow(counted, ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'string'}" for f in schema))
    return parts.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(count: Column, total: Column, kept: Column) -> Column:
    """One more than the word's smoothed share in billionths, rounded down; exact for any LONG counts."""
    wide = "decimal(19,0)"
    return F.lit(1).cast("long") + F.call_function(
        "div", (F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + PRIOR).cast(wide)), (total + PRIOR * kept).cast(wide))


def _tile_sums(tile: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources, one from each side of the tile.

    Rows without a word hold the share of a word that the source never uses.
    """
    sources, words = tile["source"].combine_chunks().dictionary_encode(), tile["word"].combine_chunks().dictionary_encode()
    columns, values = sources.indices.to_numpy(), tile["p"].to_numpy()
    rows = pc.fill_null(words.indices, -1).to_numpy()
    shares = np.zeros((len(words.dictionary), len(sources.dictionary)), np.int64)
    base, sides = rows < 0, np.zeros(len(sources.dictionary), np.int64)
    shares[:, columns[base]] = values[base]
    sides[columns] = tile["side"].to_numpy()
    shares[rows[~base], columns[~base]] = values[~base]
    first, second = tile["tile"][0].as_py().values()
    left, right = np.flatnonzero(sides == first), np.flatnonzero(sides == second)
    sums = np.array([np.abs(shares[:, right] - shares[:, [k]]).sum(axis=0) for k in left], np.int64).reshape(len(left), len(right))
    a, b, sums = np.repeat(left, len(right)), np.tile(right, len(left)), sums.ravel()
    keep = a != b
    if first != second:  # the other direction of each pair; inside one side both are there already
        a, b, sums, keep = np.concatenate((a, b)), np.concatenate((b, a)), np.tile(sums, 2), np.tile(keep, 2)
    names = sources.dictionary
    return pa.table({"lang": pa.array([tile["lang"][0].as_py()] * int(keep.sum()), pa.string()),
                     "source": names.take(pa.array(a[keep])), "item": names.take(pa.array(b[keep])),
                     "value": pa.array(sums[keep], pa.int64())})


def source_distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value``: for each pair of sources of a language, their summed difference in word shares.

    ``shares`` has ``lang, source, word, p`` for used words; ``sources`` has
    ``lang, source, kept, unused``: the language's number of words and the
    share of an unused one. Sources and words are cut into tiles, whose sums
    add up, so no task holds all words of a language or all its sources.
    """
    sizes = sources.groupBy("lang").agg(
        F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("sides"),
        F.greatest(F.lit(1), F.ceil(F.max("kept") / TILE_WORDS)).cast("int").alias("blocks"))
    used = shares.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    unused = (sources.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("lang", "source", F.lit(None).cast("string").alias("word"), F.col("unused").alias("p"), "sides", "block"))
    rows = used.select("lang", "source", "word", "p", "sides", "block").unionByName(unused)
    side = F.pmod(F.xxhash64("source"), F.col("sides")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda other: F.struct(
        F.least(F.col("side"), other).alias("i"), F.greatest(F.col("side"), other).alias("j")))
    dealt = rows.withColumn("side", side).select("lang", "source", "word", "p", "side", "block", F.explode(tiles).alias("tile"))
    sums = dealt.groupBy("lang", "block", "tile").applyInArrow(_tile_sums, "lang string, source string, item string, value bigint")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_differences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_words: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    Words count if they occur in at least ``min_documents`` documents of the
    language. Part ``pair`` ranks all other sources by the summed difference
    of word shares, part ``term`` the ``top_words`` words that the source uses
    more than its language does. Shares are in billionths, with a prior of 5
    occurrences. Equal values rank by item. ``docs`` needs ``lang``,
    ``source`` and ``text``; nulls count as empty text, further columns do not
    matter, and repeated rows count again.
    """
    use = stage(word_use(docs))
    in_language = F.sum("n_docs").over(Window.partitionBy("lang", "word"))
    kept = stage(use.where("word is not null").withColumn("_docs", in_language)
                 .where(F.col("_docs") >= min_documents).select("lang", "source", "word", "n"))
    words = kept.groupBy("lang", "word").agg(F.sum("n").alias("n_lang"))
    languages = words.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sources = (use.where("word is null").select("lang", "source").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("kept", zero).alias("kept"), "total_lang", F.coalesce("total", zero).alias("total")))
    unused = F.when(F.col("kept") > 0, share(zero, F.col("total"), F.col("kept"))).otherwise(zero)
    sources = stage(sources.withColumn("unused", unused))
    shares = stage(kept.join(sources, ["lang", "source"]).join(words, ["lang", "word"]).select(
        "lang", "source", "word", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("n_lang"), F.col("total_lang"), F.col("kept")).alias("q")))
    pairs = source_distances(shares, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("word").alias("item"),
                                         (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_words)))
