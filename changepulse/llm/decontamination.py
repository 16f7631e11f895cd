"""Benchmark leaks in documents, found under word edits.

Edit distance is hard to index, Hamming distance is easy. A CGK embedding
walks over a word sequence, writing one word per step and moving on when a
random bit of that word says so; two sequences a few edits apart soon write
the same words again. Equal words at a few sampled steps then make a
candidate, repeated over several walks and samples, and an exact edit
distance decides. Windows are short and of one length, and overlapping ones
cover each item, so edits in one part of an item do not hide the rest, and
what is found does not depend on the other items. Items shorter than a window
are found by an exact match of all their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changepulse.llm.text_hashes import BASE, WHITE_SPACE, Pieces, byte_set, mixed, pieces, runs, slices, text_bytes

MARKS = byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
# Scripts that put no spaces between words, the marks used with them, and the first UTF-8 bytes of both.
UNSPACED = (r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
UNSPACED_MARKS = (r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}"
                  r"\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")
UNSPACED_BYTES = byte_set(bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0]))
WINDOW_WORDS, WINDOW_SHIFT = 8, 4
WALK_STEPS = 3 * WINDOW_WORDS // 2
MAX_EDIT_SHARE = 0.2
WALKS, SAMPLES, SAMPLED_STEPS = 4, 9, 4
ITEMS_PER_BLOCK, SIZE_PER_BLOCK = 5_000, 1 << 19
WINDOWS_AT_ONCE = 1 << 15
WORDS_AT_ONCE = 1 << 20


def normal_words(texts: pa.Array):
    """Words without marks, blind to the case of A-Z; in scripts without spaces each character is a word."""
    data, offsets = text_bytes(texts)
    if UNSPACED_BYTES[data].any():
        spaced = pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED_MARKS, " ")
        data, offsets = text_bytes(pc.replace_substring_regex(spaced, UNSPACED, r" \0 "))
    return pieces(data, offsets, WHITE_SPACE | MARKS, fold_case=True)


def sampled_keys(codes: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """Hash keys of the windows that begin at ``starts``: a row per walk and sample, a column per window.

    ``steps`` is the length of each walk. ``codes`` must run at least that far behind every start. The sampled
    steps are spread over the walk, as neighbouring steps often write the same word.
    """
    random = np.random.default_rng(11)
    keys = np.zeros((WALKS * SAMPLES, len(starts)), np.uint64)
    for walk in range(WALKS):
        edges = np.arange(SAMPLED_STEPS + 1) * steps // SAMPLED_STEPS
        picks = [set(random.integers(edges[:-1], edges[1:]).tolist()) for _ in range(SAMPLES)]
        salted, last = mixed(codes + np.uint64(walk + 1)), 1 + max(map(max, picks))
        at = starts.copy()
        for step in range(last):
            if step % 64 == 0 and step:
                salted = mixed(salted)
            sampling = [k for k, pick in enumerate(picks) if step in pick]
            if sampling:
                written = codes[at]
            for k in sampling:
                part = keys[walk * SAMPLES + k]
                part *= np.uint64(BASE)
                part += written
            at += (salted[at] >> np.uint64(step % 64) & np.uint64(1)).view(np.int64)
    for k, column in enumerate(keys):
        column[:] = mixed(column + np.uint64(k))
    return keys


@dataclass
class Items:
    """Benchmark items ready for search: their ids, words, edit limits and hash keys.

    ``owners`` and ``shifts`` tell for each key the item it comes from and the
    word of the item at which its window begins. ``own_words`` tells quickly
    whether an item may have a word, ``fewest_own`` how many different words of
    its own stand wherever the item is found. ``short`` has the items that
    are shorter than a window: by their number of words, then by the hash of
    all their words. They stand behind the others in ``ids``.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    limits: list[int]
    keys: np.ndarray
    owners: np.ndarray
    shifts: np.ndarray
    seen: np.ndarray
    short: dict[int, dict[int, list[int]]]
    own_words: np.ndarray
    fewest_own: np.ndarray


def _slot(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each key in a table of 2^n entries that tells quickly whether any item may have it."""
    return keys >> np.uint64(65 - len(table).bit_length())


def _with_item(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hash of each word together with the number of an item."""
    return mixed(words ^ mixed(items.astype(np.uint64) + np.uint64(1)))


def prepare_items(ids: list[int | None], texts: pa.Array, max_edit_share: float = MAX_EDIT_SHARE) -> Items:
    """Embed the items. Those without any word are left out."""
    found = normal_words(texts)
    parts = [(i, found.hashes[a:b]) for i, a, b in zip(ids, found.bounds[:-1], found.bounds[1:], strict=True)]
    whole = [(i, w) for i, w in parts if len(w) >= WINDOW_WORDS]
    words, names = [w for _, w in whole], [i for i, _ in whole]
    short: dict[int, dict[int, list[int]]] = {}
    for length in range(1, WINDOW_WORDS):
        for first, key in zip(*(x.tolist() for x in runs(found, length)[::-1]), strict=True):
            item = int(np.searchsorted(found.bounds, first, "right")) - 1
            if len(parts[item][1]) == length:
                short.setdefault(length, {}).setdefault(key, []).append(len(names))
                names.append(ids[item])
    shifts = [np.unique([*range(0, len(w) - WINDOW_WORDS, WINDOW_SHIFT), len(w) - WINDOW_WORDS]) for w in words]
    owners = np.repeat(np.arange(len(words)), list(map(len, shifts)))
    begins = np.cumsum([0, *map(len, words)])[:-1].astype(np.int64)
    shifts = np.concatenate([*shifts, np.zeros(0, np.int64)]).astype(np.int64)
    codes = np.concatenate([*words, np.zeros(WALK_STEPS, np.uint64)])
    keys = sampled_keys(codes, begins[owners] + shifts, WALK_STEPS).T.ravel()
    order = np.argsort(keys)
    seen = np.zeros(1 << (64 * len(keys) + 1).bit_length(), bool)
    seen[_slot(keys, seen)] = True
    limits = [int(max_edit_share * len(w)) for w in words]
    pairs = _with_item(codes[: len(codes) - WALK_STEPS], np.repeat(np.arange(len(words)), list(map(len, words))))
    own_words = np.zeros(1 << (64 * len(pairs) + 1).bit_length(), bool)
    own_words[_slot(pairs, own_words)] = True
    fewest_own = np.array([len(np.unique(w)) - limit for w, limit in zip(words, limits, strict=True)], np.int64)
    return Items(names, words, limits, keys[order], np.repeat(owners, WALKS * SAMPLES)[order],
                 np.repeat(shifts, WALKS * SAMPLES)[order], seen, short, own_words, fewest_own)


def fewest_edits(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``window``, and where that part ends.

    The columns of the edit table are kept as bit vectors of one integer each.
    """
    masks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(window.tolist(), 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        best = min(best, (edits, end))
    return best


def candidates(codes: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Window starts and items with an equal key, and the word of the item that the window begins with.

    ``codes`` ends with a walk's length of padding.
    """
    for first in range(0, len(codes) - WALK_STEPS, WINDOWS_AT_ONCE):
        part = codes[first : first + WINDOWS_AT_ONCE + WALK_STEPS]
        keys = sampled_keys(part, np.arange(len(part) - WALK_STEPS), WALK_STEPS)
        samples, rows = np.divmod(np.flatnonzero(items.seen[_slot(keys, items.seen)]), keys.shape[1])
        values = keys[samples, rows]
        low, high = np.searchsorted(items.keys, values), np.searchsorted(items.keys, values, "right")
        hits = high - low
        places = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        yield np.repeat(rows, hits) + first, items.owners[places], items.shifts[places]


def likely_places(found: Pieces, codes: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """``text, item, start`` of the candidates with enough words of the item around them.

    ``start`` is where the item would begin. An edit takes away one word at
    most, so no place within the edit limit is passed over.
    """
    owners, sizes, limits = found.owners(), np.array(list(map(len, items.words))), np.array(items.limits)
    tried = np.zeros(0, np.int64)
    for at, item, shift in candidates(codes, items):
        text, start = owners[at], at - shift
        keys = np.unique((text * (len(codes) + sizes.max()) + start + sizes.max()) * len(sizes) + item)
        # Several windows of an item lead to the same place, some of them from one batch of windows to the next.
        keys, tried = np.setdiff1d(keys, tried, assume_unique=True), keys
        rest, item = np.divmod(keys, len(sizes))
        text, start = np.divmod(rest, len(codes) + sizes.max())
        start -= sizes.max()
        low = np.maximum(start - limits[item], found.bounds[text])
        widths = np.minimum(start + sizes[item] + limits[item], found.bounds[text + 1]) - low
        ends = np.cumsum(widths)
        for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(ends // WORDS_AT_ONCE)) + 1):
            if not len(part):
                continue
            firsts = ends[part] - widths[part] - (ends[part[0]] - widths[part[0]])
            places = np.arange(widths[part].sum()) + np.repeat(low[part] - firsts, widths[part])
            pairs = _with_item(codes[places], np.repeat(item[part], widths[part]))
            own = np.add.reduceat(items.own_words[_slot(pairs, items.own_words)], firsts, dtype=np.int64)
            likely = part[own >= items.fewest_own[item[part]]]
            yield from zip(text[likely].tolist(), item[likely].tolist(), start[likely].tolist(), strict=True)


def find_leaks(texts: pa.Array, items: Items) -> Iterator[list[tuple[int | None, int, int]]]:
    """For each text, the items it holds as ``(item id, fewest edits, first word of the window)``."""
    found = normal_words(texts)
    best: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
    if items.words and len(found.hashes):
        codes = np.concatenate([found.hashes, np.zeros(WALK_STEPS, np.uint64)])
        # Plain lists: most places fall to the first look at their words, where arrays are slow.
        hashes, bounds, item_words = found.hashes.tolist(), found.bounds.tolist(), [words.tolist() for words in items.words]
        for text, item, start in likely_places(found, codes, items):
            words, limit, low = item_words[item], items.limits[item], bounds[text]
            window = hashes[max(start - limit, low) : min(start + len(words) + limit, bounds[text + 1])]
            if sum(map(set(window).__contains__, words)) < len(words) - limit:
                continue
            edits, _ = fewest_edits(items.words[item], np.array(window, np.uint64))
            if edits <= limit:
                place = (edits, max(0, start - low))
                best[text][item] = min(best[text].get(item, place), place)
    for length, short in items.short.items():
        hashes, firsts = runs(found, length)
        hits = np.flatnonzero(np.isin(hashes, np.fromiter(short, np.uint64)))
        texts_hit = np.searchsorted(found.bounds, firsts[hits], "right") - 1
        _, once = np.unique(np.stack([texts_hit.astype(np.uint64), hashes[hits]]), axis=1, return_index=True)
        for hit, text in zip(hits[once], texts_hit[once], strict=True):
            for item in short[int(hashes[hit])]:
                best[text][item] = (0, int(firsts[hit] - found.bounds[text]))
    for leaks in best:
        yield [(items.ids[item], edits, word) for item, (edits, word) in sorted(leaks.items())]


def _search(items: Items):
    """Function of a text column that finds ``items``; they are shipped with it."""
    @F.arrow_udf("array<struct<item_id: bigint, n_edits: int, first_word: int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        names = ("item_id", "n_edits", "first_word")
        rows = [[dict(zip(names, leak, strict=True)) for leak in found]
                for part in slices(texts) for found in find_leaks(part, items)]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("n_edits", pa.int32()),
                                                  ("first_word", pa.int32())])))

    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE, text: str = "text",
               item_id: str = "item_id", item_text: str = "text", into: str = "leaks") -> DataFrame:
    """Add the array column ``into``: ``item_id, n_edits, first_word`` of every benchmark item found in the text.

    An item is found where at most ``max_edit_share`` of its words are
    inserted, deleted or replaced; case and marks do not count. In scripts
    without spaces each character is a word. Items of fewer than 8 words are
    found where all their words stand in a row unchanged; items without a word
    are never found. The benchmark is searched in blocks of at most about
    5,000 items, fewer if they are long, each shipped to the tasks by itself.
    Null and empty texts hold nothing. Rows and other columns stay, except a
    column named like ``into``.
    """
    query = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    # Characters, those outside ASCII several times, as they are more often words of their own.
    size = F.coalesce(F.sum(2 * F.octet_length("text") - F.length("text")), F.lit(0))
    count, total = query.agg(F.count("*"), size).first()
    blocks = max(1, math.ceil(count / ITEMS_PER_BLOCK), math.ceil(total / SIZE_PER_BLOCK))
    found = []
    for block in range(blocks):
        rows = query.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow()
        items = prepare_items(rows["id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), max_edit_share)
        found.append(_search(items)(F.col(text)))
    return docs.withColumn(into, F.concat(*found))
