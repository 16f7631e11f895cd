"""Words, lines and byte counts of whole text columns, computed on their UTF-8 bytes.

The functions take Arrow string arrays and work on the concatenated bytes of
many texts at once. A piece (a word or a line) is identified by a 64-bit hash,
so later steps compare integers instead of strings. Nothing here looks at a
prefix of a text: long texts are read block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)


def byte_set(characters: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values, true for ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\x0b\x0c\r")
LINE_END = byte_set(b"\n")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * MIX
    return values ^ (values >> np.uint64(29))


@dataclass
class Pieces:
    """Pieces of several texts in order: byte positions, hashes, and the first piece of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Index of the text that each piece lies in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array so that each part holds about SLICE_BYTES of text, and one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.array([0])
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        yield texts.slice(low, high - low)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated UTF-8 bytes of the texts (null: empty) and the offset where each begins."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def count_bytes(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per text, how many of its bytes are in the byte set ``wanted``."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        counts[filled] = np.add.reduceat(wanted[data], offsets[:-1][filled], dtype=np.int64)
    return counts


def _blocks(data: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK_BYTES that end behind a separator, so that none cuts a piece."""
    low = 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and not separators[data[low:high]].any():
            high = min(high + BLOCK_BYTES, len(data))
        if high < len(data):
            high = low + int(np.flatnonzero(separators[data[low:high]])[-1]) + 1
        yield low, high
        low = high


def pieces(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False) -> Pieces:
    """Longest runs of bytes outside ``separators``, never across two texts, with a hash of each.

    ``fold_case`` makes the hash blind to the case of A-Z.
    """
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    powers = inverse = np.ones(1, np.uint64)
    for low, high in _blocks(data, separators):
        block = data[low:high]
        if len(powers) <= len(block):
            powers = np.cumprod(np.full(len(block) + 1, BASE, np.uint64))
            inverse = np.cumprod(np.full(len(block) + 1, pow(BASE, -1, 1 << 64), np.uint64))
        inside = np.concatenate(([False], ~separators[block], [False]))
        cut = np.zeros(len(block) + 1, bool)
        first, last = np.searchsorted(offsets, (low, high))
        cut[offsets[first:last] - low] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[block] * powers[: len(block)])))
        found.append((starts + low, ends + low, mixed((sums[ends] - sums[starts]) * inverse[starts])))
    if not found:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return Pieces(starts, ends, hashes, np.searchsorted(starts, offsets))


def runs(found: Pieces, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` neighbouring pieces of one text, and the first piece of each run."""
    firsts = np.arange(max(0, len(found.hashes) - length + 1))
    owners = found.owners()
    firsts = firsts[owners[firsts] == owners[firsts + length - 1]]
    hashes = np.zeros(len(firsts), np.uint64)
    for k in range(length):
        hashes = mixed(hashes * np.uint64(BASE) + found.hashes[firsts + k])
    return hashes, firsts


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it stands anywhere else too, and whether it stands earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier | later, earlier
