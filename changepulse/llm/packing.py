"""Token sequences of fixed length with little padding: best-fit decreasing packing."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Where byte-level pre-tokens begin and end; goes with the rank files of this kind of tokenizer.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE, DEFINITION_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_TEXT = 1
# Written out in a text, this mark is one token with an id behind those of the rank file.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def read_ranks(tokenizer_dir: str | None = None, file: str = RANK_FILE) -> dict[bytes, int]:
    """Token ids by token from a rank file in ``tokenizer_dir`` (default: the variable TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_definition(tokenizer_dir: str | None = None, file: str = DEFINITION_FILE) -> str:
    """The same vocabulary as a full tokenizer definition (JSON text)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as text:
        return text.read()


def token_windows(docs: DataFrame, ranks: dict[bytes, int], capacity: int = 2048, text: str = "text",
                  definition: str | None = None) -> DataFrame:
    """Tokenize whole texts and cut them into windows of at most ``capacity`` tokens.

    Returns a row per window with the columns of ``docs`` but the text, and
    ``start``, ``length``, ``doc_tokens`` (LONG) and ``ids`` (little-endian
    unsigned 32-bit, BINARY). All windows of a document but its last are full.
    An end token closes each document, so a null or empty text gives one
    window of one token. Columns with these names are replaced.

    The rank tokenizer is fast but gives up on some texts with very long runs
    of white space. Those are left to the tokenizer of ``definition`` (default:
    :func:`read_definition`), which gives the same ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, definition or read_definition()))
    windows = "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"

    @F.arrow_udf(windows)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken
        import tokenizers

        ranks, definition = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

        def token_ids(value: str) -> list[int]:
            try:
                return encoding.encode(value, allowed_special="all")
            except ValueError:
                return tokenizers.Tokenizer.from_str(definition).encode(value, add_special_tokens=False).ids

        for texts in batches:
            bounds, starts, lengths, totals, ids = [0], [], [], [], []
            for value in texts:
                found = np.array([*token_ids(value.as_py() or ""), END_OF_TEXT], "<u4")
                for start in range(0, len(found), capacity):
                    part = found[start : start + capacity]
                    starts.append(start)
                    lengths.append(len(part))
                    totals.append(len(found))
                    ids.append(part.tobytes())
                bounds.append(len(starts))
            rows = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                                               pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                                              ["start", "length", "doc_tokens", "ids"])
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)

    taken = {text, "start", "length", "doc_tokens", "ids"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in taken]
    return docs.select(*kept, F.explode(cut(F.col(text))).alias("_window")).select(*kept, "_window.*")


class OpenSequences:
    """Sequences with room left, found by the room they have.

    A segment tree over the possible amounts of room knows which ranges hold
    an open sequence; the tightest fit is the first such amount from the
    wanted length on.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return sequence, room


def best_fit(lengths: Iterator[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Sequence number and offset for each length, in the order given (longest first)."""
    sequences, opened = OpenSequences(capacity), 0
    for length in lengths:
        found = sequences.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence, room = found
        yield sequence, capacity - room
        if room > length:
            sequences.put(sequence, room - length)


def pack(windows: DataFrame, groups: int, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Place token windows in sequences of ``capacity`` tokens: adds ``sequence_id`` and ``offset`` (LONG).

    Windows are dealt by a hash of their row into ``groups`` groups, each
    packed by itself, longest windows first. A task reads its windows as a
    sorted stream and holds only the open sequences, so the size of a group
    has no bound to keep. Each group leaves about one loose sequence, so
    groups of thousands of windows cost next to no padding. Lengths lie in 1
    to ``capacity``. Columns named ``sequence_id`` or ``offset`` are replaced.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        ready: list[int] = []

        def lengths() -> Iterator[int]:
            while True:
                yield ready.pop()

        places = best_fit(lengths(), capacity)
        for batch in batches:
            ready[:] = batch.column(length).to_pylist()[::-1]
            found = np.array([next(places) for _ in range(batch.num_rows)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])],
                                             [*batch.schema.names, "sequence_id", "offset"])

    rows = windows.drop("sequence_id", "offset")
    order = F.xxhash64(*[F.col(f"`{name}`") for name, kind in rows.dtypes if "map<" not in kind])
    dealt = (rows.withColumn("_order", order).repartition(max(1, groups), "_order")
             .sortWithinPartitions(F.col(length).desc(), "_order"))
    schema = StructType([*dealt.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())
    return dealt.mapInArrow(placed, schema).drop("_order")


def group_count(docs: DataFrame, docs_per_group: int = 20_000) -> int:
    """Number of groups for :func:`pack`, from the number of documents."""
    return math.ceil(docs.count() / docs_per_group)
