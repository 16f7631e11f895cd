"""SimHash near-duplicates: 64-bit fingerprints, linked within a few bits by covering hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changepulse.llm.components import connected_components
from changepulse.sources.workspace import stage

SEED = 42
BITS = 64
VOTE_BLOCK = 1 << 16
BUCKET_ROWS = 10_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority vote of the shingles' hashes, bit by bit: a bit is set if over half of them set it.

    A-Z are lower-cased and words are cut at ASCII white space. Repeated
    shingles vote each time. A text with fewer words is one shingle; a text
    without words, or null, has the fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for low in range(0, len(starts), VOTE_BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[low : low + VOTE_BLOCK], stops[low : low + VOTE_BLOCK],
                                                            strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                      into: str = "fingerprint") -> DataFrame:
    """Add the LONG column ``into`` with the fingerprint of the whole text."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn(into, fingerprints(F.col(text)))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides any ``radius`` bit positions (as signed 64-bit numbers).

    Each position gets a non-zero vector of ``radius + 1`` bits, and each
    non-zero vector v gives a mask of the positions whose vector has an odd
    overlap with v. Any ``radius`` vectors leave some v orthogonal to them
    all, so two fingerprints that differ at those positions only are equal
    under the mask of v: no pair within the radius is ever missed.
    """
    vectors = range(1, 2 ** (radius + 1))
    masks = [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the members of a bucket as all pairs within ``radius`` bits would.

    A search from one member to the next compares each only with those not
    reached yet, so a dense group takes few comparisons and gives one link
    per member, not one per pair.
    """
    rest, links = np.unique(members).view(np.uint64), []
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= radius
            found, rest = rest[near], rest[~near]
            links += [(int(root.view(np.int64)), int(f)) for f in found.view(np.int64)]
            reached.extend(found)
    return links


def near_links(fingerprints: DataFrame, radius: int = 3, fingerprint: str = "fingerprint",
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints at most ``radius`` bits apart, directly or by a path.

    Every fingerprint enters one bucket per covering mask. A bucket of more
    than ``bucket_rows`` members is cut into parts, and every pair of parts
    is compared in a task of its own, so no task gathers a large bucket and
    no pair is lost.
    """
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in bucket_links(bucket.values.to_numpy(), radius)] for bucket in buckets]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    value = F.col(fingerprint)
    keys = F.array(*[F.struct(F.lit(k).cast("byte").alias("mask"), value.bitwiseAND(F.lit(m)).alias("key"))
                     for k, m in enumerate(covering_masks(radius))])
    keyed = (fingerprints.select(fingerprint).distinct()
             .select(value.alias("value"), F.explode(keys).alias("_k")).select("value", "_k.*"))
    large = (keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows)
             .select("mask", "key", F.ceil(F.col("n") / bucket_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = (keyed.join(large, ["mask", "key"], "left")
             .select("mask", "key", "value", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(whole)).alias("pair")))
    buckets = dealt.groupBy("mask", "key", "pair").agg(F.collect_list("value").alias("members")).where("size(members) > 1")
    return buckets.select(F.explode(links("members")).alias("_l")).select("_l.*").distinct()


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest key reachable over links, the own
    one included. Equal fingerprints are grouped first and compared once.
    Texts without words share the fingerprint 0 and are linked like any
    others. Null keys take part in links but are never the smallest, so a
    group of null keys only has a null component. Repeated rows are kept.
    """
    marked = stage(with_fingerprints(docs.select(F.col(key), F.col(text).alias("_text")), shingle_words, "_text")
                   .select(key, "fingerprint"))
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    linked = connected_components(near_links(groups, radius)).withColumnRenamed("node", "fingerprint")
    groups = groups.join(linked, "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
