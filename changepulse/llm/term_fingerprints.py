"""I-Match fingerprints: documents are alike if they share their telling words.

Words that nearly all documents use say nothing, and words that hardly any
uses are mostly noise, so only words in a band of inverse document frequencies
count. Their distinct terms are sorted and hashed once for each of many random
parts of that lexicon. An edit changes only the hashes of parts that hold an
edited word. Parts of several sizes serve short and long documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from changepulse.llm.decontamination import normal_words
from changepulse.llm.text_hashes import mixed, slices

# Words in one of 10 to one of 2,000 documents.
MIN_IDF, MAX_IDF = math.log(10), math.log(2000)
# Each of 24 random orders of the words gives a part with one word in 16, one in 128 and one in 1,024.
ORDERS, PART_BITS = 24, (4, 7, 10)
HASHES = 1 + ORDERS * len(PART_BITS)


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit term codes of each text, and the text that each belongs to."""
    words = normal_words(texts)
    keys = np.sort(words.owners().astype(np.uint64) << np.uint64(32) | words.hashes >> np.uint64(32))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]]
    return keys & np.uint64(0xFFFFFFFF), (keys >> np.uint64(32)).astype(np.int64)


def choose_lexicon(docs: DataFrame, text: str = "text", min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> np.ndarray:
    """Sorted codes of the terms whose inverse document frequency lies in the band.

    All documents are counted. Each term stands in at least ``exp(-max_idf)``
    of them, so the lexicon has at most ``exp(max_idf)`` times the terms of an
    average document, however many documents there are. Codes have 32 bits: a
    rare term may share the code of another, which adds about a ten-millionth
    of the documents to its frequency.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                terms, n = np.unique(distinct_terms(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.uint32).view(np.int32)), pa.array(n)], ["term", "n"])

    total = docs.count()
    found = docs.select(text).mapInArrow(counted, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    band = found.where(F.col("n").between(total * math.exp(-max_idf), total * math.exp(-min_idf))).select("term").toArrow()
    return np.sort(band["term"].to_numpy().view(np.uint32)).astype(np.uint64)


def term_hashes(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """For each text a row of 16-bit hashes: all its terms of the lexicon, then those in each random part; 0 for none."""
    terms, owners = distinct_terms(texts)
    place = np.minimum(np.searchsorted(lexicon, terms), max(0, len(lexicon) - 1))
    telling = lexicon[place] == terms if len(lexicon) else np.zeros(len(terms), bool)
    known = np.bincount(owners[telling], minlength=len(texts)) > 0
    kept = telling | ~known[owners]
    terms, owners = terms[kept], owners[kept]
    rows = np.zeros((len(texts), HASHES), np.uint16)

    def fill(column: int, codes: np.ndarray, texts_of: np.ndarray) -> None:
        # The terms are sorted and distinct, so the sum of their codes stands for the list.
        if len(codes):
            firsts = np.flatnonzero(np.diff(texts_of, prepend=-1))
            sums = mixed(mixed(np.add.reduceat(codes, firsts)))
            rows[texts_of[firsts], column] = 1 + sums % np.uint64(0xFFFF)

    fill(0, mixed(mixed(terms + np.uint64(1))), owners)
    for order in range(ORDERS):
        codes, texts_of = mixed(mixed((terms + np.uint64(1)) * np.uint64(2 * order + 3)) + np.uint64(order)), owners
        for k, bits in enumerate(PART_BITS):
            inside = codes >> np.uint64(64 - bits) == 0
            codes, texts_of = codes[inside], texts_of[inside]
            fill(1 + order * len(PART_BITS) + k, codes, texts_of)
    return rows


def with_fingerprint(docs: DataFrame, lexicon: np.ndarray, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the BINARY column ``into``: the fingerprint of the whole text, two bytes for each part of the lexicon.

    Case, marks, the order of words and repeated words do not count, so equal
    texts have equal fingerprints. A text without any term of the lexicon is
    hashed by all its words. Null, empty and wordless texts have a fingerprint
    of zeros. Rows and other columns stay, except a column named like ``into``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for part in slices(texts) for row in term_hashes(part, shared.value).astype(">u2")],
                        pa.binary())

    return docs.withColumn(into, fingerprints(F.col(text)))


@F.arrow_udf(DoubleType())
def likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    """Share of equal hashes among the lexicon parts of which either document has terms; 1 for equal fingerprints."""
    a, b = (np.frombuffer(b"".join(side.to_pylist()), ">u2").reshape(len(side), -1) for side in (first, second))
    used = ((a > 0) | (b > 0)).sum(axis=1)
    return pa.array(np.where(used > 0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(used, 1), 1.0))
