"""Fingerprints of telling words: equal, edited and unrelated texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changepulse.llm import term_fingerprints as tf


def made_texts(n, seed=2):
    source = random.Random(seed)
    words = ["".join(source.choices("abcdefghij", k=7)) for _ in range(3000)]
    return [" ".join(["the", *source.choices(words, k=source.randint(20, 300))]) for _ in range(n)]


def test_lexicon_holds_the_band(spark):
    texts = made_texts(400) + [None, ""]
    counts = Counter(w for t in texts for w in set((t or "").split()))
    wanted = [w for w, n in counts.items() if 0.01 * 402 <= n <= 0.05 * 402]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = tf.choose_lexicon(docs, min_idf=-np.log(0.05), max_idf=-np.log(0.01))
    assert found.tolist() == sorted({int(tf.distinct_terms(pa.array([w]))[0][0]) for w in wanted})


def test_likeness_of_copies_edits_and_strangers(spark):
    texts = made_texts(300)
    edited = [" ".join(t.split()[: len(t.split()) // 2] + o.split()[: len(t.split()) // 2])
              for t, o in zip(texts, texts[1:] + texts[:1], strict=True)]
    rows = [(k, t, e, t.upper() + " !", texts[k - 7]) for k, (t, e) in enumerate(zip(texts, edited, strict=True))]
    docs = spark.createDataFrame(rows, "id int, text string, edited string, copy string, other string")
    lexicon = tf.choose_lexicon(docs)
    for name in ("text", "edited", "copy", "other"):
        docs = tf.with_fingerprint(docs, lexicon, name, f"{name}_print")
    found = docs.select(*[tf.likeness(F.col("text_print"), F.col(f"{n}_print")).alias(n) for n in ("copy", "edited", "other")]).toPandas()
    assert (found["copy"] == 1).all()
    assert (found["edited"] > found["other"]).mean() > 0.95
    assert found["edited"].mean() > 0.1 > 0.02 > found["other"].mean()


def test_odd_texts(spark):
    texts = [None, "", "... !", "one", "two", "one one ONE", "x" * 2_000_000, "word " * 400_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, fingerprint int")
    prints = [bytes(r.fingerprint) for r in tf.with_fingerprint(docs, tf.choose_lexicon(docs)).collect()]
    assert prints[0] == prints[1] == prints[2] == bytes(2 * tf.HASHES)
    assert prints[3] == prints[5] and len(set(prints)) == 5
    pairs = spark.createDataFrame([(bytearray(prints[a]), bytearray(prints[b])) for a, b in ((0, 1), (3, 5), (3, 4), (0, 3))], "a binary, b binary")
    assert [r[0] for r in pairs.select(tf.likeness(F.col("a"), F.col("b"))).collect()] == [1, 1, 0, 0]
    assert tf.with_fingerprint(docs.limit(0), tf.choose_lexicon(docs.limit(0))).count() == 0
