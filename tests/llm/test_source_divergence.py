"""Word use of sources, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from changepulse.llm import source_divergence as sd


def expected_differences(rows, min_documents, top_words=50):
    """The same comparison with dictionaries; ``rows`` are lang, source, text."""
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    use, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [w.translate(low) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        use[lang, source].update(words)
        documents[lang].update(set(words))
    result = set()
    for lang in documents:
        kept = {w for w, n in documents[lang].items() if n >= min_documents}
        groups = {s: c for (g, s), c in use.items() if g == lang}

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sum(groups.values(), Counter()))
        each = {s: shares(c) for s, c in groups.items()}
        for source, p in each.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), other) for other, q in each.items() if other != source]
            terms = [(whole[w] - p[w], w) for w in kept if groups[source][w] and p[w] > whole[w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_words)):
                for rank, (value, item) in enumerate(sorted(items)[:limit], 1):
                    result.add((lang, source, part, item, -value, rank))
    return result


@pytest.mark.parametrize("tile", [(64, 1 << 14), (2, 3)])
def test_differences_equal_plain_counting(spark, monkeypatch, tile):
    monkeypatch.setattr(sd, "TILE_SOURCES", tile[0])
    monkeypatch.setattr(sd, "TILE_WORDS", tile[1])
    source = random.Random(5)
    words = ["Ab", "ab", "b", "Élan", "élan", "x1y", "日本語", "don't", "verylongwordthatneverends" * 2, "verylongwordthatneverendz" * 2]
    rows = [(source.choice(["de", "en"]), source.choice(["a", "b", "c", "é", None]),
             " ".join(source.choices(words, k=source.randint(0, 9)))) for _ in range(300)]
    rows += [(None, "a", "only"), ("fr", "a", None), ("fr", "b", ""), ("en", "quiet", "12 34")]
    rows += [("en", "a", "ab " * 5000)] * 3
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, n int, word string")
    found = [tuple(r) for r in sd.source_differences(docs, min_documents=12, top_words=3).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected_differences(rows, 12, 3)


def test_no_documents(spark):
    assert sd.source_differences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_pointers_are_sorted_by_their_words():
    source = random.Random(9)
    stem = "w" * 40
    words = [source.choice(["", stem[:7], stem[:8], stem[:9], stem[:16], stem]) + "".join(source.choices("abé", k=source.randint(1, 3)))
             for _ in range(2000)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends = sd.word_pointers(data, np.array([0, len(data)]))
    order, runs = sd.sorted_pointers(data, starts, ends)
    found = [data[a:b].tobytes() for a, b in zip(starts[order], ends[order])]
    assert found == sorted(w.encode() for w in words)
    assert [bool(d) for d in np.diff(runs)] == [a != b for a, b in zip(found, found[1:])]


def test_long_text_is_one_document(monkeypatch):
    monkeypatch.setattr(sd, "SHARD_BYTES", 10)
    data = np.frombuffer(b"Ab cd ab " * 9 + b"e" * 30, np.uint8)
    assert sorted(sd.long_text_counts(data, 4)) == [(4, b"ab", 18, 1), (4, b"cd", 9, 1), (4, b"e" * 30, 1, 1)]
