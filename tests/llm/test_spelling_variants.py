"""Spelling variants, against a comparison of all words with all words."""

import random

import pytest

from changepulse.llm import spelling_variants


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_forms(counts, ratio=5):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= ratio * n else None, n, len(near))
    result = set()
    for word, (form, n, n_near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        result.add((word, form, root, n, n_near, counts.get(form)))
    return result


@pytest.mark.parametrize("tile_characters", [spelling_variants.TILE_CHARACTERS, 20])
def test_forms_equal_a_full_comparison(spark, monkeypatch, tile_characters):
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (tile_characters,))
    source, words = random.Random(3), {"aaaaaa": 4, "aaaaaaa": 20, "aaaaaaaa": 300, "ééééée": 5, "éééééé": 25}
    for _ in range(40):
        word = "".join(source.choices("abcé", k=source.randint(6, 9)))
        for _ in range(12):  # made-up misspellings of misspellings
            words.setdefault(word, source.choice([5, 5, 6, 25, 30, 150, 800]))
            at = source.randrange(len(word))
            word = source.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])
            word = word if len(word) >= 6 else word + "abc"
    words["x" * 70_000] = 5
    words["x" * 69_999] = 50
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {tuple(row) for row in spelling_variants.spelling_forms(frame).collect()}
    assert found == expected_forms(words)


def test_words_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PART_CHARACTERS", 7)
    rows = [("Straße STRASSE, Élan élan",), (None,), ("",), ("12 … 日本",), ("straße-straße " * 2000,), ("y" * 50_000,)] * 5
    docs = spark.createDataFrame([(t, "clash") for t, in rows], "text string, word string")
    assert sorted(map(tuple, spelling_variants.word_counts(docs).collect())) == [
        ("strasse", 5), ("straße", 20_005), ("y" * 50_000, 5)]


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants.spelling_forms(spelling_variants.word_counts(docs)).count() == 0
