"""Words, lines and counts of whole texts, against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changepulse.llm import boosted_trees, quality_rules, text_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.one_of(st.none(), st.text(alphabet="ab \n\t#Aé|\u00a0漢", max_size=60))


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_counts_equal_plain_python(texts):
    found = quality_rules.count_statistics(pa.array(texts, pa.string()))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(found[n][i]) for n in names) for i in range(len(texts))] == [plain_counts(t) for t in texts]


def test_blocks_never_cut_a_word(monkeypatch):
    texts = pa.array(["alpha beta gamma " * 50, None, "", "x" * 300, "alpha"])
    whole = text_hashes.pieces(*text_hashes.text_bytes(texts), text_hashes.WHITE_SPACE)
    monkeypatch.setattr(text_hashes, "BLOCK_BYTES", 16)
    cut = text_hashes.pieces(*text_hashes.text_bytes(texts), text_hashes.WHITE_SPACE)
    assert whole.bounds.tolist() == cut.bounds.tolist() == [0, 150, 150, 150, 151, 152]
    assert (whole.hashes == cut.hashes).all() and whole.hashes[0] == whole.hashes[-1]


@pytest.mark.parametrize("sign", [1, -1])
def test_trees_are_monotonic_where_asked(sign):
    random = np.random.default_rng(1)
    x = random.random((2000, 2))
    y = ((x[:, 0] * sign + 0.3 * np.sin(9 * x[:, 0]) + x[:, 1] + random.normal(0, 0.3, 2000)) > 0.5).astype(float)
    trees = boosted_trees.fit(x, y, (sign, 0))
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.4)], axis=1)
    assert (sign * np.diff(trees.probability(line)) >= -1e-12).all()
    assert ((trees.probability(x) > 0.5) == (y == 1)).mean() > 0.8


def test_judge_keeps_prose_and_all_rows(spark):
    prose = " ".join(f"word{i} and" for i in range(60))
    noise = " ".join(f"WORD{i}### !!" for i in range(60))
    rows = [(i, prose + f" {i}", 1) for i in range(40)] + [(i, noise + f" {i}", 0) for i in range(40, 80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (0, prose, "x"), (0, prose, "x")],
                                 "doc_id long, text string, verdict string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, quality_rules.fit_rules(docs, labels)).select("doc_id", "verdict.*").collect()
    assert len(judged) == 83
    assert all(r.kept == (r.doc_id is not None and r.doc_id < 40) for r in judged)
    assert quality_rules.fit_rules(docs.limit(0), labels) is None
    untrained = quality_rules.judge(docs.where("doc_id = 50"), None).select("verdict.*").first()
    assert untrained.score is None and untrained.kept


def test_labelled_sample_is_bounded_with_repeated_ids(spark):
    docs = spark.createDataFrame([(1, f"text {k % 3}") for k in range(50)] + [(2, "other"), (None, "none")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (None, 1), (3, None)], "doc_id int, quality int")
    sample = quality_rules.labelled_sample(docs, labels, "quality", 10)
    assert sorted(map(tuple, sample.collect())) == [("other", 1), ("text 0", 0)]
    assert quality_rules.labelled_sample(docs, labels, "quality", 1).count() == 1
