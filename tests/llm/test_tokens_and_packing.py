"""Token counts and packed sequences, against the public tokenizers and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa

from changepulse.llm import packing, token_counts

TEXTS = ["The quick brown fox, the quick brown dog.", None, "", "  spaces \n\n and\ttabs  ", "漢字 🙂 naïve 12345",
         "word " * 3000, "the the the", "<|endoftext|> as text",
         "one  <|endoftext|>\n two<|endoftext|><|endoftext|>"]


def test_trie_counts_equal_the_unigram_model():
    from tokenizers import Tokenizer, models

    scores = token_counts.read_pieces()
    vocabulary = [("<unk>", -100.0)] + [(f"<0x{b:02X}>", -100.0) for b in range(256)] + list(scores.items())
    model = Tokenizer(models.Unigram(vocabulary, 0, True))
    expected = [sum(len(model.encode(token_counts.WORD_START + w.decode()).ids) for w in (t or "").encode().split())
                for t in TEXTS]
    assert token_counts.count_tokens(pa.array(TEXTS), scores)[1].tolist() == expected


def test_each_prefix_is_scored_once():
    trie = token_counts.ForwardTrie({"a": -1.0, "ab": -1.5, "b": -1.0})
    assert [trie.insert(w) for w in ("abab", "abb", "ab", "abab")] == [2, 2, 1, 2]
    assert len(trie.best) == 1 + 5  # the root, a-b-a-b and a-b-b


def test_long_words_are_counted_without_storing_their_prefixes():
    from tokenizers import Tokenizer, models

    source, scores = random.Random(4), token_counts.read_pieces()
    vocabulary = [("<unk>", -100.0)] + [(f"<0x{b:02X}>", -100.0) for b in range(256)] + list(scores.items())
    model, trie = Tokenizer(models.Unigram(vocabulary, 0, True)), token_counts.ForwardTrie(scores)
    for length in (60, 63, 64, 65, 80, 4159, 4160, 4161, 9000):
        word = "".join(source.choices("etaoinshrdlu漢é", k=length))
        assert trie.insert(word) == len(model.encode(word).ids)
    assert len(trie.best) <= 1 + 9 * token_counts.TRIE_DEPTH


def test_token_counts_keep_rows_and_columns(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 3)
    scores = {token_counts.WORD_START: -1.0, "a": -1.0, "b": -1.0, "ab": -1.5}
    docs = spark.createDataFrame([("ab b", 1, 5), ("ab b", 1, 5), (None, 2, 6), ("", 3, 7), ("abab\na  b", 4, 8), ("bbb", 5, 9)],
                                 "text string, counts int, known int")
    rows = token_counts.with_token_counts(docs, scores).collect()
    assert sorted((r.known, *r.counts) for r in rows) == [(5, 2, 4), (5, 2, 4), (6, 0, 0), (7, 0, 0), (8, 3, 7), (9, 1, 4)]
    assert token_counts.with_token_counts(docs.limit(0), scores).count() == 0


def test_windows_hold_every_token_in_order_and_sequences_have_no_gap(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(TEXTS * 3)],
                                 "doc_id long, text string, source string, offset int")
    windows = packing.token_windows(docs, packing.read_ranks(), 64)
    rows = packing.pack(windows, 2, 64).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda r: r.start):
        part = np.frombuffer(row.ids, "<u4").tolist()
        assert len(part) == row.length and len(ids.setdefault(row.doc_id, [])) == row.start
        ids[row.doc_id] += part
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert row.source == "kept"
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS * 3)}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    assert packing.pack(windows.limit(0), packing.group_count(docs.limit(0)), 64).count() == 0


def test_very_long_runs_are_tokenized(spark):
    from tokenizers import Tokenizer

    texts = [" " * 1_000_000 + "word", "\n" * 1_000_000, "a" * 1_000_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.token_windows(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), packing.read_ranks()).collect()
    for doc_id, text in enumerate(texts):
        parts = sorted((r.start, r.ids) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(bytes(part) for _, part in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = sorted(np.random.default_rng(2).integers(1, 65, 500).tolist(), reverse=True)
    room: list[int] = []
    for length, (sequence, offset) in zip(lengths, packing.best_fit(iter(lengths), 64), strict=True):
        fitting = [r for r in room if r >= length]
        if sequence == len(room):
            assert not fitting
            room.append(64)
        else:
            assert room[sequence] == min(fitting)
        assert offset == 64 - room[sequence]
        room[sequence] -= length
