"""Near-duplicates and benchmark leaks, against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from changepulse.llm import decontamination, simhash
from changepulse.llm.components import connected_components


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    monkeypatch.setattr(simhash, "VOTE_BLOCK", 4)
    words = "A b c d A b c é x y z".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower().encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" A b\tc d  A b c é x y z\n") % 2**64 == expected
    assert simhash.fingerprint("One two") % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_some_mask_hides_any_three_bits():
    masks = simhash.covering_masks(3)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 and not mask >> c & 1 for mask in masks)
               for a, b, c in combinations(range(64), 3))


def test_links_connect_what_all_pairs_connect(spark):
    source = random.Random(4)
    values = {0}
    for _ in range(12):
        value = source.getrandbits(64)
        for _ in range(25):  # a chain of small changes
            for _ in range(source.randint(1, 4)):
                value ^= 1 << source.randrange(64)
            values.add(value)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed] * 2, "fingerprint long")
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    expected = {n: c for n, c in smallest_reachable(signed, pairs).items()}
    for bucket_rows in (simhash.BUCKET_ROWS, 3):  # the second cuts every bucket into parts
        found = dict(connected_components(simhash.near_links(frame, bucket_rows=bucket_rows)).collect())
        assert {n: found.get(n, n) for n in signed} == expected


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(1000, 1001), (5, 5)], "a long, b long")
    assert dict(connected_components(links).collect()) == {i: 0 for i in range(1, 201)} | {1001: 1000}
    assert connected_components(links.limit(0)).count() == 0


def test_groups_of_copies_nulls_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (3, "A  b c D"), (3, "a b c d"), (9, None), (8, ""), (None, "other words here now"),
                                  (7, "something else entirely different")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_edits(item, window):
    row = [0] * (len(window) + 1)
    for i, word in enumerate(item, 1):
        now = [i]
        for j, other in enumerate(window, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (word != other)))
        row = now
    return min(row)


def test_edit_distance_equals_the_plain_table():
    source = random.Random(3)
    for _ in range(300):
        item, window = ([source.randint(0, 4) for _ in range(source.randint(low, 14))] for low in (1, 0))
        assert decontamination.fewest_edits(np.array(item), np.array(window, int))[0] == plain_edits(item, window)


def test_edited_items_are_found_and_clean_texts_are_not():
    source = random.Random(6)
    words = ["".join(source.choices("abcdefghij", k=source.randint(1, 6))) for _ in range(3000)]

    def prose(n):
        return source.choices(words, k=n)

    benchmark = [prose(source.randint(15, 50)) for _ in range(100)]
    items = decontamination.prepare_items(list(range(100)), pa.array([" ".join(b) for b in benchmark]))
    texts, wanted = [], []
    for n in range(400):
        held = list(benchmark[n % 100])
        for _ in range(source.randint(0, len(held) // 5)):
            place = source.randrange(len(held))
            held[place : place + source.randint(0, 1)] = source.choices(words, k=source.randint(0, 1))
        texts.append(" ".join(prose(30)) + "\n" + ", ".join(held).upper() + " " + " ".join(prose(30)))
        wanted.append(n % 100)
    found = [[i for i, _, _ in leaks] for leaks in decontamination.find_leaks(pa.array(texts), items)]
    assert np.mean([w in f for w, f in zip(wanted, found, strict=True)]) >= 0.95
    clean = pa.array([" ".join(prose(200)) for _ in range(300)] + [None, "", "one"])
    assert not any(decontamination.find_leaks(clean, items))


def test_long_items_are_found_when_all_edits_lie_at_their_start():
    source = random.Random(8)
    words = ["".join(source.choices("abcdefghij", k=4)) for _ in range(3000)]
    benchmark = [source.choices(words, k=size) for size in (15, *[50] * 100)]
    items = decontamination.prepare_items(list(range(101)), pa.array([" ".join(b) for b in benchmark]))
    texts = pa.array([" ".join(source.choices(words, k=10) + b[10:]) for b in benchmark[1:]])
    found = [[i for i, _, _ in leaks] for leaks in decontamination.find_leaks(texts, items)]
    assert np.mean([n in f for n, f in enumerate(found, 1)]) >= 0.95


def test_benchmarks_of_long_items_only_are_found_at_the_edit_limit():
    source = random.Random(5)
    words = ["".join(source.choices("abcdefghij", k=4)) for _ in range(3000)]
    for size in (60, 300):
        benchmark = [source.choices(words, k=size) for _ in range(60)]
        items = decontamination.prepare_items(list(range(60)), pa.array([" ".join(b) for b in benchmark]))
        for held in benchmark:
            for place in source.sample(range(size), size // 5):
                held[place] = source.choice(words)
        found = decontamination.find_leaks(pa.array([" ".join(b) for b in benchmark]), items)
        assert np.mean([n in [i for i, _, _ in leaks] for n, leaks in enumerate(found)]) >= 0.95


def test_short_items_and_scripts_without_spaces_are_found():
    benchmark = ["What is two plus two?", "日本の首都はどこですか。東京です。", "水是什么？", None, "...", "What is two plus two?"]
    items = decontamination.prepare_items([1, 2, 3, 4, 5, 6], pa.array(benchmark))
    texts = ["He asked: what is two, plus two", "what is two plus three", "問題。日本の首都はどこですか？京都です。", "他问：水是什么", "水是冰", None]
    found = [[(i, edits) for i, edits, _ in leaks] for leaks in decontamination.find_leaks(pa.array(texts), items)]
    assert found == [[(1, 0), (6, 0)], [], [(2, 2)], [(3, 0)], [], []]


def test_leaks_column_keeps_rows_and_searches_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 1)
    items = [(1, "one two three four five six seven eight nine"), (2, "red orange yellow green blue indigo violet black white"),
             (3, None), (4, "too short")]
    docs = spark.createDataFrame([(1, items[0][1] + " too short", 0), (2, items[1][1], 0), (3, None, 0), (None, "", 0)],
                                 "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_leaks(docs, benchmark).collect()
    assert {r.doc_id: sorted((k.item_id, k.n_edits) for k in r.leaks) for r in rows} == {1: [(1, 0), (4, 0)], 2: [(2, 0)], 3: [], None: []}
    assert decontamination.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
