"""The whole pipeline over a few documents with known faults. The secret is made up for the test."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_removes_faults_and_keeps_clean_documents(spark, scratch_dir):
    source = random.Random(8)
    words = ["".join(source.choices("abcdefghijklmnop", k=source.randint(2, 8))) for _ in range(2000)]
    texts = {i: " ".join(source.choices(words, k=120)) + "." for i in range(60)}
    item = " ".join(source.choices(words, k=25))
    secret = "token = 04dbebab91ab85687d33eeaaf9ac699e"
    texts |= {100: texts[1], 101: texts[2] + " " + item, 102: " ".join(source.choices(words, k=90)) + " " + item,
              103: "### !! " * 80, 104: " ".join(source.choices(words, k=120)) + f" {secret} end.", 105: None, 106: ""}
    texts |= {i: " ".join(w.upper() + "!! ###" for w in source.choices(words, k=100)) for i in range(200, 240)}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(3, texts[3], "en", "s", 1), (None, texts[4], "en", "s", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in (*range(60), *range(200, 240))], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in rows if r.start == 0) == [*range(60), 104]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = {r.doc_id: tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in rows}
    assert read[0] == texts[0] and read[104] == texts[104].replace(secret, "[secret]")


def test_near_duplicates_keep_different_texts_under_one_id(spark):
    texts = ["the quick fox jumps over a lazy dog", "rain falls on seven hills at night", "bread and salt lie on the table"]
    docs = spark.createDataFrame([(3, texts[0]), (3, texts[1]), (3, texts[1]), (5, texts[1]), (None, texts[0]), (None, texts[2]),
                                  (None, texts[2]), (0, None), (7, "")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, texts[0]), (3, texts[1]), (None, texts[2]), (0, None)], key=str)
