"""The corpus pipeline on a few odd documents. The credential is made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(0)
    english = "the of and to in is that it was for on are with as they be at this have from".split()
    prose = lambda n: " ".join(rng.choices(english, k=n))
    passage, copied = prose(40), prose(200)
    near = copied.split()
    near[100] = "other"
    texts = {
        0: None, 1: "", 2: "12 34 !", 3: prose(300), 4: copied, 5: copied, 6: " ".join(near),
        7: f"{prose(60)}\n{passage}", 8: f"{prose(60)}\n{passage}", 9: f"{prose(50)} password = 'q8Zr5Lw2Xc7Vb1'",
        10: "the end",
    }
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(tmp_path, name)
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "secret scans":
            found = {r.doc_id: r for r in docs.collect()}
    assert left[0] == set(range(3, 11))
    assert left[1] == left[0] - {5}
    assert left[2] == left[1] - {6}
    assert left[3] == left[4] == left[2]
    assert passage in found[7].text and passage not in found[8].text
    assert found[9].text.endswith("password = '[SECRET]'") and found[3].text == texts[3]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_without_labelled_languages(spark, tmp_path):
    rows = [(0, None, None), (1, "12 34 !", None), (2, "the end", None), (3, "été", None), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {2, 3}
