"""Stages of the corpus pipeline on rows whose ids say little. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_rows_without_an_id_and_repeated_rows_are_judged_each(spark):
    random.seed(6)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(500)]
    a, b, c, d = (" ".join(random.choices(words, k=80)) for _ in range(4))
    rows = [(1, a), (1, "too short"), (None, "too short"), (None, b), (None, b), (3, b), (2, c), (2, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    for _, stage in pipeline.STAGES[:3]:
        docs = pipeline.stored(stage(spark, docs, ""), "stage")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(1, a), (3, b), (2, c), (0, d)])
    assert {r.doc_id for r in pipeline.mix_sources(spark, docs, "").collect()} == {1, 2, 3, None}


def test_cuts_drop_split_characters_and_nothing_else(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve "
    # The first bytes of é and è are equal, and so are the last ones of é and ĩ.
    rows = [(0, 1, passage + "é"), (1, 2, passage + "è and \ufffd"), (2, 3, "a \ufffd b"), (3, 4, "é" + passage), (4, 5, "ĩ" + passage)]
    docs = spark.createDataFrame(rows, "row_key long, doc_id long, text string")
    got = {r.doc_id: r.text for r in pipeline.cut_repeated_passages(spark, docs.withColumn("n_chars", F.lit(0)), "").collect()}
    assert got == {1: passage + "é", 2: " and \ufffd", 3: "a \ufffd b", 4: "é"}
