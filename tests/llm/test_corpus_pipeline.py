"""The stages pass documents on, and each one's decisions take effect."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from idrelease.llm.source_mix import mix_sources
from idrelease.llm.storage import stored


def test_every_stage_hands_on_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    packed = corpus_pipeline.pack(spark, docs, root)
    assert packed.where("start = 0").count() == docs.count()


def test_repeated_lines_are_cut_once_for_the_filter_and_the_result(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + "."
    docs = spark.createDataFrame([(1, passage), (2, passage), (3, f"{passage}\nIts own line.")], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: passage, 3: "Its own line."}
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mix_repeats_each_row_by_its_own_count(spark):
    # Made-up texts of sizes that tell them apart, most without an id or with one that others have.
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, "w " * (i + 1), f"s{i % 2}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {r["size"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    got = Counter(len(r["text"].split()) for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert got == want


def test_one_row_of_each_group_of_near_copies_stays(spark):
    # Made-up texts: an id that stands for a copy and for a text of its own, a row repeated whole, copies without an id.
    copied, alone, nameless = ("".join(f"{c}{i} " for i in range(40)) for c in "abc")
    rows = [(1, copied), (2, copied), (2, alone), (2, alone), (None, nameless), (None, nameless), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(1, copied), (2, alone), (None, nameless)])
