"""The stages of the corpus pipeline, one after the other, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import land

GOOD = "The committee met on {0} and agreed that report {0} should be sent to every member before the next meeting in town {0}."
BAD = "$$ {0} CLICK!!! >>> {0} $$$ ### WIN WIN {0} !!! {0} ### $$$ %%% {0} @@@"


def test_pipeline_keeps_one_good_copy_and_its_text(spark, tables_dir):
    rows = [(i, GOOD.format(i), "web") for i in range(60)]
    rows += [(100 + i, BAD.format(i), "web") for i in range(60)]
    rows += [(200, GOOD.format(3).upper(), "web"), (201, " ".join(GOOD.format(n) for n in range(70, 80)), "web")]
    rows += [(202, rows[-1][1] + " Indeed.", "web")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    labels = documents.where("doc_id < 160").selectExpr("doc_id", "cast(doc_id < 100 as int) as quality", "0 as toxic")
    tables = land(tables_dir, documents=documents, labels=labels)
    got = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, tables).collect()}
    texts = {i: text for i, text, _ in rows}
    assert got == {i: texts[i] for i in got}
    assert not [i for i in got if 100 <= i < 160]
    assert set(got) >= set(range(60)) - {3} and len({3, 200} & set(got)) == 1 and len({201, 202} & set(got)) == 1


def test_pipeline_of_no_documents(spark, sf01, tables_dir):
    empty = {name: spark.read.parquet(f"{sf01}/{name}.parquet").limit(0) for name in ("documents", "labels")}
    assert corpus_pipeline.run(spark, land(tables_dir, **empty)).isEmpty()
