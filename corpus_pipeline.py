"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before
it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import exact_dedup, ngram_join, piece_codec, quality, source_mixing
from ledgerspark.llm.folds import is_held_out
from ledgerspark.llm.staging import Workspace


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    if docs.isEmpty():
        return docs
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(1, 3))
    measured = Workspace(spark, "quality").land(quality.measure_texts(docs), "measured")
    return quality.keep_good(docs, quality.fit_quality(measured, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs, exact_dedup.copy_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its word shingles."""
    return ngram_join.one_of_each_class(docs, ngram_join.shingle_classes(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated until each source has its share of the words."""
    return source_mixing.repeat_documents(docs, source_mixing.copies_for_targets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces and the text that these give back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    return piece_codec.encode_documents(docs, model_file, and_back=True).drop("text")


STAGES = [
    ("quality", drop_bad_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each landed before the next begins."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
