"""Exact deduplication by ever finer fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.staging import Workspace

PREFIX_CHARACTERS = 256


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case and null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_groups(documents: DataFrame) -> DataFrame:
    """For every document, which of the documents with an equal text stays.

    Texts are equal when they are identical with A-Z in lower case; null counts
    as empty. The row with the largest doc_id stays. Groups are refined in three
    steps: by length, then by a hash of the first characters, then by the SHA-256
    of the whole text. A row whose fingerprint nothing shares goes straight to the
    result, so only likely copies are shuffled by their full hashes. Counts are
    combined before every shuffle, so a text copied a billion times is no
    obstacle. The hash is part of the result, hence taken for every text in the
    only pass over them.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), a row for each row.
    Rows that repeat a doc_id and its text count each and are all marked as kept;
    ``drop_copies`` leaves one of them. A null doc_id stays only if no other does.
    """
    text = normalised("text")
    fingerprints = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).alias("length"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARACTERS)).alias("prefix"),
        F.sha2(text, 256).alias("text_sha256"),
    )
    rows = Workspace(documents.sparkSession, "exact-dedup").land(fingerprints, "fingerprints")
    same_length = rows.groupBy("length").count().where("count > 1").select("length")
    same_prefix = rows.select("length", "prefix").join(same_length, "length", "left_semi")
    same_prefix = same_prefix.groupBy("length", "prefix").count().where("count > 1").select("length", "prefix")
    told = rows.join(same_prefix.withColumn("likely", F.lit(True)), ["length", "prefix"], "left")
    single, likely = told.where("likely is null"), told.where("likely")
    copies = likely.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    single = single.select("doc_id", "text_sha256", F.lit(None).cast("long").alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    return likely.join(copies, "text_sha256", "left").select(*single.columns).unionByName(single).select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``documents`` with one row for each text, as ``copy_groups`` decides."""

    def key(sha: Column) -> Column:
        return F.to_json(F.struct(F.col("doc_id").cast("long").alias("doc_id"), sha.alias("sha"))).alias("key")

    kept = groups.where("kept").select(key(F.col("text_sha256")))
    rows = documents.select(F.struct("*").alias("row"), key(F.sha2(normalised("text"), 256)))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
