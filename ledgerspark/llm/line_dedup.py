"""Keeping one of all nearly equal lines of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.graph import connected_components
from ledgerspark.llm.near_links import PACKED_KEYS, candidate_groups, links_in_groups, packed_by_bucket, repeated_keys
from ledgerspark.llm.staging import Workspace
from ledgerspark.llm.text_arrays import BYTE_CODES, LARGE_CHUNK_BYTES, character_shingles, mix, ragged_range, running_sum, span_hashes, text_chunks, window_hashes

PERCENT = 80
EMPTY = np.uint64(2**64 - 1)


@lru_cache(maxsize=1)
def lenders(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each bin's order of all bins, itself first and the others by hash.

    Returns the rank of bin i for bin j at [i, j], and the bin that has rank r for j at [r, j].
    """
    draws = mix(np.arange(length * length, dtype=np.uint64) + np.uint64(1)).reshape(length, length)
    np.fill_diagonal(draws, 0)
    order = np.argsort(draws, axis=0)
    return np.argsort(order, axis=0).astype(np.uint16 if length > 255 else np.uint8), order


def signatures(data: np.ndarray, offsets: np.ndarray, width: int, length: int) -> np.ndarray:
    """MinHash signatures of texts, from a single hash of each shingle.

    Shingles are ``width`` bytes here, which finds the same candidates as characters
    do and needs no look at where these begin. Every shingle falls into one of
    ``length`` bins and each bin keeps its least hash. An empty bin borrows from the
    first filled one in an order of its own, so that a shingle which two short texts
    don't share spoils each bin independently. Texts must not be empty.
    """
    count, sizes = len(offsets) - 1, np.diff(offsets)
    codes = BYTE_CODES[data]
    hashes = np.full(len(data), EMPTY)
    hashes[: max(0, len(data) - width + 1)] = window_hashes(codes, width)
    cut = ragged_range(np.maximum(offsets[1:] - width + 1, offsets[:-1]), np.minimum(sizes, width - 1))
    hashes[cut] = EMPTY  # these would reach into the next text
    short = np.flatnonzero(sizes < width)
    hashes[offsets[short]] = span_hashes(codes, offsets[short], offsets[short + 1])
    bins = ((hashes >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).view(np.int64)
    bins += np.repeat(np.arange(count) * length, sizes)
    least = np.full(count * length, EMPTY)
    np.minimum.at(least, bins, hashes)
    least = least.reshape(count, length)
    ranks, order = lenders(length)
    filled = least != EMPTY
    number = filled.sum(axis=1)
    rows = np.argsort(-number, kind="stable")
    rows = rows[number[rows] < length]  # with empty bins, those with the most filled ones first
    number, (_, lending) = number[rows], np.nonzero(filled[rows])
    starts, best = running_sum(number)[:-1], np.full((len(rows), length), length - 1, ranks.dtype)
    for turn in range(number.max(initial=0)):
        having = np.searchsorted(-number, -turn)  # rows with more than ``turn`` filled bins
        np.minimum(best[:having], ranks[lending[starts[:having] + turn]], out=best[:having])
    least[rows] = np.take_along_axis(least[rows], order[best, np.arange(length)], axis=1)
    return least


def line_classes(documents: DataFrame, width: int = 8, bands: int = 16, rows_per_band: int = 6, with_texts: bool = False) -> DataFrame:
    """For every line of every text, which nearly equal line is kept in its place.

    Lines are parts between newlines. Two lines link when their sets of shingles
    of ``width`` characters have a Jaccard similarity of 0.8 or more, A-Z counting
    as a-z. Candidates are lines with an equal band of their MinHash signature; a
    pair at 0.8 is found with 99 % probability, more similar ones almost surely,
    and each is verified exactly. Of the lines that links connect, the first one
    by doc_id and line number is kept. More ``rows_per_band`` keep candidates few
    in a corpus beyond billions of lines.

    Returns (doc_id, line_no, class_id, keep_doc_id, keep_line_no, kept), line_no
    from 0. Blank lines have no class and are kept. A null text has no lines.
    Rows that repeat a document are decided alike. Other columns are ignored. With
    ``with_texts`` there is a text_id too, a hash that tells texts under one doc_id apart.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "line-dedup")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = ["doc_id", "text_id"] if with_texts else ["doc_id"]
    named = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    split = named.select(*own, F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    lines = split.withColumn("id", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text")))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, end, data, offsets in text_chunks(batch.column("text"), LARGE_CHUNK_BYTES):
                found = signatures(data, offsets, width, bands * rows_per_band)
                weights = mix(np.arange(bands * rows_per_band, dtype=np.uint64)) | np.uint64(1)
                keys = mix((found * weights).reshape(-1, rows_per_band, bands).sum(axis=1, dtype=np.uint64))
                yield packed_by_bucket(keys.ravel(), np.full(end - first, bands), ids[first:end], np.diff(offsets), buckets)

    written = lines.where("id is not null").select("id", "text")
    shared = work.land(repeated_keys(written.mapInArrow(banded, PACKED_KEYS)), "shared")
    groups = candidate_groups(shared.select("id", "key"), work)
    sizes = shared.groupBy("id").agg(F.min("size").alias("size"))
    members = work.land(sizes.join(groups, "id"), "candidates")
    links = links_in_groups(members.withColumn("text_id", F.col("id")), written.withColumnRenamed("id", "text_id"), lambda data, offsets: character_shingles(data, offsets, width), PERCENT)
    classes = connected_components(links, work)

    placed = lines.select(*own, "line_no", "id").join(classes, "id", "left")
    placed = placed.select(*own, "line_no", F.coalesce("component", "id").alias("class_id"))
    place = F.struct(*(F.col(c).alias(f"keep_{c}") for c in (own[0], "line_no", *own[1:])))
    first = placed.where("class_id is not null").groupBy("class_id").agg(F.min(place).alias("first"))
    kept = F.col("first").isNull() | F.struct(own[0], "line_no", *own[1:]).eqNullSafe(F.col("first"))
    return placed.join(first, "class_id", "left").select(*own, "line_no", "class_id", "first.keep_doc_id", "first.keep_line_no", kept.alias("kept"))


def drop_repeated_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``documents`` without the lines that ``line_classes``, called ``with_texts``, doesn't keep."""
    ids = [F.col("doc_id").alias("from_id"), F.col("text_id").alias("from_text")]
    dropped = lines.where("not kept").groupBy(*ids).agg(F.collect_set("line_no").alias("dropped"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_text"))
    rest = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))
    joined = rows.join(dropped, F.col("own_id").eqNullSafe(F.col("from_id")) & (F.col("own_text") == F.col("from_text")), "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def fuzzy_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of the corpus stay when nearly equal ones are kept once."""
    return line_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
