"""Groups of documents whose sets of word shingles are nearly equal.

A size-aware join. A small set lists all its subsets that are large enough to
prove a link, so that equal subsets are links at once. A large set lists the
shingles it shares with others; whoever meets in these inverted lists is compared
exactly. The border between the two is where listing subsets costs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.graph import connected_components
from ledgerspark.llm.near_links import PACKED_KEYS, candidate_groups, links_in_groups, packed_by_bucket, repeated_keys
from ledgerspark.llm.staging import Workspace
from ledgerspark.llm.text_arrays import LARGE_CHUNK_BYTES, mix, running_sum, text_chunks, word_shingles

PERCENT = 80
LARGEST_SMALL_SET = 16
LISTED_PERCENT = 40  # of a large set's shingles, those with the lowest hashes


def least_overlap(size: int) -> int:
    """The least intersection of a set with any set that it links to."""
    return -(-PERCENT * size // 100)


def subsets(size: int) -> int:
    """How many subsets a small set lists."""
    return sum(comb(size, k) for k in range(least_overlap(size), size + 1))


def border(sizes: dict[int, int]) -> int:
    """The size up to which sets list subsets, chosen by the rows it costs in all.

    A subset is one shuffled row. A shingle of a large set costs about two: one in
    its inverted list and one for the set itself when it is compared.
    """
    cost = {top: sum(n * (subsets(s) if s <= top else 2 * s) for s, n in sizes.items()) for top in range(LARGEST_SMALL_SET + 1)}
    return min(cost, key=lambda top: (cost[top], -top))


def set_ids(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, the same for equal sets."""
    total = running_sum(mix(items + np.uint64(1)))
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def shingle_classes(documents: DataFrame, width: int = 5) -> DataFrame:
    """Each document's number of shingles and the class of near-equal documents it is in.

    Two documents link when the intersection of their shingle sets is at least
    80 % of the union; classes are what links connect. Returns (doc_id, n_shingles,
    component_id), a row for each row of ``documents``; component_id is the
    smallest doc_id of the class. Null and blank texts have no shingles and are
    classes of their own; fewer than ``width`` words are one shingle. A null
    doc_id takes part and never names a class that has another. Other columns are
    ignored. Two more columns serve ``one_of_each_class``: text_id, a hash of the
    text, and stays, true for one text of each class.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "ngram-join")
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                items, rows = word_shingles(data, offsets, width)
                part = batch.slice(first, end - first)
                columns = [part.column("doc_id"), part.column("text_id"), pa.array(np.diff(rows)), pa.array(set_ids(items, rows))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "n_shingles", "id"])

    measured = work.land(keyed.mapInArrow(measure, "doc_id long, text_id long, n_shingles long, id long"), "measured")
    small = measured.where(F.col("n_shingles").between(1, LARGEST_SMALL_SET)).groupBy("n_shingles").count()
    top = border({row.n_shingles: row["count"] for row in small.collect()})  # 16 rows at most

    links = _subset_links(keyed, width, top).unionByName(_list_links(keyed, measured, width, top, work))
    classes = connected_components(links, work)
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).alias("class")
    grouped = measured.join(classes, "id", "left").select("doc_id", "text_id", "n_shingles", group)
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    first = grouped.where("class is not null").groupBy("class").agg(F.min(own).alias("first"))
    component = F.coalesce("first.doc_id", "doc_id").alias("component_id")
    stays = F.col("first").isNull() | own.eqNullSafe(F.col("first"))
    return grouped.join(first, "class", "left").select("doc_id", "n_shingles", component, "text_id", stays.alias("stays"))


def one_of_each_class(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """``documents`` with one row for each class that ``shingle_classes`` finds."""

    def key(text_id: Column) -> Column:
        return F.to_json(F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_id.alias("text_id"))).alias("key")

    kept = classes.where("stays").select(key(F.col("text_id")))
    rows = documents.select(F.struct("*").alias("row"), key(F.xxhash64("text")))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _subset_links(keyed: DataFrame, width: int, top: int) -> DataFrame:
    """Edges between small sets that share a subset large enough for a link.

    Sets a and b link when they share 80/180 of their sizes' sum. If any set links
    to another through a subset, the smallest set with that subset links to both,
    so edges to it are enough.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                items, rows = word_shingles(data, offsets, width)
                ids, sizes = set_ids(items, rows), np.diff(rows)
                for size in range(1, top + 1):
                    of = np.flatnonzero(sizes == size)
                    if not len(of):
                        continue
                    sets = mix(items[rows[of][:, None] + np.arange(size)])
                    for common in range(least_overlap(size), size + 1):
                        chosen = np.array(list(combinations(range(size), common)))
                        keys = mix(sets[:, chosen].sum(axis=2, dtype=np.uint64) + np.uint64(common)).view(np.int64)
                        n = keys.shape[1]
                        columns = [keys.ravel(), np.repeat(ids[of], n), np.full(keys.size, size), np.full(keys.size, common)]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "id", "size", "common"])

    rows = keyed.select("text").mapInArrow(listed, "key long, id long, size long, common long").distinct()
    least = rows.groupBy("key").agg(F.min("size").alias("least"), F.count("*").alias("n")).where("n > 1")
    at_least = rows.join(least, "key")
    named = at_least.where("size = least").groupBy("key").agg(F.min("id").alias("b"))
    enough = (100 + PERCENT) * F.col("common") >= PERCENT * (F.col("size") + F.col("least"))
    return at_least.where(enough).join(named, "key").select(F.col("id").alias("a"), "b").where("a <> b")


def _list_links(keyed: DataFrame, measured: DataFrame, width: int, top: int, work: Workspace) -> DataFrame:
    """Edges between sets of which at least one is large, by inverted lists.

    Linked sets of sizes m and n lack at most a fifth of either, so the 40 % of
    shingles with the lowest hashes have at least ``size * 40 % - size * 20 %``
    in common, less one for rounding. A set with fewer repeated ones links to
    nothing. Of the others, all but that many less one are listed, rarest first:
    two linked sets still meet, and common passages are not listed at all.
    """
    buckets = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    smallest = least_overlap(top + 1)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text"), LARGE_CHUNK_BYTES):
                items, rows = word_shingles(data, offsets, width)
                ids, sizes = set_ids(items, rows), np.diff(rows)
                taken = np.where(sizes >= smallest, -(-LISTED_PERCENT * sizes // 100), 0)
                rank = np.arange(len(items)) - np.repeat(rows[:-1], sizes)
                low = rank < np.repeat(taken, sizes)
                yield packed_by_bucket(items[low], taken, ids, sizes, buckets)

    shared = work.land(repeated_keys(keyed.select("text").mapInArrow(listed, PACKED_KEYS)), "shared")
    needed = F.expr(f"greatest(1, cast(ceil(size * {LISTED_PERCENT} / 100) as int) - cast(floor(size * {100 - PERCENT} / 100) as int) - 1)")
    of_set = Window.partitionBy("id")  # a set has as many rows as shingles at most
    rarest = shared.withColumn("rank", F.dense_rank().over(of_set.orderBy("sharers", "key"))).withColumn("repeated", F.max("rank").over(of_set))
    edges = work.land(rarest.where(F.col("rank") <= F.col("repeated") - needed + 1).select("id", "key"), "rarest")
    groups = candidate_groups(edges, work)
    members = measured.groupBy("id").agg(F.min("text_id").alias("text_id"), F.min("n_shingles").alias("size")).join(groups, "id")
    members = work.land(members, "candidates")
    return links_in_groups(members, keyed.select("text_id", "text"), lambda data, offsets: word_shingles(data, offsets, width), PERCENT)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by shingles of five words."""
    classes = shingle_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.select("doc_id", "n_shingles", "component_id")
