"""Exact nearest neighbours of binary codes by their Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.text_arrays import ragged_range

SEGMENT_BITS = 16
CODES_IN_BLOCK = 1 << 20
QUERIES_IN_BLOCK = 1 << 16
LOOKUP_COST = 4  # of a code met through the index, against one compared in order


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, code): one bit for each number of a vector, set where it is above 0.

    Bits are padded to whole segments. Null and empty vectors have no code.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for vector in batch.column("vector"):
                bits = np.asarray(vector.as_py(), np.float64) > 0  # null numbers become NaN
                codes.append(np.packbits(np.pad(bits, (0, -len(bits) % SEGMENT_BITS))).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.binary())], names=["id", "code"])

    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.where(F.size("vector") > 0).mapInArrow(coded, "id long, code binary")


@lru_cache(maxsize=SEGMENT_BITS + 1)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    values = np.arange(1 << SEGMENT_BITS)
    return values[np.bitwise_count(values) == radius]


def search_block(queries: np.ndarray, query_ids: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, distances) of the k nearest codes for each query, rows being segments.

    Each segment has an index of the codes by their value. The search radius grows
    by one bit at a time, segment after segment. When segments 0 to s are searched
    to radius r and the others to r - 1, a code not met yet is at least
    ``segments * r + s + 1`` bits away; so the search ends when the k-th best is
    nearer than that. Where the next radius would look up so many codes that
    comparing all of them is cheaper, that is done instead. Ties go to the smaller id.
    """
    segments = codes.shape[1]
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
    borders = [np.searchsorted(codes[o, s], np.arange((1 << SEGMENT_BITS) + 1)) for s, o in enumerate(orders)]
    words, asked = (np.pad(x, ((0, 0), (0, -segments % 4))).view(np.uint64).T.copy() for x in (codes, queries))
    for query, own in enumerate(query_ids):

        def nearest(found: np.ndarray, distances: np.ndarray, rows: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
            """The best of those found and of ``rows``, or of all codes."""
            apart = sum(np.bitwise_count((w if rows is None else w[rows]) ^ a[query]).astype(np.int32) for w, a in zip(words, asked, strict=True))
            bound = distances[-1] if len(found) == k else apart.max(initial=0)
            if rows is None and len(found) < k < len(ids):
                bound = np.partition(np.where(ids == own, bound, apart), k - 1)[k - 1]
            near = np.flatnonzero(apart <= bound)
            rows, first = np.unique(np.r_[found, near if rows is None else rows[near]], return_index=True)
            distances = np.r_[distances, apart[near]][first]
            others = ids[rows] != own  # a code is no neighbour of itself
            rows, distances = rows[others], distances[others]
            best = np.lexsort((ids[rows], distances))[:k]
            return rows[best], distances[best]

        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, s in product(range(SEGMENT_BITS + 1), range(segments)):
            flips = _flips(radius)
            if LOOKUP_COST * len(flips) * (1 + len(ids) / (1 << SEGMENT_BITS)) > len(ids):
                found, distances = nearest(found, distances, None)
                break
            values = queries[query, s] ^ flips
            low = borders[s][values]
            found, distances = nearest(found, distances, orders[s][ragged_range(low, borders[s][values + 1] - low)])
            if len(found) == k and distances[-1] <= segments * radius + s:
                break
        yield query, ids[found], distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query, exactly.

    Both inputs are (id, code), codes being binary and whole segments of 16 bits
    long. Every block of queries meets every block of codes in a task of its own
    that searches by segments; the best of all blocks are kept. Returns (query_id,
    rank, neighbour_id, distance). Ties go to the smaller id. Repeated rows count
    once, an id's other codes are no neighbours of it, and codes of another length
    than the query's are never compared with it. Null ids and codes are left out.
    """
    spark = codes.sparkSession

    def blocks(frame: DataFrame, size: int, least: int) -> tuple[DataFrame, int]:
        frame = frame.where("id is not null and code is not null").select("id", "code").distinct()
        count = max(least, -(-frame.count() // size))
        return frame.withColumn("block", F.pmod(F.xxhash64("id", "code"), F.lit(count))), count

    # Of equal codes, only the k smallest ids other than the query's own can be in a result.
    of_code = Window.partitionBy("code").orderBy("id")
    told = codes.where("id is not null and code is not null").select("id", "code").distinct()
    told = told.withColumn("place", F.row_number().over(of_code)).where(F.col("place") <= k + 1)
    index, code_blocks = blocks(told, CODES_IN_BLOCK, spark.sparkContext.defaultParallelism)
    asked, query_blocks = blocks(queries, QUERIES_IN_BLOCK, 1)

    def across(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = index.select("id", "code", F.col("block").alias("code_block"), across(query_blocks).alias("query_block"), F.lit(False).alias("asks"))
    right = asked.select("id", "code", across(code_blocks).alias("code_block"), F.col("block").alias("query_block"), F.lit(True).alias("asks"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in rows.groupby(rows["code"].str.len()):
            asks = same["asks"].to_numpy()
            values = np.stack([np.frombuffer(c, np.uint16) for c in same["code"]])
            ids = same["id"].to_numpy()
            for query, near, distances in search_block(values[asks], ids[asks], values[~asks], ids[~asks], k):
                out.append(pd.DataFrame({"query_id": ids[asks][query], "code": same["code"][asks].iloc[query], "neighbour_id": near, "distance": distances}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "code": [], "neighbour_id": [], "distance": []})

    schema = "query_id long, code binary, neighbour_id long, distance long"
    best = left.unionByName(right).groupBy("code_block", "query_block").applyInPandas(search, schema)
    order = Window.partitionBy("query_id", "code").orderBy("distance", "neighbour_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings, by the signs of their numbers, for every fiftieth id."""
    codes = sign_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 50 = 0"))
