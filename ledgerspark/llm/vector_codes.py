"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to integers, so codebooks, codes and errors are exact and the
same on every run, however the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.staging import Workspace

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
ROWS_AT_ONCE = 4096
EXACT_BITS = 53  # integers up to 2^53 are exact in float64


def is_finite(vector: Column) -> Column:
    """Whether a vector has numbers, and all of them finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component.

    Raises a ValueError beyond the range whose squared distances fit 64 bits.
    """
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    limit = 2.0**30 / np.sqrt(vectors.shape[1])
    if len(scaled) and np.abs(scaled).max() > limit:
        raise ValueError(f"vectors of {vectors.shape[1]} components may reach {limit / SCALE:.0f} at most")
    return scaled.astype(np.int64)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All dot products between rows of two int64 matrices, exactly, by float64 matrix products.

    Numbers are cut into limbs so small that no sum of products of two limbs
    reaches 2^53. The limbs' products are put together as int64. Only the highest
    limb has a sign.
    """
    bits = (EXACT_BITS - 1 - left.shape[1].bit_length()) // 2

    def limbs(values: np.ndarray) -> list[np.ndarray]:
        found = []
        while values.size and max(values.max(), -values.min()) >> bits:
            found.append((values & ((1 << bits) - 1)).astype(np.float64))
            values = values >> bits
        return [*found, values.astype(np.float64)]

    total = np.zeros((len(left), len(right)), np.int64)
    other = limbs(right)
    for i, a in enumerate(limbs(left)):
        for j, b in enumerate(other):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, squared distances) of every part of every vector; ties go to the first entry.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    parts, _, width = codebooks.shape
    codes, errors = (np.zeros((len(vectors), parts), np.int64) for _ in range(2))
    for part, book in enumerate(codebooks):
        own = vectors[:, part * width : (part + 1) * width]
        distances = (book * book).sum(axis=1) - 2 * dot_products(own, book)
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1) + (own * own).sum(axis=1)
    return codes, errors


def integer_batches(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded runs of rows with their ``vector`` as integers, ``width`` in each."""
    for first in range(0, batch.num_rows, ROWS_AT_ONCE):
        rows = batch.slice(first, ROWS_AT_ONCE)
        yield rows, to_integers(rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused ones stay.

    A task adds up its own rows, so one row for each entry leaves it.
    """
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, rows in integer_batches(batch, parts * width):
                codes, _ = nearest_entries(rows, codebooks)
                for part in range(parts):
                    order = np.argsort(codes[:, part], kind="stable")
                    used, starts, members = np.unique(codes[order, part], return_index=True, return_counts=True)
                    total[part, used] += np.add.reduceat(rows[order, part * width : (part + 1) * width], starts)
                    count[part, used] += members
        part, entry = np.nonzero(count)
        found = {"part": part, "entry": entry, "members": count[part, entry], "total": list(total[part, entry])}
        yield pa.RecordBatch.from_pandas(pd.DataFrame(found), schema=schema, preserve_index=False)

    schema = pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))])
    added = vectors.select("vector").mapInArrow(sums, "part long, entry long, members long, total array<long>")
    each = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"at_{i}") for i in range(width)]
    better = codebooks.copy()
    for part, entry, members, *total in added.groupBy("part", "entry").agg(F.sum("members"), *each).collect():  # as many rows as entries
        better[part, entry] = [int(x) // members for x in total]
    return better


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, position) for ``vectors`` (id, vector), or None if there are none to learn from.

    They start as the parts of the vectors with the smallest ids and are improved
    ``rounds`` times over all vectors. Their width is that of the first vector
    by id that can be cut into equal parts; vectors of another length don't count.
    """
    usable = vectors.where(is_finite(F.col("vector")) & (F.size("vector") % parts == 0))
    by_id = [F.asc_nulls_last("id"), F.asc("vector")]
    first = usable.orderBy(*by_id).select(F.size("vector")).first()
    if first is None:
        return None
    usable = usable.where(F.size("vector") == first[0])
    start = usable.orderBy(*by_id).limit(entries).select("vector").collect()
    codebooks = np.ascontiguousarray(to_integers(np.array([row[0] for row in start])).reshape(len(start), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = improved(usable, codebooks)
    return codebooks


def compress(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` without ``vector``, but with its ``code`` (two hex digits a part) and ``error``.

    ``error`` is the squared distance to what the code stands for. Null vectors, those
    with null or non-finite components and those of another length than the
    codebooks' have null in both.
    """
    parts, _, width = codebooks.shape
    right = is_finite(F.col("vector")) & (F.size("vector") == parts * width)
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, numbers in integer_batches(batch, parts * width):
                codes, errors = nearest_entries(numbers, codebooks)
                text = codes.astype(np.uint8).tobytes().hex()
                digits = 2 * parts
                code = pa.array([text[i : i + digits] for i in range(0, len(text), digits)], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), code, pa.array(errors.sum(axis=1))], names=[*kept, "code", "error"])

    blank = vectors.where(~F.coalesce(right, F.lit(False))).select(*kept, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return vectors.where(right).select(*kept, "vector").mapInArrow(coded, blank.schema).unionByName(blank)


def codebooks_hash(codebooks: np.ndarray) -> str:
    """SHA-256 of all integers of the codebooks in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding that has only finite numbers, with the error of all of its label.

    Embeddings that don't have the usual length keep null codes. Labels are
    added up before they meet the rows, so a frequent one is no burden.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    vectors = vectors.where(F.col("vector").isNotNull() & ((F.size("vector") == 0) | is_finite(F.col("vector"))))
    codebooks = fit_codebooks(vectors)
    if codebooks is None:
        return vectors.selectExpr("id as vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256").limit(0)
    coded = Workspace(spark, "vector-codes").land(compress(vectors, codebooks), "coded")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks_hash(codebooks)).alias("codebooks_sha256")
    )
