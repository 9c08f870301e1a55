"""Compressed vectors against a brute-force version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import vector_codes
from tests.conftest import land

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows):
    """{(id, code, error)} and the hash of the codebooks, in Python's own integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // 4
    parts = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(4)]
    books = [own[:256] for own in parts]

    def nearest(part, book):
        found = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
        return found.index(min(found)), min(found)

    for _ in range(4):
        for own, book in zip(parts, books, strict=True):
            chosen = [nearest(part, book)[0] for part in own]
            for entry in set(chosen):
                members = [part for part, c in zip(own, chosen, strict=True) if c == entry]
                book[entry] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    coded = [[nearest(part, book) for part in own] for own, book in zip(parts, books, strict=True)]
    result = {(i, "".join(f"{c[k][0]:02x}" for c in coded), sum(c[k][1] for c in coded)) for k, (i, _) in enumerate(kept)}
    joined = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(joined.encode()).hexdigest()


def test_codes_equal_brute_force(spark, tables_dir):
    draw = random.Random(4)
    good = [(i, [round(draw.gauss(0, 1) * 8) / 8 for _ in range(8)]) for i in range(300)]  # coarse, so that ties occur
    good += [(300, good[0][1]), (301, [-1e4] * 8)]
    odd = [(400, None), (401, [1.0, None] * 4), (402, [math.nan] * 8), (403, [math.inf] * 8), (404, [1.0, 2.0]), (405, [])]
    rows = [(i, v, None if i % 3 else i % 2, "x") for i, v in good + odd]
    tables = land(tables_dir, embeddings=spark.createDataFrame(rows, SCHEMA))
    got = vector_codes.compressed_embeddings(spark, tables).collect()
    expected, books = brute_force(good)
    coded = [r for r in got if r.code is not None]
    assert {(r.vec_id, r.code, r.error) for r in coded} == expected and len(coded) == len(good)
    assert sorted(r.vec_id for r in got if r.code is None) == [404, 405]  # another length than the rest
    assert {r.codebooks_sha256 for r in got} == {books}
    labels = {i: label for i, _, label, _ in rows}
    for r in coded:
        assert r.label_error == sum(x.error for x in coded if labels[x.vec_id] == labels[r.vec_id])


def test_empty_table(spark, tables_dir):
    tables = land(tables_dir, embeddings=spark.createDataFrame([], SCHEMA))
    got = vector_codes.compressed_embeddings(spark, tables)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0


def test_dot_products_of_large_numbers_are_exact():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-(2**28), 2**28, (n, 16)) for n in (5, 7))
    assert (vector_codes.dot_products(a, b) == a @ b.T).all()


def test_numbers_beyond_the_exact_range_stop_the_job(spark):
    vectors = spark.range(1).select("id", F.array(*[F.lit(1e30)] * 4).alias("vector"))
    with pytest.raises(ValueError, match="may reach"):
        vector_codes.fit_codebooks(vectors)
