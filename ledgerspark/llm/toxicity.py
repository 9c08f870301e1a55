"""Finding toxic documents without blaming the groups they mention."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.folds import is_held_out
from ledgerspark.llm.proximal import ProximalLeader, in_batches
from ledgerspark.llm.text_arrays import BYTE_CODES, distinct_pairs, mix, span_hashes, text_chunks, token_spans

BITS = 18
FEATURES = 1 << BITS
THRESHOLD = 0.7
STEMS = (4, 5, 6, 7, 8, 9, 10)
# Terms for groups of people, each with the one that takes its place.
IDENTITY_SWAPS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("transgender", "cisgender"), ("black", "white"), ("african", "european"), ("asian", "american"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
    ("immigrants", "locals"), ("refugees", "residents"), ("disabled", "athletic"), ("old", "young"),
)
NO_WORD = np.ones(256, bool)
NO_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_features(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed features, and the texts' offsets among them.

    Features are words and the first bytes of longer words, which inflected and
    compound insults share. Identity ``terms`` count as whole words only, so
    that swapping them changes nothing else.
    """
    starts, ends, words = token_spans(NO_WORD[data], offsets)
    codes = BYTE_CODES[data]
    hashes, rows = span_hashes(codes, starts, ends), np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    found = [(rows, hashes)]
    plain = ~np.isin(hashes, terms)
    for length in STEMS:
        long = plain & (ends - starts > length)
        found.append((rows[long], mix(span_hashes(codes, starts[long], starts[long] + length))))
    rows, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    cut, borders = distinct_pairs(rows, (hashes >> np.uint64(64 - BITS)) << np.uint64(64 - BITS), len(offsets) - 1)
    return (cut >> np.uint64(52 - BITS)).astype(np.int32), borders


def term_hashes(swaps: tuple[tuple[str, str], ...]) -> np.ndarray:
    """The hashes of all identity terms, in pairs."""
    joined = np.frombuffer(" ".join(term for pair in swaps for term in pair).encode(), np.uint8)
    starts, ends, _ = token_spans(NO_WORD[joined], np.array([0, len(joined)]))
    return span_hashes(BYTE_CODES[joined], starts, ends)


def swap_features(terms: np.ndarray) -> np.ndarray:
    """For each feature, the one that takes its place when identity terms are swapped."""
    place = np.arange(FEATURES)
    a, b = (terms >> np.uint64(64 - BITS)).astype(np.int64).reshape(-1, 2).T
    place[a], place[b] = b, a
    return place


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    terms: np.ndarray

    def scores(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(self.weights[features])]
        return 1 / (1 + np.exp(-np.clip(self.bias + total[rows[1:]] - total[rows[:-1]], -40, 40)))


def fit_weights(features: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray, fairness: float, epochs: int = 10) -> ToxicityModel:
    """Logistic regression that also pays for scores that change with the group named.

    The loss of a text is its log loss plus ``fairness`` times the squared change of
    its score when all its identity terms are swapped.
    """
    swaps = np.r_[swap_features(terms), FEATURES]
    leader = ProximalLeader(FEATURES + 1, 1, rate=2.0, l1=20.0, l2=0.1)
    for batch in in_batches(len(features), 32, epochs):
        sizes = np.array([len(features[i]) + 1 for i in batch])
        rows = np.repeat(np.arange(len(batch)), sizes)
        words = np.concatenate([np.r_[features[i], FEATURES] for i in batch])
        swapped = swaps[words]
        moved = swapped != words
        used, place = np.unique(np.r_[words, swapped[moved]], return_inverse=True)
        weights, own, other = leader.weights(used)[:, 0], place[: len(words)], place[len(words) :]
        score = np.bincount(rows, weights[own], len(batch))
        wrong = 1 / (1 + np.exp(-np.clip(score, -40, 40))) - toxic[batch]
        gradient = np.bincount(own, wrong[rows], len(used))
        change = np.bincount(rows[moved], weights[own[moved]] - weights[other], len(batch))
        push = 2 * fairness * change[rows[moved]]
        gradient += np.bincount(own[moved], push, len(used)) - np.bincount(other, push, len(used))
        leader.learn(used, gradient[:, None])
    weights = leader.weights()[:, 0]
    return ToxicityModel(weights[:-1], float(weights[-1]), terms)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, swaps: tuple[tuple[str, str], ...] = IDENTITY_SWAPS, fairness: float = 1.0
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``documents`` (doc_id, text).

    About ``most_rows`` labelled documents are taken, with their whole texts. Null
    labels and ids are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    rows = known.count()
    if not rows:
        raise ValueError("no document has a label to learn from")
    share = int(min(1.0, most_rows / rows) * (1 << 20))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1 << 20)) < share + 1)
    terms = term_hashes(swaps)

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                features, rows = word_features(data, offsets, terms)
                packed = pa.array([features[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:], strict=True)], pa.binary())
                kept = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("toxic"), packed], names=["doc_id", "toxic", "features"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "toxic", "features"])  # the same result in any order
        model = fit_weights([np.frombuffer(x, np.int32) for x in rows["features"]], rows["toxic"].to_numpy(), terms, fairness)
        used = np.flatnonzero(model.weights)
        return pd.DataFrame({"feature": np.r_[used, -1], "weight": np.r_[model.weights[used], model.bias]})

    # The sample has a bounded number of rows: small enough to be sent to all tasks, and to fit in one.
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    fitted = chosen.mapInArrow(sparse, "doc_id long, toxic double, features binary").groupBy().applyInPandas(fit, "feature long, weight double").toPandas()
    weights = np.zeros(FEATURES + 1)
    weights[fitted["feature"]] = fitted["weight"]  # -1, the bias, comes last
    return ToxicityModel(weights[:-1], float(weights[-1]), terms)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score), the chance that a whole text is toxic; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                score = model.scores(*word_features(data, offsets, model.terms))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(score)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of the labels is held out to measure accuracy.

    Without documents the result is empty; documents without any label are an error.
    """
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    if documents.isEmpty():
        return documents.selectExpr("doc_id", "false as held_out", "0D as score", "0 as predicted")
    model = fit_toxicity(documents, labels.where(~is_held_out(1, 3)))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out(1, 3).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
