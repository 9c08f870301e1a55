"""Telling the language of texts from their character n-grams."""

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
from ledgerspark.llm.text_arrays import BYTE_CODES, span_hashes, text_chunks, windows

WIDTHS = (1, 2, 3)
BITS = 13
FEATURES = 1 << BITS
ROWS_AT_ONCE = 64
LEAST_BOUND = 50
DRAWS = 1 << 40


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray  # inverse document frequency of each feature
    weights: np.ndarray  # (features + 1, languages); the last row is the bias
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(weigh(counts, self.rarity) @ self.weights[:-1] + self.weights[-1], self.temperature)


def softmax(scores: np.ndarray, temperature: float = 1) -> np.ndarray:
    scaled = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return scaled / scaled.sum(axis=1, keepdims=True)


def weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1."""
    weighed = np.log1p(counts) * rarity
    return weighed / np.maximum(np.sqrt((weighed**2).sum(axis=1, keepdims=True)), 1e-9)


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts of hashed n-grams of 1 to 3 characters) of a few whole texts at a time."""
    for first, end, data, offsets in text_chunks(column):
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        borders = np.r_[begins, len(data)]
        codes, places = BYTE_CODES[data], np.searchsorted(begins, offsets)
        grams = []
        for width in WIDTHS:
            starts, ends, rows = windows(places, width)
            grams.append(((span_hashes(codes, borders[starts], borders[ends]) >> np.uint64(64 - BITS)).astype(np.int64), rows))
        for low in range(0, end - first, ROWS_AT_ONCE):
            high = min(low + ROWS_AT_ONCE, end - first)
            counts = np.zeros((high - low) * FEATURES)
            for features, rows in grams:
                row = np.repeat(np.arange(high - low), np.diff(rows[low : high + 1]))
                counts += np.bincount(row * FEATURES + features[rows[low] : rows[high]], minlength=len(counts))
            yield first + low, counts.reshape(-1, FEATURES).astype(np.float32)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each hashed n-gram occurs; the last number counts the texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for _, counts in gram_counts(batch.column("text")):
                total[:-1] += (counts > 0).sum(axis=0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], names=["feature", "n"])

    rows = texts.select("text").mapInArrow(partial, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # one row for each feature
    total = np.zeros(FEATURES + 1)
    total[found["feature"]] = found["n"]
    return total


def rows_of_each(counts: np.ndarray, most_rows: int) -> float:
    """The bound for each language at which all of them give ``most_rows`` rows; infinite if they have no more."""
    ordered = np.sort(counts)
    bounds = (most_rows - np.cumsum(ordered) + ordered) / np.arange(len(ordered), 0, -1)
    above = np.flatnonzero(ordered > bounds)
    return max(LEAST_BOUND, bounds[above[0]]) if len(above) else np.inf


def fit_languages(labelled: DataFrame, most_rows: int = 4000) -> LanguageModel:
    """Learn to tell languages from ``labelled`` (doc_id, text, lang).

    Document frequencies are taken over all rows. The weights are fitted to a
    sample of about ``most_rows`` rows, as a multinomial logistic regression with
    an elastic net. Rare languages give all their rows and the others equally many,
    so every language is learned however few of the rows have it. Every fifth row
    of a language is kept apart; these set the temperature that makes the
    probabilities honest over all rows. Rows without a language are left out.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS)).alias("draw")
    labelled = labelled.where("lang is not null").select("text", "lang", draw)
    frequencies = document_frequencies(labelled)
    rows = frequencies[-1]
    if not rows:
        raise ValueError("no text has a language to learn from")
    rarity = np.log((1 + rows) / (1 + frequencies[:-1])) + 1
    found = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least")).collect()  # one row for each language
    totals = {row.lang: row.n for row in found}
    bound = rows_of_each(np.array(list(totals.values())), most_rows)
    limits = [(row.lang, max(row.least, int(min(1.0, bound / row.n) * DRAWS))) for row in found]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, highest long")
    sample = labelled.join(F.broadcast(limits), "lang").where("draw <= highest").select("text", "lang")

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in gram_counts(batch.column("text")):
                kept = [(np.flatnonzero(row).astype(np.int16), row[row > 0]) for row in counts]
                columns = [pa.array([x[i].tobytes() for x in kept], pa.binary()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(counts)), *columns], names=["lang", "features", "counts"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        languages = sorted(rows["lang"].unique())
        rows = rows.sort_values(["lang", "features", "counts"], ignore_index=True)  # the same result in any order
        truth = np.searchsorted(languages, rows["lang"])

        def dense(chosen: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(chosen), FEATURES))
            for i, row in enumerate(chosen):
                counts[i, np.frombuffer(rows["features"][row], np.int16)] = np.frombuffer(rows["counts"][row], np.float32)
            return np.hstack([weigh(counts, rarity), np.ones((len(chosen), 1))])

        apart = (np.arange(len(rows)) - np.searchsorted(truth, truth)) % 5 == 4
        learned = np.flatnonzero(~apart)
        weight = (len(learned) / len(languages) / np.bincount(truth[learned]))[truth]  # all languages count alike
        leader = ProximalLeader(FEATURES + 1, len(languages), rate=1.0, l1=0.01, l2=0.01)
        for batch in in_batches(len(learned), 64, epochs=6):
            inputs = dense(learned[batch])
            wrong = softmax(inputs @ leader.weights())
            wrong[np.arange(len(batch)), truth[learned[batch]]] -= 1
            leader.learn(slice(None), inputs.T @ (wrong * weight[learned[batch], None]) / len(batch))
        weights, held = leader.weights(), np.flatnonzero(apart)
        stands_for = (np.array([totals[name] for name in languages]) / np.bincount(truth))[truth[held]]
        scores = np.vstack([dense(held[i : i + 64]) @ weights for i in range(0, len(held), 64)]) if len(held) else np.zeros((0, len(languages)))

        def loss(temperature: float) -> float:
            return -np.average(np.log(softmax(scores, temperature)[np.arange(len(held)), truth[held]] + 1e-12), weights=stands_for)

        temperature = min(np.geomspace(0.02, 5, 60), key=loss) if len(held) else 1.0
        return pd.DataFrame({"lang": languages, "weights": [w.tobytes() for w in weights.T], "temperature": temperature})

    # The sample is bounded, so one task may hold it.
    fitted = sample.mapInArrow(sparse, "lang string, features binary, counts binary").groupBy().applyInPandas(fit, "lang string, weights binary, temperature double")
    model = fitted.toPandas()
    weights = np.stack([np.frombuffer(w) for w in model["weights"]], axis=1)
    return LanguageModel(list(model["lang"]), rarity, weights, float(model["temperature"][0]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row, from its whole text.

    ``score`` is the calibrated probability of the predicted language. A text that is
    null or has no letter is ``und`` with a score of 0. Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            for first, counts in gram_counts(batch.column("text")):
                found = model.probabilities(counts)
                told = letters[first : first + len(counts)]
                best = np.where(told, names[found.argmax(axis=1)], "und")
                score = np.where(told, found.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(counts)), pa.array(best, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    A quarter, chosen by a checksum of doc_id, is held out to measure accuracy. Without
    documents the result is empty; documents of which none has a language are an error.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    if documents.isEmpty():
        return documents.selectExpr("doc_id", "false as held_out", "'' as lang_pred", "0D as score")
    held_out = is_held_out(2, 4)
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
