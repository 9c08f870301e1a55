"""Scoring how well written documents are, from statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.folds import is_held_out
from ledgerspark.llm.staging import Workspace
from ledgerspark.llm.text_arrays import BYTE_CODES, SPACE, distinct_by_row, running_sum, span_hashes, text_chunks, token_spans

STATISTICS = (
    "log_words", "word_length", "word_length_spread", "symbols", "digits", "capitals", "short_words",
    "distinct_words", "repeats", "words_with_symbols", "words_by_line",
)
CURVES = 150  # random Fourier features
BINS = 1000
THRESHOLD = 0.5


def _kind(*kinds: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(b"".join(kinds), np.uint8)] = True
    return table


DIGIT, CAPITAL = _kind(b"0123456789"), _kind(bytes(range(65, 91)))
SYMBOL = _kind(bytes(range(33, 127))) & ~DIGIT & ~CAPITAL & ~_kind(bytes(range(97, 123)), b".,;:!?'\"()-")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; all 0 without words."""
    starts, ends, words = token_spans(SPACE[data], offsets)
    lengths, count = (ends - starts).astype(np.float64), np.diff(words).astype(np.float64)

    def by_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
        total = running_sum(values.astype(np.float64))
        return total[borders[1:]] - total[borders[:-1]]

    some, size = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
    hashes = span_hashes(BYTE_CODES[data], starts, ends)
    _, distinct = distinct_by_row(hashes, words)
    again = np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else np.zeros(0, bool)
    symbols = running_sum(SYMBOL[data].astype(np.int64))
    mean = by_text(lengths, words) / some
    columns = [
        np.log1p(count), np.minimum(mean, 50), np.minimum(np.sqrt(np.maximum(by_text(lengths**2, words) / some - mean**2, 0)), 50),
        by_text(SYMBOL[data], offsets) / size, by_text(DIGIT[data], offsets) / size, by_text(CAPITAL[data], offsets) / size,
        by_text(lengths <= 3, words) / some, np.diff(distinct) / some, by_text(again, words) / some,
        by_text(symbols[ends] > symbols[starts], words) / some, np.log1p(count / (1 + by_text(data == 10, offsets))),
    ]
    return np.where(count[:, None] > 0, np.stack(columns, axis=1), 0)


def measure_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of each whole text; null counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                values = text_statistics(data, offsets)
                lists = pa.ListArray.from_arrays(np.arange(end - first + 1, dtype=np.int32) * len(STATISTICS), values.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), lists], names=["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measured, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Ridge regression on random Fourier features, and the steps that calibrate it."""

    mean: np.ndarray
    spread: np.ndarray
    ridge: np.ndarray
    at: np.ndarray
    chance: np.ndarray
    width: float = 3.0

    def curves(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel of the given width."""
        draw = np.random.default_rng(11)
        waves, shifts = draw.normal(size=(len(STATISTICS), CURVES)) / self.width, draw.uniform(0, 2 * np.pi, CURVES)
        scaled = np.clip((statistics - self.mean) / self.spread, -10, 10)
        return np.hstack([np.cos(scaled @ waves + shifts) * np.sqrt(2 / CURVES), np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.curves(statistics) @ self.ridge, -0.5, 1.5)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.at, self.chance)


def rising_steps(at: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Isotonic regression: the best non-decreasing rates for bins in ascending order."""
    blocks: list[list[float]] = []
    for hit, row in zip(hits, rows, strict=True):
        blocks.append([hit, row, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), hit / row) for hit, row, n in blocks])


def _stacked(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(measured: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) of measured documents.

    Every partition sums its share of the normal equations; only those sums, whose
    size is fixed, leave it. Isotonic steps over the fitted values then turn them
    into chances. Null labels and ids are left out.
    """
    spread = [f(F.col("statistics")[i]) for f in (F.mean, F.stddev_pop) for i in range(len(STATISTICS))]
    moments = np.array(measured.agg(*spread).first(), float)  # one row
    mean, deviation = np.split(np.nan_to_num(moments), 2)
    model = QualityModel(mean, np.maximum(deviation, 1e-6), np.zeros(CURVES + 1), np.zeros(1), np.zeros(1))
    known = measured.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality")), "doc_id")
    upper = np.triu_indices(CURVES + 2)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CURVES + 2, CURVES + 2))
        for batch in batches:
            rows = np.hstack([model.curves(_stacked(batch)), batch.column("quality").to_numpy()[:, None]])
            total += rows.T @ rows
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["place", "value"])

    sums = known.select("statistics", "quality").mapInArrow(equations, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    if not len(sums):
        raise ValueError("no document has a label to learn from")
    total = np.zeros((CURVES + 2, CURVES + 2))
    total[upper[0][sums["place"]], upper[1][sums["place"]]] = sums["value"]
    total = total + np.triu(total, 1).T
    rows = total[-2, -2]
    model.ridge = np.linalg.solve(total[:-1, :-1] + ridge * rows * np.diag(np.r_[np.full(CURVES, 1 / CURVES), 1e-9]), total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(model.raw(_stacked(batch)) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("quality")], names=["bin", "quality"])

    steps = known.select("statistics", "quality").mapInArrow(binned, "bin long, quality double").groupBy("bin").agg(F.sum("quality").alias("hits"), F.count("*").alias("rows"))
    steps = steps.toPandas().sort_values("bin")  # 2,001 bins at most
    model.at = steps["bin"].to_numpy() / BINS
    model.chance = rising_steps(model.at, steps["hits"].to_numpy(float), steps["rows"].to_numpy(float))
    return model


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score), the chance that a measured document is of good quality."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_stacked(batch)))], names=["doc_id", "score"])

    return measured.mapInArrow(scored, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``documents`` that score 0.5 or more, with all their columns."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(place)):
                good = model.scores(text_statistics(data, offsets)) >= THRESHOLD
                yield batch.slice(first, end - first).filter(pa.array(good))

    place = documents.columns.index("text")
    return documents.mapInArrow(chosen, documents.schema)


def quality_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``documents``.

    A third of the labels is held out to measure accuracy. Null and empty texts
    are scored by their statistics, which are all 0. Without documents the result is
    empty; documents without any label are an error.
    """
    if documents.isEmpty():
        return documents.selectExpr("doc_id", "false as held_out", "0D as score", "0 as predicted")
    measured = Workspace(documents.sparkSession, "quality").land(measure_texts(documents), "measured")
    model = fit_quality(measured, labels.where(~is_held_out(1, 3)))
    return score_quality(measured, model).select("doc_id", is_held_out(1, 3).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality_of(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
