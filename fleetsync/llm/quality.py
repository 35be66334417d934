"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Every text becomes a short vector of statistics. Random Fourier features turn it into one whose
dot products approximate a Gaussian kernel, so a linear ridge fit bends like a kernel machine.
The fit needs only sums over rows (normal equations), which partitions add up on their own. Scores
of rows that a fit has not seen are then mapped to probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.common import held_out, remainder, ship, stage, table, text_bytes

SEED = 42
N_FOURIER = 200
RIDGE = 1.0
N_BINS = 1000
THRESHOLD = 0.3
# Partitions that partial sums pass on the way to one: bounds what a task and the driver read.
SUM_WIDTH = 32

CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
    "space": b" \t\r\x0b\x0c", "symbol": b"#*$%&|<>@^~_=+\\{}[]/", "stop": b".,;:",
    "loud": b"!?", "other": range(128, 256),
}
CLASS_OF = np.stack([np.isin(np.arange(256), list(c)) for c in CLASSES.values()], axis=1)
N_STATISTICS = len(CLASSES) + 6


def statistics(text: bytes) -> list[float]:
    """Shares of character classes, and length and repetition of words and lines."""
    size = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_OF / size
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    n = max(len(words), 1)
    return [*np.sqrt(shares), np.log1p(len(words)), np.log1p(size / n),
            len(set(words)) / n, len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
            len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / max(len(lines), 1))]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column("bytes")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(stats, pa.list_(pa.float64()))],
                names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("bytes")).mapInArrow(
        run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """A fitted classifier; ``scores`` gives the probability of good quality, 0 to 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        return fourier(stats, self.mean, self.scale)

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(stats) @ self.weights, self.knots, self.values)


def fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, with a constant as the last one."""
    rng = np.random.default_rng(SEED)
    width = stats.shape[1]
    directions = rng.normal(0, np.sqrt(1 / width), (width, N_FOURIER))
    phases = rng.uniform(0, 2 * np.pi, N_FOURIER)
    x = np.clip((stats - mean) / scale, -6, 6)
    waves = np.cos(x @ directions + phases) * np.sqrt(2 / N_FOURIER)
    return np.hstack([waves, np.ones((len(x), 1))])


def normal_equations(train: DataFrame, mean: np.ndarray, scale: np.ndarray) -> dict[int, np.ndarray]:
    """Per fold, the sum over rows of the outer product of (features, label) with itself."""
    size = N_FOURIER + 2

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {fold: np.zeros((size, size)) for fold in (0, 1)}
        for frame in frames:
            x = np.hstack([fourier(np.stack(frame["stats"]), mean, scale),
                           frame[["label"]].to_numpy(float)]) if len(frame) else np.zeros((0, size))
            for fold in sums:
                own = x[frame["fold"].to_numpy() == fold]
                sums[fold] += own.T @ own
        yield pd.DataFrame({"fold": list(sums), "total": [s.ravel() for s in sums.values()]})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for fold, total in zip(frame["fold"], frame["total"]):
                sums[fold] = sums.get(fold, 0) + total
        if sums:
            yield pd.DataFrame({"fold": list(sums), "total": list(sums.values())})

    schema = "fold int, total array<double>"
    parts = train.mapInPandas(add, schema).repartition(SUM_WIDTH).mapInPandas(merge, schema)
    sums = {fold: np.zeros((size, size)) for fold in (0, 1)}
    for row in parts.toLocalIterator():  # at most SUM_WIDTH rows for each fold
        sums[row["fold"]] += np.reshape(row["total"], (size, size))
    return sums


def ridge(sums: np.ndarray) -> np.ndarray:
    gram, target = sums[:-1, :-1], sums[:-1, -1]
    penalty = np.full(len(gram), RIDGE)
    penalty[-1] = 1e-6
    return np.linalg.solve(gram + np.diag(penalty), target)


def isotonic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing means closest to ``totals / counts``: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for count, total in zip(counts, totals):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total_, count_, width = pools.pop()
            pools[-1] = [pools[-1][0] + total_, pools[-1][1] + count_, pools[-1][2] + width]
    return np.concatenate([np.full(int(w), t / c) for t, c, w in pools])


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all rows of ``stats(doc_id, stats)`` that have a label in ``labels(doc_id, label)``.

    Repeated labels of a document count as their mean. Without any label every score is 1, so
    that nothing is rejected on no evidence.
    """
    own = (labels.where("doc_id is not null and label is not null")
           .groupBy("doc_id").agg(F.avg("label").alias("label")))
    train = stage(stats.join(own, "doc_id").select(
        "stats", "label", (F.xxhash64("doc_id") % 2 == 0).cast("int").alias("fold")), "train")
    each = [F.col("stats")[i] for i in range(N_STATISTICS)]
    sums = train.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not sums[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS),
                            np.zeros(N_FOURIER + 1), np.array([0.0]), np.array([1.0]))
    mean = np.array(sums[1:N_STATISTICS + 1])
    scale = np.maximum(np.array(sums[N_STATISTICS + 1:]), 1e-3)
    parts = normal_equations(train, mean, scale)
    unseen = {fold: ridge(parts[1 - fold]) for fold in parts}

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = fourier(np.stack(frame["stats"]), mean, scale)
                raw = np.where(frame["fold"] == 0, x @ unseen[0], x @ unseen[1])
                place = np.clip((raw + 0.5) / 2 * N_BINS, 0, N_BINS - 1).astype(int)
                yield (pd.DataFrame({"bin": place, "n": 1, "total": frame["label"]})
                       .groupby("bin", as_index=False).sum())

    bins = (train.mapInPandas(binned, "bin int, n long, total double").groupBy("bin")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("bin").toPandas())
    # One good and one bad row spread over the pools keep scores off 0 and 1 on little evidence.
    share = (bins["total"].sum() + 1) / (bins["n"].sum() + 2)
    values = isotonic(bins["n"].to_numpy(float) + 1e-3, bins["total"].to_numpy(float) + 1e-3 * share)
    return QualityModel(mean, scale, ridge(parts[0] + parts[1]),
                        (bins["bin"].to_numpy() + 0.5) / N_BINS * 2 - 0.5, np.clip(values, 0, 1))


def scored(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with the ``score`` of each row; empty texts are scored like any other."""
    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(column)) if len(column) else [], dtype=float)

    return stats.withColumn("score", score("stats"))


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "labels").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fifth."""
    stats = stage(text_statistics(table(spark, root, "documents")), "statistics")
    model = fit(stats, quality_labels(spark, root).where(remainder(5) != 0))
    return scored(stats, model).select(
        "doc_id", held_out(5).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score below ``threshold``; columns and repeats stay as they are."""
    model = fit(text_statistics(docs), labels)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=bool)
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])) >= threshold)

    return docs.where(good(text_bytes()))


ship(__name__)
