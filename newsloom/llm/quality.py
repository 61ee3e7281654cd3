"""Text quality by a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.config import ship_code
from newsloom.llm.common import read_table, stored


def statistics(text: str | None) -> list[float]:
    """Transformed shares and lengths that tell prose from junk; zeros for texts without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 12
    n, size = len(words), len(text)
    lines = [x for x in text.split("\n") if x.strip()]
    counts = Counter(words)
    raw = text.encode("utf-8", "surrogatepass")
    upper = n_of(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / len(raw)
    digits = n_of(raw, b"0123456789") / len(raw)
    marks = n_of(raw, b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~") / len(raw)
    stops = n_of(raw, b".,") / n
    same = sum(a == b for a, b in zip(words, words[1:])) / n
    squeezed = len(zlib.compress(raw, 1)) / len(raw)
    root = np.sqrt
    return [float(x) for x in (
        np.log1p(n), np.log(size / n), root(upper), root(digits), root(marks), root(stops), root(same),
        squeezed, root(counts.most_common(1)[0][1] / n), np.log(len(counts)) / np.log(n + 1),
        root(1 - len(set(lines)) / len(lines)), np.log(n / len(lines)))]


def n_of(raw: bytes, members: bytes) -> int:
    return len(raw) - len(raw.translate(None, members))


class Discriminant:
    """Gaussian per class, with its covariance shrunk towards the shared one and towards a multiple of I."""

    def __init__(self, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrink: float, ridge: float) -> None:
        total = sum(n for n, _, _ in moments.values()) or 1
        means = {c: s / n for c, (n, s, _) in moments.items()}
        scatter = {c: q - n * np.outer(means[c], means[c]) for c, (n, _, q) in moments.items()}
        shared = sum(scatter.values(), np.zeros(())) / total
        self.classes = {}
        for c, (n, _, _) in moments.items():
            cov = (1 - shrink) * scatter[c] / n + shrink * shared
            cov = (1 - ridge) * cov + ridge * np.trace(cov) / len(cov) * np.eye(len(cov)) + 1e-9 * np.eye(len(cov))
            factor = np.linalg.cholesky(cov)
            self.classes[c] = (means[c], np.linalg.inv(factor),
                               np.log(n / total) - np.log(np.diag(factor)).sum())

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row of `x`."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0)))
        log = {c: bias - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1)
               for c, (mean, inverse, bias) in self.classes.items()}
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def class_moments(features: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of `features` (label, stats) per label, over all rows."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for label, rows in frame.groupby("label"):
                x = np.column_stack([np.ones(len(rows)), np.stack(rows["stats"].to_numpy())])
                sums[label] = sums.get(label, 0) + x.T @ x
        yield pd.DataFrame([(c, i, v) for c, m in sums.items() for i, v in enumerate(m.ravel())],
                           columns=["label", "place", "value"])

    cells = features.mapInPandas(run, "label int, place int, value double").groupBy("label", "place").agg(
        F.sum("value").alias("value")).orderBy("label", "place").toPandas()
    found = {}
    for label, rows in cells.groupby("label"):
        m = rows["value"].to_numpy()
        m = m.reshape(int(len(m) ** 0.5), -1)
        found[int(label)] = (m[0, 0], m[0, 1:], m[1:, 1:])
    return found


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7,
                  shrink: float = 0.1, ridge: float = 1e-3) -> DataFrame:
    """Score `docs` (doc_id, text) by what `labels` (doc_id, quality 0 or 1) mark where `learn` holds.

    Returns doc_id, score (0 to 1) and predicted (1 from `threshold` on). Null and empty
    texts get the score of their all-zero statistics. Repeated rows are returned as often as
    they occur. With labels of one class only, that class is the score; without any, 0.
    """
    ship_code(docs.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "stats": [statistics(t) for t in frame["text"]]})

    stats = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, stats array<double>"), "statistics")
    known = labels.where(learn & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    model = stats.sparkSession.sparkContext.broadcast(
        Discriminant(class_moments(stats.join(known, "doc_id").select("label", "stats")), shrink, ridge))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return stats.select("doc_id", score("stats").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
