"""Text quality by positive-unlabelled learning: trusted good texts against unlabelled web text and a class prior."""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm.common import table, with_computed
from demandlens.sources.workspace import staged

#: Groups of bytes whose share of a text is a feature.
BYTES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "shouts": b"!?",
    "bars": b"|",
    "marks": b"#$%&*+<=>@\\^_`{}~[]/",
    "breaks": b"\n",
    "spaces": b" \t",
}
FEATURES = [*BYTES, "distinct", "repeats", "word_size", "size", "lines_distinct"]


def described(text: str) -> list[float]:
    """Numbers from 0 to about 1 that describe the look of a text; an empty text has zeros."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(data))
    # Square roots, as small shares matter most.
    shares = [(int(counts[list(group)].sum()) / size) ** 0.5 for group in BYTES.values()]
    repeats = sum(map(operator.eq, words, words[1:])) / n
    return [*shares, len(set(words)) / n**0.9, repeats**0.5, min(1.0, size / n / 20), np.log1p(len(data)) / 12, len(set(lines)) / len(lines)]


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``doc_id`` and its features.  Null counts as empty."""

    def describe(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        rows = np.array([described(text or "") for text in batch.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
        return dict(zip(FEATURES, rows.T, strict=True))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_computed(texts, ", ".join(f"{name} double" for name in FEATURES), lambda: describe, drop=("text",))


class Network:
    """A small network with one hidden layer, fitted by the non-negative positive-unlabelled risk."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000, rate: float = 0.01, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
        width = unlabelled.shape[1]
        self.weights = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        x_pos, x_all = self.scaled(positive), self.scaled(unlabelled)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            p, u = x_pos[rng.integers(0, len(x_pos), 512)], x_all[rng.integers(0, len(x_all), 1024)]
            x = np.concatenate([p, u])
            score, inner = self.forward(x)
            good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))  # also the sigmoid loss of calling the row bad
            slope = good * (1 - good)
            is_p = np.arange(len(x)) < len(p)
            # Risk: prior * loss(positives called bad) + max(0, loss(all called good) - prior * loss(positives called good)).
            rest = good[~is_p].mean() - prior * good[is_p].mean()
            as_good, as_bad = np.where(is_p, -prior * slope / len(p), 0), np.where(is_p, -prior * slope / len(p), slope / len(u))
            grad = as_good + as_bad if rest >= 0 else -as_bad  # a negative estimate is overfitting: step back
            back = np.outer(grad, self.weights[2]) * (1 - inner**2)
            steps_now = [x.T @ back, back.sum(0), inner.T @ grad, np.array([grad.sum()])]
            for i, g in enumerate(steps_now):
                g = g + 1e-5 * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                self.weights[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.weights[0] + self.weights[1])
        return inner @ self.weights[2] + self.weights[3], inner

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward(self.scaled(rows))[0], -30, 30)))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample_rows: int = 20_000) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) from 0 to 1; texts like the good ones of ``labels`` (doc_id, quality) score high.

    The texts are read once, for a few numbers each.  A network learns from at
    most ``sample_rows`` trusted positives and as many unlabelled texts, both
    chosen by a hash of the id.  It minimises the non-negative unbiased risk, with
    the share of good texts among the labelled ones as the class prior.  Labels
    are used only where ``learn_from`` (a condition on doc_id) holds.

    Null and empty texts are scored like any other.  Without a positive label,
    every text scores 0.5.  Returns doc_id and score, one row per input row.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.filter(learn_from) if learn_from is not None else known
    features = staged(text_features(docs), "text_features")
    some = lambda df: df.orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows).select(*FEATURES).toPandas().to_numpy(float)
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    positive = some(features.join(known.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi"))
    if not len(positive):
        return features.select("doc_id", F.lit(0.5).alias("score"))
    network = Network(positive, some(features), min(prior, 0.99))

    def score(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"score": network.score(np.column_stack([batch.column(name).to_numpy() for name in FEATURES]))}

    return with_computed(features, "score double", lambda: score, drop=tuple(FEATURES))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; every third document's label, by a hash of its id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~fold)
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
