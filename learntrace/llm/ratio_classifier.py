"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed character n-grams.  Every n-gram is scaled by the
log of how much more often it occurs in texts of class 1 than of class 0, and a
linear model with hinge loss is fitted to the scaled sets by dual coordinate
descent.  A logistic curve through the training margins turns a margin into a
score between 0 and 1.

The model is fitted on at most ``max_rows`` labelled texts, which bounds what
the driver holds.  The finished weights have a fixed size and are sent to every
task, which then scores whole texts in batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrace.llm.batches import map_texts


@dataclass(frozen=True)
class RatioModel:
    """Weights per hashed n-gram, and the curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float
    sizes: tuple[int, ...]
    bits: int

    def score(self, text: str) -> float:
        grams = ngrams(text, self.sizes, self.bits)
        margin = float(self.weights[grams].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def ngrams(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """The distinct hashed character n-grams of a text, in rising order.

    Letters are lowered and the text stands between two spaces, so that its first
    and last words look like any other.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.zeros(1 << bits, bool)
    hashed = np.zeros(len(codes), np.uint32)
    for size in range(1, max(sizes) + 1):
        if size > len(codes):
            break
        hashed = hashed[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in sizes:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            seen[mixed >> np.uint32(32 - bits)] = True
        hashed = hashed[:-1]
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, bits: int,
                     smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram, the log of its share among texts of class 1 over that of class 0."""
    counts = np.full((2, 1 << bits), smoothing)
    for grams, label in zip(rows, labels):
        counts[label, grams] += 1
    totals = np.bincount(labels, minlength=2)[:, None] + 2 * smoothing
    return np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float,
              passes: int, seed: int = 0) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for an L2-regularised squared hinge loss.

    Texts of the rarer class weigh as much in total as those of the other one.
    Returns the weights of the scaled n-grams and the bias.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.bincount(labels, minlength=2)[labels] * 2 / len(labels)
    slack = share / (2 * cost)
    norms = np.array([float((ratios[g] ** 2).sum()) + 1 for g in rows]) + slack
    alphas, weights, bias = np.zeros(len(rows)), np.zeros(len(ratios)), 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            grams = rows[i]
            scaled = ratios[grams]
            gradient = signs[i] * (weights[grams] @ scaled + bias) - 1 + slack[i] * alphas[i]
            new = max(alphas[i] - gradient / norms[i], 0.0)
            if new != alphas[i]:
                step = (new - alphas[i]) * signs[i]
                weights[grams] += step * scaled
                bias += step
                alphas[i] = new
    return weights, bias


def fit_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back margins, by Newton steps."""
    targets = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2),
                       1 / ((labels == 0).sum() + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        hessian = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(hessian, inputs.T @ (p - targets) + 1e-3 * found)
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def fit_texts(texts: list[str], labels: list[int], sizes: tuple[int, ...], bits: int,
              cost: float, passes: int = 8, folds: int = 3) -> RatioModel:
    """Fit the classifier on texts in memory.

    The logistic curve is fitted to margins of models that have not seen the text.
    Without texts of both classes, every score is the share of class 1 (or 0).
    """
    marks = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        share = float(marks.mean()) if len(marks) else 0.0
        return RatioModel(np.zeros(1 << bits), 0.0, 1.0, 30.0 if share else -30.0, sizes, bits)
    rows = [ngrams(t, sizes, bits) for t in texts]
    fold = np.random.default_rng(1).permutation(len(rows)) % folds
    margins = np.zeros(len(rows))

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, float]:
        part = [rows[i] for i in chosen]
        ratios = log_count_ratios(part, marks[chosen], bits)
        weights, bias = fit_hinge(part, marks[chosen], ratios, cost, passes)
        return weights * ratios, bias

    for k in range(folds):
        weights, bias = fit(np.flatnonzero(fold != k))
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[rows[i]].sum() + bias
    slope, offset = fit_curve(margins, marks)
    weights, bias = fit(np.arange(len(rows)))
    return RatioModel(weights, bias, slope, offset, sizes, bits)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents as ``text, label``, chosen by a hash of ``doc_id``.

    Rows whose label or id is null are left out; a document that is labelled more
    than once takes its highest label.
    """
    known = (labels.select("doc_id", F.col(f"`{label}`").cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)")
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
            .agg(F.first("text").alias("text"), F.first("label").alias("label"))
            .orderBy("doc_id").select("text", "label"))


def fit_model(docs: DataFrame, labels: DataFrame, label: str, sizes: tuple[int, ...], bits: int,
              cost: float, max_rows: int,
              prepare: Callable[[str], str] = str) -> RatioModel:
    """Fit the classifier on a bounded sample of labelled documents."""
    rows = labelled_sample(docs, labels, label, max_rows).toPandas()
    return fit_texts([prepare(t) for t in rows["text"]], rows["label"].tolist(), sizes, bits, cost)


def score_texts(docs: DataFrame, model: RatioModel, keep: list[str],
                prepare: Callable[[str], str] = str, text: str = "text") -> DataFrame:
    """Add ``score double`` and ``predicted int`` (1 if the score is 0.5 or more)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> dict[str, pa.Array]:
        scores = [shared.value.score(prepare(t)) for t in texts]
        return {"score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= 0.5) for s in scores], pa.int32())}

    return map_texts(docs, run, "score double, predicted int", text, keep)
