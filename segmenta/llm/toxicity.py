"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each later model also sees
the probabilities of the earlier categories; in training these are out-of-fold
predictions, so a later model does not learn to trust overfitted ones.

Besides whole words the models see how words begin, which also catches
inflected and compound forms that the labelled texts do not hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = 3, 5, 7  # letters
SLICE_ROWS = 200
LEAST_ROWS = 8  # labelled rows that a bucket needs


def buckets_of(text: str | None, buckets: int) -> np.ndarray:
    """Hash buckets of the distinct lower-cased words of a whole text and of their beginnings."""
    words = set(WORD.findall((text or "").lower()))
    parts = words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in BEGINNINGS))
    return np.unique(np.array([xxhash.xxh32_intdigest(p) % buckets for p in parts], np.int64))


@dataclass
class Linear:
    """Logistic regression over word buckets and the probabilities of earlier categories."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probabilities(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        sums = np.array([self.words[r].sum() for r in rows]) if rows else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(sums + earlier @ self.earlier + self.bias, -30, 30)))


def fit(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, buckets: int, sparsity: float = 0.0005,
        steps: int = 150, least_rows: int = LEAST_ROWS) -> Linear:
    """Fit by adaptive gradient steps on the buckets that at least ``least_rows`` rows share.

    The L1 penalty keeps only those that tell the classes apart.
    """
    lengths = [len(r) for r in rows]
    owner, index = np.repeat(np.arange(len(rows)), lengths), np.concatenate(rows)
    common = np.bincount(index, minlength=buckets)[index] >= least_rows
    owner = owner[common]
    used, index = np.unique(index[common], return_inverse=True)
    weights, seen = np.zeros(len(used) + earlier.shape[1] + 1), np.full(len(used) + earlier.shape[1] + 1, 1e-12)
    penalty = np.where(np.arange(len(weights)) < len(used), sparsity, 0)
    for _ in range(steps):
        sums = np.bincount(owner, weights[index], len(rows)) + earlier @ weights[len(used):-1] + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels) / len(rows)
        gradient = np.concatenate([np.bincount(index, error[owner], len(used)), error @ earlier, [error.sum()]])
        seen += gradient ** 2
        step = 0.5 / np.sqrt(seen)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
    words = np.zeros(buckets)
    words[used] = weights[:len(used)]
    return Linear(words, weights[len(used):-1], float(weights[-1]))


@dataclass
class Chain:
    """Fitted models by category, in order; empty without labelled rows."""

    buckets: int
    links: dict[str, Linear] = field(default_factory=dict)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One column per category.  Few texts are held as words at a time."""
        if len(texts) > SLICE_ROWS:
            return np.vstack([self.probabilities(texts[i:i + SLICE_ROWS]) for i in range(0, len(texts), SLICE_ROWS)])
        rows, found = [buckets_of(t, self.buckets) for t in texts], np.zeros((len(texts), 0))
        for model in self.links.values():
            found = np.column_stack([found, model.probabilities(rows, found)])
        return found


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_rows: int = 5_000, folds: int = 3, buckets: int = 1 << 20) -> Chain:
    """Fit the chain on at most ``max_rows`` labelled documents, picked by hash of the id.

    ``categories`` gives each category's 0/1 label as a column over ``labels``, in chain order.
    Labels that are null or contradict each other for one id are not used, nor are null texts.
    """
    names = list(categories)
    known = labels.select("doc_id", *[c.cast("double").alias(n) for n, c in categories.items()]).dropna().distinct()
    known = known.groupBy("doc_id").agg(F.count("*").alias("n"), *[F.first(n).alias(n) for n in names]).where("n = 1").drop("n")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: buckets_of(t, buckets))

    # Repeated rows of one id give one training row, so the sample stays within its bound.
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", hashed("text").alias("words"), *names).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    chain = Chain(buckets)
    if sample.empty:
        return chain
    # Buckets too rare for any of the fits are dropped at once, which saves most of the memory.
    rows, found = [np.asarray(w, np.int32) for w in sample.pop("words")], np.zeros(buckets, np.int32)
    for r in rows:
        found[r] += 1
    rows = [r[found[r] >= LEAST_ROWS] for r in rows]
    fold = np.arange(len(rows)) % folds
    earlier = np.zeros((len(rows), 0))
    for name in names:
        truth = sample[name].to_numpy()
        chain.links[name] = fit(rows, earlier, truth, buckets)
        unseen = np.zeros(len(rows))
        for k in range(folds if name != names[-1] and len(rows) > folds else 0):
            rest, part = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit([rows[i] for i in rest], earlier[rest], truth[rest], buckets)
            unseen[part] = model.probabilities([rows[i] for i in part], earlier[part])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``row`` (all columns of ``docs``) and the probability of each category, for every row.

    Null and empty texts have no words and get the base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf("array<double>")
    def chances(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.probabilities(texts.tolist())), dtype=object)

    scored = docs.select(F.struct("*").alias("row"), chances("text").alias("chances"))
    return scored.select("row", *[F.col("chances")[i].alias(name) for i, name in enumerate(chain.links)])
