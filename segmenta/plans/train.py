"""Training job: profile-M features, k-modes with seeded restarts, versioned model.

The feature rows are collapsed to checkpointed patterns once; every restart
and iteration scans only that table.  The final labelling is a map-only pass
over the feature rows with the centroids as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators import kmodes, metrics
from segmenta.sources.schemas import FEATURES
from segmenta.sources.stores import ModelStore


@dataclass
class TrainResult:
    version: str
    fit: kmodes.FitResult
    runs: list
    labelled: DataFrame


def centroid_frame(spark, centroids, extra: dict | None = None) -> DataFrame:
    rows = [(int(c), *vals) for c, vals in sorted(centroids)]
    df = spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{f} string" for f in FEATURES))
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


def fit_log(spark, fit: kmodes.FitResult, run: int = 0) -> DataFrame:
    """Per-iteration cost history of a fit, with the iterations run and convergence."""
    rows = [(run, i + 1, int(c), fit.iterations, fit.converged, int(fit.cost)) for i, c in enumerate(fit.costs)]
    return spark.createDataFrame(rows, "run int, iteracao int, custo bigint, iteracoes int, convergiu boolean, custo_final bigint")


def kmodes_fit_cao(features: DataFrame, k: int = 10, max_iter: int = 100) -> kmodes.FitResult:
    """k-modes from Cao seeds; empty clusters keep their centroid."""
    pats = kmodes.checkpointed_patterns(features)
    seeds = kmodes.init_cao(pats, k)
    return kmodes.fit(pats, seeds, max_iter, empty="keep")


def train_segments(features: DataFrame, store: ModelStore, k: int = 10, init: str = "Huang",
                   n_init: int = 5, max_iter: int = 100, seed: int = 42,
                   version: str | None = None) -> TrainResult:
    """Fit, save a new model version and label the feature rows."""
    pats = kmodes.checkpointed_patterns(features)
    best, runs = kmodes.fit_restarts(pats, k, n_init, max_iter, seed, init)
    params = {"n_clusters": k, "init": init, "n_init": n_init, "max_iter": max_iter, "random_state": seed, "cost": int(best.cost)}
    saved = store.save(best.centroids, params, version)
    labelled = kmodes.assign(features, best.centroids, FEATURES, "cluster", "_d").drop("_d")
    return TrainResult(saved, best, runs, labelled)


CHOICE_SCHEMA = "k int, clusters int, custo bigint, silhueta double, escolhido boolean, aceitavel boolean"


def choose_k(features: DataFrame, least: int = 3, most: int = 15, max_iter: int = 100, acceptable: float = 0.3) -> DataFrame:
    """Fit k-modes from Cao seeds for every cluster count and compare cost and silhouette (by features that differ).

    Seeds are chosen one after the other, so those for fewer clusters are the
    first of those for more; all counts are fitted side by side.
    """
    pats = kmodes.checkpointed_patterns(features)
    counts = list(range(least, most + 1))
    seeds = kmodes.init_cao(pats, most)
    fits = dict(zip(counts, kmodes.fit_many(pats, [seeds[:k] for k in counts], max_iter)))
    scores = metrics.mismatch_silhouettes(pats, {k: f.centroids for k, f in fits.items()}) if seeds else dict.fromkeys(counts)
    known = [s for s in scores.values() if s is not None]
    best = next((k for k in counts if scores[k] is not None and scores[k] >= max(known) - 1e-9), None)
    rows = [(k, len(f.sizes), int(f.cost), scores[k], k == best, (scores[k] or 0.0) >= acceptable) for k, f in fits.items()]
    return features.sparkSession.createDataFrame(rows, CHOICE_SCHEMA)
