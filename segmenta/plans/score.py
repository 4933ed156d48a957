"""Scoring plans: nearest centroid of a saved model plus persona, risk and action.

The model is model-sized, so the whole scoring path is one lazy plan with the
centroids as literals and one broadcast of at most k persona rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta import DEFAULT_AS_OF
from segmenta.operators.kmodes import assign
from segmenta.operators.personas import attach_persona
from segmenta.plans.extract import model_feature_rows, scoring_set_m
from segmenta.sources.schemas import FEATURES
from segmenta.sources.stores import ModelStore
from segmenta.sources.tables import Sources

SCORE_COLUMNS = (
    "contrato", *FEATURES, "cluster_pred", "persona", "risco_churn", "acao_recomendada",
)
# Columns the cluster reports read beside the scored columns.
LABELLED_EXTRA = (
    "valor_contrato", "aging_meses", "velocidade_num",
    "total_atendimentos", "atendimentos_negativos", "atendimentos_resolvidos",
)


def score_features(features: DataFrame, store: ModelStore, personas: DataFrame,
                   version: str | None = None) -> DataFrame:
    """Assign each feature row to the model's nearest centroid and attach its persona."""
    version, centroids = store.centroids(version)
    scored = assign(features, centroids, FEATURES, "cluster_pred", "_dist").drop("_dist")
    scored = attach_persona(scored, personas, [c for c, _ in centroids], "cluster_pred")
    return scored.withColumn("model_version", F.lit(version))


def score_customers_full(
    src: Sources,
    store: ModelStore,
    as_of: str = DEFAULT_AS_OF,
    contratos: Iterable[str] | DataFrame | None = None,
    cpf_cnpj: Iterable[str] | DataFrame | None = None,
    limit: int | None = None,
    version: str | None = None,
) -> DataFrame:
    """Scoring job with every derived column kept (the labelled set reads it)."""
    rows = model_feature_rows(scoring_set_m(src, contratos, cpf_cnpj, limit), as_of)
    return score_features(rows, store, src.read("personas"), version)


def score_customers(src: Sources, store: ModelStore, as_of: str = DEFAULT_AS_OF, **kw) -> DataFrame:
    return score_customers_full(src, store, as_of, **kw).select(*SCORE_COLUMNS)


def labelled_set(src: Sources, store: ModelStore, as_of: str = DEFAULT_AS_OF, version: str | None = None) -> DataFrame:
    """Scored rows with the value, tenure, speed and ticket columns the reports read."""
    full = score_customers_full(src, store, as_of, version=version)
    return full.select(*SCORE_COLUMNS, *LABELLED_EXTRA, "model_version").withColumn("cluster", F.col("cluster_pred"))


BATCH_COLUMNS = (
    "contrato", "valor_contrato", "cidade", "cluster_pred", "persona", "risco_churn",
    "acao_recomendada", "data_predicao", "model_version",
)


def encoded_centroids(centroids, per_column: dict, features) -> list:
    """Centroid values as dictionary codes; a value the dictionary lacks becomes -2, matching nothing."""
    out = []
    for c, vals in centroids:
        codes = []
        for f, v in zip(FEATURES, vals):
            if f not in features:
                continue
            code = per_column.get(f, {}).get(v)
            codes.append(str(int(code)) if code is not None else "-2")
        out.append((c, tuple(codes)))
    return out


def batch_score(src: Sources, store: ModelStore, dictionary: DataFrame, as_of: str = DEFAULT_AS_OF,
                contratos: Iterable[str] | DataFrame | None = None, features=FEATURES) -> DataFrame:
    """Apply the saved dictionary and the latest model to listed (or all) contracts.

    Fails when the store holds no model or none of the configured features is present.
    """
    from segmenta.operators import encoding

    version, centroids = store.centroids()
    rows = model_feature_rows(scoring_set_m(src, contratos), as_of)
    present = [f for f in features if f in rows.columns]
    if not present:
        raise ValueError("none of the configured features is present")
    wanted = {f: {vals[FEATURES.index(f)] for _, vals in centroids} for f in present}
    per = encoding.codes_for(dictionary, wanted)
    coded = encoding.transform(rows, dictionary, present, "label")
    as_text = coded.withColumns({f: F.col(f).cast("string") for f in present})
    scored = assign(as_text, encoded_centroids(centroids, per, present), present, "cluster_pred", "_d").drop("_d")
    scored = attach_persona(scored, src.read("personas"), [c for c, _ in centroids], "cluster_pred")
    stamp = as_of.replace(" ", "T")
    return scored.withColumns({
        "data_predicao": F.lit(stamp), "model_version": F.lit(version),
    }).select(*BATCH_COLUMNS)
