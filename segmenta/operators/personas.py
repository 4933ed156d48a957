"""Persona, churn-risk and action per cluster id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FALLBACK_RISK = "N/A"


def persona_dimension(personas: DataFrame, clusters: Iterable[int]) -> DataFrame:
    """Persona rows for the model's cluster ids: at most one row per id, so at most k rows.

    That bound is what makes the broadcast below safe.
    """
    ids = sorted({int(c) for c in clusters})
    best = F.min(F.struct("persona", "risco_churn", "acao_recomendada")).alias("p")
    return (
        personas.where(F.col("cluster").isin(*ids))
        .groupBy("cluster").agg(best)
        .select("cluster", "p.persona", "p.risco_churn", "p.acao_recomendada")
    )


def attach_persona(
    df: DataFrame,
    personas: DataFrame,
    clusters: Iterable[int],
    cluster_col: str = "cluster",
) -> DataFrame:
    """Add ``persona``, ``risco_churn`` and ``acao_recomendada`` by cluster id.

    A cluster without a persona row gets ``Cluster <id>`` and ``N/A``.
    """
    dim = persona_dimension(personas, clusters).withColumnRenamed("cluster", "_pc")
    joined = df.join(F.broadcast(dim), F.col(cluster_col) == F.col("_pc"), "left").drop("_pc")
    return joined.withColumns({
        "persona": F.coalesce(F.col("persona"), F.concat(F.lit("Cluster "), F.col(cluster_col).cast("string"))),
        "risco_churn": F.coalesce(F.col("risco_churn"), F.lit(FALLBACK_RISK)),
        "acao_recomendada": F.coalesce(F.col("acao_recomendada"), F.lit(FALLBACK_RISK)),
    })
