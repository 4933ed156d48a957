"""Evaluation job: quality verdicts for a saved model over its labelled set, plus written reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.operators import metrics, reports
from segmenta.operators.kmodes import assign
from segmenta.sources.schemas import FEATURES

EVALUATION_SCHEMA = (
    "n_linhas bigint, n_clusters bigint, silhouette double, silhouette_nivel string, "
    "ari double, consistencia double, consistencia_nivel string"
)


def evaluation_row(labelled: DataFrame, centroids, stored: str = "cluster_pred") -> DataFrame:
    """One row of verdicts: silhouette, ARI and consistency between stored and re-predicted labels."""
    spark = labelled.sparkSession
    both = assign(labelled, centroids, FEATURES, "_re", "_d")
    sil = metrics.silhouette(labelled, FEATURES, stored).first()
    n, k = int(sil["n_linhas"]), int(sil["n_clusters"])
    ari = metrics.adjusted_rand(both, stored, "_re").first()["ari"] if k >= 2 else None
    cons = metrics.label_consistency(both, stored, "_re").first()["consistencia"]
    row = (n, k, sil["silhouette"], None, ari, cons, None)
    out = spark.createDataFrame([row], EVALUATION_SCHEMA)
    return out.withColumns({
        "silhouette_nivel": metrics.silhouette_level(F.col("silhouette")),
        "consistencia_nivel": metrics.consistency_level(F.col("consistencia")),
    }).select("n_linhas", "n_clusters", "silhouette", "silhouette_nivel", "ari", "consistencia", "consistencia_nivel")


def cluster_text_blocks(profile: DataFrame, personas_dim: DataFrame) -> DataFrame:
    """One text block per cluster: persona, size and profile figures."""
    joined = profile.join(F.broadcast(personas_dim.select("cluster", "persona")), "cluster", "left")
    persona = F.coalesce(F.col("persona"), F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
    text = F.format_string(
        "Cluster %d - %s\nTamanho: %d (%.1f%%)\nValor medio: R$ %.2f\nAging medio: %.1f meses\n"
        "Churn: %.1f%%\nAtendimentos medios: %.1f\nRegiao predominante: %s\n",
        F.col("cluster"), persona, F.col("tamanho"), F.col("pct"), F.coalesce("valor_medio", F.lit(float("nan"))),
        F.coalesce("aging_medio", F.lit(float("nan"))), F.col("churn_rate"),
        F.coalesce("atendimentos_medio", F.lit(float("nan"))), F.coalesce("regiao_predominante", F.lit("")),
    )
    return joined.select("cluster", text.alias("value")).orderBy("cluster")


def write_reports(labelled: DataFrame, personas_dim: DataFrame, folder: str, cluster_col: str = "cluster_pred") -> dict:
    """Write the comparison, value, churn and region tables as CSV, the text blocks, and the top-3 lists."""
    value = reports.value_by_cluster(labelled, cluster_col)
    churn = reports.churn_by_cluster(labelled, cluster_col)
    outputs = {
        "cluster_comparison": reports.cluster_comparison(labelled, personas_dim, cluster_col),
        "value_by_cluster": value,
        "churn_by_cluster": churn,
        "region_crosstab": reports.region_crosstab(labelled, cluster_col),
        "top_value_clusters": reports.top_value_clusters(value),
        "top_churn_clusters": reports.top_churn_clusters(churn),
    }
    paths = {}
    for name, df in outputs.items():
        path = os.path.join(folder, name)
        df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
        paths[name] = path
    blocks = cluster_text_blocks(reports.cluster_profile(labelled, cluster_col), personas_dim)
    path = os.path.join(folder, "cluster_characteristics")
    blocks.select("value").coalesce(1).write.mode("errorifexists").text(path)
    paths["cluster_characteristics"] = path
    return paths
