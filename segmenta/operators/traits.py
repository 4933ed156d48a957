"""What sets clusters apart: feature values per cluster, main categories and unclear assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.kmodes import Centroid, distance_to
from segmenta.sources.schemas import FEATURES

COVERAGE_TARGET = 0.95
UNCLASSIFIABLE_LIMIT = 0.05


def value_counts_by_cluster(labelled: DataFrame, features=FEATURES, cluster_col: str = "cluster") -> DataFrame:
    """``cluster``, ``feature``, ``valor`` and ``linhas`` for every combination that occurs."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("valor")) for f in features])
    return (
        labelled.select(F.col(cluster_col).alias("cluster"), F.inline(values))
        .groupBy("cluster", "feature", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    )


def value_grid(labelled: DataFrame, features=FEATURES, cluster_col: str = "cluster") -> DataFrame:
    """As :func:`value_counts_by_cluster`, with 0 where a cluster lacks a value; ``base`` counts it in all clusters.

    The counts of one value are gathered per cluster, so a list holds at most k entries.
    """
    counts = value_counts_by_cluster(labelled, features, cluster_col)
    present = F.collect_set("cluster").over(Window.partitionBy("feature"))
    by_value = counts.withColumn("clusters", present).groupBy("feature", "valor").agg(
        F.first("clusters").alias("clusters"), F.sum("linhas").alias("base"),
        F.collect_list(F.struct("cluster", "linhas")).alias("found"))
    own = F.filter("found", lambda x: x["cluster"] == F.col("cluster"))
    return by_value.select("feature", "valor", "base", "found", F.explode("clusters").alias("cluster")).select(
        "cluster", "feature", "valor", F.coalesce(F.get(own, F.lit(0))["linhas"], F.lit(0)).alias("linhas"), "base")


def cluster_traits(labelled: DataFrame, features=FEATURES, cluster_col: str = "cluster") -> DataFrame:
    """Share of each value in each cluster, in the whole base, and their ratio (above 1: typical of the cluster)."""
    rows = Window.partitionBy("cluster", "feature")
    return value_grid(labelled, features, cluster_col).select(
        "cluster", "feature", "valor", "linhas",
        (100.0 * F.col("linhas") / F.sum("linhas").over(rows)).alias("pct"),
        (100.0 * F.col("base") / F.sum("base").over(rows)).alias("pct_base"),
    ).withColumn("destaque", F.col("pct") / F.col("pct_base"))


def category_coverage(labelled: DataFrame, features=FEATURES, cluster_col: str = "cluster") -> DataFrame:
    """Share of rows that have their cluster's most frequent value (smallest text on ties).

    Besides each cluster and feature there are totals per cluster (feature
    ``todas``), per feature (cluster -1) and over everything.
    """
    main = value_counts_by_cluster(labelled, features, cluster_col).groupBy("cluster", "feature").agg(
        F.min(F.struct((-F.col("linhas")).alias("n"), "valor")).alias("main"), F.sum("linhas").alias("linhas"))
    totals = main.cube("cluster", "feature").agg(
        F.grouping_id().alias("level"), F.first("main.valor").alias("valor"),
        F.sum("linhas").alias("linhas"), F.sum(-F.col("main.n")).alias("cobertos"))
    share = F.col("cobertos") / F.col("linhas")
    return totals.select(
        F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"), F.coalesce("feature", F.lit("todas")).alias("feature"),
        F.when(F.col("level") == 0, F.col("valor")).alias("categoria"), "linhas", "cobertos",
        share.alias("cobertura"), (share >= COVERAGE_TARGET).alias("atende_meta"))


def unclassifiable_share(labelled: DataFrame, centroids: list[Centroid], limite: int = 5, features=FEATURES) -> DataFrame:
    """One row: customers with several nearest centroids, or with none within ``limite`` differing features."""
    patterns = labelled.groupBy(*features).agg(F.count(F.lit(1)).alias("n"))
    near = patterns.select("n", F.array(*[distance_to(values, features) for _, values in centroids]).alias("d")).select(
        "n", F.array_min("d").alias("least"), F.size(F.filter("d", lambda x: x == F.array_min("d"))).alias("nearest"))
    tied, far = F.col("nearest") > 1, F.col("least") > limite

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return near.agg(
        rows(F.lit(True)).alias("linhas"), rows(tied).alias("empatados"), rows(far).alias("distantes"),
        rows(tied | far).alias("nao_classificaveis"),
    ).withColumn("proporcao", F.try_divide("nao_classificaveis", "linhas")).withColumn(
        "atende_meta", F.col("proporcao") <= UNCLASSIFIABLE_LIMIT)
