"""Cluster and segment reports.

Every report is one or two ``groupBy`` aggregates over the labelled rows; the
share of a total sums the grouped counts, and windows only ever run over already-aggregated, cluster-sized results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.expr import clip, pct, round_half_even, strip_ws
from segmenta.operators.traits import value_grid

ACTIVE = "ativo"


def _total(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def _all(counts: str) -> Column:
    """Sum of already grouped counts, so the rows behind them are read once."""
    return F.sum(counts).over(Window.partitionBy())


def _is_churn(col: str = "is_churner") -> Column:
    return F.coalesce(F.col(col) != F.lit(ACTIVE), F.lit(False))


def cluster_distribution(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Rows per cluster and their share (2 decimals)."""
    counts = labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(F.count(F.lit(1)).alias("linhas"))
    return counts.select("cluster", "linhas", pct("linhas", _all("linhas"), 2).alias("pct"))


def score_expr(churn_share: Column, mean_tickets: Column, mean_value: Column) -> Column:
    raw = F.lit(800.0) - F.lit(400.0) * churn_share - F.lit(20.0) * mean_tickets + F.lit(2.0) * mean_value
    return clip(F.when(mean_value.isNotNull(), raw), 300.0, 900.0)


def quality_label(score: Column) -> Column:
    return (
        F.when(score > 700, F.lit("Alto")).when(score > 500, F.lit("Médio"))
        .when(score.isNotNull(), F.lit("Baixo"))
    )


def _cluster_aggregates(labelled: DataFrame, cluster_col: str) -> DataFrame:
    return labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(
        F.count(F.lit(1)).alias("tamanho"),
        F.avg("valor_contrato").alias("valor_medio"),
        F.median("valor_contrato").alias("valor_mediano"),
        F.avg("aging_meses").alias("aging_medio"),
        F.avg(_is_churn().cast("double")).alias("_churn_share"),
        F.avg("total_atendimentos").alias("atendimentos_medio"),
        F.mode("regiao", True).alias("regiao_predominante"),
        F.avg("velocidade_num").alias("velocidade_media"),
    )


def cluster_profile(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Per-cluster size, share, value, tenure, churn, tickets, main region, speed and score."""
    agg = _cluster_aggregates(labelled, cluster_col)
    score = score_expr(F.col("_churn_share"), F.col("atendimentos_medio"), F.col("valor_medio"))
    return agg.select(
        "cluster", "tamanho", pct("tamanho", _all("tamanho"), None).alias("pct"),
        "valor_medio", "valor_mediano", "aging_medio",
        (F.lit(100.0) * F.col("_churn_share")).alias("churn_rate"),
        "atendimentos_medio", "regiao_predominante", "velocidade_media",
        score.alias("score_estimado"),
    ).withColumn("qualidade", quality_label(F.col("score_estimado")))


def cluster_score(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Estimated score and quality label per cluster."""
    return cluster_profile(labelled, cluster_col).select("cluster", "score_estimado", "qualidade")


def risk_distribution(labelled: DataFrame, personas_dim: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Customers per churn-risk level; clusters without a persona stay in the denominator only."""
    counts = labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    joined = counts.withColumn("total", _all("n")).join(F.broadcast(personas_dim.select("cluster", "risco_churn")), "cluster", "inner")
    agg = joined.groupBy("risco_churn").agg(F.sum("n").cast("long").alias("clientes"), F.first("total").alias("total"))
    return agg.select("risco_churn", "clientes", pct("clientes", "total", 2).alias("pct"))


def value_by_cluster(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Mean, median and sample standard deviation of monthly value per cluster (2 decimals)."""
    return labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(
        round_half_even(F.avg("valor_contrato"), 2).alias("media"),
        round_half_even(F.median("valor_contrato"), 2).alias("mediana"),
        round_half_even(F.stddev_samp("valor_contrato"), 2).alias("desvio"),
    )


def churn_by_cluster(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Percentage of rows per cluster whose status is not active (2 decimals)."""
    return labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(
        round_half_even(F.lit(100.0) * F.avg(_is_churn().cast("double")), 2).alias("taxa_churn"),
    )


def region_crosstab(labelled: DataFrame, cluster_col: str = "cluster", region_col: str = "regiao") -> DataFrame:
    """Cluster by region as row percentages, with every region present anywhere (empty cells 0)."""
    share = F.lit(100.0) * F.col("linhas") / F.sum("linhas").over(Window.partitionBy("cluster"))
    return value_grid(labelled, [region_col], cluster_col).select("cluster", F.col("valor").alias("regiao"), share.alias("pct"))


def support_by_cluster(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Mean total, negative and resolved tickets per cluster (2 decimals)."""
    return labelled.groupBy(F.col(cluster_col).alias("cluster")).agg(
        round_half_even(F.avg("total_atendimentos"), 2).alias("total_medio"),
        round_half_even(F.avg("atendimentos_negativos"), 2).alias("negativos_medio"),
        round_half_even(F.avg("atendimentos_resolvidos"), 2).alias("resolvidos_medio"),
    )


def _fmt(x: Column, digits: int, prefix: str = "", suffix: str = "") -> Column:
    text = F.format_string(f"{prefix}%.{digits}f{suffix.replace('%', '%%')}", round_half_even(x, digits))
    return F.when(x.isNotNull(), text).otherwise(F.lit("nan"))


def cluster_comparison(labelled: DataFrame, personas_dim: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Readable comparison table per cluster with formatted texts."""
    agg = _cluster_aggregates(labelled, cluster_col)
    dim = personas_dim.select("cluster", "persona", F.col("risco_churn").alias("risco"))
    joined = agg.join(F.broadcast(dim), "cluster", "left")
    share = F.col("tamanho") / _total(labelled)
    return joined.select(
        "cluster",
        F.coalesce(F.col("persona"), F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))).alias("persona"),
        F.coalesce(F.col("risco"), F.lit("N/A")).alias("risco"),
        F.col("tamanho").alias("quantidade"),
        _fmt(F.lit(100.0) * share, 1, suffix="%").alias("percentual"),
        _fmt(F.col("valor_medio"), 2, prefix="R$ ").alias("valor_medio"),
        _fmt(F.col("aging_medio"), 1).alias("aging_medio"),
        _fmt(F.lit(100.0) * F.col("_churn_share"), 1, suffix="%").alias("taxa_churn"),
        _fmt(F.col("atendimentos_medio"), 1).alias("atendimentos_medio"),
        F.col("regiao_predominante").alias("regiao_principal"),
    ).orderBy("cluster")


def _top3(df: DataFrame, value: str) -> DataFrame:
    top = df.orderBy(F.col(value).desc_nulls_last(), F.col("cluster").asc()).limit(3)
    rank = Window.orderBy(F.col(value).desc_nulls_last(), F.col("cluster").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("posicao"), "cluster", value)


def top_value_clusters(value_table: DataFrame) -> DataFrame:
    """The three clusters with the highest rounded mean value (ties to the lower cluster)."""
    return _top3(value_table.select("cluster", "media"), "media")


def top_churn_clusters(churn_table: DataFrame) -> DataFrame:
    """The three clusters with the highest rounded churn percentage."""
    return _top3(churn_table.select("cluster", "taxa_churn"), "taxa_churn")


def prediction_summary(scored: DataFrame) -> DataFrame:
    """Counts and shares of scored rows by cluster (with persona) and by risk level."""
    total = _total(scored)
    by_cluster = scored.groupBy("cluster_pred", "persona").agg(F.count(F.lit(1)).alias("clientes")).select(
        F.lit("cluster").alias("dimensao"), F.col("cluster_pred").cast("string").alias("grupo"), "persona", "clientes",
    )
    by_risk = scored.groupBy("risco_churn").agg(F.count(F.lit(1)).alias("clientes")).select(
        F.lit("risco").alias("dimensao"), F.col("risco_churn").alias("grupo"),
        F.lit(None).cast("string").alias("persona"), "clientes",
    )
    return by_cluster.unionByName(by_risk).withColumn("pct", pct("clientes", total, 2))


def high_risk_customers(scored: DataFrame, level: str = "ALTO", n: int = 10) -> DataFrame:
    """Count of rows at exactly ``level`` risk and the first ``n`` of them by contract."""
    high = scored.where(F.col("risco_churn") == F.lit(level))
    first = high.orderBy(F.col("contrato").asc_nulls_last(), F.col("cluster_pred").asc()).limit(n)
    return first.select("contrato", "cluster_pred", "persona", _total(high).alias("total_alto"))


def dataset_summary(view: DataFrame) -> DataFrame:
    """Counts and shares by region and churn status, plus one overall row of value and ticket figures."""
    total = _total(view)
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")

    def by(dim: str) -> DataFrame:
        g = view.groupBy(dim).agg(F.count(F.lit(1)).alias("quantidade"))
        return g.select(
            F.lit(dim).alias("dimensao"), F.col(dim).cast("string").alias("valor"), "quantidade",
            pct("quantidade", total, 2).alias("pct"),
            null_d.alias("valor_medio"), null_d.alias("valor_mediana"), null_d.alias("valor_min"),
            null_d.alias("valor_max"), null_d.alias("media_atendimentos"), null_l.alias("com_atendimento"),
        )

    overall = view.agg(
        F.count(F.lit(1)).alias("quantidade"),
        F.avg("valor_contrato").alias("valor_medio"),
        F.median("valor_contrato").alias("valor_mediana"),
        F.min("valor_contrato").alias("valor_min"),
        F.max("valor_contrato").alias("valor_max"),
        F.avg("total_atendimentos").alias("media_atendimentos"),
        F.count_if(F.col("total_atendimentos") > 0).alias("com_atendimento"),
    ).select(
        F.lit("total").alias("dimensao"), F.lit(None).cast("string").alias("valor"), "quantidade",
        pct("com_atendimento", "quantidade", 2).alias("pct"),
        "valor_medio", "valor_mediana", "valor_min", "valor_max", "media_atendimentos", "com_atendimento",
    )
    return by("regiao").unionByName(by("is_churner")).unionByName(overall)


def churn_by_band_region(view: DataFrame) -> DataFrame:
    """Contracts and churners per (value band, region)."""
    return view.groupBy("faixa_valor", "regiao").agg(
        F.count(F.lit(1)).alias("contratos"),
        F.count_if(_is_churn()).alias("churners"),
    )


def segment_counts(export: DataFrame, x_col: str = "nome_cluster", hue_col: str = "cliente_fidelizado") -> DataFrame:
    """Bar-chart data: rows per (x, hue), null keys dropped."""
    return (
        export.where(F.col(x_col).isNotNull() & F.col(hue_col).isNotNull())
        .groupBy(x_col, hue_col).agg(F.count(F.lit(1)).alias("contagem"))
    )


def box_stats(export: DataFrame, x_col: str = "nome_cluster", y_col: str = "idade") -> DataFrame:
    """Box-plot data per group: quartiles, 1.5 IQR whiskers at real values and outlier count."""
    rows = export.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull()).select(x_col, F.col(y_col).cast("double").alias("y"))
    q = rows.groupBy(x_col).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("y", [0.25, 0.5, 0.75]).alias("_q"),
    ).select(x_col, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"))
    q = q.withColumns({
        "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
    })
    y = F.col("y")
    whiskers = rows.join(q.select(x_col, "_lo", "_hi"), x_col).groupBy(x_col).agg(
        F.min(F.when(y >= F.col("_lo"), y)).alias("bigode_inf"),
        F.max(F.when(y <= F.col("_hi"), y)).alias("bigode_sup"),
    )
    out = q.join(whiskers, x_col)
    counted = rows.join(out.select(x_col, "bigode_inf", "bigode_sup"), x_col).groupBy(x_col).agg(
        F.count_if((y < F.col("bigode_inf")) | (y > F.col("bigode_sup"))).alias("outliers"),
    )
    return out.join(counted, x_col).select(
        x_col, "n", "q1", "mediana", "q3", "bigode_inf", "bigode_sup", F.col("outliers").cast("long"),
    )


SURVEY_RESULTS = ("RESOLVIDO", "PARCIAL", "NAO_RESOLVIDO")


def support_quality_by_segment(labelled: DataFrame, tickets: DataFrame, surveys: DataFrame, cluster_col: str = "cluster_pred") -> DataFrame:
    """Survey answers per cluster: their number, mean score (1 to 5) and share of problems solved.

    The latest answer about a ticket counts.  It belongs to the ticket's
    contract, and through it to the contract's lowest cluster.
    """
    answer = F.struct("respondido_em", "pesquisa_id", "resultado", "nota_satisfacao")
    latest = surveys.where("protocolo_atendimento IS NOT NULL").groupBy("protocolo_atendimento").agg(F.max(answer).alias("r"))
    owners = tickets.where("protocolo_atendimento IS NOT NULL").groupBy("protocolo_atendimento").agg(F.min("contrato").alias("contrato"))
    clusters = labelled.groupBy("contrato").agg(F.min(cluster_col).alias("cluster"))
    result, score = F.upper(strip_ws("r.resultado")), F.col("r.nota_satisfacao")
    measured = latest.join(owners, "protocolo_atendimento").join(clusters, "contrato").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("respostas"), F.avg(F.when(score.between(1, 5), score)).alias("nota_media"),
        F.try_divide(100.0 * F.count_if(result == SURVEY_RESULTS[0]), F.count_if(result.isin(*SURVEY_RESULTS))).alias("pct_resolvido"))
    present = labelled.select(F.col(cluster_col).alias("cluster")).distinct()
    return present.join(measured, "cluster", "left").select(
        "cluster", F.coalesce("respostas", F.lit(0)).alias("respostas"), "nota_media", "pct_resolvido")
