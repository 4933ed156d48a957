"""Revenue per segment over time, and what a higher price does to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.segments_over_time import with_outcome, with_previous, with_previous

FLOWS = ("receita_inicial", "nova", "perdida", "entrada", "saida", "aumento", "reducao", "receita_final")


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Revenue bridge per month and segment, from the revenue before to the revenue now.

    A contract keeps its state in months without a snapshot.  Each snapshot adds
    the change it brings; the unchanged months after it are summed per segment
    and stretch of months before they are spread over these months.
    """
    # As many values as the history has months.
    months = sorted(r[0] for r in segments.select("mes_referencia").distinct().collect())
    if not months:
        return segments.sparkSession.createDataFrame([], "mes_referencia timestamp_ntz, cluster int, " + ", ".join(f"{f} double" for f in FLOWS))
    calendar = F.array(*[F.lit(str(m)).cast("timestamp_ntz") for m in months])
    order = Window.partitionBy("contrato").orderBy("mes")
    states = segments.select(
        "contrato", F.array_position(calendar, F.col("mes_referencia")).alias("mes"),
        F.when(~F.col("cancelado"), F.struct("cluster", F.coalesce("valor_contrato", F.lit(0.0)).alias("valor"))).alias("agora"),
    ).withColumns({"antes": F.lag("agora").over(order), "proximo": F.lead("mes", 1, len(months) + 1).over(order)})

    def flow(cluster: str, **amounts: str):
        return F.struct(F.expr(cluster).alias("cluster"), *[F.expr(amounts.get(f, "0D")).cast("double").alias(f) for f in FLOWS])

    rise, fall = "greatest(agora.valor - antes.valor, 0D)", "greatest(antes.valor - agora.valor, 0D)"
    changes = (
        F.when(F.expr("antes IS NULL"), F.array(flow("agora.cluster", nova="agora.valor", receita_final="agora.valor")))
        .when(F.expr("agora IS NULL"), F.array(flow("antes.cluster", receita_inicial="antes.valor", perdida="antes.valor")))
        .when(F.expr("antes.cluster = agora.cluster"), F.array(flow(
            "agora.cluster", receita_inicial="antes.valor", aumento=rise, reducao=fall, receita_final="agora.valor")))
        .otherwise(F.array(
            flow("antes.cluster", receita_inicial="antes.valor", saida="antes.valor"),
            flow("agora.cluster", entrada="antes.valor", aumento=rise, reducao=fall, receita_final="agora.valor"))))
    changed = states.where("antes IS NOT NULL OR agora IS NOT NULL").select("mes", F.inline(changes)).groupBy("mes", "cluster").agg(
        *[F.sum(f).alias(f) for f in FLOWS])
    kept = states.where("agora IS NOT NULL AND proximo > mes + 1").groupBy("mes", "proximo", "agora.cluster").agg(F.sum("agora.valor").alias("valor"))
    unchanged = kept.select(F.explode(F.expr("sequence(mes + 1, proximo - 1)")).alias("mes"), "cluster", *[
        (F.col("valor") if f.startswith("receita") else F.lit(0.0)).alias(f) for f in FLOWS])
    return (changed.unionByName(unchanged).where("mes > 1").groupBy("mes", "cluster").agg(*[F.sum(f).alias(f) for f in FLOWS])
            .select(F.element_at(calendar, F.col("mes").cast("int")).alias("mes_referencia"), "cluster", *FLOWS))


def price_rise_effect(segments: DataFrame) -> DataFrame:
    """Exits after a price rise against those expected from comparable contracts whose price stayed the same.

    Compared are contracts of the same month and earlier segment.  The row of
    segment -1 covers all of them.
    """
    rows = with_previous(with_outcome(segments), "cluster", "valor_contrato", "cancelado").where(
        "NOT cancelado AND NOT cancelado_de AND valor_contrato_de > 0 AND valor_contrato >= valor_contrato_de")
    raised = F.col("valor_contrato") > F.col("valor_contrato_de")
    groups = rows.groupBy("mes_referencia", F.col("cluster_de").alias("cluster")).agg(
        F.count_if(raised).alias("reajustados"), F.count_if(raised & F.col("sai")).alias("saidas"),
        F.count_if(~raised).alias("iguais"), F.count_if(~raised & F.col("sai")).alias("saidas_iguais"),
    ).where("reajustados > 0 AND iguais > 0").withColumn("esperadas", F.expr("reajustados * saidas_iguais / iguais"))
    return groups.select(F.explode(F.array("cluster", F.lit(-1))).alias("cluster"), "reajustados", "saidas", "esperadas").groupBy("cluster").agg(
        *[F.sum(c).alias(c) for c in ("reajustados", "saidas", "esperadas")]).withColumn("razao", F.expr("try_divide(saidas, esperadas)"))
