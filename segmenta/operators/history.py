"""Retention over time from monthly contract snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(ts: str) -> Column:
    """Calendar months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def snapshots(history: DataFrame) -> DataFrame:
    """One row per contract and month, from the latest update: ``cancelado`` and ``criacao`` (month of creation).

    Both are plain values, so corrections and copies collapse before the shuffle.
    """
    cancelled = F.coalesce(F.upper("status") == "CANCELADO", F.lit(False))
    return history.groupBy("contrato", "mes_referencia").agg(
        F.max_by(cancelled, "last_update").alias("cancelado"),
        F.max_by(_month("data_criacao_contrato"), F.col("last_update")).alias("criacao"))


def churn_cohorts(history: DataFrame) -> DataFrame:
    """Contracts by month of creation: how many each later month shows, and the share not cancelled."""
    counts = snapshots(history).where("criacao IS NOT NULL").groupBy("criacao", "mes_referencia").agg(
        F.count(F.lit(1)).alias("contratos"), F.count_if("cancelado").alias("cancelados"))
    return counts.select(
        F.expr("make_timestamp_ntz(criacao div 12, criacao % 12 + 1, 1, 0, 0, 0)").alias("coorte"), "mes_referencia",
        (_month("mes_referencia") - F.col("criacao")).cast("int").alias("meses"), "contratos", "cancelados",
        (1 - F.col("cancelados") / F.col("contratos")).alias("retencao"))


def tenure_curves(history: DataFrame) -> DataFrame:
    """Per calendar year and contract age in months: contracts at risk, exits, exit rate and survival up to that age.

    A contract is at risk in a month if it is active and seen again later; it
    exits if the next snapshot is cancelled.
    """
    later = F.lead("cancelado").over(Window.partitionBy("contrato").orderBy("mes_referencia"))
    at_risk = snapshots(history).withColumn("sai", later).where("NOT cancelado AND sai IS NOT NULL").select(
        F.year("mes_referencia").alias("ano"), (_month("mes_referencia") - F.col("criacao")).cast("int").alias("idade"), "sai")
    rates = at_risk.where("idade >= 0").groupBy("ano", "idade").agg(
        F.count(F.lit(1)).alias("em_risco"), F.count_if("sai").alias("saidas")).withColumn("taxa", F.col("saidas") / F.col("em_risco"))
    return rates.withColumn("sobrevivencia", F.product(1 - F.col("taxa")).over(Window.partitionBy("ano").orderBy("idade")))
