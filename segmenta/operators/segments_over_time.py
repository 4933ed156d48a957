"""Segments month by month: every contract snapshot scored as it would have been at that month's end.

A snapshot sees only the tickets opened before its month ended.  Tickets are
counted per contract and month of opening first, so a contract with very many
tickets sends few rows.  Then snapshots and ticket counts of a contract meet in
one partition, and running sums over its months give the counts known at each
month's end: one shuffle by contract and one sort, and no join of snapshots
with single tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.bands import model_features
from segmenta.operators.kmodes import Centroid, assign
from segmenta.operators.personas import attach_persona
from segmenta.operators.tickets import ticket_rollup_m
from segmenta.sources.schemas import FEATURES

TICKET_COUNTS = ("total_atendimentos", "atendimentos_negativos", "atendimentos_resolvidos")
RECENT_MONTHS = 3
# How long after a snapshot an exit still counts as its outcome.
HORIZON_MONTHS = 3
HIGH_RISK = "ALTO"
HISTORY_COLUMNS = ("contrato", "mes_referencia", *FEATURES, "cluster", "distancia", "persona", "risco_churn", "cancelado")


def month_index(ts: str | Column) -> Column:
    """Calendar months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def snapshots_with_tickets(history: DataFrame, tickets: DataFrame, recent_months: int = RECENT_MONTHS) -> DataFrame:
    """One row per contract and month, from its latest update, with the ticket counts known at the month's end.

    Beside the counts of :func:`ticket_rollup_m` over all earlier tickets there
    are those of the last ``recent_months``, named ``*_recentes``.  Tickets without
    contract or time of opening are left out; without tickets the counts are 0.
    """
    opened = tickets.where("contrato IS NOT NULL AND abertura IS NOT NULL").withColumn("_mes", month_index("abertura"))
    counts = ticket_rollup_m(opened, keys=("contrato", "_mes")).drop("teve_atendimento")
    rows = history.withColumns({"_mes": month_index("mes_referencia"), "_snapshot": F.lit(True)})
    both = rows.unionByName(counts, allowMissingColumns=True).repartition("contrato")
    newest = Window.partitionBy("contrato", "_mes", "_snapshot").orderBy(F.col("last_update").desc_nulls_last())
    months = Window.partitionBy("contrato").orderBy("_mes")
    sums = {}
    for name in TICKET_COUNTS:
        known = F.coalesce(F.col(name), F.lit(0))
        sums[name] = F.sum(known).over(months.rangeBetween(Window.unboundedPreceding, 0))
        sums[f"{name}_recentes"] = F.sum(known).over(months.rangeBetween(1 - recent_months, 0))
    return (both.withColumn("_n", F.row_number().over(newest)).where("_n = 1").withColumns(sums)
            .where("_snapshot").drop("_n", "_snapshot", "_mes"))


def segment_snapshots(history: DataFrame, tickets: DataFrame, centroids: list[Centroid], personas: DataFrame) -> DataFrame:
    """Every snapshot with its features, nearest segment, persona and risk; other columns are kept."""
    rows = snapshots_with_tickets(history, tickets)
    cancelled = F.coalesce(F.upper("status") == "CANCELADO", F.lit(False))
    rows = rows.withColumns({"cancelado": cancelled, "contrato_cancelado": cancelled.cast("int")})
    featured = model_features(rows, F.expr("mes_referencia + INTERVAL 1 MONTH"))
    return attach_persona(assign(featured, centroids), personas, [c for c, _ in centroids])


def with_previous(segments: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_de``, the values of the contract's previous snapshot, however far back; others are dropped."""
    months = Window.partitionBy("contrato").orderBy("mes_referencia")
    before = segments.withColumn("_de", F.lag(F.struct(*columns)).over(months)).where("_de IS NOT NULL")
    return before.select("*", *[F.col(f"_de.{c}").alias(f"{c}_de") for c in columns]).drop("_de")


def with_outcome(segments: DataFrame) -> DataFrame:
    """Add ``sai``: whether a later snapshot of the contract, up to three months on, is cancelled.

    Snapshots of the history's last three months have no known outcome and are left out.
    """
    ahead = Window.partitionBy("contrato").orderBy(month_index("mes_referencia")).rangeBetween(1, HORIZON_MONTHS)
    last = segments.agg(F.max("mes_referencia")).scalar()
    known = F.col("mes_referencia") + F.expr(f"INTERVAL {HORIZON_MONTHS} MONTH") <= last
    return segments.withColumn("sai", F.coalesce(F.max("cancelado").over(ahead), F.lit(False))).where(known)


def migration_alerts(segments: DataFrame) -> DataFrame:
    """Active contracts that have moved into a high-risk segment since their previous snapshot."""
    moved = with_previous(segments, "cluster", "risco_churn").where(
        (F.col("risco_churn") == HIGH_RISK) & (F.col("risco_churn_de") != HIGH_RISK) & ~F.col("cancelado"))
    return moved.select(
        "contrato", "mes_referencia", F.col("cluster_de"), F.col("cluster").alias("cluster_para"),
        F.col("risco_churn_de").alias("risco_de"), "persona", "acao_recomendada", "valor_contrato")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Contracts per month by the segment they were in before and the one they are in now."""
    moves = with_previous(segments, "cluster").groupBy(
        "mes_referencia", "cluster_de", F.col("cluster").alias("cluster_para")).agg(F.count(F.lit(1)).alias("contratos"))
    left = F.sum("contratos").over(Window.partitionBy("mes_referencia", "cluster_de"))
    return moves.withColumn("pct", 100.0 * F.col("contratos") / left)


def recluster_check(segments: DataFrame, base: str | None = None, limit: float = 0.1) -> DataFrame:
    """How far the segment sizes of each month have moved from those of the month ``base`` (default: the first).

    ``desvio`` is the share of contracts that would have to change segment to
    restore the earlier sizes; above ``limit`` re-clustering is due.
    """
    sizes = segments.groupBy("mes_referencia", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distancia").alias("custo"))
    shares = sizes.withColumn("parte", F.col("n") / F.sum("n").over(Window.partitionBy("mes_referencia")))
    # One row per month and cluster from here on.
    everything = Window.partitionBy()
    first = F.lit(base).cast("timestamp_ntz") if base else F.min("mes_referencia").over(everything)
    earlier = shares.withColumn("_base", first).where("mes_referencia = _base").select("cluster", F.col("parte").alias("parte_base"))
    # What some segments have gained others have lost, so the gains alone give the distance, absent segments included.
    gain = F.greatest(F.col("parte") - F.coalesce("parte_base", F.lit(0.0)), F.lit(0.0))
    return shares.join(earlier, "cluster", "left").groupBy("mes_referencia").agg(
        F.sum("n").alias("contratos"), (F.sum("custo") / F.sum("n")).alias("custo_medio"), F.sum(gain).alias("desvio"),
    ).withColumn("reagrupar", F.col("desvio") > limit)
