"""Support-ticket classification and per-contract rollups.

Two rollups exist because the extract job (profile X) and the model job
(profile M) count tickets differently; both are plain ``groupBy`` aggregates,
so Spark runs a partial aggregate before the shuffle and the contract that
owns a tenth of all tickets collapses to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.expr import floor_days, round_half_even, safe_ratio

# Substrings of the lower-cased ticket type that mark a complaint (profile X).
NEGATIVE_TERMS_X = (
    "reclamacao", "reclamação", "problema", "erro", "falha", "defeito", "ruim", "insatisfacao",
)
# Upper-cased ticket statuses that count as resolved (profile X).
RESOLVED_STATUSES_X = ("FECHADO", "RESOLVIDO", "CONCLUIDO")
# Case- and accent-sensitive complaint substrings and closed status (profile M).
NEGATIVE_TERMS_M = ("reclamacao", "problema")
CLOSED_STATUS_M = "Fechado"


def contains_any(c: Column, terms: Sequence[str]) -> Column:
    cond = None
    for t in terms:
        hit = c.contains(F.lit(t))
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def classify_tickets(
    tickets: DataFrame,
    negative_terms: Sequence[str] = NEGATIVE_TERMS_X,
    resolved_statuses: Sequence[str] = RESOLVED_STATUSES_X,
) -> DataFrame:
    """Add ``negativo``, ``resolvido`` and ``dias_resolucao`` to each ticket row."""
    return tickets.withColumns({
        "negativo": contains_any(F.lower(F.col("tipo")), negative_terms),
        "resolvido": F.coalesce(F.upper(F.col("status")).isin(*resolved_statuses), F.lit(False)),
        "dias_resolucao": floor_days("abertura", "fechamento"),
    })


def support_profile(total: Column, negatives: Column) -> Column:
    """Profile X: no tickets first, then more than two complaints."""
    return (
        F.when(total == 0, F.lit("sem_atendimento"))
        .when(negatives > 2, F.lit("problematico"))
        .otherwise(F.lit("com_atendimento"))
    )


def ticket_rollup_x(classified: DataFrame) -> DataFrame:
    """Per-contract support summary over classified recent tickets (profile X)."""
    agg = classified.groupBy("contrato").agg(
        F.count("protocolo_atendimento").alias("total_atendimentos"),
        F.count_if(F.col("negativo")).alias("atendimentos_negativos"),
        F.count_if(F.col("resolvido")).alias("atendimentos_resolvidos"),
        F.avg("dias_resolucao").alias("tempo_medio_resolucao"),
        F.count("abertura").alias("total_protocolos"),
    )
    return agg.select(
        "contrato", "total_atendimentos", "atendimentos_negativos", "atendimentos_resolvidos",
        round_half_even("tempo_medio_resolucao", 2).alias("tempo_medio_resolucao"),
        "total_protocolos",
        round_half_even(safe_ratio("atendimentos_resolvidos", "total_atendimentos"), 2).alias("taxa_resolucao"),
        round_half_even(safe_ratio("atendimentos_negativos", "total_atendimentos"), 2).alias("taxa_atendimentos_negativos"),
        support_profile(F.col("total_atendimentos"), F.col("atendimentos_negativos")).alias("perfil_atendimento"),
    )


def ticket_rollup_m(
    tickets: DataFrame,
    negative_terms: Sequence[str] = NEGATIVE_TERMS_M,
    closed_status: str = CLOSED_STATUS_M,
    keys: Sequence[str] = ("contrato",),
) -> DataFrame:
    """Ticket counts per contract (or finer ``keys``) over all tickets (profile M), case- and accent-sensitive."""
    return tickets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_atendimentos"),
        F.count_if(contains_any(F.col("tipo"), negative_terms)).alias("atendimentos_negativos"),
        F.count_if(F.col("status") == F.lit(closed_status)).alias("atendimentos_resolvidos"),
        F.max(F.when(F.col("abertura").isNotNull(), 1).otherwise(0)).cast("int").alias("teve_atendimento"),
    )
