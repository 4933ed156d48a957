"""Cancellation-request flags and the per-contract cancellation rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.expr import parse_text_timestamp

PARSED_DATES = (
    "data_solicitacao", "data_cancelamento_contrato", "data_execucao", "data_critica", "data_remocao",
)


def flag_cancellations(cancellations: DataFrame) -> DataFrame:
    """Parse the date texts leniently and flag each row as carried out and as requested.

    ``contrato_cancelado`` (profile M) looks at the raw text, junk included.
    """
    raw_cancel = F.col("data_cancelamento_contrato")
    parsed = {c: parse_text_timestamp(c) for c in PARSED_DATES}
    return cancellations.withColumns({
        "contrato_cancelado": F.when(raw_cancel.isNotNull(), 1).otherwise(0).cast("int"),
        **parsed,
    }).withColumns({
        "tem_cancelamento": F.col("data_cancelamento_contrato").isNotNull(),
        "tem_solicitacao": F.col("data_solicitacao").isNotNull(),
    })


def churn_status(cancelled: Column, requested: Column) -> Column:
    """Profile X precedence: carried out beats requested."""
    return (
        F.when(cancelled, F.lit("cancelado"))
        .when(requested, F.lit("solicitou_cancel"))
        .otherwise(F.lit("ativo"))
    )


def _first_non_null(value: str) -> Column:
    """First non-null ``value`` by request date then service order (nulls last), then smallest value.

    ``min`` over a struct compares field by field and runs as a partial
    aggregate, so the rule needs no sort of the contract's rows.
    """
    v = F.col(value)
    order = F.struct(
        F.col("data_solicitacao").isNull(), F.col("data_solicitacao"),
        F.col("numero_os").isNull(), F.col("numero_os"), v.alias("v"),
    )
    return F.min(F.when(v.isNotNull(), order))["v"]


def cancellation_rollup(flagged: DataFrame) -> DataFrame:
    """One row per contract: flags, first reason/channel/status, earliest dates, churn status."""
    agg = flagged.groupBy("contrato").agg(
        F.bool_or("tem_cancelamento").alias("tem_cancelamento"),
        F.bool_or("tem_solicitacao").alias("tem_solicitacao"),
        _first_non_null("motivo_cancelamento").alias("motivo_cancelamento_cancelados"),
        _first_non_null("canal_solicitacao").alias("canal_solicitacao"),
        _first_non_null("status_solicitacao").alias("status_solicitacao"),
        F.min("data_solicitacao").alias("data_solicitacao"),
        F.min("data_cancelamento_contrato").alias("data_cancelamento_contrato"),
    )
    return agg.withColumn("is_churner", churn_status(F.col("tem_cancelamento"), F.col("tem_solicitacao")))
