"""Per-contract derived columns: tenure, speed, region, customer type and bands.

Profile X (the extract job) and profile M (the model job) derive the same
bands with different details; both are pure projections, so they fuse into the
scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions import expr as E

UNKNOWN_M = "desconhecido"
UNKNOWN_X = "nan"


def tenure_months(created: Column, as_of: str | Column, divisor: float) -> Column:
    return E.floor_days(created, E.as_of_lit(as_of)) / F.lit(divisor)


def region(city: Column) -> Column:
    return F.when(city.isin(*E.CAPITAL_SPELLINGS), F.lit("curitiba")).otherwise(F.lit("interior"))


def value_band(x: Column, default: str) -> Column:
    return E.band(x, E.VALUE_EDGES, E.VALUE_LABELS, default)


def tenure_band(x: Column, default: str) -> Column:
    return E.band(x, E.TENURE_EDGES, E.TENURE_LABELS, default)


def speed_band(x: Column, default: str) -> Column:
    return E.band(x, E.SPEED_EDGES, E.SPEED_LABELS, default)


def due_day_band(day: Column, default: str) -> Column:
    return E.band(F.coalesce(day, F.lit(E.DUE_DAY_DEFAULT)), E.DUE_DAY_EDGES, E.DUE_DAY_LABELS, default)


def contract_bands_x(contracts: DataFrame, as_of: str) -> DataFrame:
    """Profile X derivations on each contract row (extra columns pass through)."""
    aging = F.coalesce(E.round_half_even(tenure_months(F.col("data_criacao_contrato"), as_of, 30.44), 1), F.lit(0.0))
    speed = F.coalesce(E.first_digits(F.col("velocidade")), F.lit(0.0))
    df = contracts.withColumns({
        "aging_meses": aging,
        "velocidade_num": speed,
        "regiao": region(E.strip_ws(F.col("cidade"))),
        "cliente_tipo": F.coalesce(F.col("tipo_cliente"), F.lit("indefinido")),
    })
    return df.withColumns({
        "faixa_valor": value_band(F.col("valor_contrato"), UNKNOWN_X),
        "faixa_aging": tenure_band(F.col("aging_meses"), UNKNOWN_X),
        "faixa_velocidade": speed_band(F.col("velocidade_num"), UNKNOWN_X),
        "faixa_vencimento": due_day_band(F.col("dia_vencimento"), UNKNOWN_X),
    })


CONTRACT_BANDS_X_COLUMNS = (
    "contrato", "valor_contrato", "aging_meses", "velocidade_num", "regiao", "faixa_valor",
    "faixa_aging", "faixa_velocidade", "faixa_vencimento", "cliente_tipo",
)


def model_features(training: DataFrame, as_of: str | Column) -> DataFrame:
    """Profile M: the ten segmentation features, nulls as ``desconhecido``.

    ``aging_meses`` is floored days over 30, unrounded, null kept;
    ``velocidade_num`` is null without digits; the bands treat both nulls as 0.
    """
    zero = F.lit(0.0)
    df = training.withColumns({
        "aging_meses": tenure_months(F.col("data_criacao_contrato"), as_of, 30.0),
        "velocidade_num": E.first_digits(F.col("velocidade")),
    })
    churn = (
        F.when(F.col("data_pedido_cancelamento").isNotNull(), F.lit("solicitou_cancel"))
        .when(F.col("contrato_cancelado") == 1, F.lit("cancelado"))
        .otherwise(F.lit("ativo"))
    )
    profile = (
        F.when(F.col("atendimentos_negativos") > 2, F.lit("problematico"))
        .when(F.col("total_atendimentos") == 0, F.lit("sem_atendimento"))
        .otherwise(F.lit("com_atendimento"))
    )
    feats = {
        "faixa_valor": value_band(F.col("valor_contrato"), UNKNOWN_M),
        "faixa_aging": tenure_band(F.coalesce(F.col("aging_meses"), zero), UNKNOWN_M),
        "regiao": region(F.col("cidade")),
        "faixa_velocidade": speed_band(F.coalesce(F.col("velocidade_num"), zero), UNKNOWN_M),
        "perfil_atendimento": profile,
        "is_churner": churn,
        "cliente_tipo": F.coalesce(F.col("tipo_cliente"), F.lit("indefinido")),
        "faixa_vencimento": due_day_band(F.col("dia_vencimento"), UNKNOWN_M),
        "tipo_produto": F.col("tipo_produto"),
        "canal_produto": F.col("canal_produto"),
    }
    return df.withColumns({k: F.coalesce(v.cast("string"), F.lit(UNKNOWN_M)) for k, v in feats.items()})
