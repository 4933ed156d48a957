"""Extract plans: the customer view (profile X) and the training and scoring sets (profile M).

Both plans aggregate the child tables per contract *before* joining, so the
joins are one-to-one (tickets) or one-to-few (raw cancellations) and the
contract count is preserved.  All joins are left equi-joins on ``contrato``;
the rollups come out of their aggregate already hash-partitioned by
``contrato``, so only the contracts side is shuffled for the joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta import DEFAULT_AS_OF
from segmenta.operators.bands import contract_bands_x, model_features
from segmenta.operators.cancellations import cancellation_rollup, flag_cancellations
from segmenta.operators.keys import filter_by_keys
from segmenta.operators.tickets import classify_tickets, ticket_rollup_m, ticket_rollup_x
from segmenta.sources.tables import (
    Sources,
    ordered_limit,
    scan_cancellations,
    scan_contracts,
    scan_recent_tickets,
    with_key,
)

TICKET_COLUMNS_X = (
    "total_atendimentos", "atendimentos_negativos", "atendimentos_resolvidos",
    "tempo_medio_resolucao", "total_protocolos", "taxa_resolucao",
    "taxa_atendimentos_negativos", "perfil_atendimento",
)
CANCELLATION_COLUMNS_X = (
    "tem_cancelamento", "tem_solicitacao", "motivo_cancelamento_cancelados", "canal_solicitacao",
    "status_solicitacao", "data_solicitacao", "data_cancelamento_contrato", "is_churner",
)

CUSTOMER_VIEW_COLUMNS = (
    "contrato", "motivo_cancelamento", "valor_contrato", "aging_meses", "velocidade_num", "regiao",
    "faixa_valor", "faixa_aging", "faixa_velocidade", "faixa_vencimento", "cliente_tipo",
    *TICKET_COLUMNS_X, *CANCELLATION_COLUMNS_X,
)

# Defaults for contracts without a rollup row (total_protocolos stays null).
VIEW_DEFAULTS = {
    "total_atendimentos": 0, "atendimentos_negativos": 0, "atendimentos_resolvidos": 0,
    "tempo_medio_resolucao": 0.0, "taxa_resolucao": 0.0, "taxa_atendimentos_negativos": 0.0,
    "perfil_atendimento": "sem_atendimento", "tem_cancelamento": False, "tem_solicitacao": False,
    "is_churner": "ativo",
}


def customer_view(src: Sources, as_of: str = DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """Profile X customer view: every contract column, both rollups and the derived bands.

    With ``limit``, only the first ``limit`` contracts by key are kept, and the
    child tables are semi-joined to that small key set before aggregating.
    """
    contracts = scan_contracts(src, limit)
    tickets = classify_tickets(scan_recent_tickets(src, as_of))
    cancels = flag_cancellations(scan_cancellations(src))
    if limit:
        keys = contracts.select("contrato").distinct()
        tickets = tickets.join(keys, "contrato", "left_semi")
        cancels = cancels.join(keys, "contrato", "left_semi")
    view = (
        contract_bands_x(contracts, as_of)
        .join(ticket_rollup_x(tickets), "contrato", "left")
        .join(cancellation_rollup(cancels), "contrato", "left")
    )
    view = view.fillna(VIEW_DEFAULTS)
    # The age estimate treats a source without birth dates unlike an unknown date.
    return view if "data_nascimento" in src.raw("contracts").columns else view.drop("data_nascimento")


def customer_view_x(src: Sources, as_of: str = DEFAULT_AS_OF, limit: int | None = None) -> DataFrame:
    """The customer view projected to its published columns."""
    return customer_view(src, as_of, limit).select(*CUSTOMER_VIEW_COLUMNS)


CONTRACT_COLUMNS_M = (
    "contrato", "cpf_cnpj", "valor_contrato", "cidade", "velocidade", "tipo_cliente", "dia_vencimento",
    "data_criacao_contrato", "data_pedido_cancelamento", "tipo_produto", "canal_produto",
)
TRAINING_COLUMNS = (
    "contrato", "valor_contrato", "cidade", "velocidade", "tipo_cliente", "dia_vencimento",
    "data_criacao_contrato", "data_pedido_cancelamento", "tipo_produto", "canal_produto",
    "total_atendimentos", "atendimentos_negativos", "atendimentos_resolvidos", "teve_atendimento",
    "motivo_cancel_detalhado", "canal_solicitacao", "status_solicitacao", "contrato_cancelado",
)
TRAINING_DEFAULTS = {
    "total_atendimentos": 0, "atendimentos_negativos": 0, "atendimentos_resolvidos": 0,
    "teve_atendimento": 0, "contrato_cancelado": 0,
}


def _one_cancellation(cancellations: DataFrame) -> DataFrame:
    """The cancellation columns of the training set, one row per contract; cancelled if any of its rows is."""
    flagged = flag_cancellations(cancellations)
    cancelled = flagged.groupBy("contrato").agg(F.max("contrato_cancelado").alias("contrato_cancelado"))
    return cancellation_rollup(flagged).join(cancelled, "contrato").select(
        "contrato",
        F.col("motivo_cancelamento_cancelados").alias("motivo_cancel_detalhado"),
        "canal_solicitacao",
        "status_solicitacao",
        "contrato_cancelado",
    )


def _training_join(contracts: DataFrame, src: Sources, keep_cpf: bool = False,
                   dedupe_cancellations: bool = False) -> DataFrame:
    tickets = with_key(src.read("tickets", required=["contrato"]))
    cancels = _one_cancellation(scan_cancellations(src)) if dedupe_cancellations else scan_cancellations(src).select(
        "contrato",
        F.col("motivo_cancelamento").alias("motivo_cancel_detalhado"),
        "canal_solicitacao",
        "status_solicitacao",
        F.when(F.col("data_cancelamento_contrato").isNotNull(), 1).otherwise(0).cast("int").alias("contrato_cancelado"),
    )
    joined = (
        contracts.select(*CONTRACT_COLUMNS_M)
        .join(ticket_rollup_m(tickets), "contrato", "left")
        .join(cancels, "contrato", "left")
        .fillna(TRAINING_DEFAULTS)
    )
    cols = [*TRAINING_COLUMNS, "cpf_cnpj"] if keep_cpf else list(TRAINING_COLUMNS)
    return joined.select(*cols)


def training_set_m(src: Sources, dedupe_cancellations: bool = False) -> DataFrame:
    """Contracts left-joined to the profile-M ticket rollup and to every raw cancellation row.

    A contract repeats once per matching cancellation row, as in the model job;
    with ``dedupe_cancellations`` its cancellations are rolled up into one row.
    """
    return _training_join(scan_contracts(src), src, dedupe_cancellations=dedupe_cancellations)


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract, from its latest update; where rows of one update differ, each column takes its smallest value."""
    updates = Window.partitionBy("contrato").orderBy(F.desc("last_update"))
    latest = contracts.withColumn("_n", F.rank().over(updates)).where("_n = 1").drop("_n")
    return latest.groupBy("contrato").agg(*[F.min(c).alias(c) for c in latest.columns if c != "contrato"])


def training_set_unique(src: Sources) -> DataFrame:
    """The training set with one row per contract: its latest row, ticket counts and one summary of its cancellations."""
    contracts = latest_contracts(scan_contracts(src).select(*CONTRACT_COLUMNS_M, "last_update"))
    return _training_join(contracts, src, dedupe_cancellations=True)


SCORING_COLUMNS = tuple(c for c in TRAINING_COLUMNS if c != "status_solicitacao")
SCORING_ORDER = ("contrato", "motivo_cancel_detalhado", "canal_solicitacao", "contrato_cancelado")


def scoring_set_m(
    src: Sources,
    contratos: Iterable[str] | DataFrame | None = None,
    cpf_cnpj: Iterable[str] | DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """The training extract without request status, for chosen contracts or tax ids.

    The key filter is applied to the contracts scan; Catalyst infers the same
    ``contrato`` predicate for the child tables through the equi-join.  The
    optional limit applies after rows multiply.
    """
    contracts = filter_by_keys(scan_contracts(src), contratos, cpf_cnpj)
    rows = _training_join(contracts, src).select(*SCORING_COLUMNS)
    return ordered_limit(rows, limit, SCORING_ORDER)


def model_feature_rows(training: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profile M features on top of a training or scoring extract (all its columns kept)."""
    return model_features(training, as_of)
