"""Declared schemas of the source tables.

Every column is nullable.  Operators require only the columns they read and
resolve optional ones at plan time (see :func:`segmenta.sources.tables.conform`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, I, L, T, B = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType(), BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CONTRACTS = _schema(
    ("contrato", S), ("conta", S), ("cliente", S), ("cpf_cnpj", S), ("status", S),
    ("tipo_contrato", S), ("data_criacao_contrato", T), ("data_instalacao", T),
    ("data_pedido_cancelamento", T), ("data_fim", T), ("data_fim_ajuste", T),
    ("motivo_cancelamento", S), ("tipo_churn", S), ("tipo_cliente", S), ("ramo_atividade", S),
    ("valor_contrato", D), ("cidade", S), ("bairro", S), ("cep", S), ("produto_final", S),
    ("is_obrigatorio", S), ("velocidade", S), ("tipo_produto", S), ("canal_produto", S),
    ("valor_contratacao", D), ("dia_vencimento", I), ("promocao_atual", S), ("nome_fantasia", S),
    ("ddd_telefone_celular", S), ("email_cliente", S), ("data_nascimento", T),
    ("data_ultima_alteracao", T), ("origem", S), ("vendedor_id", S), ("vendedor", S),
    ("last_update", T),
)

TICKETS = _schema(
    ("cliente", S), ("cpf_cnpj_cliente", S), ("contrato", S), ("protocolo_atendimento", S),
    ("tipo", S), ("origem", S), ("status", S), ("abertura", T), ("fechamento", T),
    ("observacao_atendimento", S), ("funcionario", S), ("last_update", T),
)

# All data_* columns of cancellations are text; they are parsed leniently downstream.
CANCELLATIONS = _schema(
    ("nome", S), ("cpf_cnpj", S), ("estrategico", S), ("tipo_pessoa", S), ("tipo_contrato", S),
    ("contrato", S), ("status_contrato", S), ("status_solicitacao", S), ("data_solicitacao", S),
    ("canal_solicitacao", S), ("login_solicitacao", S), ("motivo_cancelamento", S),
    ("exige_documentacao", S), ("documentacao_recebida", S), ("numero_os", L),
    ("data_critica", S), ("data_cancelamento_solicitacao", S), ("data_remocao", S),
    ("login_que_cancelou", S), ("pessoa_que_cancelou", S), ("data_cancelamento_contrato", S),
    ("data_execucao", S), ("last_update", T),
)

BASE_EXPORT = _schema(
    ("cliente_id", S), ("idade", S), ("valor_mensalidade", S), ("tempo_base_meses", S),
    ("faturas_atraso_12m", S), ("data_extracao", T),
)

SCORING_REQUESTS = _schema(("request_id", L), ("received_at", T), ("canal", S), ("payload", S))

DASHBOARD_EXPORT = _schema(("nome_cluster", S), ("idade", I), ("cliente_fidelizado", S))

CONTRACT_HISTORY = _schema(
    ("contrato", S), ("mes_referencia", T), ("status", S), ("valor_contrato", D), ("cidade", S), ("velocidade", S),
    ("tipo_cliente", S), ("dia_vencimento", I), ("tipo_produto", S), ("canal_produto", S),
    ("data_criacao_contrato", T), ("data_pedido_cancelamento", T), ("consumo_gb", D), ("faturas_atraso", I),
    ("last_update", T),
)

TICKET_SURVEYS = _schema(
    ("pesquisa_id", L), ("protocolo_atendimento", S), ("resultado", S), ("nota_satisfacao", I), ("respondido_em", T),
)

PERSONAS = _schema(
    ("cluster", I), ("persona", S), ("descricao", S), ("risco_churn", S), ("acao_recomendada", S),
)

# The ten categorical segmentation features, in model order.
FEATURES = (
    "faixa_valor", "faixa_aging", "regiao", "faixa_velocidade", "perfil_atendimento",
    "is_churner", "cliente_tipo", "faixa_vencimento", "tipo_produto", "canal_produto",
)

CENTROIDS = _schema(
    ("model_version", S), ("trained_at", T), ("cluster", I), *[(f, S) for f in FEATURES],
    ("n_clusters", I), ("init", S), ("n_init", I), ("max_iter", I), ("random_state", I),
    ("custo", L),
)

SOURCES = {
    "contracts": CONTRACTS,
    "tickets": TICKETS,
    "cancellations": CANCELLATIONS,
    "base_export": BASE_EXPORT,
    "scoring_requests": SCORING_REQUESTS,
    "dashboard_export": DASHBOARD_EXPORT,
    "contract_history": CONTRACT_HISTORY,
    "ticket_surveys": TICKET_SURVEYS,
    "personas": PERSONAS,
    "segment_centroids": CENTROIDS,
}
