"""Source audit, column mappings and caller SQL over the registered sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.sources.tables import Sources

# Standard name -> physical name, per source table (the original jobs' mapping;
# the two cancellation logins use the snake-case physical names of the extracts).
CONTRACT_COLUMNS = {
    "customer_id": "contrato", "account": "conta", "customer_name": "cliente", "customer_doc": "cpf_cnpj",
    "contract_status": "status", "contract_type": "tipo_contrato", "contract_value": "valor_contrato",
    "cancellation_date": "data_pedido_cancelamento", "end_date": "data_fim",
    "end_date_adjusted": "data_fim_ajuste", "cancellation_reason": "motivo_cancelamento",
    "churn_type": "tipo_churn", "client_type": "tipo_cliente", "business_sector": "ramo_atividade",
    "city": "cidade", "neighborhood": "bairro", "zip_code": "cep", "final_product": "produto_final",
    "is_mandatory": "is_obrigatorio", "speed": "velocidade", "product_type": "tipo_produto",
    "product_channel": "canal_produto", "contract_amount": "valor_contratacao", "due_day": "dia_vencimento",
    "current_promotion": "promocao_atual", "trade_name": "nome_fantasia", "phone_ddd": "ddd_telefone_celular",
    "email": "email_cliente", "birth_date": "data_nascimento", "creation_date": "data_criacao_contrato",
    "installation_date": "data_instalacao", "original_installation_date": "data_instalacao_original",
    "last_update_date": "data_ultima_alteracao", "origin": "origem", "seller_id": "vendedor_id",
    "seller": "vendedor", "last_update": "last_update",
}
TICKET_COLUMNS = {
    "customer_name": "cliente", "customer_doc": "cpf_cnpj_cliente", "customer_id": "contrato",
    "ticket_id": "protocolo_atendimento", "ticket_type": "tipo", "origin": "origem", "status": "status",
    "opening_date": "abertura", "closing_date": "fechamento", "description": "observacao_atendimento",
    "attendant": "funcionario", "last_update": "last_update",
}
CANCELLATION_COLUMNS = {
    "customer_name": "nome", "customer_doc": "cpf_cnpj", "strategic": "estrategico", "person_type": "tipo_pessoa",
    "contract_type": "tipo_contrato", "contract_id": "contrato", "contract_status": "status_contrato",
    "request_status": "status_solicitacao", "request_date": "data_solicitacao",
    "request_channel": "canal_solicitacao", "request_login": "login_solicitacao",
    "cancellation_reason": "motivo_cancelamento", "requires_documentation": "exige_documentacao",
    "documentation_received": "documentacao_recebida", "work_order": "numero_os", "critical_date": "data_critica",
    "request_cancellation_date": "data_cancelamento_solicitacao", "removal_date": "data_remocao",
    "cancellation_login": "login_que_cancelou", "cancellation_person": "pessoa_que_cancelou",
    "contract_cancellation_date": "data_cancelamento_contrato", "execution_date": "data_execucao",
    "last_update": "last_update",
}
COLUMN_MAPS = {"contracts": CONTRACT_COLUMNS, "tickets": TICKET_COLUMNS, "cancellations": CANCELLATION_COLUMNS}


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename mapped physical columns to standard names; drop unmapped ones; skip absent ones."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{phys}`").alias(std) for std, phys in mapping.items() if phys in present])


def missing_columns(df: DataFrame, mapping: Mapping[str, str]) -> list[str]:
    present = set(df.columns)
    return sorted(p for p in mapping.values() if p not in present)


AUDIT_SCHEMA = "tabela string, coluna string, existe boolean, linhas bigint, tipo string, anulavel boolean, faltando array<string>"


def source_audit(src: Sources, names: Iterable[str] = ("contracts", "tickets", "cancellations")) -> DataFrame:
    """Per table: existence and row count (coluna null), plus one row per column with type and nullability.

    A missing table is reported, not raised.  Row counts are one aggregate per table.
    """
    spark = src.spark
    parts = []
    for name in names:
        if not src.exists(name):
            parts.append(spark.createDataFrame([(name, None, False, None, None, None, None)], AUDIT_SCHEMA))
            continue
        raw = src.raw(name)
        missing = missing_columns(raw, COLUMN_MAPS.get(name, {}))
        header = raw.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("tabela"), F.lit(None).cast("string").alias("coluna"), F.lit(True).alias("existe"),
            "linhas", F.lit(None).cast("string").alias("tipo"), F.lit(None).cast("boolean").alias("anulavel"),
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("faltando"),
        )
        cols = spark.createDataFrame(
            [(name, f.name, True, None, f.dataType.simpleString(), f.nullable, None) for f in raw.schema.fields],
            AUDIT_SCHEMA)
        parts += [header, cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sql_source(spark: SparkSession, src: Sources, query: str, params: Mapping | None = None,
               names: Iterable[str] = ("contracts", "tickets", "cancellations")) -> DataFrame:
    """Run caller SQL with named parameters (``:name``) over the sources registered as temp views."""
    for name in names:
        if src.exists(name):
            src.read(name).createOrReplaceTempView(name)
    return spark.sql(query, args=dict(params or {}))
