import unicodedata

from pyspark.sql import functions as F

from segmenta.operators.cancellations import cancellation_rollup, flag_cancellations
from segmenta.operators.tickets import classify_tickets, ticket_rollup_m, ticket_rollup_x

TICKET_DDL = "contrato string, protocolo_atendimento string, tipo string, status string, abertura timestamp_ntz, fechamento timestamp_ntz"


def _tickets(spark, rows):
    df = spark.createDataFrame(rows, "contrato string, protocolo_atendimento string, tipo string, status string, abertura string, fechamento string")
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("abertura", "fechamento")})


def test_classify_profile_x(spark):
    decomposed = unicodedata.normalize("NFD", "Reclamação")
    rows = [
        ("1", "p1", "Reclamação", "resolvido", "2024-01-01 23:00:00", "2024-01-02 01:00:00"),
        ("1", "p2", decomposed, " Fechado", "2024-01-02 12:00:00", "2024-01-02 00:00:00"),
        ("1", "p3", "RECLAMAÇÃO", "Concluído", None, None),
        ("1", "p4", None, None, None, None),
    ]
    got = classify_tickets(_tickets(spark, rows)).orderBy("protocolo_atendimento").collect()
    assert [r["negativo"] for r in got] == [True, False, True, False]
    assert [r["resolvido"] for r in got] == [True, False, False, False]
    assert [r["dias_resolucao"] for r in got] == [0, -1, None, None]


def test_rollup_x_rates_and_profile(spark):
    rows = [("c", f"p{i}", "duvida", "Fechado" if i == 0 else "Aberto", "2024-06-01 00:00:00", None) for i in range(8)]
    got = ticket_rollup_x(classify_tickets(_tickets(spark, rows))).first()
    assert got["total_atendimentos"] == 8 and got["taxa_resolucao"] == 0.12
    assert got["perfil_atendimento"] == "com_atendimento" and got["tempo_medio_resolucao"] is None


def test_rollup_m_is_case_and_accent_sensitive(spark):
    rows = [("c", "p1", "Reclamação", "Fechado", "2024-01-01 00:00:00", None),
            ("c", "p2", "problema de conexão", "fechado", None, None),
            ("c", None, "PROBLEMA", "Fechado", None, None)]
    got = ticket_rollup_m(_tickets(spark, rows)).first()
    assert (got["total_atendimentos"], got["atendimentos_negativos"], got["atendimentos_resolvidos"], got["teve_atendimento"]) == (3, 1, 2, 1)


def test_cancellation_first_values_and_precedence(spark):
    ddl = "contrato string, numero_os bigint, motivo_cancelamento string, canal_solicitacao string, status_solicitacao string, data_solicitacao string, data_cancelamento_contrato string, data_execucao string, data_critica string, data_remocao string"
    rows = [
        ("a", 3, None, "web", "PENDENTE", "2024-01-01", None, None, None, None),
        ("a", 2, "x", None, "CONCLUIDA", "2024-01-02", "2024-01-10", None, None, None),
        ("a", 1, "y", "loja", None, "N/A", "2024-02-30", None, None, None),
        ("b", 1, None, None, None, "2024-03-01 10:00:00", None, None, None, None),
    ]
    rolled = {r["contrato"]: r for r in cancellation_rollup(flag_cancellations(spark.createDataFrame(rows, ddl))).collect()}
    a, b = rolled["a"], rolled["b"]
    assert a["motivo_cancelamento_cancelados"] == "x" and a["canal_solicitacao"] == "web"
    assert a["status_solicitacao"] == "PENDENTE" and a["is_churner"] == "cancelado"
    assert b["is_churner"] == "solicitou_cancel" and b["tem_cancelamento"] is False
    flags = flag_cancellations(spark.createDataFrame(rows, ddl)).where("contrato = 'a' and numero_os = 1").first()
    assert flags["contrato_cancelado"] == 1 and flags["tem_cancelamento"] is False
