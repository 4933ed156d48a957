"""Behaviour categories, churn patterns, revenue and price rises on small made-up histories."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmenta.operators import behaviour, revenue
from segmenta.sources import schemas

SEGMENTS = "contrato string, mes_referencia timestamp_ntz, cluster int, valor_contrato double, cancelado boolean"


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def month(m):
    return dt(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 1)


def test_behaviour_follows_the_months_before(spark):
    def snap(contrato, m, use=None, late=0, value=120.0, created=month(1)):
        return {"contrato": contrato, "mes_referencia": month(m), "consumo_gb": use, "faturas_atraso": late, "valor_contrato": value,
                "data_criacao_contrato": created, "last_update": month(m)}

    history = [snap("up", m, 10.0 * m, late=1, value=100.0 + m) for m in range(1, 8)]
    history += [snap("down", m, 1000.0 / m ** 2, value=2000.0 - m, created=month(2)) for m in range(1, 8) if m != 5]
    history += [snap("odd", m, None if m < 5 else 3.0, late=None, value=None if m == 7 else -1.0, created=None) for m in range(1, 8)]
    ticket = {"contrato": "up", "abertura": month(7), "protocolo_atendimento": "1"}
    tickets = [ticket] * 9 + [ticket | {"protocolo_atendimento": str(n)} for n in range(2)] + [{"contrato": "down", "abertura": month(8)}]
    rows = behaviour.behaviour_features(table(spark, schemas.CONTRACT_HISTORY, history), table(spark, schemas.TICKETS, tickets))
    got = {(r[0], r.mes_referencia): tuple(r)[2:] for r in rows.collect()}
    assert len(got) == len(history)
    assert got["up", month(7)] == ("crescente", "inadimplente", "crescimento", "eventual", "medio_valor", "novo")
    assert got["down", month(7)] == ("decrescente", "pontual", "declínio", "sem_contato", "premium", "novo")
    assert got["down", month(1)][5] == "desconhecido" and got["up", month(3)][:2] == ("desconhecido", "atraso_ocasional")
    assert got["odd", month(7)] == ("desconhecido", "pontual", "desconhecido", "sem_contato", "desconhecido", "desconhecido")


def test_patterns_name_only_features_that_add_to_the_risk(spark):
    # Late payers leave half of the time, late payers with support calls always; the value has no influence.
    people = [(f"{late}{calls}{value}{i}", late, calls, value, (late, calls) == (1, 1) or (late == 1 and i % 2 == 0))
              for late in (0, 1) for calls in (0, 1) for value in (0, 1) for i in range(60)]
    segments = spark.createDataFrame(
        [(p[0], month(m), 3, 100.0, p[4] and m == 4) for p in people for m in (1, 4)], SEGMENTS)
    rows = [(p[0], month(1), "estável", ("pontual", "inadimplente")[p[1]], "estabilidade", ("sem_contato", "intensivo")[p[2]],
             ("premium", "medio_valor")[p[3]], "novo") for p in people]
    behaviours = spark.createDataFrame(rows, "contrato string, mes_referencia timestamp_ntz, " + ", ".join(f"{b} string" for b in behaviour.BEHAVIOURS))
    found = {(r.perfil_pagamento, r.padrao_atendimento): r for r in behaviour.churn_patterns(segments, behaviours).collect()}
    assert set(found) == {("inadimplente", "todos"), ("todos", "intensivo"), ("inadimplente", "intensivo")}
    both = found["inadimplente", "intensivo"]
    assert (both.linhas, both.saidas, both.taxa, both.valor_relativo) == (120, 120, 1.0, "todos")
    assert both.lift == pytest.approx(480 / 180)
    assert behaviour.churn_patterns(segments, behaviours, 241).count() == 0
    assert behaviour.churn_patterns(segments.limit(0), behaviours).count() == 0


def test_revenue_flows_add_up(spark):
    rows = [("a", 1, 0, 100.0, False), ("a", 4, 1, 130.0, False), ("b", 1, 0, 50.0, False), ("b", 2, 0, 40.0, False),
            ("b", 3, 0, 40.0, True), ("b", 4, 1, None, False), ("c", 3, 0, 7.0, False), ("d", 1, 0, 9.0, True)]
    segments = spark.createDataFrame([(c, month(m), k, v, gone) for c, m, k, v, gone in rows], SEGMENTS)
    found = {(r.mes_referencia.month, r.cluster): tuple(r)[2:] for r in revenue.segment_revenue(segments).collect()}
    assert found == {
        (2, 0): (150, 0, 0, 0, 0, 0, 10, 140), (3, 0): (140, 7, 40, 0, 0, 0, 0, 107),
        (4, 0): (107, 0, 0, 0, 100, 0, 0, 7), (4, 1): (0, 0, 0, 100, 0, 30, 0, 130)}
    assert revenue.segment_revenue(segments.where(F.lit(False))).count() == 0


def test_price_rises_are_compared_within_month_and_segment(spark):
    rows = []
    for i in range(8):  # all of segment 0: four contracts with a rise, three of them leave; of the others one leaves
        leaves = i in (0, 1, 2, 4)
        rows += [(str(i), 1, 0, 100.0, False), (str(i), 2, 0, 110.0 if i < 4 else 100.0, False), (str(i), 5, 0, 100.0, leaves)]
    rows += [("x", 1, 1, 100.0, False), ("x", 2, 1, 120.0, False)]  # nothing to compare with
    segments = spark.createDataFrame([(c, month(m), k, v, gone) for c, m, k, v, gone in rows], SEGMENTS)
    found = {r.cluster: tuple(r)[1:] for r in revenue.price_rise_effect(segments).collect()}
    assert found == {0: (4, 3, 1.0, 3.0), -1: (4, 3, 1.0, 3.0)}
