"""Cluster traits, coverage, fit agreement and retention over time on small hand-made rows."""

from datetime import datetime

import pytest

from segmenta import jobs
from segmenta.operators import history, keys, metrics, traits
from segmenta.sources.tables import Sources, own_columns

LABELLED = [(0, "a", "x"), (0, "a", "y"), (0, "b", "y"), (1, "b", "y")]


def test_traits_and_coverage_count_absent_values_too(spark):
    rows = spark.createDataFrame(LABELLED, "cluster int, f string, g string")
    got = {(r.cluster, r.feature, r.valor): (r.linhas, r.pct, r.pct_base) for r in traits.cluster_traits(rows, ["f", "g"]).collect()}
    assert len(got) == 8 and got[1, "f", "a"] == (0, 0.0, 50.0) and got[0, "f", "a"] == (2, pytest.approx(200 / 3), 50.0)
    cover = {(r.cluster, r.feature): (r.categoria, r.linhas, r.cobertos) for r in traits.category_coverage(rows, ["f", "g"]).collect()}
    assert cover == {(0, "f"): ("a", 3, 2), (0, "g"): ("y", 3, 2), (1, "f"): ("b", 1, 1), (1, "g"): ("y", 1, 1), (0, "todas"): (None, 6, 4),
                     (1, "todas"): (None, 2, 2), (-1, "f"): (None, 4, 3), (-1, "g"): (None, 4, 3), (-1, "todas"): (None, 8, 6)}
    assert traits.category_coverage(rows.limit(0), ["f", "g"]).count() == 0


def test_unclear_rows_are_tied_or_far(spark):
    rows = spark.createDataFrame(LABELLED, "cluster int, f string, g string")
    got = traits.unclassifiable_share(rows, [(0, ("a", "x")), (1, ("q", "q"))], 1, ["f", "g"]).first()
    assert tuple(got) == (4, 2, 2, 2, 0.5, False)
    assert tuple(traits.unclassifiable_share(rows.limit(0), [(0, ("a", "x"))], 1, ["f", "g"]).first()) == (0, 0, 0, 0, None, None)


def test_fit_agreement_matches_all_pairs(spark):
    labels = [(0, 1), (0, 1), (0, 2), (1, 2), (1, 2), (2, 0)]
    df = spark.createDataFrame([(*x, 1) for x in labels], "a int, b int, w int")
    pairs = [(x, y) for i, x in enumerate(labels) for y in labels[:i]]
    want = sum((x[0] == y[0]) == (x[1] == y[1]) for x, y in pairs) / len(pairs)
    got = metrics.fit_agreement(df, "a", "b").collect()
    assert sum(r.linhas for r in got) == 6 and [r.concordancia for r in got] == pytest.approx([want] * len(got))
    assert got[0].ari == pytest.approx(metrics.adjusted_rand(df, "a", "b").first().ari)
    assert {(r.concordancia, r.ari) for r in metrics.fit_agreement(df, "a", "a").collect()} == {(1.0, 1.0)}


def test_cohorts_and_tenure_use_the_latest_snapshot(spark):
    def month(m, day=1):
        return datetime(2023, m, day)

    rows = [("1", month(1), "ATIVO", month(1, 9), month(2)), ("1", month(2), "ATIVO", month(1, 9), month(3)),
            ("1", month(2), "cancelado", month(1, 9), month(3, 4)), ("2", month(1), None, month(1, 5), month(2)),
            ("2", month(2), "ATIVO", month(1, 5), month(3)), ("2", month(3), "ATIVO", month(1, 5), month(4)), ("3", month(1), "ATIVO", None, month(2))]
    df = spark.createDataFrame(rows, "contrato string, mes_referencia timestamp_ntz, status string, data_criacao_contrato timestamp_ntz, last_update timestamp_ntz")
    got = sorted(map(tuple, history.churn_cohorts(df).collect()))
    assert got == [(month(1), month(1), 0, 2, 0, 1.0), (month(1), month(2), 1, 2, 1, 0.5), (month(1), month(3), 2, 1, 0, 1.0)]
    assert sorted(map(tuple, history.tenure_curves(df).collect())) == [(2023, 0, 2, 1, 0.5, 0.5), (2023, 1, 1, 0, 0.0, 0.5)]


def test_absent_columns_and_empty_key_tables(spark, sf001):
    base = spark.createDataFrame([("1", 5)], "cliente_id string, extra int")
    assert own_columns(Sources(spark, {"base_export": base}), "base_export").columns == ["cliente_id", "extra"]
    assert keys.filter_by_keys(base.withColumnRenamed("cliente_id", "contrato"), base.limit(0)).count() == 1
    assert not Sources.folder(spark, sf001 + "-absent").exists("contracts")


def test_setup_tries_the_whole_extract(spark, sf001):
    from segmenta.plans import setup
    details = setup.setup_details(Sources.folder(spark, sf001)).first()
    assert details.extract_ok and set(details.faltando) == {"contracts", "tickets", "cancellations"}
    assert jobs.score_customers(spark, sf001, csv=True).count() > 0
