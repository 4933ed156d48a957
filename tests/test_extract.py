from pyspark.sql import functions as F

from segmenta.plans import extract
from segmenta.sources.tables import Sources, minus_months


def test_minus_months_clamps():
    assert minus_months("2025-01-01 00:00:00", 12) == "2024-01-01 00:00:00"
    assert minus_months("2024-03-31 10:00:00", 1) == "2024-02-29 10:00:00"


def _keyed_contracts(src):
    return src.read("contracts").where(F.col("contrato").isNotNull()).count()


def test_customer_view_keeps_contract_count(spark, sf01, odd):
    for folder in (sf01, odd):
        src = Sources.folder(spark, folder)
        view = extract.customer_view_x(src)
        assert view.count() == _keyed_contracts(src)
        assert view.where(F.col("is_churner").isNull() | F.col("perfil_atendimento").isNull()).count() == 0


def test_training_set_repeats_per_cancellation(spark, sf01):
    src = Sources.folder(spark, sf01)
    training = extract.training_set_m(src)
    cancels = src.read("cancellations").where(F.col("contrato").isNotNull()).groupBy("contrato").count()
    contracts = src.read("contracts").where(F.col("contrato").isNotNull()).groupBy("contrato").agg(F.count(F.lit(1)).alias("k"))
    expected = contracts.join(cancels, "contrato", "left").select(
        (F.col("k") * F.coalesce(F.col("count"), F.lit(1))).alias("n")).agg(F.sum("n")).first()[0]
    assert training.count() == expected


def test_training_set_can_have_one_row_per_contract(spark, sf01):
    src = Sources.folder(spark, sf01)
    once = extract.training_set_m(src, dedupe_cancellations=True)
    every = extract.training_set_m(src)
    assert once.columns == every.columns
    assert once.count() == src.read("contracts").where(F.col("contrato").isNotNull()).count() < every.count()
    cancelled = [df.where("contrato_cancelado = 1").select("contrato").distinct() for df in (once, every)]
    assert cancelled[0].exceptAll(cancelled[1]).isEmpty() and cancelled[1].exceptAll(cancelled[0]).isEmpty()


def test_scoring_set_filters_and_limits(spark, sf01):
    src = Sources.folder(spark, sf01)
    some = [r[0] for r in src.read("contracts").where(F.col("contrato").isNotNull()).select("contrato").limit(3).collect()]
    rows = extract.scoring_set_m(src, contratos=some)
    assert set(r[0] for r in rows.select("contrato").distinct().collect()) == set(some)
    limited = extract.scoring_set_m(src, limit=5).collect()
    assert len(limited) == 5 and [r["contrato"] for r in limited] == sorted(r["contrato"] for r in limited)
    assert extract.scoring_set_m(src, contratos=["no-such-contract"]).count() == 0
