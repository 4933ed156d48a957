from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.operators import enrich, quality

DEMO_DDL = (
    "contrato string, valor_contrato double, aging_meses double, regiao string, data_nascimento string, "
    "produto_final string, is_churner string, total_atendimentos bigint, atendimentos_negativos bigint, velocidade_num double"
)
DEMO_ROWS = [
    ("12345", 120.0, 24.0, "curitiba", "1985-05-15", "Internet 300MB", "ativo", 2, 0, 300.0),
    ("67890", 85.0, 6.0, "interior", "1992-12-20", "Internet Mesh 500MB", "ativo", 0, 0, 500.0),
    ("11111", 180.0, 48.0, "curitiba", "1978-03-10", "Internet Premium", "cancelado", 5, 3, 800.0),
]


def test_enrichment_demo(spark):
    view = spark.createDataFrame(DEMO_ROWS, DEMO_DDL)
    stats = enrich.value_stats(view)
    assert (stats.mediana, stats.quantil_70) == (120.0, 144.0)
    out = {r["contrato"]: r for r in enrich.enrich(view, stats, "2025-01-01 00:00:00").collect()}
    expect = {
        "idade": (40, 32, 47), "mesh_ponto_1": ("Não", "Sim", "Não"), "mesh_ponto_2": ("Não",) * 3,
        "clube": ("Não", "Não", "Sim"), "hbo_max": ("Não", "Não", "Sim"), "paramount_plus": ("Sim", "Não", "Sim"),
        "seguro_residencial": ("Não", "Não", "Sim"), "cliente_fidelizado": ("Não", "Não", "Não"),
        "tipo_meio_cobranca": ("Boleto", "Boleto", "Débito Automático"), "score_credito": (772, 662, 596),
        "renda_media": (3.3, 2.1, 3.5),
    }
    for col, values in expect.items():
        assert tuple(out[k][col] for k in ("12345", "67890", "11111")) == values, col


def test_analysis_table_schema_is_fixed_when_empty(spark):
    view = spark.createDataFrame(DEMO_ROWS, DEMO_DDL).where("valor_contrato < 0")
    table = enrich.analysis_table(enrich.enrich(view, enrich.ValueStats(None, None, None, None)))
    assert table.count() == 0 and table.columns[0] == "contrato" and len(table.columns) == 18


def test_quality_score_case(spark):
    ids = [str(i) for i in range(9)] + ["3"]
    ages = [None, "17", "abc"] + ["30"] * 6 + ["31"]
    df = spark.createDataFrame(list(zip(ids, ages)), "cliente_id string, idade string")
    found = quality.validate_dataset(df)
    rows = found.collect()
    assert sorted((r["coluna"], r["verificacao"], r["severidade"]) for r in rows) == [
        ("cliente_id", "unico", "critical"), ("idade", "abaixo_min", "warning"),
        ("idade", "nao_numerico", "warning"), ("idade", "nulos", "warning")]
    assert rows[0]["score"] == 76.0 and rows[0]["nivel"] == "Boa"


def test_table_quality_counts(spark):
    rows = [("a", "1"), ("a", "1"), (None, None), ("b", None)]
    got = quality.table_quality(spark.createDataFrame(rows, "x string, y string")).first()
    assert (got["linhas"], got["duplicadas"], got["vazias"], got["tipos"]) == (4, 1, 1, {"string": 2})


def test_filter_valid_counts_removed(spark):
    df = spark.createDataFrame([("a", 30, 10.0), ("b", 14, 10.0), ("c", 30, 0.0), (None, 30, 5.0), ("d", None, 5.0)],
                               "contrato string, idade int, valor_contrato double")
    kept = enrich.filter_valid(df).collect()
    assert [r["contrato"] for r in kept] == ["a"] and kept[0]["removidos"] == 4


def test_a_value_column_that_the_source_lacks_is_not_tested(spark, sf001, tmp_path):
    for name in ("contracts", "tickets", "cancellations"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.drop("valor_contrato").write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = jobs.filter_valid(spark, str(tmp_path)).collect()
    ages = jobs.age_estimate(spark, str(tmp_path)).where("idade BETWEEN 15 AND 100").count()
    assert len(kept) == ages > 0 and {r["valor_contrato"] for r in kept} == {None}
    assert jobs.loyalty_flag(spark, str(tmp_path)).where("cliente_fidelizado = 'Sim'").count() > 0
    assert jobs.enrich_customers(spark, str(tmp_path)).count() == ages


def test_texts_that_are_no_numbers_become_zero(spark):
    row = {c: "x" for c in enrich.ANALYSIS_COLUMNS} | {"contrato": "1", "idade": "40", "valor_contrato": "12.5"}
    found = enrich.analysis_table(spark.createDataFrame([row])).first()
    assert (found["idade"], found["valor_contrato"], found["score_credito"], found["renda_media"], found["clube"]) == (40, 12.5, 0, 0.0, "x")


def test_zero_is_one_value_whatever_its_sign(spark):
    rows = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (1.5, None), (float("nan"), "b")], "v double, t string")
    found = {r["coluna"]: (r["distintos"], r["categorica"]) for r in quality.detect_categoricals(rows).collect()}
    assert found == {"v": (3, False), "t": (2, True)}
