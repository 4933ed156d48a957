"""Monthly segments, churn models, cluster-count choice and support alerts on small made-up rows."""

import itertools
import math
import random
import tempfile
from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmenta import jobs
from segmenta.operators import categories, churn, kmodes, metrics, segments_over_time
from segmenta.sources import schemas

PERSONAS = [(0, "Calmo", "", "BAIXO", "nada"), (1, "Queixoso", "", "ALTO", "ligar")]
# Two segments that differ in the support profile only.
CENTROIDS = [(c, ("alto", "novo", "interior", "alta", profile, "ativo", "PF", "meio_mes", "x", "y"))
             for c, profile in enumerate(("sem_atendimento", "problematico"))]


def rows_of(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def snapshot(month, contrato="1", **other):
    return {"contrato": contrato, "mes_referencia": dt(2024, month, 1), "status": "ATIVO", "valor_contrato": 140.0,
            "last_update": dt(2024, month, 28)} | other


def complaint(month, day, contrato="1", number="0"):
    return {"contrato": contrato, "tipo": "reclamacao", "abertura": dt(2024, month, day), "protocolo_atendimento": number}


def segments(spark, history, tickets):
    return segments_over_time.segment_snapshots(
        rows_of(spark, schemas.CONTRACT_HISTORY, history), rows_of(spark, schemas.TICKETS, tickets), CENTROIDS,
        spark.createDataFrame(PERSONAS, schemas.PERSONAS))


def test_a_month_sees_only_tickets_opened_before_its_end(spark):
    history = [snapshot(m) for m in (1, 2, 4, 5)] + [snapshot(2, valor_contrato=99.0, last_update=dt(2024, 1, 1))]
    early = [complaint(1, 5), complaint(1, 31), complaint(4, 30)]
    late = [complaint(5, 1), complaint(12, 1), {"contrato": "1", "tipo": "reclamacao"}, complaint(1, 1, None)]
    before = {r.mes_referencia.month: r for r in segments(spark, history, early).collect()}
    after = {r.mes_referencia.month: r for r in segments(spark, history, early + late).collect()}
    assert {m: r.total_atendimentos for m, r in after.items()} == {1: 2, 2: 2, 4: 3, 5: 4}
    assert after[5].total_atendimentos_recentes == 2 and after[2].valor_contrato == 140.0
    assert all(before[m] == after[m] for m in (1, 2, 4))
    assert [after[m].cluster for m in (1, 4)] == [0, 1] and after[1].persona == "Calmo"


def test_moves_are_found_across_missing_months(spark):
    found = segments(spark, [snapshot(1), snapshot(4), snapshot(5), snapshot(1, "2"), snapshot(2, "2", status="cancelado")],
                     [complaint(3, d) for d in (1, 2, 3)] + [complaint(2, d, "2") for d in (1, 2, 3)])
    alert, = segments_over_time.migration_alerts(found).collect()
    assert (alert.contrato, alert.mes_referencia, alert.cluster_de, alert.cluster_para, alert.risco_de) == ("1", dt(2024, 4, 1), 0, 1, "BAIXO")
    moves = {(r.mes_referencia.month, r.cluster_de, r.cluster_para): (r.contratos, r.pct) for r in segments_over_time.segment_migration(found).collect()}
    assert moves == {(4, 0, 1): (1, 100.0), (5, 1, 1): (1, 100.0), (2, 0, 1): (1, 100.0)}
    months = {r.mes_referencia.month: (r.desvio, r.reagrupar) for r in segments_over_time.recluster_check(found).collect()}
    assert months == {1: (0.0, False), 2: (1.0, True), 4: (1.0, True), 5: (1.0, True)}


def churn_history(n=600):
    """Contracts whose customers use less before they leave in month 5."""
    rng = random.Random(1)
    for i in range(n):
        leaves = rng.random() < 0.2
        for month in range(1, 7):
            gone = leaves and month >= 5
            fading = leaves != (rng.random() < 0.1) and month >= 4
            yield snapshot(month, str(i), status="CANCELADO" if gone else "ATIVO", consumo_gb=30.0 if fading else 100.0, faturas_atraso=0)


def test_churn_models_tell_who_leaves_and_are_loaded_again(spark):
    found = segments(spark, list(churn_history()), [complaint(1, d, str(i)) for i in range(0, 600, 2) for d in (1, 2, 3)]).persist()
    month, later = "2024-04-01 00:00:00", "2024-05-01 00:00:00"
    rows = churn.training_rows(found, month)
    store = churn.ChurnModelStore(spark, tempfile.mkdtemp(prefix="churn-"))
    with pytest.raises(LookupError):
        store.load(month)
    models = churn.ChurnModels.fit(rows, month)
    assert models.own == [0, 1]
    store.save(models)
    store.save(models)
    scored = store.load(month).predict(rows)
    assert sorted(scored.select("contrato", "probabilidade").collect()) == sorted(models.predict(rows).select("contrato", "probabilidade").collect())
    quality = churn.quality_by_segment(scored).collect()
    assert len(quality) == 2 and all(r.auc > 0.8 for r in quality)
    pairs = [(r.probabilidade, r.saiu) for r in scored.where("particao = 'teste' AND cluster = 0").collect()]
    wins = [(a > b) + (round(a, 4) == round(b, 4)) / 2 for (a, x), (b, y) in itertools.product(pairs, pairs) if x > y]
    assert {r.cluster: r.auc for r in quality}[0] == pytest.approx(sum(wins) / len(wins), abs=0.01)
    with pytest.raises(LookupError):
        store.load(later)
    # Nothing after the month is looked at.
    known = found.where(F.col("mes_referencia") <= dt(2024, 4, 1))
    assert churn.behaviour(known, month).count() == churn.behaviour(found, month).count() == rows.count()
    assert churn.behaviour(known, month).exceptAll(churn.behaviour(found, month)).count() == 0
    found.unpersist()


def test_small_segments_and_single_outcomes_use_the_pooled_model(spark):
    rows = churn.training_rows(segments(spark, [snapshot(1, str(i)) for i in range(9)], []), "2024-01-01 00:00:00")
    models = churn.ChurnModels.fit(rows, "2024-01-01 00:00:00")
    assert models.own == [] and {r.probabilidade for r in models.predict(rows).collect()} == {0.0}


def test_silhouettes_match_all_pairs(spark):
    rng, features = random.Random(2), ("f0", "f1", "f2")
    rows = [tuple(rng.choice("abc") for _ in features) for _ in range(60)] + [(None, "a", "z")]
    pats = kmodes.checkpointed_patterns(spark.createDataFrame(rows, "f0 string, f1 string, f2 string"), features)
    runs = {k: [(c, rows[c * 7]) for c in range(k)] for k in (1, 2, 4)} | {9: [(0, rows[0]), (1, ("q", "q", "q")), (2, rows[7])]}
    got = metrics.mismatch_silhouettes(pats, runs, features)

    def distance(x, y):
        return sum(a != b for a, b in zip(x, y))

    for k, model in runs.items():
        labels = [min(model, key=lambda m: (sum(a is None or a != b for a, b in zip(r, m[1])), m[0]))[0] for r in rows]
        scores = []
        for i, row in enumerate(rows):
            mean = {c: [distance(row, o) for j, o in enumerate(rows) if labels[j] == c and j != i] for c in set(labels)}
            own = mean.pop(labels[i])
            if mean:
                a, b = sum(own) / max(len(own), 1), min(sum(d) / len(d) for d in mean.values())
                scores.append((b - a) / max(a, b) if own and max(a, b) else 0.0)
        assert got[k] is None if not scores else math.isclose(got[k], sum(scores) / len(scores), abs_tol=1e-12)


def test_features_may_have_very_many_values(spark):
    rows = spark.range(200_000).select(F.concat(F.lit("v"), "id").alias("f0"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("f1"))
    pats = kmodes.checkpointed_patterns(rows, ("f0", "f1"))
    fit = kmodes.fit(pats, kmodes.init_cao(pats, 2, ("f0", "f1")), 5, ("f0", "f1"))
    assert sorted(fit.sizes.values()) == [100_000, 100_000] and fit.cost == 199_998


def test_categories_are_spelled_alike_and_rare_ones_folded(spark):
    values = ["Maringá", "MARINGA", " maringá ", "São  José", "são\tjosé", "Rara", "outros", None, " ", "missing"]
    rows = categories.standardize(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, cidade string"), ["cidade"])
    counts = categories.category_counts(rows, ["cidade"])
    for least, most, want in ((2, 20, ["MARINGA"] * 3 + ["SAO JOSE"] * 2), (1, 1, ["MARINGA"] * 3 + ["OUTROS"] * 2)):
        kept = categories.kept_categories(counts, least, most)
        got = [r.cidade for r in categories.fold_rare(rows, kept, ["cidade"]).orderBy("id").collect()]
        assert got == want + ["OUTROS", "OUTROS"] + ["MISSING"] * 3


def test_cluster_count_choice_keeps_its_laws(spark, sf001):
    rows = jobs.choose_k(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(3, 16)) and [r.k for r in rows if r.escolhido] == [max(rows, key=lambda r: (r.silhueta, -r.k)).k]
    assert rows[7].custo == sum(r.custo for r in jobs.kmodes_fit(spark, sf001).collect())
