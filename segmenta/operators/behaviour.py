"""How customers behave month by month, and which behaviour comes before leaving.

All categories of a snapshot come from windows over the contract's own months,
so snapshots and ticket counts are shuffled once, by contract.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.segments_over_time import month_index, snapshots_with_tickets, with_outcome

BEHAVIOURS = ("tendencia_uso", "perfil_pagamento", "tendencia_financeira", "padrao_atendimento", "valor_relativo", "tempo_vida")
UNKNOWN = "desconhecido"
ANY = "todos"


def _graded(value: Column, limits: dict[str, float], beyond: str) -> Column:
    """The first name whose limit is not below ``value``."""
    graded = F.when(value.isNull(), UNKNOWN)
    for name, limit in limits.items():
        graded = graded.when(value <= limit, name)
    return graded.otherwise(beyond)


def behaviour_features(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Six behaviour categories for every contract snapshot, from its last six or twelve months.

    Copies of a ticket count once.  A value or contract age that is missing or
    negative is unknown.
    """
    rows = snapshots_with_tickets(history, tickets.distinct(), recent_months=12).withColumn("_mes", month_index("mes_referencia"))
    months = Window.partitionBy("contrato").orderBy("_mes")
    before, recent, year = months.rangeBetween(-5, -3), months.rangeBetween(-2, 0), months.rangeBetween(-11, 0)
    use = {f"{name}_{part}": f("consumo_gb").over(w)
           for name, f in (("menor", F.min), ("maior", F.max)) for part, w in (("antes", before), ("agora", recent))}
    value = F.when(F.col("valor_contrato") >= 0, F.col("valor_contrato"))
    age = F.col("_mes") - month_index("data_criacao_contrato")
    rows = rows.withColumns(use | {
        "_valor": value, "_idade": F.when(age >= 0, age), "_valor_antes": F.first("valor_contrato", ignorenulls=True).over(year),
        "_atrasos": F.count(F.when(F.col("faturas_atraso") > 0, 1)).over(year)})
    trend = (
        F.when(F.expr("menor_antes IS NULL OR menor_agora IS NULL"), UNKNOWN)
        .when(F.expr("greatest(maior_antes, maior_agora) <= 2 * least(menor_antes, menor_agora)"), "estável")
        .when(F.expr("menor_agora > maior_antes"), "crescente").when(F.expr("maior_agora < menor_antes"), "decrescente")
        .otherwise("irregular"))
    price = (F.when(F.col("_valor").isNull(), UNKNOWN).when(F.expr("_valor > _valor_antes"), "crescimento")
             .when(F.expr("_valor = _valor_antes"), "estabilidade").otherwise("declínio"))
    worth = (F.when(F.col("_valor").isNull(), UNKNOWN).when(F.expr("_valor < 100"), "baixo_valor")
             .when(F.expr("_valor < 300"), "medio_valor").when(F.expr("_valor < 1000"), "alto_valor").otherwise("premium"))
    return rows.select(
        "contrato", "mes_referencia", trend.alias("tendencia_uso"),
        _graded(F.col("_atrasos"), {"pontual": 0, "atraso_ocasional": 3, "atraso_frequente": 6}, "inadimplente").alias("perfil_pagamento"),
        price.alias("tendencia_financeira"),
        _graded(F.col("total_atendimentos_recentes"), {"sem_contato": 0, "eventual": 2, "frequente": 5}, "intensivo").alias("padrao_atendimento"),
        worth.alias("valor_relativo"),
        _graded(F.col("_idade"), {"novo": 6, "estabelecido": 24, "veterano": 60}, "longo_prazo").alias("tempo_vida"))


def _opened(sizes: range, names=BEHAVIOURS) -> Column:
    """Array of patterns: the row's behaviours with all but ``sizes`` of those that are set left open."""
    patterns = []
    for size in sizes:
        for chosen in combinations(names, size):
            patterns.append(F.struct(*[(F.col(n) if n in chosen else F.lit(ANY)).alias(n) for n in names]))
    return F.array(*patterns)


def churn_patterns(segments: DataFrame, behaviours: DataFrame, least_rows: int = 100) -> DataFrame:
    """Combinations of one to three behaviours after which contracts of a segment leave more often.

    A pattern is kept if its exit rate is above that of the segment and of every
    wider pattern inside it, so each feature it names adds to the risk.
    Snapshots are counted per full combination of behaviours first; everything
    after that works on those few counts.
    """
    known = with_outcome(segments).where(~F.col("cancelado"))
    counts = known.select("contrato", "mes_referencia", "cluster", "sai").join(behaviours, ["contrato", "mes_referencia"]).groupBy(
        "cluster", *BEHAVIOURS).agg(F.count(F.lit(1)).alias("linhas"), F.count_if("sai").alias("saidas"))
    patterns = counts.select("cluster", "linhas", "saidas", F.inline(_opened(range(4)))).groupBy("cluster", *BEHAVIOURS).agg(
        F.sum("linhas").alias("linhas"), F.sum("saidas").alias("saidas")).withColumn("taxa", F.col("saidas") / F.col("linhas"))
    named = sum(((F.col(n) != ANY).cast("int") for n in BEHAVIOURS), F.lit(0))
    narrow = patterns.where((F.col("linhas") >= least_rows) & (named > 0)).withColumn("padrao", F.struct(*BEHAVIOURS))
    # Leaving features open that are open already gives the same wider patterns again, or the pattern itself.
    wider = narrow.select("cluster", "padrao", F.col("taxa").alias("taxa_padrao"), F.inline(_opened(range(3)))).where(
        F.struct(*BEHAVIOURS) != F.col("padrao")).distinct()
    inside = F.array_size(F.filter(F.array(*BEHAVIOURS), lambda v: v != ANY)) == 0
    rates = wider.join(patterns.select("cluster", *BEHAVIOURS, "taxa"), ["cluster", *BEHAVIOURS]).groupBy("cluster", "padrao").agg(
        F.max("taxa").alias("taxa_maior"), F.max(F.when(inside, F.col("taxa"))).alias("taxa_cluster"))
    return narrow.join(rates, ["cluster", "padrao"]).where("taxa > taxa_maior").select(
        "cluster", *BEHAVIOURS, "linhas", "saidas", "taxa", (F.col("taxa") / F.col("taxa_cluster")).alias("lift"))
