"""Customer enrichment: age, add-on flags, loyalty, payment method, credit score, income.

Global value statistics (median, 0.7 quantile, min, max) are taken once over
every input row before filtering and applied as literals, so the enrichment
itself is a single projection fused with the scan of the customer view.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta import DEFAULT_AS_OF
from segmenta.functions.expr import as_of_lit, clip, floor_days, round_half_even, yes_no

DEFAULT_AGE = 35
# What the enrichment reads of the customer view; a view may lack the birth date.
INPUT_COLUMNS = (
    "contrato", "valor_contrato", "aging_meses", "velocidade_num", "regiao", "produto_final", "data_nascimento",
    "is_churner", "total_atendimentos", "atendimentos_negativos",
)

# Lower-cased product-name words behind each add-on flag.
MESH_WORDS = ("mesh", "wifi", "wi-fi", "wireless")
HBO_WORDS = ("hbo", "premium", "max")
PARAMOUNT_WORDS = ("paramount", "plus", "streaming")
# Monthly-value thresholds of the add-on flags.
CLUB_MIN_VALUE = 120.0
HBO_MIN_VALUE = 140.0
PARAMOUNT_MIN_VALUE = 110.0
INSURANCE_MIN_VALUE = 130.0
INSURANCE_MIN_TENURE = 24.0
# Income base (minimum wages) per region; anything else gets the fallback.
INCOME_BASE = {"curitiba": 3.2, "interior": 2.1}
INCOME_FALLBACK = 2.5

YES, NO = "Sim", "Não"
DEBIT, SLIP = "Débito Automático", "Boleto"

CATEGORICAL_COLUMNS = (
    "regiao", "tipo_meio_cobranca", "mesh_ponto_1", "mesh_ponto_2", "mesh_ponto_3", "clube",
    "hbo_max", "paramount_plus", "seguro_residencial", "cliente_fidelizado",
)
NUMERIC_COLUMNS = (
    "idade", "velocidade_num", "score_credito", "renda_media", "total_atendimentos",
    "atendimentos_negativos", "valor_contrato",
)
ANALYSIS_COLUMNS = (
    "idade", "regiao", "tipo_meio_cobranca", "mesh_ponto_1", "mesh_ponto_2", "mesh_ponto_3", "clube",
    "hbo_max", "paramount_plus", "seguro_residencial", "cliente_fidelizado", "velocidade_num",
    "score_credito", "renda_media", "total_atendimentos", "atendimentos_negativos", "valor_contrato",
)
ANALYSIS_TYPES = {
    "idade": "int", "velocidade_num": "double", "score_credito": "int", "renda_media": "double",
    "total_atendimentos": "bigint", "atendimentos_negativos": "bigint", "valor_contrato": "double",
}


@dataclass(frozen=True)
class ValueStats:
    mediana: float | None
    quantil_70: float | None
    minimo: float | None
    maximo: float | None


def value_stats_frame(df: DataFrame, value: str = "valor_contrato") -> DataFrame:
    """One row: exact median and 0.7 quantile (linear interpolation), min and max of non-null values."""
    q = F.percentile(F.col(value), [0.5, 0.7])
    return df.agg(q.alias("_q"), F.min(value).alias("minimo"), F.max(value).alias("maximo")).select(
        F.col("_q")[0].alias("mediana"), F.col("_q")[1].alias("quantil_70"), "minimo", "maximo",
    )


def value_stats(df: DataFrame, value: str = "valor_contrato") -> ValueStats:
    """The statistics row brought to the driver: four scalars."""
    r = value_stats_frame(df, value).first()
    return ValueStats(r["mediana"], r["quantil_70"], r["minimo"], r["maximo"])


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _contains_any(text: Column, words) -> Column:
    cond = None
    for w in words:
        hit = text.contains(F.lit(w))
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))


def age_estimate(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> Column:
    """Whole years from the birth date (floored days / 365.25, rounded half to even); 35 when null."""
    if "data_nascimento" in df.columns:
        years = round_half_even(floor_days(F.col("data_nascimento").cast("timestamp_ntz"), as_of_lit(as_of)) / F.lit(365.25), 0)
        return F.coalesce(years, F.lit(float(DEFAULT_AGE))).cast("int")
    v = F.col("valor_contrato")
    return F.when(v > 150, F.lit(45)).when(v < 100, F.lit(28)).otherwise(F.lit(DEFAULT_AGE)).cast("int")


def addon_flags(df: DataFrame) -> dict[str, Column]:
    """Seven Sim/Não add-on flags from monthly value, tenure and the lower-cased product name."""
    v = F.col("valor_contrato")
    p = F.lower(F.col("produto_final")) if "produto_final" in df.columns else F.lit(None).cast("string")
    tenure = F.col("aging_meses") if "aging_meses" in df.columns else F.lit(None).cast("double")
    return {
        "mesh_ponto_1": yes_no(_contains_any(p, MESH_WORDS)),
        "mesh_ponto_2": F.lit(NO),
        "mesh_ponto_3": F.lit(NO),
        "clube": yes_no(v > CLUB_MIN_VALUE),
        "hbo_max": yes_no((v > HBO_MIN_VALUE) | _contains_any(p, HBO_WORDS)),
        "paramount_plus": yes_no((v > PARAMOUNT_MIN_VALUE) | _contains_any(p, PARAMOUNT_WORDS)),
        "seguro_residencial": yes_no((v > INSURANCE_MIN_VALUE) & (tenure > INSURANCE_MIN_TENURE)),
    }


def loyalty_flag(df: DataFrame, stats: ValueStats, absent: Iterable[str] = ()) -> Column:
    """Sim for tenure > 24, active, at most one complaint and value >= the median.

    A column that ``df`` lacks is not tested, nor is one named in ``absent``:
    there the source had none, and ``df`` holds nulls in its place.
    """
    tests, columns = [], set(df.columns) - set(absent)
    if "aging_meses" in columns:
        tests.append(F.col("aging_meses") > 24)
    if "is_churner" in columns:
        tests.append(F.col("is_churner") == F.lit("ativo"))
    if "atendimentos_negativos" in columns:
        tests.append(F.col("atendimentos_negativos") <= 1)
    if "valor_contrato" in columns:
        tests.append(F.col("valor_contrato") >= _lit(stats.mediana))
    cond = F.lit(True)
    for t in tests:
        cond = cond & F.coalesce(t, F.lit(False))
    return yes_no(cond)


def payment_method(loyal: Column, stats: ValueStats) -> Column:
    """Automatic debit for value above the 0.7 quantile, loyal, or complaint-free above the median."""
    v, neg = F.col("valor_contrato"), F.col("atendimentos_negativos")
    debit = (
        F.coalesce(v > _lit(stats.quantil_70), F.lit(False))
        | F.coalesce(loyal == F.lit(YES), F.lit(False))
        | F.coalesce((neg == 0) & (v > _lit(stats.mediana)), F.lit(False))
    )
    return F.when(debit, F.lit(DEBIT)).otherwise(F.lit(SLIP))


def credit_score(stats: ValueStats, loyal: Column) -> Column:
    """Heuristic score: 650 + value term + tenure term - complaints - churn + loyalty, clipped to 300..950."""
    v = F.col("valor_contrato")
    value_term = F.coalesce(
        F.try_divide(v - _lit(stats.minimo), _lit(stats.maximo) - _lit(stats.minimo)) * F.lit(200.0), F.lit(0.0))
    tenure = F.col("aging_meses")
    tenure_term = F.coalesce(F.when(tenure.isNotNull(), F.least(tenure * F.lit(2.0), F.lit(100.0))), F.lit(0.0))
    complaints = F.coalesce(F.col("atendimentos_negativos").cast("double") * F.lit(-50.0), F.lit(0.0))
    churn = (
        F.when(F.col("is_churner") == F.lit("solicitou_cancel"), F.lit(-100.0))
        .when(F.col("is_churner") == F.lit("cancelado"), F.lit(-200.0)).otherwise(F.lit(0.0))
    )
    bonus = F.when(loyal == F.lit(YES), F.lit(50.0)).otherwise(F.lit(0.0))
    total = F.lit(650.0) + value_term + tenure_term + complaints + churn + bonus
    return round_half_even(clip(total, 300.0, 950.0), 0).cast("int")


def income_estimate() -> Column:
    """Region base x clip(1 + (value - 100) / 1000, 0.5, 5), one decimal; null value gives null."""
    r = F.col("regiao")
    base = F.lit(INCOME_FALLBACK)
    for name, b in reversed(list(INCOME_BASE.items())):
        base = F.when(r == F.lit(name), F.lit(b)).otherwise(base)
    factor = clip(F.lit(1.0) + (F.col("valor_contrato") - F.lit(100.0)) / F.lit(1000.0), 0.5, 5.0)
    return round_half_even(base * factor, 1)


def enrich(view: DataFrame, stats: ValueStats, as_of: str = DEFAULT_AS_OF, absent: Iterable[str] = ()) -> DataFrame:
    """All enrichment columns added to every row (no filter yet); ``absent`` as in :func:`loyalty_flag`."""
    df = view.withColumn("idade", age_estimate(view, as_of)).withColumns(addon_flags(view))
    df = df.withColumn("cliente_fidelizado", loyalty_flag(df, stats, absent))
    loyal = F.col("cliente_fidelizado")
    return df.withColumns({
        "tipo_meio_cobranca": payment_method(loyal, stats),
        "score_credito": credit_score(stats, loyal),
        "renda_media": income_estimate(),
    })


def valid_rows(df: DataFrame, absent: Iterable[str] = ()) -> Column:
    """15 <= idade <= 100, value > 0 and a key; each test only if its column exists; null fails."""
    cond, columns = F.lit(True), set(df.columns) - set(absent)
    if "idade" in columns:
        cond = cond & F.coalesce(F.col("idade").try_cast("double").between(15, 100), F.lit(False))
    if "valor_contrato" in columns:
        cond = cond & F.coalesce(F.col("valor_contrato").try_cast("double") > 0, F.lit(False))
    if "contrato" in columns:
        cond = cond & F.col("contrato").isNotNull()
    return cond


def filter_valid(df: DataFrame, absent: Iterable[str] = ()) -> DataFrame:
    """Rows fit for analysis; ``removidos`` on every row is the number of input rows dropped."""
    total = df.agg(F.count(F.lit(1))).scalar()
    kept = df.where(valid_rows(df, absent))
    return kept.withColumn("removidos", total - kept.agg(F.count(F.lit(1))).scalar())


def analysis_table(enriched: DataFrame, keep: tuple[str, ...] = ("contrato",), absent: Iterable[str] = ()) -> DataFrame:
    """Valid rows projected to the key and the 17 analysis columns; nulls and texts that are no numbers become 0."""
    kept = enriched.where(valid_rows(enriched, absent))
    cols = [F.col(k) for k in keep]
    for c in ANALYSIS_COLUMNS:
        if c in ANALYSIS_TYPES:
            cols.append(F.coalesce(F.col(c).try_cast(ANALYSIS_TYPES[c]), F.lit(0).cast(ANALYSIS_TYPES[c])).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return kept.select(*cols)


def enrichment_profile(enriched: DataFrame, output: DataFrame) -> DataFrame:
    """One row describing an enrichment run, before and after the filter."""
    before = enriched.agg(
        F.count(F.lit(1)).alias("linhas_entrada"),
        F.min("idade").alias("idade_min"), F.max("idade").alias("idade_max"),
        (F.lit(100.0) * F.avg((F.col("cliente_fidelizado") == F.lit(YES)).cast("double"))).alias("pct_fidelizado"),
        (F.lit(100.0) * F.avg((F.col("tipo_meio_cobranca") == F.lit(DEBIT)).cast("double"))).alias("pct_debito"),
        F.avg("score_credito").alias("score_medio"),
        F.avg("renda_media").alias("renda_media_media"),
    )
    null_cells = reduce_sum([F.count_if(F.col(c).isNull()) for c in output.columns if c != "contrato"])
    after = output.agg(
        F.count(F.lit(1)).alias("linhas_saida"),
        F.avg("valor_contrato").alias("valor_medio"),
        F.avg("idade").alias("idade_media"),
        null_cells.alias("nulos"),
    )
    b, a = before.first(), after.first()
    row = (
        b["linhas_entrada"], a["linhas_saida"], b["linhas_entrada"] - a["linhas_saida"],
        b["idade_min"], b["idade_max"], b["pct_fidelizado"], b["pct_debito"], b["score_medio"],
        b["renda_media_media"], a["valor_medio"], a["idade_media"], int(a["nulos"]),
        len(CATEGORICAL_COLUMNS), len(NUMERIC_COLUMNS),
    )
    return enriched.sparkSession.createDataFrame([row], PROFILE_SCHEMA)


PROFILE_SCHEMA = (
    "linhas_entrada bigint, linhas_saida bigint, linhas_removidas bigint, idade_min int, idade_max int, "
    "pct_fidelizado double, pct_debito double, score_medio double, renda_media_media double, "
    "valor_medio double, idade_media double, nulos bigint, n_categoricas int, n_numericas int"
)


def reduce_sum(cols: list[Column]) -> Column:
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + c
    return total
