"""Data-quality checks driven by per-column rules.

All column checks come from one wide aggregate over the table (one scan):
null counts, exact distinct counts and numeric-text counts per ruled column.
The single result row is then reshaped into issue rows with ``inline`` —
nothing row-level leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.expr import NUMERIC_TEXT, round_half_even, strip_ws

CRITICAL, WARNING = "critical", "warning"


@dataclass(frozen=True)
class Rule:
    column: str
    required: bool = False
    unique: bool = False
    numeric: bool = False
    min: float | None = None
    max: float | None = None


# Default rules of the customer base export.
DEFAULT_RULES = (
    Rule("cliente_id", required=True, unique=True),
    Rule("idade", required=True, numeric=True, min=18, max=100),
    Rule("valor_mensalidade", required=True, numeric=True, min=0, max=10000),
    Rule("tempo_base_meses", required=True, numeric=True, min=0, max=600),
    Rule("faturas_atraso_12m", required=False, numeric=True, min=0, max=12),
)


def numeric_value(c: Column) -> Column:
    """Double of a trimmed decimal text (sign, point, exponent allowed); null otherwise."""
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def _present(df: DataFrame, rules) -> list[Rule]:
    cols = set(df.columns)
    return [r for r in rules if r.column in cols]


def rule_counts(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row with every count the rules need (one scan of the table)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(_present(df, rules)):
        c = F.col(r.column)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if r.unique:
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
        if r.numeric:
            num = numeric_value(c)
            aggs += [
                F.count_if(c.isNotNull() & num.isNull()).alias(f"x{i}"),
                F.count_if(num < F.lit(float(r.min))).alias(f"lo{i}") if r.min is not None else F.lit(0).alias(f"lo{i}"),
                F.count_if(num > F.lit(float(r.max))).alias(f"hi{i}") if r.max is not None else F.lit(0).alias(f"hi{i}"),
            ]
    return df.agg(*aggs)


def check_missing(counts: DataFrame, df_columns, rules=DEFAULT_RULES) -> DataFrame:
    present = [r for r in rules if r.column in set(df_columns)]
    rows = []
    for i, r in enumerate(present):
        n = F.col(f"n{i}")
        p = round_half_even(F.try_divide(F.lit(100.0) * n, F.col("_rows")), 2)
        sev = F.lit(None).cast("string")
        if r.required:
            sev = F.when(p > 10, F.lit(CRITICAL)).when(n > 0, F.lit(WARNING))
        rows.append(F.struct(F.lit(r.column).alias("coluna"), n.cast("long").alias("nulos"),
                             p.alias("pct_nulos"), sev.alias("severidade")))
    return counts.select(F.inline(F.array(*rows)))


def check_unique(counts: DataFrame, df_columns, rules=DEFAULT_RULES) -> DataFrame:
    present = [r for r in rules if r.column in set(df_columns)]
    rows = []
    for i, r in enumerate(present):
        if not r.unique:
            continue
        dup = F.col("_rows") - F.col(f"d{i}") - F.when(F.col(f"n{i}") > 0, 1).otherwise(0)
        rows.append(F.struct(F.lit(r.column).alias("coluna"), dup.cast("long").alias("duplicados"),
                             F.when(dup > 0, F.lit(CRITICAL)).alias("severidade")))
    if not rows:
        return counts.sparkSession.createDataFrame([], "coluna string, duplicados bigint, severidade string")
    return counts.select(F.inline(F.array(*rows)))


def check_numeric(counts: DataFrame, df_columns, rules=DEFAULT_RULES) -> DataFrame:
    present = [r for r in rules if r.column in set(df_columns)]
    rows = []
    for i, r in enumerate(present):
        if not r.numeric:
            continue
        x, lo, hi = (F.col(f"{p}{i}").cast("long") for p in ("x", "lo", "hi"))
        warnings = sum_flags([x > 0, lo > 0, hi > 0])
        rows.append(F.struct(F.lit(r.column).alias("coluna"), x.alias("nao_numericos"),
                             lo.alias("abaixo_min"), hi.alias("acima_max"), warnings.alias("avisos")))
    if not rows:
        return counts.sparkSession.createDataFrame(
            [], "coluna string, nao_numericos bigint, abaixo_min bigint, acima_max bigint, avisos int")
    return counts.select(F.inline(F.array(*rows)))


def sum_flags(conds: list[Column]) -> Column:
    total = F.lit(0)
    for c in conds:
        total = total + F.when(c, 1).otherwise(0)
    return total.cast("int")


def column_stats(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Mean, median, sample std, min and max of the numeric values of each numeric ruled column."""
    present = [r for r in _present(df, rules) if r.numeric]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(r.column).alias("coluna"), numeric_value(F.col(r.column)).alias("x")) for r in present
    ]))).where(F.col("x").isNotNull())
    return long.groupBy("coluna").agg(
        round_half_even(F.avg("x"), 2).alias("media"),
        round_half_even(F.median("x"), 2).alias("mediana"),
        round_half_even(F.stddev_samp("x"), 2).alias("desvio"),
        round_half_even(F.min("x"), 2).alias("minimo"),
        round_half_even(F.max("x"), 2).alias("maximo"),
    )


def table_quality(df: DataFrame) -> DataFrame:
    """Rows, columns, exact duplicate rows, all-null rows and columns per Spark type."""
    cols = df.columns
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(f"`{c}`").isNull()
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count(F.lit(1)).alias("_n"), F.first(all_null.cast("int")).alias("_empty"))
    agg = grouped.agg(
        F.sum("_n").cast("long").alias("linhas"),
        F.sum(F.col("_n") - 1).cast("long").alias("duplicadas"),
        F.sum(F.col("_n") * F.col("_empty")).cast("long").alias("vazias"),
    )
    types: dict[str, int] = {}
    for f in df.schema.fields:
        types[f.dataType.simpleString()] = types.get(f.dataType.simpleString(), 0) + 1
    tipos = F.create_map(*[x for k, v in sorted(types.items()) for x in (F.lit(k), F.lit(v))])
    return agg.select(
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"), F.lit(len(cols)).alias("colunas"),
        F.coalesce("duplicadas", F.lit(0)).cast("long").alias("duplicadas"),
        F.coalesce("vazias", F.lit(0)).cast("long").alias("vazias"), tipos.alias("tipos"),
    )


def quality_level(score: Column) -> Column:
    return (
        F.when(score >= 90, F.lit("Excelente")).when(score >= 75, F.lit("Boa"))
        .when(score >= 50, F.lit("Regular")).otherwise(F.lit("Problemática"))
    )


def issues(df: DataFrame, rules=DEFAULT_RULES, strict: bool = False) -> DataFrame:
    """Every issue the rules find: ``(coluna, verificacao, severidade, quantidade)``."""
    counts = rule_counts(df, rules)
    missing = check_missing(counts, df.columns, rules).where(F.col("severidade").isNotNull()).select(
        "coluna", F.lit("nulos").alias("verificacao"), "severidade", F.col("nulos").alias("quantidade"))
    unique = check_unique(counts, df.columns, rules).where(F.col("duplicados") > 0).select(
        "coluna", F.lit("unico").alias("verificacao"), "severidade", F.col("duplicados").alias("quantidade"))
    numeric = check_numeric(counts, df.columns, rules).select("coluna", F.inline(F.array(
        F.struct(F.lit("nao_numerico").alias("verificacao"), F.col("nao_numericos").alias("quantidade")),
        F.struct(F.lit("abaixo_min").alias("verificacao"), F.col("abaixo_min").alias("quantidade")),
        F.struct(F.lit("acima_max").alias("verificacao"), F.col("acima_max").alias("quantidade")),
    ))).where(F.col("quantidade") > 0).select("coluna", "verificacao", F.lit(WARNING).alias("severidade"), "quantidade")
    out = missing.unionByName(unique).unionByName(numeric)
    if strict:
        absent = [r.column for r in rules if r.column not in set(df.columns)]
        if absent:
            spark = df.sparkSession
            rows = [(c, "coluna_ausente", CRITICAL, 0) for c in absent]
            out = out.unionByName(spark.createDataFrame(rows, "coluna string, verificacao string, severidade string, quantidade bigint"))
    return out


def quality_score(issue_rows: DataFrame, table: DataFrame) -> DataFrame:
    """Score 0..100 (1 decimal), level and pass flag from issue counts, duplicates and empty rows."""
    tq = table_quality(table).first()
    rows = tq["linhas"] or 0
    dup = 100.0 * tq["duplicadas"] / rows if rows else 0.0
    empty = 100.0 * tq["vazias"] / rows if rows else 0.0
    sev = issue_rows.agg(
        F.count_if(F.col("severidade") == CRITICAL).cast("int").alias("criticos"),
        F.count_if(F.col("severidade") == WARNING).cast("int").alias("avisos"),
    )
    raw = (F.lit(100.0) - F.lit(15.0) * F.col("criticos") - F.lit(3.0) * F.col("avisos")
           - F.lit(min(10.0, dup)) - F.lit(min(5.0, empty)))
    score = round_half_even(F.greatest(F.lit(0.0), raw), 1)
    return sev.select("criticos", "avisos", score.alias("score")).withColumns({
        "nivel": quality_level(F.col("score")),
        "aprovado": F.col("score") >= 75,
    })


ISSUE_SCHEMA = "coluna string, verificacao string, severidade string, quantidade bigint"


def validate_dataset(df: DataFrame, rules=DEFAULT_RULES, strict: bool = False) -> DataFrame:
    """Issue rows with the quality score and level repeated on each row.

    The issue list is bounded by the number of rules (at most five checks per
    rule), so it is collected once and reused for the score.
    """
    spark = df.sparkSession
    found = spark.createDataFrame([tuple(r) for r in issues(df, rules, strict).collect()], ISSUE_SCHEMA)
    score = quality_score(found, df).first()
    return found.select(
        "coluna", "verificacao", "severidade", "quantidade",
        F.lit(score["score"]).cast("double").alias("score"), F.lit(score["nivel"]).alias("nivel"),
    )


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    types = dict(df.dtypes)

    def text(c: str) -> Column:
        value = F.col(f"`{c}`")
        # Zero has two signs in floating point, and two texts, but is one value.
        value = F.when(value == 0, F.lit(0.0)).otherwise(value) if types[c] in ("double", "float") else value
        return value.cast("string")

    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), text(c).alias("valor")) for c in columns])))


def detect_categoricals(df: DataFrame, ratio: float = 0.1, max_distinct: int = 20) -> DataFrame:
    """Per column: type, distinct non-null values and whether it is categorical."""
    types = dict(df.dtypes)
    cols = list(df.columns)
    rows = df.agg(F.count(F.lit(1))).scalar()
    distinct = (
        _long_values(df, cols).where(F.col("valor").isNotNull()).distinct()
        .groupBy("coluna").agg(F.count(F.lit(1)).alias("distintos"))
    )
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "coluna string, tipo string")
    joined = names.join(distinct, "coluna", "left").withColumn("distintos", F.coalesce("distintos", F.lit(0)).cast("long"))
    is_text = F.col("tipo") == "string"
    categorical = (F.col("tipo") == "boolean") | (
        is_text & ((F.try_divide(F.col("distintos"), rows) < ratio) | (F.col("distintos") < max_distinct)))
    return joined.select("coluna", "tipo", "distintos", F.coalesce(categorical, F.lit(False)).alias("categorica"))


def categorical_summary(df: DataFrame) -> DataFrame:
    """Per string or boolean column: distinct values, nulls, top three values and mode."""
    types = dict(df.dtypes)
    cols = [c for c in df.columns if types[c] in ("string", "boolean")]
    counts = _long_values(df, cols).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("coluna").agg(
        F.count_if(F.col("valor").isNotNull()).alias("distintos"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulos"),
        F.sum("n").alias("_rows"),
    )
    rank = Window.partitionBy("coluna").orderBy(F.col("n").desc(), F.col("valor").asc())
    top = (
        counts.where(F.col("valor").isNotNull())
        .withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= 3)
        .groupBy("coluna").agg(F.sort_array(F.collect_list(F.struct("_r", "valor"))).alias("_t"))
        .select("coluna", F.transform("_t", lambda x: x["valor"]).alias("top3"))
    )
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "coluna string, tipo string")
    out = names.join(per, "coluna", "left").join(top, "coluna", "left")
    top3 = F.coalesce(F.col("top3"), F.array().cast("array<string>"))
    return out.select(
        "coluna", "tipo", F.coalesce("distintos", F.lit(0)).cast("long").alias("distintos"),
        F.coalesce("nulos", F.lit(0)).cast("long").alias("nulos"),
        round_half_even(F.try_divide(F.lit(100.0) * F.col("nulos"), F.col("_rows")), 2).alias("pct_nulos"),
        top3.alias("top3"),
        F.coalesce(F.try_element_at(top3, F.lit(1)), F.lit("N/A")).alias("moda"),
    )
