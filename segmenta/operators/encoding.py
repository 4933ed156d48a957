"""Categorical encoding with a category dictionary table.

A dictionary is a small table ``(coluna, valor, codigo, tipo_original, metodo)``.
Fitting is one ``unpivot`` + ``distinct`` job plus a window numbering the
values of each column (the distinct values of a categorical column are few).
Applying a dictionary is a projection: each column's dictionary becomes a
``map`` literal when it fits a checked budget, so encoding and decoding need
no join and no shuffle; a column whose dictionary exceeds the budget is looked
up with a join on its value instead.

Methods:

* ``label``: nulls become ``UNKNOWN``, values are text, numbered in code-point order.
* ``ordinal``: declared business orders first, then undeclared observed values
  in code-point order; codes are doubles.
* ``codes``: distinct non-null values in the column's own sort order; null is -1.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
METHODS = ("label", "ordinal", "codes")
# Largest dictionary applied as literals.
MAX_LITERAL_ENTRIES = 200_000

# Declared business orders, from low to high.
FLAG_ORDER = ("Não", "Sim")
DECLARED_ORDERS: dict[str, tuple[str, ...]] = {
    "faixa_valor": ("muito_baixo", "baixo", "medio", "alto", "muito_alto"),
    "faixa_aging": ("muito_novo", "novo", "medio", "antigo", "muito_antigo"),
    "faixa_velocidade": ("baixa", "media", "alta", "muito_alta", "ultra"),
    "faixa_vencimento": ("inicio_mes", "meio_mes", "fim_mes"),
    "is_churner": ("ativo", "solicitou_cancel", "cancelado"),
    "perfil_atendimento": ("sem_atendimento", "com_atendimento", "problematico"),
    "regiao": ("interior", "curitiba"),
    "tipo_meio_cobranca": ("Boleto", "Débito Automático"),
    "cliente_fidelizado": FLAG_ORDER,
    "mesh_ponto_1": FLAG_ORDER,
    "mesh_ponto_2": FLAG_ORDER,
    "mesh_ponto_3": FLAG_ORDER,
    "clube": FLAG_ORDER,
    "hbo_max": FLAG_ORDER,
    "paramount_plus": FLAG_ORDER,
    "seguro_residencial": FLAG_ORDER,
}

DICTIONARY_SCHEMA = "coluna string, valor string, codigo double, tipo_original string, metodo string"


def _prepared(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(coluna, valor)`` long form with nulls as UNKNOWN and values as text."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(UNKNOWN)).alias("valor"))
        for c in cols
    ])))


def fit_label(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Label dictionary ``(coluna, valor, codigo int)``."""
    distinct = _prepared(df, cols).distinct()
    order = Window.partitionBy("coluna").orderBy("valor")
    return distinct.select("coluna", "valor", (F.row_number().over(order) - 1).cast("int").alias("codigo"))


def _declared_table(spark, cols: Sequence[str], orders: dict) -> DataFrame:
    rows = [(c, v, float(i)) for c in cols for i, v in enumerate(orders.get(c, ()))]
    return spark.createDataFrame(rows, "coluna string, valor string, codigo double")


def fit_ordinal(df: DataFrame, cols: Sequence[str], orders: dict | None = None) -> DataFrame:
    """Ordinal dictionary ``(coluna, valor, codigo double)``: declared order, then the rest sorted."""
    orders = DECLARED_ORDERS if orders is None else orders
    declared = _declared_table(df.sparkSession, cols, orders)
    sizes = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(len(orders.get(c, ()))))]) if cols else None
    extra = _prepared(df, cols).distinct().join(declared.select("coluna", "valor"), ["coluna", "valor"], "left_anti")
    order = Window.partitionBy("coluna").orderBy("valor")
    extra = extra.select(
        "coluna", "valor",
        (F.row_number().over(order) - 1 + F.element_at(sizes, F.col("coluna"))).cast("double").alias("codigo"),
    )
    return declared.unionByName(extra)


def fit_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes dictionary: distinct non-null values in their own type's order; null recorded as -1."""
    parts = []
    for c in cols:
        col = F.col(f"`{c}`")
        values = df.select(col.alias("v")).distinct()
        order = Window.partitionBy(F.lit(1)).orderBy(F.col("v").asc_nulls_first())
        numbered = values.where(F.col("v").isNotNull()).select(
            F.lit(c).alias("coluna"), F.col("v").cast("string").alias("valor"),
            (F.row_number().over(order) - 1).cast("double").alias("codigo"),
        )
        nulls = values.where(F.col("v").isNull()).select(
            F.lit(c).alias("coluna"), F.lit(None).cast("string").alias("valor"), F.lit(-1.0).alias("codigo"))
        parts += [numbered, nulls]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_encoder(df: DataFrame, cols: Iterable[str] | None = None, method: str = "label") -> DataFrame:
    """Fit a dictionary by ``method`` on ``cols`` (default: detected categorical columns).

    Absent columns are ignored; an unknown method is an error.
    """
    if method not in METHODS:
        raise ValueError(f"unknown encoding method {method!r}; use one of {METHODS}")
    if cols is None:
        from segmenta.operators.quality import detect_categoricals
        cols = [r["coluna"] for r in detect_categoricals(df).where("categorica").collect()]
    cols = [c for c in cols if c in df.columns]
    types = dict(df.dtypes)
    if not cols:
        return df.sparkSession.createDataFrame([], DICTIONARY_SCHEMA)
    if method == "label":
        fitted = fit_label(df, cols).withColumn("codigo", F.col("codigo").cast("double"))
    elif method == "ordinal":
        fitted = fit_ordinal(df, cols)
    else:
        fitted = fit_codes(df, cols)
    tipo = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return fitted.select("coluna", "valor", "codigo", F.element_at(tipo, F.col("coluna")).alias("tipo_original"),
                         F.lit(method).alias("metodo"))


def _lookup(dictionary: DataFrame) -> tuple[str, dict[str, dict], dict[str, str], set[str]]:
    """Per-column dictionary facts; entries come to the driver only for columns that fit as literals.

    Returns ``(method, per, types, large)``: ``per`` maps each small column to
    ``{valor: codigo}``; ``large`` names the columns whose dictionaries exceed
    the literal budget and are applied with a join instead.
    """
    has = set(dictionary.columns)
    summary = dictionary.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("metodo") if "metodo" in has else F.lit(None).cast("string")).alias("metodo"),
        (F.max("tipo_original") if "tipo_original" in has else F.lit(None).cast("string")).alias("tipo_original"),
    ).collect()
    method = next((r["metodo"] for r in summary if r["metodo"]), "label")
    types = {r["coluna"]: r["tipo_original"] for r in summary if r["tipo_original"]}
    small, large, budget = [], set(), MAX_LITERAL_ENTRIES
    for r in sorted(summary, key=lambda r: (r["n"], r["coluna"])):
        if r["n"] <= budget:
            small.append(r["coluna"])
            budget -= r["n"]
        else:
            large.add(r["coluna"])
    per: dict[str, dict] = {c: {} for c in small}
    if small:
        for r in dictionary.where(F.col("coluna").isin(small)).select("coluna", "valor", "codigo").collect():
            per[r["coluna"]][r["valor"]] = r["codigo"]
    for c in large:
        per[c] = {}
    return method, per, types, large


def _code_of(dictionary: DataFrame, column: str, valor) -> float | None:
    """The code of one value of a large column (``None`` when absent)."""
    match = F.col("valor").isNull() if valor is None else F.col("valor") == F.lit(valor)
    row = dictionary.where((F.col("coluna") == column) & match).select("codigo").first()
    return None if row is None else float(row["codigo"])


def codes_for(dictionary: DataFrame, wanted: dict[str, Iterable]) -> dict[str, dict]:
    """Codes of just the listed values per column (a bounded lookup, e.g. k centroid values)."""
    cond = F.lit(False)
    for c, values in wanted.items():
        vals = [v for v in values if v is not None]
        if vals:
            cond = cond | ((F.col("coluna") == c) & F.col("valor").isin(vals))
    out: dict[str, dict] = {c: {} for c in wanted}
    for r in dictionary.where(cond).select("coluna", "valor", "codigo").collect():
        out[r["coluna"]][r["valor"]] = r["codigo"]
    return out


def _map_literal(pairs: dict) -> Column:
    items = [(k, v) for k, v in pairs.items() if k is not None]
    if not items:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in items for x in (F.lit(k), F.lit(float(v)))])


def _joined_lookup(df: DataFrame, dictionary: DataFrame, column: str, key: Column, key_col: str,
                   value_col: str, tag: str) -> tuple[DataFrame, Column]:
    """Left-join one column's dictionary on ``key``; returns the frame and the looked-up column.

    Used for dictionaries too large for literals: a shuffle join on the value,
    which AQE may still turn into a broadcast when its measured size allows.
    """
    side = dictionary.where((F.col("coluna") == column) & F.col(key_col).isNotNull()).select(
        F.col(key_col).alias(f"_k_{tag}"), F.col(value_col).alias(f"_v_{tag}"))
    keyed = df.withColumn(f"_key_{tag}", key)
    joined = keyed.join(side, F.col(f"_key_{tag}") == F.col(f"_k_{tag}"), "left").drop(f"_k_{tag}", f"_key_{tag}")
    return joined, F.col(f"_v_{tag}")


def transform(df: DataFrame, dictionary: DataFrame, cols: Iterable[str] | None = None,
              method: str | None = None, as_int: bool = True) -> DataFrame:
    """Replace each dictionary column by its code.

    Label: null becomes UNKNOWN; an unseen value takes the UNKNOWN code if it
    was fitted, else -1.  Ordinal and codes: an unseen value (or a null the
    dictionary lacks) is -1.
    """
    fitted_method, per, _, large = _lookup(dictionary)
    method = method or fitted_method
    original = df.columns
    cols = [c for c in (cols or list(per)) if c in df.columns and c in per]
    out = {}
    for i, c in enumerate(cols):
        codes = per[c]
        value = F.col(f"`{c}`").cast("string")
        if method in ("label", "ordinal"):
            value = F.coalesce(value, F.lit(UNKNOWN))
        fallback = F.lit(-1.0)
        if c in large:
            df, code = _joined_lookup(df, dictionary, c, value, "valor", "codigo", str(i))
            unknown_code = _code_of(dictionary, c, UNKNOWN) if method == "label" else None
            null_code = _code_of(dictionary, c, None) if method == "codes" else None
        else:
            code = F.try_element_at(_map_literal(codes), value)
            unknown_code = codes.get(UNKNOWN) if method == "label" else None
            null_code = codes.get(None) if method == "codes" else None
        if unknown_code is not None:
            fallback = F.lit(float(unknown_code))
        if method == "codes":
            code = F.when(F.col(f"`{c}`").isNull(), F.lit(float(-1.0 if null_code is None else null_code))).otherwise(code)
        code = F.coalesce(code, fallback)
        out[c] = code.cast("int") if as_int else code
    return df.select(*[out[c].alias(c) if c in out else F.col(f"`{c}`") for c in original])


def decode(df: DataFrame, dictionary: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Codes back to values, cast to the original type where possible; unknown codes give null."""
    _, per, types, large = _lookup(dictionary)
    original = df.columns
    cols = [c for c in (cols or list(per)) if c in df.columns and c in per]
    out = {}
    for i, c in enumerate(cols):
        if c in large:
            df, value = _joined_lookup(df, dictionary, c, F.col(f"`{c}`").cast("double"), "codigo", "valor", str(i))
        else:
            reverse = {float(v): k for k, v in per[c].items() if k is not None}
            if reverse:
                rmap = F.create_map(*[x for code, val in sorted(reverse.items()) for x in (F.lit(code), F.lit(val))])
                value = F.try_element_at(rmap, F.col(f"`{c}`").cast("double"))
            else:
                value = F.lit(None).cast("string")
        target = types.get(c, "string")
        out[c] = value if target == "string" else value.try_cast(target)
    return df.select(*[out[c].alias(c) if c in out else F.col(f"`{c}`") for c in original])


def encode_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Stateless codes encoding: fit and apply in one call, keeping no dictionary."""
    return transform(df, fit_encoder(df, cols, "codes"), cols, "codes")
