"""Standard spelling of categorical columns, with rare categories folded into one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MISSING = "MISSING"
OTHER = "OUTROS"
CONTRACT_CATEGORIES = (
    "tipo_contrato", "tipo_cliente", "ramo_atividade", "cidade", "tipo_produto", "canal_produto", "motivo_cancelamento", "tipo_churn",
)


def standard_text(text: str | None) -> str:
    """Upper case without accents, runs of white space as one blank; ``MISSING`` if nothing is left."""
    if text is None:
        return MISSING
    letters = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return " ".join(unicodedata.normalize("NFC", letters).upper().split()) or MISSING


@F.pandas_udf(StringType())
def _standard(values: pd.Series) -> pd.Series:
    codes, distinct = pd.factorize(values, use_na_sentinel=False)
    return pd.Series([standard_text(v if isinstance(v, str) else None) for v in distinct], dtype=object).take(codes).reset_index(drop=True)


def standardize(df: DataFrame, columns=CONTRACT_CATEGORIES) -> DataFrame:
    """Spell the values of ``columns`` in the standard way; Spark SQL has no Unicode decomposition, hence the Arrow function."""
    return df.withColumns({c: _standard(F.col(c).cast("string")) for c in columns})


def category_counts(standard: DataFrame, columns=CONTRACT_CATEGORIES) -> DataFrame:
    """``coluna``, ``categoria``, ``linhas`` and ``pct`` of the column's rows."""
    values = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("categoria")) for c in columns])
    counts = standard.select(F.inline(values)).groupBy("coluna", "categoria").agg(F.count(F.lit(1)).alias("linhas"))
    rows = counts.groupBy("coluna").agg(F.sum("linhas").alias("_all"))
    return counts.join(rows, "coluna").select("coluna", "categoria", "linhas", (100.0 * F.col("linhas") / F.col("_all")).alias("pct"))


def kept_categories(counts: DataFrame, least_rows: int = 50, most: int = 20) -> DataFrame:
    """``coluna`` and ``categoria``: the ``most`` frequent categories of each column, without those of fewer than ``least_rows`` rows."""
    order = Window.partitionBy("coluna").orderBy(F.desc("linhas"), "categoria")
    return counts.where(F.col("categoria") != MISSING).withColumn("_n", F.row_number().over(order)).where(
        (F.col("_n") <= most) & (F.col("linhas") >= least_rows)).select("coluna", "categoria")


def fold_rare(standard: DataFrame, kept: DataFrame, columns=CONTRACT_CATEGORIES) -> DataFrame:
    """Replace every category that is neither kept nor ``MISSING`` by ``OUTROS``.

    ``kept`` may come from an earlier run; it holds at most ``most`` values per column.
    """
    known: dict[str, list[str]] = {c: [MISSING] for c in columns}
    for row in kept.where(F.col("coluna").isin(*columns)).collect():
        known[row.coluna].append(row.categoria)
    return standard.withColumns({c: F.when(F.col(c).isin(*values), F.col(c)).otherwise(OTHER) for c, values in known.items()})
