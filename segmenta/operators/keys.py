"""Key filters: contract and tax-id lists or key tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lists longer than this are turned into a key table and semi-joined.
MAX_INLINE_KEYS = 10_000


def _keep(df: DataFrame, column: str, keys: Iterable[str] | DataFrame | None) -> DataFrame:
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        if keys.isEmpty():
            return df
        key_col = keys.columns[0]
        table = keys.select(F.col(key_col).cast("string").alias(column)).where(F.col(column).isNotNull())
        return df.join(table.distinct(), on=column, how="left_semi")
    values = list(keys)
    if not values:
        return df
    if len(values) <= MAX_INLINE_KEYS:
        return df.where(F.col(column).isin(*values))
    spark = df.sparkSession
    table = spark.createDataFrame([(v,) for v in values], f"{column} string")
    return df.join(table.distinct(), on=column, how="left_semi")


def filter_by_keys(
    df: DataFrame,
    contratos: Iterable[str] | DataFrame | None = None,
    cpf_cnpj: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``contrato`` is in ``contratos`` and whose ``cpf_cnpj`` is in ``cpf_cnpj``.

    An absent or empty list or key table means no test; a null tax id never matches a
    given list; matching is exact text.  A key table (one column) may replace
    a list; it is applied as a left-semi join.
    """
    return _keep(_keep(df, "contrato", contratos), "cpf_cnpj", cpf_cnpj)
