"""Reading the source tables.

A source is a folder of Parquet tables named after the sources
(``contracts.parquet`` and so on), a catalog table, or a DataFrame the caller
already built (for instance a partitioned JDBC read).  Every read is conformed
to the declared schema: present columns are cast to their declared type
(a no-op when they already match), absent optional columns become typed nulls
at plan time, and absent required columns raise.  Only the selected columns
reach the Parquet scan, so column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import calendar
import os
from datetime import datetime
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmenta.functions.expr import as_of_lit
from segmenta.sources import schemas


def conform(df: DataFrame, schema: StructType, required: Iterable[str] = ()) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, null-fill absent optional ones."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    cols: list[Column] = []
    types = dict(df.dtypes)
    for fld in schema.fields:
        name = present.get(fld.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
        elif types[name] == fld.dataType.simpleString():
            cols.append(F.col(f"`{name}`").alias(fld.name))
        else:
            cols.append(F.col(f"`{name}`").cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


@dataclass
class Sources:
    """Where each source table lives.

    ``tables`` maps a source name to a path, a catalog table name prefixed with
    ``table:``, or a ready DataFrame.
    """

    spark: SparkSession
    tables: Mapping[str, object] = field(default_factory=dict)
    fmt: str = "parquet"

    @classmethod
    def folder(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Sources":
        names = schemas.SOURCES.keys()
        return cls(spark, {n: os.path.join(path, f"{n}.{fmt}") for n in names}, fmt)

    def exists(self, name: str) -> bool:
        src = self.tables.get(name)
        if src is None:
            return False
        if isinstance(src, DataFrame):
            return True
        if isinstance(src, str) and src.startswith("table:"):
            return self.spark.catalog.tableExists(src[len("table:"):])
        try:
            self.spark.read.format(self.fmt).load(str(src)).schema
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def raw(self, name: str) -> DataFrame:
        src = self.tables.get(name)
        if src is None:
            raise KeyError(f"no source named {name!r}")
        if isinstance(src, DataFrame):
            return src
        if isinstance(src, str) and src.startswith("table:"):
            return self.spark.read.table(src[len("table:"):])
        return self.spark.read.format(self.fmt).load(str(src))

    def read(self, name: str, required: Iterable[str] = ()) -> DataFrame:
        """The source conformed to its declared schema."""
        return conform(self.raw(name), schemas.SOURCES[name], required)

    def absent(self, name: str) -> list[str]:
        """Declared columns that the source lacks; :meth:`read` gives them as nulls."""
        own = {c.lower() for c in self.raw(name).columns}
        return [f.name for f in schemas.SOURCES[name].fields if f.name.lower() not in own]


def own_columns(src: Sources, name: str) -> DataFrame:
    """The source with the columns it really has: declared ones in their type, others as they are."""
    types = {f.name.lower(): f.dataType for f in schemas.SOURCES[name].fields}
    raw = src.raw(name)
    return raw.select(*[F.col(f"`{c}`").cast(types.get(c.lower(), t.dataType)).alias(c) for c, t in zip(raw.columns, raw.schema.fields)])


def with_key(df: DataFrame, key: str = "contrato") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def scan_contracts(src: Sources, n: int | None = None) -> DataFrame:
    """Contracts with a non-null key, all 36 declared columns; optionally the first n by key.

    The order for the limit is ``contrato`` (code point) then ``last_update``.
    """
    df = with_key(src.read("contracts", required=["contrato"]))
    return ordered_limit(df, n)


def ordered_limit(df: DataFrame, n: int | None, order: Iterable[str | Column] = ("contrato", "last_update")) -> DataFrame:
    """First ``n`` rows in the given order (ascending, nulls last); 0 or None means all rows."""
    if not n:
        return df
    keys = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return df.orderBy(*keys).limit(int(n))


def scan_recent_tickets(src: Sources, as_of: str, months: int = 12) -> DataFrame:
    """Tickets with a key updated on or after ``as_of`` minus ``months`` calendar months.

    There is no upper bound: rows updated after ``as_of`` are kept.  The
    predicate is a plain comparison, so it is pushed into the Parquet scan.
    """
    df = with_key(src.read("tickets", required=["contrato"]))
    return df.where(F.col("last_update") >= as_of_lit(minus_months(as_of, months)))


def minus_months(ts: str, months: int) -> str:
    """``ts`` moved back by calendar months, clamping the day to the month's end."""
    t = datetime.fromisoformat(ts)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    day = min(t.day, calendar.monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day).isoformat(sep=" ")


def scan_cancellations(src: Sources) -> DataFrame:
    """Cancellations with a key; the date columns stay text."""
    return with_key(src.read("cancellations", required=["contrato"]))
