"""Scalar building blocks shared by every operator.

These are the places where a plausible but wrong answer is easy: right-closed
bands, half-to-even rounding, floored 24-hour days, lenient date parsing and
null handling in ``least``/``greatest``.  All helpers return Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Band edges and labels (open on the left, closed on the right).
VALUE_EDGES = (0.0, 105.0, 120.0, 135.0, 155.0, float("inf"))
VALUE_LABELS = ("muito_baixo", "baixo", "medio", "alto", "muito_alto")
TENURE_EDGES = (0.0, 10.0, 21.0, 38.0, 73.0, float("inf"))
TENURE_LABELS = ("muito_novo", "novo", "medio", "antigo", "muito_antigo")
SPEED_EDGES = (0.0, 100.0, 300.0, 500.0, 700.0, float("inf"))
SPEED_LABELS = ("baixa", "media", "alta", "muito_alta", "ultra")
DUE_DAY_EDGES = (0.0, 10.0, 20.0, 31.0)
DUE_DAY_LABELS = ("inicio_mes", "meio_mes", "fim_mes")
DUE_DAY_DEFAULT = 15

# Spellings of the capital that count as the "curitiba" region.
CAPITAL_SPELLINGS = ("CURITIBA", "Curitiba", "curitiba")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round like NumPy/pandas: ``rint(x * 10^d) / 10^d`` (ties to even)."""
    scale = 10.0 ** digits
    if digits == 0:
        return F.rint(col_(c))
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored (negative when end < start).

    Integer arithmetic on microseconds, so there is no floating-point edge.
    """
    diff = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    day = F.lit(MICROS_PER_DAY)
    return ((diff - F.pmod(diff, day)) / day).cast("long")


def band(x: str | Column, edges: Sequence[float], labels: Sequence[str], default: str | None) -> Column:
    """Label of the right-closed interval ``(edges[i], edges[i+1]]`` holding ``x``."""
    x = col_(x)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode white space (tabs included) from both ends, like ``str.strip``."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def first_digits(c: str | Column) -> Column:
    """First run of ASCII digits as a double, or null when there is none."""
    return F.regexp_extract(col_(c), r"([0-9]+)", 1).try_cast("double")


def parse_text_timestamp(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text to timestamp_ntz; junk gives null."""
    c = col_(c)
    ts = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
    )
    return ts.cast("timestamp_ntz")


# A decimal number with optional sign, point and exponent, after trimming.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text(c: str | Column) -> Column:
    """Double value of a numeric text, or null when it is not a plain decimal number."""
    t = strip_ws(col_(c).cast("string"))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col_(num), col_(den)), F.lit(0.0))


def pct(part: str | Column, total: str | Column, digits: int | None = 2) -> Column:
    """``100 * part / total``, rounded half to even when ``digits`` is given; null if ``total`` is 0."""
    value = F.try_divide(F.lit(100.0) * col_(part), col_(total))
    return value if digits is None else round_half_even(value, digits)


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """Null-preserving clip (``least``/``greatest`` alone would skip nulls)."""
    x = col_(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def yes_no(cond: Column) -> Column:
    """``Sim`` when the condition holds, ``Não`` otherwise (null counts as false)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("Sim")).otherwise(F.lit("Não"))


def as_of_lit(as_of: str | Column) -> Column:
    """The reference time, as one text for all rows or as a column."""
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
