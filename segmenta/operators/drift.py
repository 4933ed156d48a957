"""Two-sample Kolmogorov-Smirnov drift test.

The statistic is computed in Spark: both samples are grouped by value (so
ties are handled by value), split into value ranges at approximate quantile
cut points, summed per range, and turned into running sums with a window
partitioned by range plus a per-range offset.  No single task ever sees the
whole sample.  The p-value is then a scalar function of ``(D, n, m)``:
exact (lattice-path probabilities) when both samples have at most 10,000
values, asymptotic Kolmogorov distribution above.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT_LIMIT = 10_000


def ks_statistic(reference: DataFrame, new: DataFrame, value: str, ranges: int = 64) -> tuple[float, int, int]:
    """``(D, n, m)`` for the non-null ``value`` of two DataFrames."""
    tagged = reference.select(F.col(value).cast("double").alias("v"), F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        new.select(F.col(value).cast("double").alias("v"), F.lit(0).alias("a"), F.lit(1).alias("b"))
    ).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = tagged.groupBy("v").agg(F.sum("a").alias("na"), F.sum("b").alias("nb")).checkpoint(eager=True)
    probs = [i / ranges for i in range(1, ranges)]
    totals = counts.agg(
        F.sum("na").alias("n"), F.sum("nb").alias("m"),
        F.percentile_approx("v", probs, 10_000).alias("cuts"),
    ).first()
    n, m = int(totals["n"] or 0), int(totals["m"] or 0)
    if n == 0 or m == 0:
        return float("nan"), n, m
    cuts = sorted(set(float(c) for c in (totals["cuts"] or [])))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("v"))) if cuts else F.lit(0)
    ranged = counts.withColumn("r", bucket)
    per = sorted((r["r"], int(r["na"]), int(r["nb"])) for r in ranged.groupBy("r").agg(
        F.sum("na").alias("na"), F.sum("nb").alias("nb")).collect())
    off_a, off_b, run_a, run_b = {}, {}, 0, 0
    for r, na, nb in per:
        off_a[r], off_b[r] = run_a, run_b
        run_a += na
        run_b += nb
    oa = F.create_map(*[x for r, v in off_a.items() for x in (F.lit(r), F.lit(v))])
    ob = F.create_map(*[x for r, v in off_b.items() for x in (F.lit(r), F.lit(v))])
    w = Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ranged.select(
        ((F.sum("na").over(w) + F.element_at(oa, F.col("r"))) / F.lit(float(n))).alias("fa"),
        ((F.sum("nb").over(w) + F.element_at(ob, F.col("r"))) / F.lit(float(m))).alias("fb"),
    )
    d = cum.agg(F.max(F.abs(F.col("fa") - F.col("fb")))).first()[0]
    return float(d), n, m


def exact_pvalue(d: float, n: int, m: int) -> float:
    """P(D >= d) for two samples of sizes n and m under the null, by lattice-path probabilities.

    A uniformly random path from (0, 0) to (n, m) steps in i with probability
    (n - i) / (n - i + m - j).  ``prob`` holds, along one anti-diagonal, the
    probability of reaching each cell while staying strictly inside
    ``|i*m - j*n| < h`` with ``h = d*n*m`` (an integer for an observed D).
    """
    if d <= 0:
        return 1.0
    h = round(d * n * m)
    prob = np.ones(1)
    for s in range(0, n + m):
        i_lo, i_hi = max(0, s - m), min(n, s)
        i = np.arange(i_lo, i_hi + 1, dtype=np.float64)
        rem = (n - i) + (m - (s - i))
        with np.errstate(divide="ignore", invalid="ignore"):
            step_i = np.where(rem > 0, (n - i) / rem, 0.0) * prob
            step_j = np.where(rem > 0, (m - (s - i)) / rem, 0.0) * prob
        t_lo, t_hi = max(0, s + 1 - m), min(n, s + 1)
        nxt = np.zeros(t_hi - t_lo + 1)
        r_hi = min(i_hi, n - 1)
        if r_hi >= i_lo:
            nxt[i_lo + 1 - t_lo: r_hi + 2 - t_lo] += step_i[: r_hi - i_lo + 1]
        u_lo = max(i_lo, s - m + 1)
        if i_hi >= u_lo:
            nxt[u_lo - t_lo: i_hi + 1 - t_lo] += step_j[u_lo - i_lo:]
        ti = np.arange(t_lo, t_hi + 1)
        nxt[np.abs(ti * m - (s + 1 - ti) * n) >= h] = 0.0
        prob = nxt
    inside = float(prob[-1]) if prob.size else 0.0
    return min(1.0, max(0.0, 1.0 - inside))


def kolmogorov_sf(x: float) -> float:
    """Survival function of the Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    if x < 1.18:
        total = sum(math.exp(-((2 * k - 1) ** 2) * math.pi ** 2 / (8 * x * x)) for k in range(1, 50))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / x * total))
    total = sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 101))
    return min(1.0, max(0.0, 2 * total))


def ks_pvalue(d: float, n: int, m: int) -> float:
    if n == 0 or m == 0 or math.isnan(d):
        return float("nan")
    if n <= EXACT_LIMIT and m <= EXACT_LIMIT:
        return exact_pvalue(d, n, m)
    return kolmogorov_sf(d * math.sqrt(n * m / (n + m)))


def ks_test(reference: DataFrame, new: DataFrame, value: str, alpha: float = 0.05) -> dict:
    d, n, m = ks_statistic(reference, new, value)
    p = ks_pvalue(d, n, m)
    none = math.isnan(d)
    return {"d": None if none else d, "p_valor": None if none else p, "n": n, "m": m,
            "drift": None if none else bool(p < alpha)}


KS_SCHEMA = "d double, p_valor double, n bigint, m bigint, drift boolean"


def ks_drift(reference: DataFrame, new: DataFrame, value: str, alpha: float = 0.05) -> DataFrame:
    r = ks_test(reference, new, value, alpha)
    return reference.sparkSession.createDataFrame([(r["d"], r["p_valor"], r["n"], r["m"], r["drift"])], KS_SCHEMA)


def drift_report(df: DataFrame, split: str, cut: str, features, alpha: float = 0.05) -> DataFrame:
    """KS test per feature between rows with ``split < cut`` (reference) and ``>= cut`` (new)."""
    cut_col = F.lit(cut).cast("timestamp_ntz")
    ref = df.where(F.col(split) < cut_col)
    new = df.where(F.col(split) >= cut_col)
    rows = []
    for f in features:
        r = ks_test(ref, new, f, alpha)
        rows.append((f, r["d"], r["p_valor"], r["n"], r["m"], r["drift"]))
    return df.sparkSession.createDataFrame(rows, "feature string, " + KS_SCHEMA)
