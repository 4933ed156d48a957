"""Distributed k-modes over categorical features.

Design (Huang 1998; Cao, Liang and Bai 2009 for the density seeding):

* Rows are first grouped into distinct feature *patterns* with a weight (one
  shuffle).  Every later step scans that small table, which is checkpointed so
  that the iteration loop neither recomputes the extract nor grows its plan.
* An iteration is one scan of the patterns for all runs that still move: each
  task compares its patterns with all centroids at once and returns value
  counts per cluster, from which Spark picks the new modes.  Only k x features
  modes reach the driver, however many values a feature has.
* Assigning rows to a finished model is a pure projection (no join, no
  shuffle), and the lowest cluster id wins ties.
* Randomness (Huang seeding) comes from a seeded NumPy generator over the
  sorted value frequencies, so results depend only on the input rows and the
  seed, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.sources.schemas import FEATURES

Centroid = tuple[int, tuple]
MAX_INT = (1 << 31) - 1
# Pattern rows per partition of the checkpointed pattern table.
PATTERNS_PER_PARTITION = 2_000


def distance_to(values: tuple, features=FEATURES) -> Column:
    """Number of features whose text differs from ``values`` (null mismatches everything)."""
    terms = [F.coalesce(F.col(f) != F.lit(v), F.lit(True)).cast("int") for f, v in zip(features, values)]
    return reduce(lambda a, b: a + b, terms)


def assign(df: DataFrame, centroids: list[Centroid], features=FEATURES,
           cluster_col: str = "cluster", dist_col: str = "distancia") -> DataFrame:
    """Nearest centroid per row by mismatch count, lowest cluster id on ties; a map-only projection.

    The matches of all centroids are counted together: a feature value adds to
    small counters packed into longs, one per centroid.  So a row costs one
    lookup per feature, in compiled code, and not one comparison per feature
    and centroid.
    """
    width = len(features).bit_length()
    per_long = 62 // width
    counters, keys = {}, []
    for start in range(0, len(centroids), per_long):
        name, total = f"_matches{start}", F.lit(0).cast("long")
        block = sorted(centroids)[start:start + per_long]
        for i, f in enumerate(features):
            gains: dict[str, int] = {}
            for slot, (_, values) in enumerate(block):
                if values[i] is not None:
                    gains[values[i]] = gains.get(values[i], 0) + (1 << width * slot)
            if gains:
                lookup = reduce(lambda case, kv: case.when(F.col(f) == kv[0], F.lit(kv[1]).cast("long")), gains.items(), F)
                total = total + lookup.otherwise(F.lit(0).cast("long"))
        counters[name] = total
        for slot, (c, _) in enumerate(block):
            matches = F.shiftright(name, width * slot).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            # The most matches win, then the lowest cluster id.
            keys.append(F.shiftleft(matches, 32) + F.lit(MAX_INT - int(c)).cast("long"))
    best = F.greatest(*keys) if len(keys) > 1 else keys[0]
    return df.withColumns(counters).withColumn("_best", best).withColumns({
        cluster_col: (F.lit(MAX_INT) - F.col("_best").bitwiseAND(F.lit(0xFFFFFFFF))).cast("int"),
        dist_col: (F.lit(len(features)) - F.shiftright("_best", 32)).cast("int"),
    }).drop("_best", *counters)


def cost_by_cluster(assigned: DataFrame, clusters: list[int], spark=None,
                    cluster_col: str = "cluster", dist_col: str = "distancia",
                    weight: str | None = None) -> DataFrame:
    """Rows and summed distance per cluster, with every model cluster present (0 when empty)."""
    w = F.col(weight) if weight else F.lit(1)
    agg = assigned.groupBy(cluster_col).agg(
        F.sum(w).cast("long").alias("linhas"),
        F.sum(w * F.col(dist_col)).cast("long").alias("custo"),
    )
    spark = spark or assigned.sparkSession
    ids = spark.createDataFrame([(int(c),) for c in sorted(set(clusters))], f"{cluster_col} int")
    return (
        ids.join(F.broadcast(agg.withColumnRenamed(cluster_col, "_c")), F.col(cluster_col) == F.col("_c"), "left")
        .select(cluster_col, F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
                F.coalesce("custo", F.lit(0)).cast("long").alias("custo"))
    )


def patterns(df: DataFrame, features=FEATURES, weight: str = "w") -> DataFrame:
    """Distinct feature patterns with their row counts (repeats count)."""
    return df.groupBy(*features).agg(F.count(F.lit(1)).alias(weight))


def _long_form(df: DataFrame, features, extra: list[str]) -> DataFrame:
    """``(feature index, value)`` rows per input row, carrying ``extra`` columns."""
    pairs = F.array(*[F.struct(F.lit(i).alias("a"), F.col(f).cast("string").alias("v")) for i, f in enumerate(features)])
    return df.select(*extra, F.inline(pairs))


def value_counts(pats: DataFrame, features=FEATURES, weight: str = "w") -> DataFrame:
    """``a`` (feature index), ``v`` (value) and ``n`` (rows), one row per value."""
    return _long_form(pats, features, [weight]).groupBy("a", "v").agg(F.sum(weight).alias("n"))


def _tuple_order(features) -> list[Column]:
    return [F.col(f).asc_nulls_first() for f in features]


def _checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint (lineage cut, survives executor loss).

    A small aggregate can come out as one partition, which would make every
    later pass a single task; the table is then spread over up to the default
    parallelism, at about ``PATTERNS_PER_PARTITION`` rows each.
    """
    out = df.checkpoint(eager=True)
    parallelism = out.sparkSession.sparkContext.defaultParallelism
    wanted = min(parallelism, max(1, out.count() // PATTERNS_PER_PARTITION))
    if out.rdd.getNumPartitions() < wanted:
        out = out.repartition(wanted).checkpoint(eager=True)
    return out


def init_cao(pats: DataFrame, k: int, features=FEATURES, weight: str = "w") -> list[Centroid]:
    """Cao density seeding: densest pattern first, then the largest density x distance to the seeds.

    Density uses integer frequency sums, so ties are exact; they go to the
    smallest feature tuple.  Fewer than k seeds come back when the patterns run out.
    """
    # One row per value; Spark broadcasts this table only while it is small.
    counts = value_counts(pats, features, weight)
    scored = _checkpointed(_long_form(pats, features, list(features)).join(counts, ["a", "v"], "left").groupBy(*features).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("_dens")))
    seeds: list[tuple] = []
    while len(seeds) < k:
        best = _densest(scored, seeds, list(features)).orderBy(F.desc("_score"), *_tuple_order(features)).first()
        if best is None or best["_score"] == 0:
            break
        seeds.append(tuple(best[f] for f in features))
    return list(enumerate(seeds))


def _densest(scored: DataFrame, seeds: list[tuple], features: list[str]) -> DataFrame:
    """The best pattern of each batch by density x distance to the nearest seed (density alone without seeds)."""
    comparison = Comparison(seeds, features)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = batch.column("_dens").to_numpy()
                if seeds:
                    score = score * (len(features) - comparison.matches(batch).max(axis=1).astype(np.int64))
                top = batch.select(features).take(pa.array(np.flatnonzero(score == score.max())))
                first = top.take(pc.sort_indices(top, [(f, "ascending") for f in features], null_placement="at_start")[:1])
                yield pa.RecordBatch.from_arrays([*first.columns, pa.array([score.max()])], [*features, "_score"])

    return scored.mapInArrow(best, ", ".join(f"`{f}` string" for f in features) + ", _score bigint")


class Comparison:
    """Counts the features in which Arrow batches of patterns agree with many value tuples at once."""

    def __init__(self, tuples: list[tuple], features) -> None:
        self.features, self.tables = list(features), []
        for i in range(len(self.features)):
            known = sorted({t[i] for t in tuples if t[i] is not None})
            at = {v: row for row, v in enumerate(known)}
            table = np.zeros((len(known) + 1, len(tuples)), np.int16)
            for j, t in enumerate(tuples):
                if t[i] is not None:
                    table[at[t[i]], j] = 1
            self.tables.append((known, table))

    def matches(self, batch: pa.RecordBatch) -> np.ndarray:
        """One row per pattern, one column per tuple; a null agrees with nothing."""
        total = 0
        for name, (known, table) in zip(self.features, self.tables):
            codes = pc.index_in(batch.column(name), value_set=pa.array(known, pa.string()))
            total = total + table[pc.fill_null(codes, len(known)).to_numpy(zero_copy_only=False)]
        return total


def _as_text(pats: DataFrame, features, weight: str | None = None) -> DataFrame:
    weights = [F.col(weight).cast("long").alias("w")] if weight else []
    return pats.select(*[F.col(f).cast("string").alias(f) for f in features], *weights)


def huang_seeds(pats: DataFrame, k: int, seeds: list[int], features=FEATURES, weight: str = "w") -> list[list[Centroid]]:
    """Huang seeding for several runs: draw each feature by value frequency, then move each draw to the
    nearest real pattern that its run has not used yet (ties to the smallest tuple).

    Frequencies are counted once, and one scan finds the candidates of all runs.
    """
    counts: list[dict] = [{} for _ in features]
    for r in value_counts(pats, features, weight).toLocalIterator():
        counts[r["a"]][r["v"]] = int(r["n"])
    if not counts[0]:
        return [[] for _ in seeds]
    values = [sorted(c) for c in counts]
    shares = [np.array([c[v] for v in vs], dtype=float) for c, vs in zip(counts, values)]
    draws = []
    for seed in seeds:
        rng = np.random.RandomState(seed)
        columns = [[vs[j] for j in rng.choice(len(vs), size=k, p=p / p.sum())] for vs, p in zip(values, shares)]
        draws += zip(*columns)
    comparison = Comparison(draws, features)
    names = list(features)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [(f, "ascending") for f in names], null_placement="at_start"))
            # Rows are in tuple order now, so a stable order by matches is the order wanted.
            order = np.argsort(-comparison.matches(batch), axis=0, kind="stable")[:k]
            near = batch.take(pa.array(order.T.reshape(-1)))
            draw = np.repeat(np.arange(len(draws), dtype=np.int32), len(order))
            yield pa.RecordBatch.from_arrays([pa.array(draw), *near.columns], ["j", *names])

    near = _as_text(pats, features).mapInArrow(candidates, "j int, " + ", ".join(f"`{f}` string" for f in names))
    differing = [F.coalesce(F.col(f) != F.col(f"_draw.{f}"), F.lit(True)).cast("int") for f in names]
    drawn = F.array(*[F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(names, d)]) for d in draws])
    order = Window.partitionBy("j").orderBy("_d", *_tuple_order(features))
    top = near.withColumn("_draw", F.get(drawn, F.col("j"))).withColumn("_d", reduce(lambda a, b: a + b, differing)).withColumn(
        "_rn", F.row_number().over(order)).where(F.col("_rn") <= k).select("j", "_rn", *names).collect()
    options: dict[int, list] = {}
    for r in sorted(top, key=lambda r: (r["j"], r["_rn"])):
        options.setdefault(r["j"], []).append(tuple(r[f] for f in names))
    runs = []
    for run in range(len(seeds)):
        chosen: list[tuple] = []
        for j in range(run * k, run * k + k):
            chosen.append(next((o for o in options[j] if o not in chosen), options[j][0]))
        runs.append(list(enumerate(chosen)))
    return runs


def init_huang(pats: DataFrame, k: int, seed: int = 42, features=FEATURES, weight: str = "w") -> list[Centroid]:
    """Huang seeding for one run."""
    return huang_seeds(pats, k, [seed], features, weight)[0]


@dataclass
class FitResult:
    centroids: list[Centroid]
    iterations: int
    converged: bool
    cost: int
    costs: list[int] = field(default_factory=list)
    sizes: dict[int, int] = field(default_factory=dict)
    costs_by_cluster: dict[int, int] = field(default_factory=dict)


def _reseed_empty(pats, sizes, new, features):
    """Move the centroids of empty clusters to the patterns farthest from their own centroid."""
    empty = [c for c, _ in new if c not in sizes]
    if not empty:
        return new
    taken = {v for _, v in new}
    far = (
        assign(pats, new, features, "_c", "_d")
        .where(F.col("_d") > 0)
        .orderBy(F.col("_d").desc(), *_tuple_order(features))
        .limit(len(empty) + len(taken))
        .collect()
    )
    pool = [tuple(r[f] for f in features) for r in far]
    pool = [p for p in pool if p not in taken]
    by_id = dict(new)
    for c, p in zip(empty, pool):
        by_id[c] = p
    return sorted(by_id.items())


@dataclass
class _Step:
    """What one pass finds for one run: the modes, sizes and costs of its non-empty clusters."""

    modes: dict[int, dict[int, str]] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)
    costs: dict[int, int] = field(default_factory=dict)


def value_counts_by_cluster(pats: DataFrame, runs: dict[int, list[Centroid]], features=FEATURES, weight: str = "w") -> DataFrame:
    """``r`` (run), ``c`` (cluster), ``a`` (feature index), ``v`` and ``n`` (rows), from one scan for all runs.

    Rows with ``a`` = -1 hold a cluster's cost instead.
    """
    models = {r: sorted(m) for r, m in runs.items()}
    comparison = Comparison([v for m in models.values() for _, v in m], features)
    names = list(features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches, weights = comparison.matches(batch), batch.column("w").to_numpy()
            coded = [batch.column(f).dictionary_encode(null_encoding="encode") for f in names]
            start = 0
            for run, model in models.items():
                own = matches[:, start:start + len(model)]
                start += len(model)
                nearest = own.argmax(axis=1)  # the first of equals: the lowest cluster id
                clusters = np.array([c for c, _ in model], np.int32)
                cost = np.bincount(nearest, weights * (len(names) - own.max(axis=1)), len(model))
                used = np.flatnonzero(np.bincount(nearest, minlength=len(model)))
                parts = [(clusters[used], -1, pa.nulls(len(used), pa.string()), cost[used])]
                for a, column in enumerate(coded):
                    size = len(column.dictionary)
                    sums = np.bincount(nearest * size + column.indices.to_numpy(), weights, len(model) * size)
                    seen = np.flatnonzero(sums)
                    parts.append((clusters[seen // size], a, column.dictionary.take(pa.array(seen % size)), sums[seen]))
                for c, a, v, n in parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(c), run, np.int32)), pa.array(c), pa.array(np.full(len(c), a, np.int32)), v,
                         pa.array(n.astype(np.int64))], ["r", "c", "a", "v", "n"])

    return _as_text(pats, features, weight).mapInArrow(count, "r int, c int, a int, v string, n bigint").groupBy(
        "r", "c", "a", "v").agg(F.sum("n").alias("n"))


def _steps(pats: DataFrame, runs: dict[int, list[Centroid]], features, weight: str) -> dict[int, _Step]:
    # The most frequent value is the mode, the smallest text on ties.
    best = value_counts_by_cluster(pats, runs, features, weight).groupBy("r", "c", "a").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "v"))["v"].alias("v"), F.sum("n").alias("n")).collect()
    out = {r: _Step() for r in runs}
    for r, c, a, v, n in best:
        if a < 0:
            out[r].costs[c] = int(n)
        else:
            out[r].modes.setdefault(c, {})[a] = v
            out[r].sizes[c] = int(n)
    return out


def fit_many(pats: DataFrame, inits: list[list[Centroid]], max_iter: int = 100, features=FEATURES,
             weight: str = "w", empty: str = "keep") -> list[FitResult]:
    """Fit several runs side by side: each iteration is one scan for every run still moving.

    Every run alternates assignment and mode update until the modes stay as
    they are or ``max_iter``.  ``empty='keep'`` leaves an empty cluster's
    centroid as it is; ``empty='reseed'`` moves it to the pattern farthest
    from its centroid.
    """
    results = [FitResult(sorted(init), 0, False, 0) for init in inits]
    active = {r: f.centroids for r, f in enumerate(results) if f.centroids}
    # A run that reaches the limit still moving needs a last pass for its sizes and cost.
    for it in range(1, max_iter + 2):
        if not active:
            break
        for r, step in _steps(pats, active, features, weight).items():
            fit = results[r]
            fit.sizes, fit.costs_by_cluster, fit.cost = step.sizes, step.costs, sum(step.costs.values())
            if it > max_iter:
                continue
            fit.iterations = it
            fit.costs.append(fit.cost)
            new = [(c, tuple(step.modes[c][a] for a in range(len(features))) if c in step.modes else v) for c, v in fit.centroids]
            if empty == "reseed":
                new = _reseed_empty(pats, step.sizes, new, features)
            fit.converged = new == fit.centroids
            fit.centroids = new
        active = {r: results[r].centroids for r in active if not results[r].converged}
    return results


def fit(pats: DataFrame, init: list[Centroid], max_iter: int = 100, features=FEATURES,
        weight: str = "w", empty: str = "keep") -> FitResult:
    """Alternate assignment and mode update until no assignment changes or ``max_iter``."""
    return fit_many(pats, [init], max_iter, features, weight, empty)[0]


def fit_restarts(pats: DataFrame, k: int, n_init: int = 5, max_iter: int = 100, seed: int = 42,
                 init: str = "Huang", features=FEATURES, weight: str = "w") -> tuple[FitResult, list[FitResult]]:
    """Run ``n_init`` seeded restarts and keep the cheapest (ties to the earliest run)."""
    if init.lower() == "huang":
        rng = np.random.RandomState(seed)
        inits = huang_seeds(pats, k, [int(rng.randint(np.iinfo(np.int32).max)) for _ in range(n_init)], features, weight)
    else:
        inits = [init_cao(pats, k, features, weight)]
    runs = fit_many(pats, inits, max_iter, features, weight, empty="reseed")
    best = min(runs, key=lambda r: r.cost)
    return best, runs


def checkpointed_patterns(df: DataFrame, features=FEATURES, weight: str = "w") -> DataFrame:
    """Distinct patterns, checkpointed to the session's checkpoint folder."""
    return _checkpointed(patterns(df, features, weight))
