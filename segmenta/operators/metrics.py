"""Cluster-quality metrics: silhouette, adjusted Rand index and label consistency.

Silhouette (Euclidean distance over label-encoded features)
-----------------------------------------------------------
Rows collapse to weighted ``(cluster, code vector)`` patterns first, so the
work depends on the number of different patterns, not of rows.  The distances
of a pattern to every cluster have no shorter exact form than all pairs of
patterns.  Those are compared tile by tile: a task holds one tile of targets,
lets the tiles of sources pass by and keeps a sum per target and cluster.
Neither pairs nor distances are ever stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from segmenta.operators.encoding import fit_label, transform
from segmenta.operators.kmodes import Centroid, Comparison, value_counts_by_cluster
from segmenta.sources.schemas import FEATURES


def _codes(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    dictionary = fit_label(df, features).withColumn("codigo", F.col("codigo").cast("double"))
    coded = transform(df.select(label, *features), dictionary, features, "label", as_int=True)
    return coded.select(F.col(label).alias("_lab"), *[F.col(f).alias(f"x{i}") for i, f in enumerate(features)])


def _patterns(coded: DataFrame, n: int) -> DataFrame:
    return coded.groupBy("_lab", *[f"x{i}" for i in range(n)]).agg(F.count(F.lit(1)).alias("w"))


TARGETS, SOURCES = 4096, 16384  # patterns in a tile
SOURCE_TILES = 16  # in one partition


class _Layout:
    """Number type of the tiles: single precision while it holds every squared distance exactly."""

    def __init__(self, cards: Sequence[int]):
        self.largest = sum((c - 1) ** 2 for c in cards)

    def fits(self) -> bool:
        # The sums on the way to a squared distance are up to four times as large.
        return 4 * self.largest <= 1 << 24


def _tiles(rows: DataFrame, name: str, size: int, per_task: int) -> DataFrame:
    """``rows`` in tiles of about ``size`` rows, ``per_task`` tiles to a partition: the tile's number and its rows."""
    n = 1 + rows.count() // size
    return (
        rows.withColumn(name, F.pmod(F.xxhash64(*rows.columns), F.lit(n)))
        .repartitionByRange(1 + (n - 1) // per_task, name)
        .groupBy(name).agg(F.collect_list(F.struct(*rows.columns)).alias(f"{name}_rows")).checkpoint(eager=True)
    )


def _add_distances(sums: np.ndarray, targets: np.ndarray, sources: np.ndarray, cluster: np.ndarray, weight: np.ndarray) -> None:
    """Add to ``sums[target, cluster]`` the weighted distances between all targets and sources."""
    order = np.argsort(cluster, kind="stable")
    sources, cluster, weight = sources[order], cluster[order], weight[order]
    # |p - q|^2 = |p|^2 - 2 p q + |q|^2 as one matrix product.
    left = np.column_stack([targets, (targets ** 2).sum(axis=1), np.ones_like(targets[:, 0])])
    right = np.column_stack([-2 * sources, np.ones_like(sources[:, 0]), (sources ** 2).sum(axis=1)]).T
    starts = np.flatnonzero(np.diff(cluster, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(cluster)]):
        for at in range(0, len(left), 128):
            squares = left[at:at + 128] @ right[:, start:stop]
            sums[at:at + 128, cluster[start]] += np.sqrt(squares, dtype=np.float64) @ weight[start:stop]


def distance_sums(sources: DataFrame, targets: DataFrame, layout: _Layout, k: int) -> DataFrame:
    """``(id, _ci, tw, c, S)``: per target and cluster c the summed distance ``S`` to the source rows of c.

    ``sources``: ``(_ci, x0, x1, .., w)`` with ``_ci`` the cluster index below ``k``;
    ``targets``: ``(_ci, x0, x1, .., tw)``.  A target's sum may come in several rows.
    """
    kind = np.float32 if layout.fits() else np.float64
    left, right = _tiles(targets, "target", TARGETS, 1), _tiles(sources, "source", SOURCES, SOURCE_TILES)
    # All sources pass a target in one task, so that the number of sums does not grow with that of the sources.
    # Only a few targets are spread over more tasks.
    tasks = max(left.rdd.getNumPartitions(), left.sparkSession.sparkContext.defaultParallelism)
    pairs = left.hint("shuffle_replicate_nl").crossJoin(right).coalesce(tasks)

    def columns(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cluster, *codes, weight = (c.to_numpy(zero_copy_only=False) for c in rows.flatten())
        return cluster, np.column_stack(codes).astype(kind), weight

    def found(tile: int, cluster: np.ndarray, weight: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        ids = (tile << 32) + np.arange(len(sums))
        return pa.RecordBatch.from_pydict({
            "id": np.repeat(ids, k), "_ci": np.repeat(cluster, k), "tw": np.repeat(weight, k),
            "c": np.tile(np.arange(k, dtype=np.int32), len(sums)), "S": sums.ravel()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}  # the few tiles of one partition, which come again with every partition of sources
        for batch in batches:
            for i, tile in enumerate(batch.column("target").to_pylist()):
                if tile not in held:
                    own, codes, weight = columns(batch.column("target_rows")[i].values)
                    held[tile] = own, codes, weight, np.zeros((len(codes), k))
                _, codes, _, sums = held[tile]
                cluster, others, w = columns(batch.column("source_rows")[i].values)
                _add_distances(sums, codes, others, cluster, w.astype(float))
        for tile, (own, _, weight, sums) in held.items():
            yield found(tile, own, weight, sums)

    return pairs.mapInArrow(run, "id bigint, _ci int, tw bigint, c int, S double")


def _score(per: DataFrame, n_own: Column) -> DataFrame:
    a = F.col("_own") / (n_own - F.lit(1.0))
    big = F.greatest(a, F.col("b"))
    s = F.when(n_own <= 1, F.lit(0.0)).when(big == 0, F.lit(0.0)).otherwise((F.col("b") - a) / big)
    return per.agg((F.sum(F.col("tw") * s) / F.sum("tw")).alias("silhouette"), F.sum("tw").alias("n"))


def _mean_silhouette(pats: DataFrame, targets: DataFrame, sizes: dict, n: int) -> Row:
    """``(silhouette, n)`` over ``targets`` (``(_lab, x.., tw)``) against all source patterns."""
    xs = [f"x{i}" for i in range(n)]
    labels = sorted(sizes)
    layout = _Layout([int(c) for c in pats.agg(*[F.max(x) + 1 for x in xs]).first()])
    index = F.create_map(*[v for i, lab in enumerate(labels) for v in (F.lit(lab), F.lit(i))])
    size = F.create_map(*[v for i, lab in enumerate(labels) for v in (F.lit(i), F.lit(float(sizes[lab])))])
    number = F.element_at(index, F.col("_lab")).alias("_ci")
    parts = distance_sums(pats.select(number, *xs, "w"), targets.select(number, *xs, "tw"), layout, len(labels))
    # Both groupings below contain the id, so they share this shuffle.
    sums = parts.repartition("id").groupBy("id", "_ci", "tw", "c").agg(F.sum("S").alias("S"))
    own = F.col("c") == F.col("_ci")
    per = sums.groupBy("id", "_ci", "tw").agg(
        F.sum(F.when(own, F.col("S"))).alias("_own"),
        F.min(F.when(~own, F.col("S") / F.element_at(size, F.col("c")))).alias("b"),
    )
    return _score(per, F.element_at(size, F.col("_ci"))).first()


def silhouette(df: DataFrame, features: Sequence[str], label: str = "cluster") -> DataFrame:
    """Exact mean silhouette; one row ``(silhouette, n_linhas, n_clusters)``."""
    n = len(features)
    pats = _patterns(_codes(df, features, label), n).checkpoint(eager=True)
    sizes = {r["_lab"]: int(r["n"]) for r in pats.groupBy("_lab").agg(F.sum("w").alias("n")).collect()}
    rows, k = sum(sizes.values()), len(sizes)
    spark = df.sparkSession
    if not (2 <= k <= rows - 1):
        return spark.createDataFrame([(None, rows, k)], "silhouette double, n_linhas bigint, n_clusters bigint")
    value = _mean_silhouette(pats, pats.withColumnRenamed("w", "tw"), sizes, n)["silhouette"]
    return spark.createDataFrame([(value, rows, k)], "silhouette double, n_linhas bigint, n_clusters bigint")


def silhouette_sample(df: DataFrame, features: Sequence[str], label: str = "cluster",
                      m: int = 10_000, seed: int = 42) -> DataFrame:
    """Silhouette over a seeded uniform sample of ``min(m, rows)`` rows, each compared with all rows.

    Identical rows are interchangeable, so each row is identified by its
    content and its ordinal among copies; the sample keeps the ``m`` smallest
    seeded hashes, which does not depend on partitioning.
    """
    n = len(features)
    pats = _patterns(_codes(df, features, label), n).checkpoint(eager=True)
    sizes = {r["_lab"]: int(r["n"]) for r in pats.groupBy("_lab").agg(F.sum("w").alias("n")).collect()}
    rows, k = sum(sizes.values()), len(sizes)
    spark = df.sparkSession
    schema = "silhouette_estimada double, n_amostra bigint, n_linhas bigint"
    if not (2 <= k <= rows - 1):
        return spark.createDataFrame([(None, min(m, rows), rows)], schema)
    keys = ["_lab", *[f"x{i}" for i in range(n)]]
    copies = pats.select(*keys, F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("_o"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys], F.col("_o"))
    sample = (
        copies.withColumn("_h", h).orderBy("_h", *keys, "_o").limit(m)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("tw"))
    )
    sample = sample.checkpoint(eager=True)
    r = _mean_silhouette(pats, sample, sizes, n)
    return spark.createDataFrame([(r["silhouette"], int(r["n"]), rows)], schema)


def mismatch_silhouettes(pats: DataFrame, runs: dict[int, list[Centroid]], features: Sequence[str] = FEATURES,
                         weight: str = "w") -> dict[int, float | None]:
    """Exact mean silhouette of several clusterings of weighted patterns, by the number of features that differ.

    No rows are paired: the distances of a row to a whole cluster add up to
    ``features x size - (rows of the cluster that share its value, summed over
    the features)``, so value counts per cluster are enough.  They reach the
    rows by one join per feature.  A clustering with a single non-empty
    cluster has no silhouette.
    """
    place = {(r, c): i for i, (r, c) in enumerate((r, c) for r in runs for c, _ in sorted(runs[r]))}
    ids = F.create_map(*[x for (r, c), i in place.items() for x in (F.lit(f"{r} {c}"), F.lit(i))])
    found = value_counts_by_cluster(pats, runs, features, weight).where("a >= 0").withColumn(
        "i", F.element_at(ids, F.concat_ws(" ", "r", "c"))).checkpoint(eager=True)
    sizes = np.zeros(len(place))
    for row in found.where("a = 0").groupBy("i").agg(F.sum("n").alias("n")).collect():
        sizes[row.i] = row.n
    # A value has one count per cluster at most, so these lists are as long as the models together.
    lists = found.groupBy("a", "v").agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("found")).select(
        "a", "v", F.transform(F.sequence(F.lit(0), F.lit(len(place) - 1)), lambda i: F.coalesce(F.col("found")[i], F.lit(0))).alias("n"))
    lists = lists.checkpoint(eager=True)
    rows = pats.withColumn("_same", F.array_repeat(F.lit(0).cast("long"), len(place)))
    for a, f in enumerate(features):
        of_value = lists.where(F.col("a") == a).select(F.col("v").alias("_v"), F.col("n").alias("_n"))
        rows = rows.join(of_value, F.col(f).eqNullSafe(F.col("_v"))).withColumn(
            "_same", F.zip_with("_same", "_n", lambda x, y: x + y)).drop("_v", "_n")
    slices = {r: slice(place[r, min(c for c, _ in m)], place[r, min(c for c, _ in m)] + len(m)) for r, m in runs.items()}
    comparison = Comparison([v for r in runs for _, v in sorted(runs[r])], features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch.column("_same").flatten().to_numpy().reshape(batch.num_rows, -1)
            matches, weights, at = comparison.matches(batch), batch.column("w").to_numpy(), np.arange(batch.num_rows)
            totals = []
            for part in slices.values():
                size = sizes[part]
                distance = len(features) * size - same[:, part]
                own = matches[:, part].argmax(axis=1)
                a = distance[at, own] / np.maximum(size[own] - 1, 1)
                mean = np.where(size > 0, distance / np.maximum(size, 1), np.inf)
                mean[at, own] = np.inf
                b = mean.min(axis=1)
                larger = np.maximum(a, b)
                fits = (size[own] > 1) & (larger > 0) & np.isfinite(b)
                totals.append(float(weights @ np.where(fits, (b - a) / np.where(fits, larger, 1), 0)))
            yield pa.RecordBatch.from_arrays([pa.array(list(slices), pa.int32()), pa.array(totals)], ["r", "s"])

    columns = [F.col(f).cast("string").alias(f) for f in features]
    sums = rows.select(*columns, F.col(weight).cast("long").alias("w"), "_same").mapInArrow(score, "r int, s double").groupBy("r").agg(F.sum("s").alias("s"))
    totals = {r.r: r.s for r in sums.collect()}
    return {r: float(totals[r] / sizes[part].sum()) if np.count_nonzero(sizes[part]) > 1 else None for r, part in slices.items()}


def _c2(x: float) -> float:
    return x * (x - 1) / 2.0


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labelings; the contingency table (k_a x k_b) is model-sized."""
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).collect()
    n = float(sum(r["n"] for r in cells))
    rows, cols = {}, {}
    for r in cells:
        rows[r[a]] = rows.get(r[a], 0) + r["n"]
        cols[r[b]] = cols.get(r[b], 0) + r["n"]
    index = sum(_c2(float(r["n"])) for r in cells)
    sa = sum(_c2(float(v)) for v in rows.values())
    sb = sum(_c2(float(v)) for v in cols.values())
    expected = sa * sb / _c2(n) if n > 1 else 0.0
    denom = (sa + sb) / 2.0 - expected
    ari = 1.0 if denom == 0 else (index - expected) / denom
    return df.sparkSession.createDataFrame([(float(ari), int(n))], "ari double, n bigint")


def fit_agreement(df: DataFrame, a: str, b: str, weight: str = "w") -> DataFrame:
    """Contingency of two labelings of weighted rows, with the agreement over all pairs of rows on each line.

    ``concordancia`` is the share of pairs that both labelings put together or both keep apart.
    """
    def pairs(n: str) -> Column:
        return F.col(n).cast("double") * (F.col(n) - 1) / 2

    everything = Window.partitionBy()
    cells = df.groupBy(F.col(a).alias("cluster_a"), F.col(b).alias("cluster_b")).agg(F.sum(weight).cast("long").alias("linhas")).withColumns({
        "size_a": F.sum("linhas").over(Window.partitionBy("cluster_a")), "size_b": F.sum("linhas").over(Window.partitionBy("cluster_b")),
        "n": F.sum("linhas").over(everything)})
    # A cluster's pairs are spread over its cells by their share of its rows, so that each cluster counts once.
    sums = cells.withColumns({
        "both": F.sum(pairs("linhas")).over(everything),
        "in_a": F.sum(F.col("linhas") * (F.col("size_a") - 1) / 2).over(everything),
        "in_b": F.sum(F.col("linhas") * (F.col("size_b") - 1) / 2).over(everything), "all": pairs("n")})
    expected = F.try_divide(F.col("in_a") * F.col("in_b"), "all")
    return sums.select(
        "cluster_a", "cluster_b", "linhas",
        F.coalesce(F.try_divide(F.expr("`all` + 2 * both - in_a - in_b"), "all"), F.lit(1.0)).alias("concordancia"),
        F.coalesce(F.try_divide(F.col("both") - expected, (F.col("in_a") + F.col("in_b")) / 2 - expected), F.lit(1.0)).alias("ari"),
    ).withColumn("estavel", F.col("concordancia") > 0.9)


def consistency_level(x: Column) -> Column:
    return F.when(x > 90, F.lit("ALTA")).when(x > 70, F.lit("MODERADA")).otherwise(F.lit("BAIXA"))


def silhouette_level(x: Column) -> Column:
    return F.when(x > 0.3, F.lit("BOA")).when(x > 0.1, F.lit("MODERADA")).when(x.isNotNull(), F.lit("BAIXA"))


def label_consistency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Percentage of rows whose two labels are equal, with its level."""
    pct = F.lit(100.0) * F.avg(F.coalesce(F.col(a) == F.col(b), F.lit(False)).cast("double"))
    return df.agg(pct.alias("consistencia")).withColumn("nivel", consistency_level(F.col("consistencia")))


def nan_to_none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x
