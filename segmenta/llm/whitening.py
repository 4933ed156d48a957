"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid first, so equal ones can be grouped.  The fit uses
each distinct vector once, or as often as it occurs.  Tasks multiply their
vectors, centred near the mean, with one matrix product per batch; the
products are whole numbers, so their sums are exact and do not depend on how
the rows are dealt out.  Each distinct vector is whitened once and joined back
to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.common import saved

GRID, OFFSET = 64, 1_000_000
# Whole numbers up to here are exact as doubles.
EXACT = 1 << 53


def on_grid(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``: each entry as ``floor(GRID * entry) + OFFSET``, 64-bit little-endian.

    Vectors that are null, empty, or hold null or non-finite entries are left out.
    """
    source = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("v")).where("size(v) > 0 AND NOT exists(v, c -> c IS NULL)")
    kind = source.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            entries = column.flatten().to_numpy(zero_copy_only=False)
            stops = np.cumsum(column.value_lengths().to_numpy()) if len(column) else np.zeros(0, int)
            starts = np.r_[0, stops[:-1]].astype(int)
            fine = np.logical_and.reduceat(np.isfinite(entries), starts) if len(column) else np.zeros(0, bool)
            x = np.floor(GRID * np.where(np.isfinite(entries), entries, 0)).astype("<i8") + OFFSET
            keep = np.flatnonzero(fine)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep)), pa.array([x[starts[i]:stops[i]].tobytes() for i in keep], pa.binary())], ["vec_id", "x"])

    return source.mapInArrow(run, f"vec_id {kind}, x binary")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _summed(distinct: DataFrame, part, size: int) -> np.ndarray:
    """Sum the float64 rows that ``part`` makes of each batch, whole numbers all; ``size`` rows come to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(_matrix(batch), batch.column("w").to_numpy().astype(float))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        rows = np.stack(table["row"].to_pylist()).sum(axis=0)
        return pa.table({"i": table["i"].slice(0, 1), "row": pa.array([rows])})

    found = distinct.mapInArrow(run, "i bigint, row array<double>").groupBy("i").applyInArrow(add, "i bigint, row array<double>").collect()
    return np.array([r.row for r in sorted(found)])[:size]


def whiten(vectors: DataFrame, components: int = 16, weighted: bool = False, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` per row and component.

    ``weighted`` fits on every row; by default copies count once.  Components
    are numbered by falling variance; those without variance are left out, so
    a single distinct vector has none.  Vectors of another length than the most
    frequent one are left out.  ``deviation`` is the squared distance from the
    mean in grid steps times n, as a whole number.  ``identity_error`` tells how
    far the covariance of the result is from the identity.
    """
    rows = saved(on_grid(vectors, vector), "whitening-grid")
    lengths = rows.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.octet_length("x") == lengths.bytes)
    distinct = saved(rows.groupBy("x").agg((F.count(F.lit(1)) if weighted else F.lit(1).cast("bigint")).alias("w")), "whitening-distinct")
    first = np.frombuffer(distinct.select("x").first().x, "<i8")

    # Sums relative to some vector stay small and therefore exact.
    sums = _summed(distinct, lambda x, w: np.vstack([w @ (x - first), np.full(x.shape[1], w.sum())]), 2)
    n, offsets = int(sums[1][0]), sums[0]
    centre = first + np.rint(offsets / n).astype(np.int64)
    products = _summed(distinct, lambda x, w: (x - centre).T.astype(float) @ ((x - centre) * w[:, None]), len(first))
    if np.abs(products).max() >= EXACT:
        raise ValueError("vectors too far apart for exact sums")
    off_centre = offsets - n * (centre - first)
    covariance = (products - np.outer(off_centre, off_centre) / n) / n
    values, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * max(values.max(), 1e-300)]
    if not order:
        return vectors.sparkSession.createDataFrame([], schema)
    scale, explained = axes[:, order] / np.sqrt(values[order]), (values[order] / np.trace(covariance)).tolist()
    whole_sums = [n * int(c) + int(o) for c, o in zip(centre, off_centre)]
    small = n * int(np.abs(products.diagonal()).sum() + 1) * n < 1 << 62

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                # Exact in 64 bits unless n is very large; then with Python's whole numbers.
                apart = n * (x if small else x.astype(object)) - np.array(whole_sums, np.int64 if small else object)
                deviation = [int(d) for d in (apart * apart).sum(axis=1)]
                white = ((x - centre) - off_centre / n) @ scale
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("w"), pa.array(deviation, pa.int64()), pa.array(list(white))], ["x", "w", "deviation", "white"])

    white = saved(distinct.mapInArrow(project, "x binary, w bigint, deviation bigint, white array<double>"), "whitening-result")
    error = _identity_error(white, len(order), n)
    per_component = F.inline(F.transform("white", lambda v, i: F.struct(
        (i + 1).cast("int").alias("component"), v.alias("whitened"), F.get(F.array(*map(F.lit, explained)), i).alias("explained"))))
    joined = rows.join(white, "x")
    return joined.select("vec_id", "deviation", per_component).select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def _identity_error(white: DataFrame, k: int, n: int) -> float:
    """Largest absolute entry of the result's covariance minus the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y, w = batch.column("white").flatten().to_numpy().reshape(-1, k), batch.column("w").to_numpy()
                sums = np.concatenate([(y.T @ (y * w[:, None])).reshape(-1), w @ y])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["i", "s"])

    found = white.select("white", "w").mapInArrow(run, "i bigint, s double").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").toPandas()["s"].to_numpy() / n
    mean = found[k * k:]
    return float(np.abs(found[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())
