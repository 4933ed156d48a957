import itertools
import math
import random

import numpy as np

from segmenta.operators import drift, metrics


def _brute_silhouette(codes, labels):
    n = len(codes)
    x = np.array(codes, dtype=float)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    labs = sorted(set(labels))
    lab = np.array(labels)
    s = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in labs if c != lab[i])
        m = max(a, b)
        s.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(s))


def test_silhouette_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), rng.choice("pq"), rng.choice("wxyz"), rng.randrange(3)) for _ in range(80)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "f0 string, f1 string, f2 string, cluster int")
    got = metrics.silhouette(df, ["f0", "f1", "f2"]).first()
    codes = [[sorted(set(r[i] for r in rows)).index(r[i]) for i in range(3)] for r in rows]
    assert math.isclose(got["silhouette"], _brute_silhouette(codes, [r[3] for r in rows]), abs_tol=1e-9)
    sample = metrics.silhouette_sample(df, ["f0", "f1", "f2"], m=1000).first()
    assert math.isclose(sample["silhouette_estimada"], got["silhouette"], abs_tol=1e-9)


def test_silhouette_column_program_matches_packed(spark, monkeypatch):
    rng = random.Random(7)
    # Made-up rows with a wide feature (12 values) and sparse cluster ids.
    rows = [(rng.choice("abcdefghijkl"), rng.choice("pq"), rng.choice([None, "u", "v"]), rng.choice([3, 8, 40]))
            for _ in range(60)]
    df = spark.createDataFrame(rows, "f0 string, f1 string, f2 string, cluster int")
    packed = metrics.silhouette(df, ["f0", "f1", "f2"]).first()["silhouette"]
    monkeypatch.setattr(metrics._Layout, "fits", lambda self: False)
    columns = metrics.silhouette(df, ["f0", "f1", "f2"]).first()["silhouette"]
    levels = [sorted(set("UNKNOWN" if r[i] is None else r[i] for r in rows)) for i in range(3)]
    codes = [[levels[i].index("UNKNOWN" if r[i] is None else r[i]) for i in range(3)] for r in rows]
    expected = _brute_silhouette(codes, [r[3] for r in rows])
    assert math.isclose(packed, expected, abs_tol=1e-9) and math.isclose(columns, expected, abs_tol=1e-9)


def test_distances_to_clusters_take_a_row_per_target_and_cluster(spark, monkeypatch):
    monkeypatch.setattr(metrics, "TARGETS", 16)
    monkeypatch.setattr(metrics, "SOURCES", 8)
    rng = np.random.default_rng(5)
    x, cluster, weight = rng.integers(0, 9, (90, 3)), rng.integers(0, 4, 90), rng.integers(1, 5, 90)
    rows = [(int(c), *map(int, p), int(w)) for c, p, w in zip(cluster, x, weight)]
    columns = "_ci int, x0 int, x1 int, x2 int"
    got = metrics.distance_sums(spark.createDataFrame(rows, f"{columns}, w bigint"), spark.createDataFrame(rows, f"{columns}, tw bigint"),
                                metrics._Layout([9, 9, 9]), 4).collect()
    assert len(got) == 90 * 4
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    want = [(d[i, cluster == c] @ weight[cluster == c]) for i in range(90) for c in range(4)]
    np.testing.assert_allclose(sorted(r["S"] for r in got), sorted(want))


def test_number_of_distance_sums_does_not_grow_with_partitions_of_sources(spark, monkeypatch):
    monkeypatch.setattr(metrics, "TARGETS", 8)
    monkeypatch.setattr(metrics, "SOURCES", 8)
    monkeypatch.setattr(metrics, "SOURCE_TILES", 2)
    rows = [(i % 3, i // 10, i % 10, 1) for i in range(90)]
    columns = "_ci int, x0 int, x1 int"
    got = metrics.distance_sums(spark.createDataFrame(rows, f"{columns}, w bigint"), spark.createDataFrame(rows, f"{columns}, tw bigint"),
                                metrics._Layout([9, 10]), 3).collect()
    want = [sum(math.hypot(a - x, b - y) for k, x, y, _ in rows if k == c) for _, a, b, _ in rows for c in range(3)]
    np.testing.assert_allclose(sorted(r["S"] for r in got), sorted(want))


def test_silhouette_fixture_and_single_cluster(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1)], "f string, cluster int")
    assert math.isclose(metrics.silhouette(df, ["f"]).first()["silhouette"], 7 / 15)
    one = spark.createDataFrame([("a", 0), ("b", 0)], "f string, cluster int")
    assert metrics.silhouette(one, ["f"]).first()["silhouette"] is None


def test_ari_and_consistency(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 2)], "a int, b int")
    assert math.isclose(metrics.adjusted_rand(df, "a", "b").first()["ari"], 4 / 7)
    relabel = spark.createDataFrame([(0, 5), (0, 5), (1, 9), (1, 7)], "a int, b int")
    assert math.isclose(metrics.adjusted_rand(relabel, "a", "b").first()["ari"], 4 / 7)
    assert metrics.label_consistency(df, "a", "b").first()["consistencia"] == 75.0


def _brute_d(a, b):
    vals = sorted(set(a) | set(b))
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in vals)


def test_ks_fixtures_and_brute_force(spark):
    def frame(vals):
        return spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = drift.ks_drift(frame([1, 2, 3, 4]), frame([5, 6, 7, 8]), "v").first()
    assert (r["d"], r["drift"]) == (1.0, True) and math.isclose(r["p_valor"], 2 / 70)
    r = drift.ks_drift(frame([1, 2, 3, 4]), frame([3, 4, 5, 6]), "v").first()
    assert r["d"] == 0.5 and math.isclose(r["p_valor"], 54 / 70) and r["drift"] is False
    rng = random.Random(2)
    a = [rng.randrange(40) for _ in range(300)]
    b = [rng.randrange(45) for _ in range(250)]
    d, n, m = drift.ks_statistic(frame(a), frame(b), "v", ranges=8)
    assert (n, m) == (300, 250) and math.isclose(d, _brute_d(a, b))


def test_exact_pvalue_by_enumeration():
    n, m = 3, 4
    pooled = list(range(n + m))
    for d_obs in (0.25, 0.5, 0.75, 1.0):
        hits = total = 0
        for xs in itertools.combinations(pooled, n):
            ys = [v for v in pooled if v not in xs]
            total += 1
            hits += _brute_d(list(xs), ys) >= d_obs - 1e-12
        assert math.isclose(drift.exact_pvalue(d_obs, n, m), hits / total, abs_tol=1e-12)
