import random

from pyspark.sql import functions as F

from segmenta.operators import kmodes

FEATS = ("f0", "f1", "f2", "f3")


def _planted(spark, n=300, seed=7):
    rng = random.Random(seed)
    centers = [("a", "a", "a", "a"), ("b", "b", "b", "b"), ("c", "c", "c", "c")]
    rows = []
    for i in range(n):
        c = list(centers[i % 3])
        j = rng.randrange(4)
        if rng.random() < 0.3:
            c[j] = rng.choice("xyz")
        rows.append(tuple(c))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FEATS)), centers


def test_assign_ties_go_to_lowest_cluster(spark):
    df = spark.createDataFrame([("a", "b", "c")], "f0 string, f1 string, f2 string")
    cents = [(0, ("x", "y", "z")), (1, ("a", "y", "c")), (2, ("a", "b", "z"))]
    got = kmodes.assign(df, cents, ("f0", "f1", "f2")).first()
    assert (got["cluster"], got["distancia"]) == (1, 1)


def test_null_and_unseen_values_mismatch(spark):
    df = spark.createDataFrame([(None, "q")], "f0 string, f1 string")
    got = kmodes.assign(df, [(0, ("a", "b"))], ("f0", "f1")).first()
    assert got["distancia"] == 2


def test_fit_recovers_planted_clusters_and_cost_never_rises(spark):
    df, centers = _planted(spark)
    pats = kmodes.checkpointed_patterns(df, FEATS)
    fit = kmodes.fit(pats, kmodes.init_cao(pats, 3, FEATS), 20, FEATS)
    assert sorted(v for _, v in fit.centroids) == sorted(centers)
    assert all(b <= a for a, b in zip(fit.costs, fit.costs[1:]))
    assert sum(fit.sizes.values()) == df.count()


def test_results_do_not_depend_on_partitioning(spark):
    df, _ = _planted(spark, seed=11)
    results = []
    for parts in (1, 7):
        pats = kmodes.checkpointed_patterns(df.repartition(parts), FEATS)
        results.append((kmodes.init_cao(pats, 3, FEATS), kmodes.init_huang(pats, 3, 5, FEATS)))
    assert results[0] == results[1]


def test_huang_seeds_are_distinct_real_patterns(spark):
    df, _ = _planted(spark, seed=3)
    pats = kmodes.checkpointed_patterns(df, FEATS)
    seeds = kmodes.init_huang(pats, 5, 42, FEATS)
    real = {tuple(r[f] for f in FEATS) for r in pats.collect()}
    assert len(seeds) == 5 and len({v for _, v in seeds}) == 5 and all(v in real for _, v in seeds)


def test_restarts_keep_k_clusters_and_consistent_cost(spark):
    df, _ = _planted(spark, seed=5)
    pats = kmodes.checkpointed_patterns(df, FEATS)
    best, runs = kmodes.fit_restarts(pats, 4, n_init=2, max_iter=20, seed=42, init="Huang", features=FEATS)
    assert best.cost == min(r.cost for r in runs)
    labelled = kmodes.assign(df, best.centroids, FEATS)
    assert labelled.select("cluster").distinct().count() == 4
    assert labelled.agg(F.sum("distancia")).first()[0] == best.cost


def test_runs_fitted_together_equal_runs_fitted_alone(spark):
    df, _ = _planted(spark, n=240, seed=5)
    pats = kmodes.checkpointed_patterns(df, FEATS)
    inits = [kmodes.init_huang(pats, 4, s, FEATS) for s in (1, 2, 3)] + [kmodes.init_cao(pats, 3, FEATS)]
    together = kmodes.fit_many(pats, inits, 20, FEATS, empty="reseed")
    alone = [kmodes.fit_many(pats, [i], 20, FEATS, empty="reseed")[0] for i in inits]
    assert together == alone
    best, runs = kmodes.fit_restarts(pats, 3, n_init=3, max_iter=20, features=FEATS)
    assert best == min(runs, key=lambda r: r.cost) and len(runs) == 3
