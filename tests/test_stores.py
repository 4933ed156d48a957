import os
import tempfile

import pytest

from segmenta import jobs
from segmenta.operators import kmodes
from segmenta.plans import train
from segmenta.sources import stores
from segmenta.sources.schemas import FEATURES
from segmenta.sources.stores import ModelStore


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_quick_saves_get_versions_of_their_own(spark):
    store = ModelStore(spark, os.path.join(tempfile.mkdtemp(prefix="models-"), "centroids"))
    first, second = ([(0, tuple(f"{name}-{f}" for f in FEATURES))] for name in "ab")
    versions = [store.save(first, {}), store.save(second, {})]
    assert versions == store.versions() and store.centroids() == (versions[1], second)
    assert store.centroids(versions[0]) == (versions[0], first)
    with pytest.raises(ValueError):
        store.save(first, {}, version=versions[0])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_second_save_replaces_the_table(spark, fmt):
    path = os.path.join(tempfile.mkdtemp(prefix="features-"), "view")
    schema = "contrato string, valor double, n bigint"
    first, second = [("1", 1.5, 2), (None, None, None)], [("2", 0.1, None), ("2", 0.1, None), ("3", -0.0, 1)]
    old = stores.save_features(spark.createDataFrame(first, schema), path, fmt)
    stores.save_features(spark.createDataFrame(second, schema), path, fmt)
    found = stores.load_features(spark, path, fmt, schema=spark.createDataFrame([], schema).schema if fmt == "csv" else None)
    assert rows_of(found) == sorted(second, key=str) and dict(found.dtypes) == {"contrato": "string", "valor": "double", "n": "bigint"}
    assert os.path.exists(old)  # a job that still reads the earlier version is not cut off


def test_an_unfinished_save_is_not_read_and_foreign_folders_are_refused(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="features-"), "view")
    with pytest.raises(FileNotFoundError):
        stores.load_features(spark, path)
    stores.save_features(spark.range(3), path)
    os.makedirs(os.path.join(path, "99990101T000000000000"))
    assert stores.load_features(spark, path).count() == 3
    other = os.path.join(tempfile.mkdtemp(prefix="other-"), "table")
    spark.range(2).write.parquet(other)
    with pytest.raises(ValueError):
        stores.save_features(spark.range(3), other)
    assert spark.read.parquet(other).count() == 2


def test_the_fit_cost_is_saved_with_the_model(spark):
    # Two groups of made-up feature rows, three of them one feature away from their group.
    rows = [("a",) * 10] * 5 + [("b",) * 10] * 4 + [("a",) * 9 + ("x",)] * 2 + [("b",) * 9 + ("y",)]
    features = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FEATURES))
    store = ModelStore(spark, os.path.join(tempfile.mkdtemp(prefix="models-"), "centroids"))
    result = train.train_segments(features, store, k=2, n_init=3)
    labelled = kmodes.assign(features, store.centroids()[1])
    distances = sum(r["distancia"] for r in labelled.collect())
    assert distances == 3 and {r["custo"] for r in store.load(result.version).collect()} == {3}


def test_batch_scoring_loads_the_saved_dictionary(spark, sf001, monkeypatch):
    wanted = rows_of(jobs.batch_score(spark, sf001))
    monkeypatch.setattr(jobs.encoding, "fit_encoder", lambda *_: pytest.fail("fitted again"))
    assert rows_of(jobs.batch_score(spark, sf001)) == wanted and wanted


def test_feature_table_and_customer_view_can_be_saved_again(spark, sf001):
    first = rows_of(jobs.feature_store_roundtrip(spark, sf001))
    assert rows_of(jobs.feature_store_roundtrip(spark, sf001)) == first
    jobs.customer_view_x(spark, sf001)
    view = jobs.customer_view_x(spark, sf001)
    saved = stores.load_features(spark, jobs._folder_output(spark, sf001, "customer_view_x"))
    assert rows_of(saved) == rows_of(view) and view.count() == len(first)
