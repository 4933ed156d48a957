import os
import tempfile

from segmenta.sources.stores import ModelStore
from segmenta.streaming import scoring


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001):
    store = ModelStore(spark, os.path.join(sf001, "segment_centroids.parquet"))
    version, centroids = store.centroids()
    source = os.path.join(sf001, "scoring_requests.parquet")
    out = tempfile.mkdtemp(prefix="stream-")
    paths = scoring.run_request_stream(spark, source, centroids, version, out)
    batch = scoring.score_requests_batch(spark.read.parquet(source), centroids, version)
    assert _rows(scoring.request_results(spark, paths)) == _rows(batch)
    assert _rows(scoring.hourly_results(spark, paths)) == _rows(scoring.hourly_counts(batch))
    again = scoring.run_request_stream(spark, source, centroids, version, out)
    assert _rows(scoring.request_results(spark, again)) == _rows(batch)
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    parsed = scoring.parse_requests(spark.read.parquet(source))
    assert quarantined == parsed.where("not bem_formado").count()


def test_parse_requests_types(spark):
    # Made-up request bodies: good, wrong-shaped, malformed, null, and non-text feature values.
    rows = [(1, '{"data": {"faixa_valor": "alto", "regiao": 3, "extra": "x"}}'), (2, '{"data": 5}'),
            (3, "{not json"), (4, None), (5, '{"data": {"faixa_valor": null}}')]
    df = spark.createDataFrame(rows, "request_id bigint, payload string")
    got = {r["request_id"]: r for r in scoring.parse_requests(df).collect()}
    assert [got[i]["bem_formado"] for i in range(1, 6)] == [True, False, False, False, True]
    assert got[1]["faixa_valor"] == "alto" and got[1]["regiao"] is None and got[5]["faixa_valor"] is None


def _payload(values):
    import json
    return json.dumps({"data": dict(zip(scoring.FEATURES, values))})


def _write_requests(folder, name, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq
    table = pa.table({
        "request_id": pa.array([r[0] for r in rows], pa.int64()),
        "received_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
        "canal": pa.array(["api"] * len(rows), pa.string()),
        "payload": pa.array([r[2] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_stream_over_arriving_files_equals_batch(spark, sf001):
    from datetime import datetime as dt
    store = ModelStore(spark, os.path.join(sf001, "segment_centroids.parquet"))
    version, centroids = store.centroids()
    a, b = _payload(centroids[0][1]), _payload(centroids[1][1])
    # Made-up requests arriving in three files: request 1 gets an earlier copy with another
    # payload (new hour and cluster), then a still earlier copy; request 2 is resent later.
    files = [
        [(1, dt(2024, 12, 2, 10, 1), a), (2, dt(2024, 12, 2, 10, 30), a), (3, dt(2024, 12, 2, 11, 0), "{bad")],
        [(1, dt(2024, 12, 2, 9, 59), b), (2, dt(2024, 12, 2, 10, 35), b), (4, dt(2024, 12, 2, 11, 10), b)],
        [(1, dt(2024, 12, 2, 9, 58), b), (5, dt(2024, 12, 2, 12, 0), a)],
    ]
    source, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="stream-")
    seen = []
    for i, rows in enumerate(files):
        _write_requests(source, f"part-{i}.parquet", rows)
        seen += rows
        paths = scoring.run_request_stream(spark, source, centroids, version, out)
        batch = scoring.score_requests_batch(spark.read.parquet(source), centroids, version)
        assert _rows(scoring.request_results(spark, paths)) == _rows(batch)
        assert _rows(scoring.hourly_results(spark, paths)) == _rows(scoring.hourly_counts(batch))
    final = {r["request_id"]: r for r in scoring.request_results(spark, paths).collect()}
    assert sorted(final) == [1, 2, 4, 5] and final[1]["received_at"] == dt(2024, 12, 2, 9, 58)
    assert final[1]["cluster"] == final[4]["cluster"] and final[2]["cluster"] == final[5]["cluster"]


def test_late_and_resent_requests_count_once(spark, sf001):
    from datetime import datetime as dt
    store = ModelStore(spark, os.path.join(sf001, "segment_centroids.parquet"))
    version, centroids = store.centroids()
    body = _payload(centroids[0][1])
    # Made-up requests: 3 arrives 19 days late, and 1 is resent 19 days after its first copy.
    files = [[(1, dt(2024, 12, 1, 8), body)], [(2, dt(2024, 12, 20, 8), body)],
             [(3, dt(2024, 12, 1, 8, 5), body), (1, dt(2024, 12, 20, 9), body)]]
    source, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(files):
        _write_requests(source, f"part-{i}.parquet", rows)
        paths = scoring.run_request_stream(spark, source, centroids, version, out)
    assert [r["request_id"] for r in scoring.request_results(spark, paths).orderBy("request_id").collect()] == [1, 2, 3]
    cluster = centroids[0][0]
    assert _rows(scoring.hourly_results(spark, paths)) == [(dt(2024, 12, 1, 8), cluster, 2), (dt(2024, 12, 20, 8), cluster, 1)]
