"""Streaming scoring of JSON feature requests, and the hourly cluster monitor.

Pipeline (Structured Streaming, restart-safe):

1. ``readStream`` of the request table with its declared schema.
2. Payloads are parsed JVM-side with the variant type (``try_parse_json``).
   Malformed or null payloads go to a quarantine table through a file sink,
   which is exactly-once by itself.
3. Well-formed requests are scored (nearest centroid, centroids as literals)
   row by row, without state, and appended to the result table through a file
   sink.  However late a request comes, it is scored.
4. Readers keep the earliest row of each request id, so a resent or copied
   request counts once, and derive the counts per hour from those rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmenta.operators.kmodes import assign
from segmenta.session import path_exists
from segmenta.sources.schemas import FEATURES, SCORING_REQUESTS
from segmenta.sources.stores import save_features

RESULT_SCHEMA = "request_id bigint, received_at timestamp_ntz, cluster int, model_version string, hora timestamp_ntz"


def parse_requests(df: DataFrame) -> DataFrame:
    """Add ``bem_formado`` and the ten features (text values only; anything else is null)."""
    v = F.try_parse_json(F.col("payload"))
    data = F.variant_get(v, "$.data", "variant")
    well_formed = F.coalesce(F.startswith(F.schema_of_variant(data), F.lit("OBJECT")), F.lit(False))
    feats = {}
    for f in FEATURES:
        item = F.variant_get(v, f"$.data.{f}", "variant")
        feats[f] = F.when(F.schema_of_variant(item) == F.lit("STRING"), F.variant_get(item, "$", "string"))
    return df.withColumn("bem_formado", well_formed).withColumns(feats)


def score_parsed(parsed: DataFrame, centroids, version: str) -> DataFrame:
    """Cluster of each parsed request; a missing, null or unknown value matches no centroid."""
    return assign(parsed, centroids).drop("distancia").withColumns({
        "model_version": F.lit(version),
        "hora": F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz"),
    })


def score_requests_batch(requests: DataFrame, centroids, version: str) -> DataFrame:
    """Batch equivalent: one row per well-formed request id, from its earliest ``received_at``."""
    parsed = parse_requests(requests).where("bem_formado")
    first = parsed.groupBy("request_id").agg(F.min(F.struct("received_at", *FEATURES)).alias("r")).select(
        "request_id", "r.*")
    return score_parsed(first, centroids, version).select("request_id", "received_at", "cluster", "model_version")


def hourly_counts(results: DataFrame) -> DataFrame:
    """Requests per (hour, cluster)."""
    hora = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
    return results.groupBy(hora.alias("hora"), "cluster").agg(F.count(F.lit(1)).alias("pedidos"))


def source_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def table_stream(spark: SparkSession, source: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """A Parquet table as a stream: a folder whose files arrive one after the other, or a single file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if source_is_file(spark, source):
        # A single table file: stream its folder, restricted to that file name.
        reader, source = reader.option("pathGlobFilter", os.path.basename(source)), os.path.dirname(source)
    return reader.parquet(source)


def run_request_stream(spark: SparkSession, source: str, centroids, version: str, out_dir: str,
                       max_files: int = 1) -> dict:
    """Run the scoring stream over ``source`` until no data is left (``availableNow``).

    Writes ``results`` (one row per well-formed request) and ``quarantine``
    under ``out_dir``; checkpoints live in ``out_dir/_checkpoints``.  Running
    again resumes from the checkpoint.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("results", "quarantine", "hours", "_checkpoints")}
    stream = table_stream(spark, source, SCORING_REQUESTS, max_files)
    parsed = parse_requests(stream)
    quarantine = (
        parsed.where(~F.col("bem_formado")).select("request_id", "received_at", "canal", "payload")
        .writeStream.format("parquet").option("checkpointLocation", os.path.join(paths["_checkpoints"], "quarantine"))
        .trigger(availableNow=True).start(paths["quarantine"])
    )
    scored = score_parsed(parsed.where("bem_formado"), centroids, version).select(
        "request_id", "received_at", "cluster", "model_version", "hora")
    scoring = (
        scored.writeStream.format("parquet").option("checkpointLocation", os.path.join(paths["_checkpoints"], "results"))
        .trigger(availableNow=True).start(paths["results"])
    )
    quarantine.awaitTermination()
    scoring.awaitTermination()
    return paths


def request_results(spark: SparkSession, paths: dict) -> DataFrame:
    """One row per request: the earliest row of all batches."""
    if not path_exists(spark, paths["results"]):
        return spark.createDataFrame([], RESULT_SCHEMA).drop("hora")
    first = F.min(F.struct("received_at", "cluster", "model_version")).alias("r")
    return (spark.read.schema(RESULT_SCHEMA).parquet(paths["results"]).groupBy("request_id").agg(first)
            .select("request_id", "r.received_at", "r.cluster", "r.model_version"))


def hourly_results(spark: SparkSession, paths: dict) -> DataFrame:
    """Bring the table of requests per (hour, cluster) up to date and return it; each request id counts once.

    Resent requests can change any earlier hour, so the small table is replaced as a whole.
    """
    return spark.read.parquet(save_features(hourly_counts(request_results(spark, paths)), paths["hours"]))
