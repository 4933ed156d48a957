"""Stores for features, k-modes models and category dictionaries.

* Feature store: a folder per table (Parquet by default, CSV with header on
  request).  Each save writes a new version into it, and readers get the latest
  complete one, so a save replaces the table without deleting what others read.
* Model store: one Parquet dataset of centroid rows; each save appends a new
  ``model_version`` (``yyyyMMddTHHmmss``) and never rewrites older ones.  The
  latest model is the largest version text.
* Encoder store: dictionaries ``(coluna, valor, codigo, tipo_original, metodo)``,
  kept like feature tables.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.session import names_in, path_exists
from segmenta.sources import schemas
from segmenta.sources.tables import conform


TABLE_VERSION = re.compile(r"\d{8}T\d{12}")


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of the table at ``path``, oldest first.

    A folder with other content was not made by this store and is refused.
    """
    names = names_in(spark, path)
    if foreign := [n for n in names if not TABLE_VERSION.fullmatch(n)]:
        raise ValueError(f"{path} is not a feature store: it holds {foreign[0]}")
    return [n for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def save_features(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save ``df`` as the present version of the table at ``path``; returns the version's own folder."""
    table_versions(df.sparkSession, path)
    folder = f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.format(fmt).option("header", True).save(folder)
    return folder


def load_features(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the present version of a table; CSV is read as text unless a schema is given."""
    versions = table_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no saved table at {path}")
    path = f"{path}/{versions[-1]}"
    if fmt == "csv":
        reader = spark.read.option("header", True)
        return (reader.schema(schema) if schema is not None else reader).csv(path)
    return spark.read.format(fmt).load(path)


def new_version(at: datetime | None = None) -> str:
    at = at or datetime.now(timezone.utc)
    return at.strftime("%Y%m%dT%H%M%S")


class ModelStore:
    """Versioned centroid table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            raise FileNotFoundError(f"no model store at {self.path}")
        return conform(self.spark.read.option("mergeSchema", True).parquet(self.path), schemas.CENTROIDS, required=["model_version", "cluster", *schemas.FEATURES])

    def versions(self) -> list[str]:
        rows = self.read().select("model_version").distinct().collect()
        return sorted(r[0] for r in rows)

    def latest_version(self) -> str:
        row = self.read().agg(F.max("model_version").alias("v")).first()
        if row is None or row["v"] is None:
            raise LookupError(f"the model store at {self.path} holds no model")
        return row["v"]

    def load(self, version: str | None = None) -> DataFrame:
        """Centroid rows of ``version`` (default the latest); fails when the store is empty."""
        version = version or self.latest_version()
        df = self.read().where(F.col("model_version") == F.lit(version))
        return df

    def centroids(self, version: str | None = None) -> tuple[str, list[tuple[int, tuple[str, ...]]]]:
        """``(version, [(cluster, feature values), ...])`` sorted by cluster: model-sized, on the driver."""
        version = version or self.latest_version()
        rows = self.load(version).select("cluster", *schemas.FEATURES).collect()
        if not rows:
            raise LookupError(f"model version {version} has no centroids")
        by_cluster = {}
        for r in rows:
            by_cluster.setdefault(int(r["cluster"]), tuple(r[f] for f in schemas.FEATURES))
        return version, sorted(by_cluster.items())

    def save(
        self,
        centroids: list[tuple[int, tuple[str, ...]]],
        params: dict,
        version: str | None = None,
        trained_at: datetime | None = None,
    ) -> str:
        """Append a model version with its parameters; older versions are untouched.

        A given version must be new.  Without one, the time of training names it,
        moved on by whole seconds while that name is taken.
        """
        trained_at = trained_at or datetime.now(timezone.utc).replace(tzinfo=None)
        taken = set(self.versions()) if path_exists(self.spark, self.path) else set()
        if version in taken:
            raise ValueError(f"model version {version} exists already")
        named = trained_at
        while version is None or version in taken:
            version, named = new_version(named), named + timedelta(seconds=1)
        rows = [
            (version, trained_at.strftime("%Y-%m-%d %H:%M:%S"), int(c), *vals,
             int(params.get("n_clusters", len(centroids))), str(params.get("init", "")),
             int(params.get("n_init", 1)), int(params.get("max_iter", 0)), int(params.get("random_state", 0)),
             params.get("cost"))
            for c, vals in centroids
        ]
        ddl = ", ".join(
            ["model_version string", "trained_at string", "cluster int"]
            + [f"{f} string" for f in schemas.FEATURES]
            + ["n_clusters int", "init string", "n_init int", "max_iter int", "random_state int", "custo bigint"]
        )
        df = self.spark.createDataFrame(rows, ddl).withColumn("trained_at", F.col("trained_at").cast("timestamp_ntz"))
        df.select(*[f.name for f in schemas.CENTROIDS.fields]).coalesce(1).write.mode("append").parquet(self.path)
        return version
