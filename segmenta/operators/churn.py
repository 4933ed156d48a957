"""Churn models on monthly contract snapshots.

One row per contract that is active in a month; the outcome is whether it is
cancelled within the next three months.  Every segment has its own logistic
regression.  They are fitted together: each segment's predictors take columns
of their own in a sparse vector, so that one distributed fit finds the
coefficients of all segments, and no segment's rows are gathered in one place.
Segments with too few rows, or a single outcome, use a model of all rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.expr import as_of_lit, clip
from segmenta.operators.segments_over_time import HORIZON_MONTHS, month_index
from segmenta.session import path_exists

LEAST_ROWS = 100
PREDICTORS = (
    "um", "pedido", "atraso", "atraso_alto", "atrasos_recentes", "queda_consumo", "queda_forte", "sem_consumo",
    "idade", "novo", "alta_preco", "reclamacoes", "atendimentos",
)
MINIMUM = {"auc": 0.7, "precisao": 0.6, "recall": 0.6}


def behaviour(segments: DataFrame, month: str) -> DataFrame:
    """Predictors of every contract that is active in ``month``, from that month and earlier ones only.

    Unknown values count as the usual case, and all predictors lie between -1 and about 3.
    """
    at = month_index(as_of_lit(month))
    months = Window.partitionBy("contrato").orderBy("_mes")
    before, recent = months.rangeBetween(-HORIZON_MONTHS, -1), months.rangeBetween(1 - HORIZON_MONTHS, 0)

    def number(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    late = F.coalesce("faturas_atraso", F.lit(0))
    usage = F.coalesce(F.try_divide("consumo_gb", F.avg("consumo_gb").over(before)), F.lit(1.0))
    price = F.coalesce(F.try_divide("valor_contrato", F.avg("valor_contrato").over(before)), F.lit(1.0))
    tenure = F.coalesce("aging_meses", F.lit(24.0))
    predictors = {
        "um": F.lit(1.0),
        "pedido": number(F.col("data_pedido_cancelamento").isNotNull()),
        "atraso": clip(late, 0, 3).cast("double"),
        "atraso_alto": number(late >= 2),
        "atrasos_recentes": clip(F.sum(late).over(recent), 0, 6) / 2,
        "queda_consumo": clip(1 - usage, -0.5, 1.0),
        "queda_forte": number(usage < 0.7),
        "sem_consumo": number(F.col("consumo_gb").isNull()),
        "idade": clip(tenure, 0, 72) / 24,
        "novo": number(tenure < 12),
        "alta_preco": number(price > 1.02),
        "reclamacoes": clip("atendimentos_negativos_recentes", 0, 3).cast("double"),
        "atendimentos": clip("total_atendimentos_recentes", 0, 4) / 2,
    }
    rows = segments.withColumn("_mes", month_index("mes_referencia")).where(
        (F.col("_mes") <= at) & (F.col("_mes") >= at - HORIZON_MONTHS)).withColumns(predictors)
    return rows.where((F.col("_mes") == at) & ~F.col("cancelado")).drop("_mes")


def outcomes(segments: DataFrame, month: str) -> DataFrame:
    """Contracts (``contrato``) that a snapshot of the three months after ``month`` shows as cancelled."""
    ahead = month_index("mes_referencia") - month_index(as_of_lit(month))
    return segments.where(F.col("cancelado") & ahead.between(1, HORIZON_MONTHS)).select("contrato").distinct()


def training_rows(segments: DataFrame, month: str, seed: int = 42) -> DataFrame:
    """``contrato``, ``cluster``, the predictors, ``saiu`` and ``particao`` (a random fifth of the contracts is ``teste``)."""
    left = outcomes(segments, month).withColumn("_saiu", F.lit(1))
    held_out = F.pmod(F.xxhash64(F.lit(seed), "contrato"), F.lit(5)) == 0
    return behaviour(segments, month).join(left, "contrato", "left").select(
        "contrato", "cluster", *PREDICTORS, F.coalesce("_saiu", F.lit(0)).alias("saiu"),
        F.when(held_out, "teste").otherwise("treino").alias("particao"))


def _regression(features: str, name: str) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol="saiu", regParam=1e-4, standardization=False, maxIter=60,
                              rawPredictionCol=f"{name}_raw", probabilityCol=name, predictionCol=f"{name}_class")


class ChurnModels:
    """A fitted set: one model per segment, and one of all rows for the others."""

    def __init__(self, pooled: PipelineModel, segments: PipelineModel | None, own: list[int], month: str) -> None:
        self.pooled, self.segments, self.own, self.month = pooled, segments, own, month

    @classmethod
    def fit(cls, rows: DataFrame, month: str) -> ChurnModels:
        """Fit on the rows of :func:`training_rows` that are not held out.

        With a single outcome in all of them the models predict that outcome.
        """
        train = rows.where("particao = 'treino'")
        sizes = train.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("saiu").alias("left")).collect()
        if not sizes:
            raise ValueError(f"no active contract to learn from in {month}")
        own = sorted(r.cluster for r in sizes if r.n >= LEAST_ROWS and 0 < r.left < r.n)
        assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="_x")
        pooled = Pipeline(stages=[assembler, _regression("_x", "_pooled")]).fit(train)
        segments = None
        if own:
            segments = Pipeline(stages=[
                assembler, OneHotEncoder(inputCol="cluster", outputCol="_segment", dropLast=False, handleInvalid="keep"),
                Interaction(inputCols=["_segment", "_x"], outputCol="_by_segment"), _regression("_by_segment", "_own"),
            ]).fit(train.where(F.col("cluster").isin(own)))
        return cls(pooled, segments, own, month)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probabilidade`` of leaving within three months; everything else stays."""
        def chance(name: str) -> Column:
            return F.get(vector_to_array(name), F.lit(1))

        scored = self.pooled.transform(rows).withColumn("_p", F.coalesce(chance("_pooled"), F.lit(0.0))).select(*rows.columns, "_p")
        if self.segments:
            scored = self.segments.transform(scored).withColumn(
                "_p", F.when(F.col("cluster").isin(self.own), chance("_own")).otherwise(F.col("_p")))
        return scored.select(*rows.columns, F.col("_p").alias("probabilidade"))


class ChurnModelStore:
    """Fitted sets in a folder, one subfolder per version; a set is never changed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.catalogue = f"{path}/versions"

    def save(self, models: ChurnModels) -> str:
        """Save under a new version, which is listed only once everything is written."""
        version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        models.pooled.write().save(f"{self.path}/{version}/pooled")
        if models.segments:
            models.segments.write().save(f"{self.path}/{version}/segments")
        row = [(version, models.month, json.dumps(models.own))]
        self.spark.createDataFrame(row, "version string, month string, own string").coalesce(1).write.mode("append").parquet(self.catalogue)
        return version

    def _listed(self) -> DataFrame:
        return self.spark.read.schema("version string, month string, own string").parquet(self.catalogue)

    def load(self, month: str) -> ChurnModels:
        """The latest set that was fitted for ``month``; fails without one."""
        found = None
        if path_exists(self.spark, self.catalogue):
            found = self._listed().where(as_of_lit(month) == F.col("month").cast("timestamp_ntz")).orderBy(F.desc("version")).first()
        if found is None:
            raise LookupError(f"no churn models for {month} at {self.path}")
        own, folder = json.loads(found.own), f"{self.path}/{found.version}"
        segments = PipelineModel.load(f"{folder}/segments") if own else None
        return ChurnModels(PipelineModel.load(f"{folder}/pooled"), segments, own, found.month)


def quality_by_segment(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """AUC, precision and recall per cluster over the held-out rows; ``fraco`` marks clusters below a minimum.

    Rows are counted per probability, rounded to four decimals, so a cluster is
    described by at most 10,001 counts however many rows it has.
    """
    counts = scored.where("particao = 'teste'").groupBy("cluster", F.round("probabilidade", 4).alias("p")).agg(
        F.sum("saiu").alias("pos"), F.sum(1 - F.col("saiu")).alias("neg"))
    lower = Window.partitionBy("cluster").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0)) + F.col("neg") / 2)
    chosen = F.col("p") >= threshold
    hits = F.sum(F.when(chosen, F.col("pos")).otherwise(0))
    measured = ranked.groupBy("cluster").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("contratos"), F.sum("pos").alias("saidas"),
        F.try_divide(F.sum(F.col("pos") * F.col("below")), F.sum("pos") * F.sum("neg")).alias("auc"),
        F.try_divide(hits, F.sum(F.when(chosen, F.col("pos") + F.col("neg")))).alias("precisao"),
        F.try_divide(hits, F.sum("pos")).alias("recall"))
    weak = [F.coalesce(F.col(name) < least, F.lit(True)) for name, least in MINIMUM.items()]
    return measured.withColumn("fraco", weak[0] | weak[1] | weak[2])


def risk_level(p: Column) -> Column:
    return F.when(p >= 0.7, "ALTO").when(p >= 0.4, "MÉDIO").otherwise("BAIXO")
