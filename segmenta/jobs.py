"""Runnable jobs: one function per query, each taking ``(spark, folder)``.

``folder`` holds the source tables as Parquet (``contracts.parquet``,
``tickets.parquet``, ...).  Each job builds its plan with the library's
operators and returns a DataFrame; jobs that persist results write under the
session's work folder (``spark.checkpoint.dir``).  Parameters keep the
defaults of the original jobs: ``as_of`` 2025-01-01, ten clusters, seed 42.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta import DEFAULT_AS_OF
from segmenta.operators import bands, behaviour, categories, churn, drift, encoding, enrich, history, kmodes, metrics, quality, reports, revenue, segments_over_time, traits
from segmenta.operators.cancellations import cancellation_rollup as _cancellation_rollup
from segmenta.operators.cancellations import flag_cancellations as _flag_cancellations
from segmenta.operators.keys import filter_by_keys as _filter_by_keys
from segmenta.operators.kmodes import assign, cost_by_cluster
from segmenta.operators.personas import attach_persona as _attach_persona
from segmenta.operators.personas import persona_dimension
from segmenta.operators.tickets import classify_tickets as _classify_tickets
from segmenta.operators.tickets import ticket_rollup_m as _ticket_rollup_m
from segmenta.operators.tickets import ticket_rollup_x as _ticket_rollup_x
from segmenta.plans import evaluate, extract, score, setup, train
from segmenta.session import output_path
from segmenta.sources import audit, stores, tables
from segmenta.streaming import alerts
from segmenta.streaming import scoring as streaming
from segmenta.sources.schemas import FEATURES
from segmenta.sources.stores import ModelStore
from segmenta.sources.tables import Sources

LOG = logging.getLogger(__name__)
OLDER_MODEL_VERSION = "20240601T020000"
TRAINING_DICTIONARY = "training_dictionary"


def _src(spark: SparkSession, folder: str) -> Sources:
    return Sources.folder(spark, folder)


def _store(spark: SparkSession, folder: str) -> ModelStore:
    return ModelStore(spark, os.path.join(folder, "segment_centroids.parquet"))


def _folder_output(spark: SparkSession, folder: str, name: str) -> str:
    """Where the results that later runs over the same ``folder`` find again are kept."""
    return output_path(spark, f"{name}-{hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:10]}")


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a new table of this run and read it back."""
    path = output_path(spark, name, unique=True)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Sources ---------------------------------------------------------------

def scan_contracts(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    return tables.scan_contracts(_src(spark, folder), n).select("contrato", "last_update", "valor_contrato", "cidade", "status")


def scan_recent_tickets(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return tables.scan_recent_tickets(_src(spark, folder), as_of, months).select(
        "contrato", "protocolo_atendimento", "tipo", "status", "abertura", "fechamento", "last_update")


def scan_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_cancellations(_src(spark, folder)).select(
        "contrato", "numero_os", "data_solicitacao", "data_cancelamento_contrato",
        "login_que_cancelou", "pessoa_que_cancelou")


def ordered_limit(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return tables.scan_contracts(_src(spark, folder), n).select("contrato", "last_update", "valor_contrato")


def filter_by_keys(spark: SparkSession, folder: str, contratos=None, cpf_cnpj=None) -> DataFrame:
    contracts = tables.scan_contracts(_src(spark, folder))
    return _filter_by_keys(contracts, contratos, cpf_cnpj).select("contrato", "cpf_cnpj")


# Tickets and cancellations -----------------------------------------------

def classify_tickets(spark: SparkSession, folder: str) -> DataFrame:
    tickets = _src(spark, folder).read("tickets")
    return _classify_tickets(tickets).select(
        "contrato", "protocolo_atendimento", "abertura", "negativo", "resolvido", "dias_resolucao")


def ticket_rollup_x(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _ticket_rollup_x(_classify_tickets(tables.scan_recent_tickets(_src(spark, folder), as_of)))


def ticket_rollup_m(spark: SparkSession, folder: str) -> DataFrame:
    return _ticket_rollup_m(tables.with_key(_src(spark, folder).read("tickets")))


def flag_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return _flag_cancellations(_src(spark, folder).read("cancellations")).select(
        "contrato", "numero_os", "data_solicitacao", "data_cancelamento_contrato", "data_execucao",
        "data_critica", "data_remocao", "tem_cancelamento", "tem_solicitacao", "contrato_cancelado")


def cancellation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _cancellation_rollup(_flag_cancellations(tables.scan_cancellations(_src(spark, folder))))


# Extracts ----------------------------------------------------------------

def contract_bands_x(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    contracts = tables.scan_contracts(_src(spark, folder))
    return bands.contract_bands_x(contracts, as_of).select(*bands.CONTRACT_BANDS_X_COLUMNS)


def customer_view_x(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extract job: build the customer view and write it as a table, replacing the previous one."""
    view = extract.customer_view_x(_src(spark, folder), as_of)
    return spark.read.parquet(stores.save_features(view, _folder_output(spark, folder, "customer_view_x")))


def churn_by_band_region(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.churn_by_band_region(extract.customer_view_x(_src(spark, folder), as_of))


def dataset_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.dataset_summary(extract.customer_view_x(_src(spark, folder), as_of))


def training_set_m(spark: SparkSession, folder: str, dedupe_cancellations: bool = False) -> DataFrame:
    """Training extract; the raw training set is saved as a table."""
    return _written(extract.training_set_m(_src(spark, folder), dedupe_cancellations), spark, "training_set_m")


def training_set_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Training extract with one row per contract, saved as a table."""
    return _written(extract.training_set_unique(_src(spark, folder)), spark, "training_set_unique")


def normalize_categories(spark: SparkSession, folder: str, least_rows: int = 50, most: int = 20, kept: str | None = None) -> DataFrame:
    """Cleaning job: standard categories of the contracts, rare ones folded into ``OUTROS``.

    Saves the kept categories per column, and their rows and shares.  With
    ``kept``, the path of such a saved table, its categories are applied.
    """
    rows = _written(categories.standardize(_src(spark, folder).read("contracts").select("contrato", *categories.CONTRACT_CATEGORIES)),
                    spark, "standard_categories")
    chosen = spark.read.parquet(kept) if kept else _written(
        categories.kept_categories(categories.category_counts(rows), least_rows, most), spark, "kept_categories")
    folded = categories.fold_rare(rows, chosen)
    _written(categories.category_counts(folded), spark, "category_shares")
    return folded


def scoring_set_m(spark: SparkSession, folder: str, contratos=None, cpf_cnpj=None, limit: int | None = None) -> DataFrame:
    return extract.scoring_set_m(_src(spark, folder), contratos, cpf_cnpj, limit)


def model_features(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows = extract.model_feature_rows(extract.training_set_m(_src(spark, folder)), as_of)
    return rows.select("contrato", *FEATURES, "aging_meses", "velocidade_num")


# Assignment and scoring ----------------------------------------------------

def _features(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return extract.model_feature_rows(extract.training_set_m(_src(spark, folder)), as_of)


def kmodes_assign(spark: SparkSession, folder: str, model_version: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, centroids = _store(spark, folder).centroids(model_version)
    return assign(_features(spark, folder, as_of), centroids).select("contrato", "cluster", "distancia")


def kmodes_cost(spark: SparkSession, folder: str, model_version: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, centroids = _store(spark, folder).centroids(model_version)
    assigned = assign(_features(spark, folder, as_of), centroids)
    return cost_by_cluster(assigned, [c for c, _ in centroids], spark)


def attach_persona(spark: SparkSession, folder: str, model_version: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    _, centroids = _store(spark, folder).centroids(model_version)
    assigned = assign(_features(spark, folder, as_of), centroids)
    personas = _src(spark, folder).read("personas")
    return _attach_persona(assigned, personas, [c for c, _ in centroids]).select(
        "contrato", "cluster", "persona", "risco_churn", "acao_recomendada")


def score_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, contratos=None,
                    cpf_cnpj=None, limit: int | None = None, csv: bool = False) -> DataFrame:
    """Scoring job: writes the scored rows (also as CSV if asked), their summary and the high-risk customers."""
    scored = score.score_customers(_src(spark, folder), _store(spark, folder), as_of,
                                   contratos=contratos, cpf_cnpj=cpf_cnpj, limit=limit)
    rows = _written(scored, spark, "score_customers")
    _written(reports.prediction_summary(rows), spark, "prediction_summary")
    _written(reports.high_risk_customers(rows), spark, "high_risk_customers")
    if csv:
        rows.write.option("header", True).csv(output_path(spark, "score_customers_csv", unique=True))
    return rows


def _labelled(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return score.labelled_set(_src(spark, folder), _store(spark, folder), as_of)


def _personas_dim(spark: SparkSession, folder: str) -> DataFrame:
    _, centroids = _store(spark, folder).centroids()
    return persona_dimension(_src(spark, folder).read("personas"), [c for c, _ in centroids])


def cluster_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_distribution(_labelled(spark, folder))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_profile(_labelled(spark, folder))


def cluster_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_score(_labelled(spark, folder))


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_distribution(_labelled(spark, folder), _personas_dim(spark, folder))


def value_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_by_cluster(_labelled(spark, folder))


def churn_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_by_cluster(_labelled(spark, folder))


def region_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_crosstab(_labelled(spark, folder))


def support_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.support_by_cluster(_labelled(spark, folder))


def support_quality_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Survey answers, mean satisfaction and share of problems solved per cluster."""
    src = _src(spark, folder)
    return reports.support_quality_by_segment(_labelled(spark, folder), src.read("tickets"), src.read("ticket_surveys"))


def cluster_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_comparison(_labelled(spark, folder), _personas_dim(spark, folder))


def top_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_value_clusters(reports.value_by_cluster(_labelled(spark, folder)))


def top_churn_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_churn_clusters(reports.churn_by_cluster(_labelled(spark, folder)))


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.prediction_summary(score.score_customers(_src(spark, folder), _store(spark, folder)))


def high_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.high_risk_customers(score.score_customers(_src(spark, folder), _store(spark, folder)))


def cluster_traits(spark: SparkSession, folder: str) -> DataFrame:
    """How frequent each feature value is in each cluster, against the whole base."""
    return traits.cluster_traits(_labelled(spark, folder))


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who have their cluster's main category."""
    return traits.category_coverage(_labelled(spark, folder))


def unclassifiable_share(spark: SparkSession, folder: str, limite: int = 5) -> DataFrame:
    """Share of customers without a clear nearest segment."""
    _, centroids = _store(spark, folder).centroids()
    return traits.unclassifiable_share(_labelled(spark, folder), centroids, limite)


# Retention over time ---------------------------------------------------------

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "contract_history.parquet"))


def churn_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new contracts that is still active in every later month."""
    return history.churn_cohorts(_history(spark, folder))


def tenure_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly risk of leaving and survival by contract age, per calendar year."""
    return history.tenure_curves(_history(spark, folder))


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    src, (_, centroids) = _src(spark, folder), _store(spark, folder).centroids()
    return segments_over_time.segment_snapshots(src.read("contract_history"), src.read("tickets"), centroids, src.read("personas"))


def _saved_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly segments, written once for reports that read them more than once."""
    return _written(_segments(spark, folder), spark, "segments_by_month")


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Segment, persona and risk of every contract in every month, under the latest model; written as a table."""
    return _written(_segments(spark, folder).select(*segments_over_time.HISTORY_COLUMNS), spark, "segment_history")


def migration_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Active contracts that moved into a high-risk segment, month by month; written as a table."""
    return _written(segments_over_time.migration_alerts(_segments(spark, folder)), spark, "migration_alerts")


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How many contracts moved between each pair of segments each month."""
    return segments_over_time.segment_migration(_segments(spark, folder))


def recluster_check(spark: SparkSession, folder: str, mes_base: str | None = None, limite: float = 0.1) -> DataFrame:
    """Shift in segment sizes per month; logs a warning for each month in which re-clustering is due."""
    months = _written(segments_over_time.recluster_check(_segments(spark, folder), mes_base, limite), spark, "recluster_check")
    for month in months.where("reagrupar").orderBy("mes_referencia").toLocalIterator():
        LOG.warning("re-clustering is due in %s: %.3f of the contracts are in other segments", month.mes_referencia, month.desvio)
    return months


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """How each segment's monthly revenue changes through new, lost, moved and repriced contracts."""
    return revenue.segment_revenue(_saved_segments(spark, folder))


def price_rise_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether contracts leave more often after a price rise than comparable ones without."""
    return revenue.price_rise_effect(_saved_segments(spark, folder))


def behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour categories of every contract in every month, saved as a new version in the feature store."""
    src = _src(spark, folder)
    found = behaviour.behaviour_features(src.read("contract_history"), src.read("tickets"))
    return spark.read.parquet(stores.save_features(found, _folder_output(spark, folder, "behaviour_features")))


def churn_patterns(spark: SparkSession, folder: str, least_rows: int = 100) -> DataFrame:
    """Combinations of behaviours that come before leaving, per segment, with how much they raise the risk."""
    return behaviour.churn_patterns(_saved_segments(spark, folder), behaviour_features(spark, folder), least_rows)


CHURN_MONTH = "2024-09-01 00:00:00"


def _fit_churn_models(spark: SparkSession, segments: DataFrame, mes: str, store: churn.ChurnModelStore, seed: int = 42) -> DataFrame:
    """Fit and save the models for ``mes``, write their quality per cluster, and return the scored training rows."""
    rows = _written(churn.training_rows(segments, mes, seed), spark, "churn_training_rows")
    models = churn.ChurnModels.fit(rows, mes)
    store.save(models)
    scored = _written(models.predict(rows).select("contrato", "cluster", "particao", "saiu", "probabilidade"), spark, "churn_training_scores")
    _written(churn.quality_by_segment(scored), spark, "churn_model_quality")
    return scored


def train_churn_models(spark: SparkSession, folder: str, mes: str = CHURN_MONTH, store: str | None = None) -> DataFrame:
    """Training job: one churn model per segment, saved as a new version under ``store``, tested on held-out contracts."""
    models = churn.ChurnModelStore(spark, store or output_path(spark, "churn_models", unique=True))
    return _fit_churn_models(spark, _saved_segments(spark, folder), mes, models)


def score_churn(spark: SparkSession, folder: str, mes: str | None = None, store: str | None = None) -> DataFrame:
    """Scoring job: churn probability, risk level and action for every contract that is active in ``mes`` (default: the last).

    The models are loaded from ``store``, where :func:`train_churn_models` has
    saved them for the month three months earlier; the job fails if there are
    none.  Without ``store`` they are fitted and saved first.
    """
    segments = _saved_segments(spark, folder)
    if mes is None:
        last = segments.agg(F.max("mes_referencia")).first()[0]
        if last is None:
            raise ValueError("the contract history is empty")
        mes = str(last)
    trained_for = tables.minus_months(mes, churn.HORIZON_MONTHS)
    models = churn.ChurnModelStore(spark, store or output_path(spark, "churn_models", unique=True))
    if store is None:
        known = segments.where(F.col("mes_referencia") <= F.lit(mes).cast("timestamp_ntz"))
        _fit_churn_models(spark, known, trained_for, models)
    scored = models.load(trained_for).predict(churn.behaviour(segments, mes)).select(
        "contrato", "cluster", "persona", "probabilidade", churn.risk_level(F.col("probabilidade")).alias("nivel_risco"), "acao_recomendada")
    rows = _written(scored, spark, "score_churn")
    _written(rows.groupBy("cluster", "nivel_risco").agg(F.count(F.lit(1)).alias("contratos")), spark, "score_churn_summary")
    return rows


# Dashboard -----------------------------------------------------------------

def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_counts(_src(spark, folder).read("dashboard_export"))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.box_stats(_src(spark, folder).read("dashboard_export"))


# Enrichment ------------------------------------------------------------------

def _view_columns(spark: SparkSession, folder: str, columns, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Those of ``columns`` that the customer view has, written once and read back."""
    view = extract.customer_view(_src(spark, folder), as_of)
    return _written(view.select(*[c for c in columns if c in view.columns]), spark, "customer_view_columns")


def _enriched(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    view = _view_columns(spark, folder, enrich.INPUT_COLUMNS, as_of)
    return enrich.enrich(view, enrich.value_stats(view), as_of, _src(spark, folder).absent("contracts"))


def _analysis_table(spark: SparkSession, folder: str, enriched: DataFrame) -> DataFrame:
    table = enrich.analysis_table(enriched, absent=_src(spark, folder).absent("contracts"))
    return _written(table, spark, "enrich_customers")


def value_stats(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return enrich.value_stats_frame(extract.customer_view(_src(spark, folder), as_of))


def age_estimate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    view = extract.customer_view(_src(spark, folder), as_of)
    return view.select("contrato", enrich.age_estimate(view, as_of).alias("idade"))


def addon_flags(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    view = extract.customer_view(_src(spark, folder), as_of)
    flags = enrich.addon_flags(view)
    return view.select("contrato", *[c.alias(n) for n, c in flags.items()])


def loyalty_flag(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    enriched = _enriched(spark, folder, as_of)
    return enriched.select("contrato", "cliente_fidelizado")


def payment_method(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    enriched = _enriched(spark, folder, as_of)
    return enriched.select("contrato", "tipo_meio_cobranca")


def credit_score(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    enriched = _enriched(spark, folder, as_of)
    return enriched.select("contrato", "score_credito")


def income_estimate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    view = extract.customer_view(_src(spark, folder), as_of)
    return view.select("contrato", enrich.income_estimate().alias("renda_media"))


def filter_valid(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    view = _view_columns(spark, folder, ("contrato", "valor_contrato", "data_nascimento"), as_of)
    with_age = view.withColumn("idade", enrich.age_estimate(view, as_of))
    return enrich.filter_valid(with_age, _src(spark, folder).absent("contracts")).select("contrato", "idade", "valor_contrato", "removidos")


def enrich_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Enrichment job: writes the analysis table and its run profile."""
    enriched = _enriched(spark, folder, as_of)
    table = _analysis_table(spark, folder, enriched)
    _written(enrich.enrichment_profile(enriched, table), spark, "enrichment_profile")
    return table


def enrichment_profile(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    enriched = _enriched(spark, folder, as_of)
    table = _analysis_table(spark, folder, enriched)
    return enrich.enrichment_profile(enriched, table)


def categorical_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    enriched = _enriched(spark, folder, as_of)
    return quality.categorical_summary(_analysis_table(spark, folder, enriched))


def detect_categoricals(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.detect_categoricals(customer_view_x(spark, folder, as_of))


# Data quality ----------------------------------------------------------------

def _base(spark: SparkSession, folder: str) -> DataFrame:
    return tables.own_columns(_src(spark, folder), "base_export")


def check_missing(spark: SparkSession, folder: str) -> DataFrame:
    base = _base(spark, folder)
    return quality.check_missing(quality.rule_counts(base), base.columns)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    base = _base(spark, folder)
    return quality.check_unique(quality.rule_counts(base), base.columns)


def check_numeric(spark: SparkSession, folder: str) -> DataFrame:
    base = _base(spark, folder)
    return quality.check_numeric(quality.rule_counts(base), base.columns)


def column_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_stats(_base(spark, folder))


def table_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_quality(_base(spark, folder))


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    base = _base(spark, folder)
    found = quality.validate_dataset(base)
    return quality.quality_score(found, base).select("criticos", "avisos", "score", "nivel", "aprovado")


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_dataset(_base(spark, folder))


# Encoding ----------------------------------------------------------------------

def _feature_table(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return _written(_features(spark, folder, as_of).select("contrato", *FEATURES), spark, "model_features")


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.fit_label(_feature_table(spark, folder), FEATURES)


def encode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.fit_ordinal(_feature_table(spark, folder), FEATURES)


def encode_codes(spark: SparkSession, folder: str) -> DataFrame:
    rows = _feature_table(spark, folder)
    return encoding.encode_codes(rows, FEATURES).select("contrato", *FEATURES)


def fit_encoder(spark: SparkSession, folder: str, cols=FEATURES, method: str = "label") -> DataFrame:
    """Fit a dictionary and save it to the encoder store."""
    fitted = encoding.fit_encoder(_feature_table(spark, folder), cols, method)
    return spark.read.parquet(stores.save_features(fitted, _folder_output(spark, folder, f"encoder_{method}")))


def encoder_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    fitted = encoding.fit_encoder(_feature_table(spark, folder), FEATURES, "label")
    path = output_path(spark, "encoder_store", unique=True)
    stores.save_features(fitted, path)
    return stores.load_features(spark, path)


def decode(spark: SparkSession, folder: str) -> DataFrame:
    rows = _feature_table(spark, folder)
    dictionary = encoding.fit_encoder(rows, FEATURES, "label")
    return encoding.decode(encoding.transform(rows, dictionary, FEATURES), dictionary, FEATURES).select("contrato", *FEATURES)


# Cluster quality and drift ---------------------------------------------------

def _labelled_written(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The labelled set, written once so that the metrics below read it instead of re-running the extract."""
    return _written(_labelled(spark, folder, as_of), spark, "labelled_set")


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.silhouette(_labelled_written(spark, folder), FEATURES, "cluster_pred")


def silhouette_sample(spark: SparkSession, folder: str, m: int = 10_000, seed: int = 42) -> DataFrame:
    return metrics.silhouette_sample(_labelled_written(spark, folder), FEATURES, "cluster_pred", m, seed)


def _two_labelings(spark: SparkSession, folder: str, other_version: str) -> DataFrame:
    _, older = _store(spark, folder).centroids(other_version)
    return assign(_labelled_written(spark, folder), older, FEATURES, "cluster_b", "_d")


def adjusted_rand(spark: SparkSession, folder: str, model_version: str = OLDER_MODEL_VERSION) -> DataFrame:
    return metrics.adjusted_rand(_two_labelings(spark, folder, model_version), "cluster_pred", "cluster_b")


def label_consistency(spark: SparkSession, folder: str, model_version: str = OLDER_MODEL_VERSION) -> DataFrame:
    return metrics.label_consistency(_two_labelings(spark, folder, model_version), "cluster_pred", "cluster_b")


DRIFT_CUT = "2023-01-01 00:00:00"
DRIFT_FEATURES = ("valor_contrato", "velocidade_num", "total_atendimentos", "atendimentos_negativos", "taxa_resolucao")


def ks_drift(spark: SparkSession, folder: str, cut: str = DRIFT_CUT, alpha: float = 0.05) -> DataFrame:
    contracts = tables.scan_contracts(_src(spark, folder)).select("valor_contrato", "data_criacao_contrato")
    cut_col = F.lit(cut).cast("timestamp_ntz")
    return drift.ks_drift(contracts.where(F.col("data_criacao_contrato") < cut_col),
                          contracts.where(F.col("data_criacao_contrato") >= cut_col), "valor_contrato", alpha)


def feature_drift_report(spark: SparkSession, folder: str, cut: str = DRIFT_CUT, alpha: float = 0.05) -> DataFrame:
    view = _view_columns(spark, folder, ("data_criacao_contrato", *DRIFT_FEATURES))
    return drift.drift_report(view, "data_criacao_contrato", cut, DRIFT_FEATURES, alpha)


# k-modes ---------------------------------------------------------------------

def _patterns(spark: SparkSession, folder: str) -> DataFrame:
    return kmodes.checkpointed_patterns(_feature_table(spark, folder))


def kmodes_init_cao(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return train.centroid_frame(spark, kmodes.init_cao(_patterns(spark, folder), k))


def kmodes_init_huang(spark: SparkSession, folder: str, k: int = 10, seed: int = 42) -> DataFrame:
    return train.centroid_frame(spark, kmodes.init_huang(_patterns(spark, folder), k, seed))


def kmodes_fit(spark: SparkSession, folder: str, k: int = 10, max_iter: int = 100) -> DataFrame:
    """Fit from Cao seeds; the iteration log (iterations run, cost per iteration) is written beside."""
    fit = train.kmodes_fit_cao(_feature_table(spark, folder), k, max_iter)
    _written(train.fit_log(spark, fit), spark, "kmodes_fit_log")
    rows = [(c, *vals, fit.sizes.get(c, 0), fit.costs_by_cluster.get(c, 0)) for c, vals in sorted(fit.centroids)]
    schema = "cluster int, " + ", ".join(f"{f} string" for f in FEATURES) + ", linhas bigint, custo bigint"
    return spark.createDataFrame(rows, schema)


def choose_k(spark: SparkSession, folder: str, k_min: int = 3, k_max: int = 15) -> DataFrame:
    """Model selection: k-modes for every cluster count, with cost, silhouette and the chosen count."""
    return train.choose_k(_feature_table(spark, folder), k_min, k_max)


def train_segments(spark: SparkSession, folder: str, k: int = 10, n_init: int = 5, max_iter: int = 100,
                   seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Training job: saves a new model version, its category dictionary, the labelled training table and a cluster summary."""
    features = _written(_features(spark, folder, as_of), spark, "training_features")
    stores.save_features(encoding.fit_encoder(features, FEATURES), _folder_output(spark, folder, TRAINING_DICTIONARY))
    store = ModelStore(spark, output_path(spark, "model_store"))
    result = train.train_segments(features, store, k, "Huang", n_init, max_iter, seed)
    labelled = _written(result.labelled, spark, "training_labelled")
    _written(reports.cluster_profile(labelled, "cluster"), spark, "training_cluster_profile")
    logs = [train.fit_log(spark, r, i) for i, r in enumerate(result.runs)]
    log = logs[0]
    for extra in logs[1:]:
        log = log.unionByName(extra)
    _written(log, spark, "training_fit_log")
    return labelled.select("contrato", *FEATURES, "cluster")


def stability_between_fits(spark: SparkSession, folder: str, k: int = 10, n_init: int = 5, max_iter: int = 100,
                           seeds: tuple[int, int] = (42, 43), as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far two k-modes fits with different seeds place the same customers together."""
    rows = kmodes.checkpointed_patterns(_features(spark, folder, as_of))
    for name, seed in zip(("cluster_a", "cluster_b"), seeds):
        best, _ = kmodes.fit_restarts(rows.select(*FEATURES, "w"), k, n_init, max_iter, seed, "Huang")
        rows = assign(rows, best.centroids, FEATURES, name, "_d").drop("_d")
    return metrics.fit_agreement(rows, "cluster_a", "cluster_b")


def model_store_latest(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return store.load().select("model_version", "cluster", *FEATURES, "n_clusters", "init", "n_init",
                               "max_iter", "random_state")


# Jobs --------------------------------------------------------------------------

def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation job: verdicts row, with the cluster reports written as CSV and text."""
    labelled = _labelled_written(spark, folder)
    _, centroids = _store(spark, folder).centroids()
    evaluate.write_reports(labelled, _personas_dim(spark, folder), output_path(spark, "evaluation_reports", unique=True))
    return evaluate.evaluation_row(labelled, centroids)


def batch_score(spark: SparkSession, folder: str, contratos=None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Batch prediction with the latest model and the category dictionary that training saved.

    If none was saved yet, the first run fits one for itself and all later runs.
    Without a model the job fails before it writes anything.
    """
    _store(spark, folder).centroids()
    saved = _folder_output(spark, folder, TRAINING_DICTIONARY)
    if not stores.table_versions(spark, saved):
        stores.save_features(encoding.fit_encoder(_feature_table(spark, folder, as_of), FEATURES), saved)
    dictionary = stores.load_features(spark, saved)
    scored = score.batch_score(_src(spark, folder), _store(spark, folder), dictionary, as_of, contratos)
    return _written(scored, spark, "batch_score")


def encode_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the parsed scoring requests with the label dictionary of the training features."""
    dictionary = encoding.fit_encoder(_feature_table(spark, folder), FEATURES, "label")
    requests = streaming.parse_requests(_src(spark, folder).read("scoring_requests")).where("bem_formado")
    return encoding.transform(requests, dictionary, FEATURES, "label").select("request_id", *FEATURES)


def _run_stream(spark: SparkSession, folder: str) -> dict:
    version, centroids = _store(spark, folder).centroids()
    source = os.path.join(folder, "scoring_requests.parquet")
    return streaming.run_request_stream(spark, source, centroids, version, _folder_output(spark, folder, "request_stream"))


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.request_results(spark, _run_stream(spark, folder))


def stream_cluster_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return streaming.hourly_results(spark, _run_stream(spark, folder))


def support_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts with three complaints or more and the time of the third, kept up to date as tickets arrive."""
    out = alerts.run_alert_stream(spark, os.path.join(folder, "tickets.parquet"), _folder_output(spark, folder, "alert_stream"))
    return alerts.current_alerts(spark, out)


# Stores, audit and SQL -----------------------------------------------------------

FEATURE_STORE_COLUMNS = ("contrato", "faixa_valor", "regiao", "is_churner", "valor_contrato", "total_protocolos")


def feature_store_roundtrip(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    view = extract.customer_view_x(_src(spark, folder)).select(*FEATURE_STORE_COLUMNS)
    path = _folder_output(spark, folder, f"feature_store_{fmt}")
    stores.save_features(view, path, fmt)
    return stores.load_features(spark, path, fmt, schema=view.schema if fmt == "csv" else None)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.source_audit(_src(spark, folder))


def map_columns(spark: SparkSession, folder: str, table: str = "cancellations") -> DataFrame:
    mapped = audit.map_columns(_src(spark, folder).raw(table), audit.COLUMN_MAPS[table])
    if table == "cancellations":
        return mapped.select("contract_id", "work_order", "request_date", "cancellation_login",
                             "cancellation_person", "last_update")
    return mapped


SQL_EXAMPLE = (
    "SELECT c.contrato, c.status, count(t.protocolo_atendimento) AS tickets "
    "FROM contracts c LEFT JOIN tickets t ON t.contrato = c.contrato "
    "WHERE c.contrato IS NOT NULL AND c.valor_contrato >= :min_value "
    "GROUP BY c.contrato, c.status"
)


def sql_source(spark: SparkSession, folder: str, query: str = SQL_EXAMPLE, params=None) -> DataFrame:
    return audit.sql_source(spark, _src(spark, folder), query, params or {"min_value": 100.0})


def setup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Setup gate: audit the sources, smoke-run the extract, validate the base export."""
    _written(setup.setup_details(_src(spark, folder)), spark, "setup_details")
    return setup.setup_check(spark, _src(spark, folder))
