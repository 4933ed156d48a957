"""Setup gate: are the sources there, does the extract run, is the base export good enough?"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import quality
from segmenta.plans.extract import customer_view_x
from segmenta.sources.audit import COLUMN_MAPS, missing_columns
from segmenta.sources.tables import Sources, own_columns

SOURCE_TABLES = ("contracts", "tickets", "cancellations")
PASS_SCORE = 75.0

SETUP_SCHEMA = (
    "tabelas_encontradas int, linhas_contratos bigint, linhas_atendimentos bigint, "
    "linhas_cancelamentos bigint, quality_score double, quality_level string, aprovado boolean"
)


def setup_check(spark: SparkSession, src: Sources, rules=quality.DEFAULT_RULES) -> DataFrame:
    """One row: tables found, their row counts, the base-export quality score and the verdict.

    ``setup_details`` lists missing columns and tries the extract.
    """
    found = {t: src.exists(t) for t in SOURCE_TABLES}
    counts = {}
    for t in SOURCE_TABLES:
        counts[t] = src.raw(t).agg(F.count(F.lit(1))).first()[0] if found[t] else None
    score_row = None
    if src.exists("base_export"):
        base = own_columns(src, "base_export")
        score_row = quality.validate_dataset(base, rules).select("score", "nivel").first()
        if score_row is None:
            score_row = quality.quality_score(
                spark.createDataFrame([], quality.ISSUE_SCHEMA), base).select("score", "nivel").first()
    score = score_row["score"] if score_row else None
    level = score_row["nivel"] if score_row else None
    ok = all(found.values()) and score is not None and score >= PASS_SCORE
    row = (sum(found.values()), counts["contracts"], counts["tickets"], counts["cancellations"], score, level, ok)
    return spark.createDataFrame([row], SETUP_SCHEMA)


def setup_details(src: Sources) -> DataFrame:
    """One row: missing standard columns per source (``faltando``), and whether the extract runs (``extract_ok``)."""
    missing = {t: missing_columns(src.raw(t), COLUMN_MAPS[t]) for t in SOURCE_TABLES if src.exists(t)}
    try:
        customer_view_x(src).write.format("noop").mode("overwrite").save()
        runs = True
    except PySparkException:
        runs = False
    return src.spark.createDataFrame([({t: sorted(c) for t, c in missing.items()}, runs)], "faltando map<string,array<string>>, extract_ok boolean")
