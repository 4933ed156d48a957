"""Text jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the tables as Parquet.  Every job works on all rows and whole
texts.  Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import byte_bpe, decontaminate, divergence, jaccard, language, line_dedup, pii, quality, secrets, simhash, token_files, toxicity, whitening
from segmenta.llm.common import read_documents


def _tokenizer_file(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules per document."""
    return quality.clean_lines(read_documents(spark, folder)).drop("clean_text")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the corpus as token-id files and report position, length and checksum per document, as read back."""
    with open(_tokenizer_file(tokenizer, "word_bpe_49k.json"), encoding="utf-8") as file:
        files, by_rank = token_files.write_token_files(read_documents(spark, folder), file.read(), end_id)
    return token_files.read_token_files(files, by_rank).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document, with checksums of the ids and of the decoded bytes."""
    vocabulary = byte_bpe.read_ranks(_tokenizer_file(ranks, "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(read_documents(spark, folder), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = 0.3) -> DataFrame:
    """``row`` (the document), a probability per category and the verdict ``is_toxic``; trained on the table ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    # In chain order: what poor quality a text has helps to tell whether it is toxic.
    categories = {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")}
    scored = toxicity.score(docs, toxicity.train(read_documents(spark, folder), labels, categories))
    return scored.withColumn("is_toxic", F.col("toxic") >= threshold if "toxic" in scored.columns else F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities and verdict of every document."""
    scored = score_toxicity(spark, read_documents(spark, folder), folder)
    return scored.select("row.doc_id", *[c for c in scored.columns if c != "row"])


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document, with a checksum of those that stand on their own."""
    names = [k.name for k in secrets.STRONG]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    own = "filter(spans, s -> s.kind IN ({}))".format(", ".join(f"'{n}'" for n in names))
    return secrets.scan(read_documents(spark, folder)).select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{n}')) AS bigint)").alias(f"n_{n}") for n in names],
        F.sha2(F.expr(joined.format(own)), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    found = decontaminate.find_passages(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("row.doc_id", F.inline("passages"))


def surrogate_texts(spark: SparkSession, folder: str, key: bytes = b"replace this key") -> DataFrame:
    """All documents with personal data replaced; pass a secret ``key`` of your own."""
    return pii.replace_entities(read_documents(spark, folder).select("doc_id", "text"), key)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return line_dedup.remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_documents(spark, folder)
    trees = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify(docs, trees).select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each source apart."""
    return divergence.divergence(read_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by the share of its word shingles."""
    return jaccard.near_duplicates(read_documents(spark, folder))
