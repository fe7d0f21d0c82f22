"""Build a tokenised training corpus from raw documents: filter, deduplicate, redact PII, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus export directory. Every stage but
the last returns exactly the columns of the documents table, so a scheduler can persist each result and resume from any
stage. Nulls, empty texts and duplicate rows are handled by each stage's operator, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from quayside.llm.mixing import mix_sources, compute_sampling_rates
from quayside.llm.personal_data import sanitise
from quayside.llm.quality import score_quality
from quayside.llm.runs import (
    QUALITY_THRESHOLD,
    with_token_round_trip,
    fit_quality_classifier,
)
from quayside.llm.simhash import drop_near_duplicates
from quayside.session import get_shared_dir, generate_unique_token


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the export's labels. An untrained model keeps all rows."""
    model = fit_quality_classifier(spark, sf_dir)
    if model.weights.any():
        docs = score_quality(docs, model).filter(F.col("score") >= QUALITY_THRESHOLD)
    return docs.select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. Other documents, including those with null text, are unchanged."""
    masked_df = sanitise(docs.select(DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised_text")).otherwise(
        F.col("n_chars")
    )
    return masked_df.withColumns(
        {"text": F.col("sanitised_text"), "n_chars": n_chars}
    ).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources, weighting each by the square root of its size, and shuffle. Upsampled rows keep their id."""
    return mix_sources(docs, compute_sampling_rates(docs)).select(DOCUMENT_COLUMNS)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with hashes of the ids and the decoded text. Null text yields neither."""
    return with_token_round_trip(docs).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "packed_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mix_sources", mix_to_target_weights),
    ("bpe", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the exported documents, writing each result as Parquet to the session's shared directory."""
    staging_dir = f"{get_shared_dir(spark)}/corpus-{generate_unique_token()}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
