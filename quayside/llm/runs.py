"""Entry points that run each corpus operator on a full exported table with production settings.

Every run takes ``(spark, data_dir)``. When an operator's output is as large as the corpus, the run returns digests
instead, which can be used to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import load_tokenizer, round_trip
from quayside.llm.corpus import assign_fold, read_corpus_table
from quayside.llm.expressions import to_hex
from quayside.llm.language_model import score_texts, train_language_model
from quayside.llm.main_text import extract_main_text
from quayside.llm.mixing import mix_sources, compute_sampling_rates
from quayside.llm.personal_data import ENTITY_KINDS, sanitise
from quayside.llm.quality import QualityModel, score_quality, train_quality_model
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.token_counts import (
    SENTENCE_START_PATTERN,
    count_section_tokens,
    split_sections,
)
from quayside.llm.top_k import quantise_to_sparse, top_k

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_token_round_trip(documents).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on 90% of the corpus and a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = assign_fold(10) == 0
    model = train_language_model(documents.filter(~is_holdout))
    train_tokens = F.lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def count_sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token that crosses a boundary, e.g. with a leading space, is assigned by its midpoint."""
    sentences = split_sections("text", SENTENCE_START_PATTERN, "sentence")
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_section_tokens(
        documents, sentences, load_tokenizer(spark, BYTE_TOKENIZER)
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", to_hex("fingerprint", 16).alias("fingerprint"), "component_id"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all spans including disclosing terms."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kind_names = [kind.name for kind in ENTITY_KINDS]
    return sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in kind_names
        ),
        F.sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A quarter of the labels are held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_quality_classifier(spark, data_dir),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized sample in which each source is weighted by the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantised to steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_to_sparse("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


RUNS = (
    encode_documents,
    score_documents,
    count_sentence_tokens,
    extract_pages,
    group_near_duplicates,
    find_personal_data,
    classify_quality,
    mix_documents,
    search_embeddings,
)


def with_token_round_trip(documents: DataFrame) -> DataFrame:
    """Encode and decode the documents with the word tokenizer, adding digests of the token ids and decoded text."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip(
        documents, load_tokenizer(documents.sparkSession, WORD_TOKENIZER)
    ).withColumns(digests)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the exported labels, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout_label())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def _is_holdout_label() -> Column:
    return assign_fold(4) == 2
