"""Queries that take ``(spark, data_dir)`` and run the text operators on full tables with production settings.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality, toxic)
and ``pages.parquet`` (page_id, url, html). Vocabularies are read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    crc32,
    lit,
    sha2,
    trim,
    try_element_at,
    when,
)

from slotcast.llm.domain_classifier import train_domain_classifier
from slotcast.llm.exact_dedup import find_exact_duplicate_groups
from slotcast.llm.frames import single_spaced
from slotcast.llm.html_extraction import with_main_text
from slotcast.llm.language_id import fit_language_profiles, with_language
from slotcast.llm.minhash import MinHasher
from slotcast.llm.mixing import MixModel, MixTargets, fit_mix, with_mix_rates
from slotcast.llm.near_dedup import with_near_duplicate_groups
from slotcast.llm.perplexity_filter import evaluate_perplexity, train_on_trusted
from slotcast.llm.piece_coding import with_token_ids
from slotcast.llm.quality_rules import COUNT_COLUMNS, METRIC_COLUMNS, evaluate_quality
from slotcast.llm.substring_dedup import with_repeats_removed
from slotcast.llm.vocabularies import Vocabulary, load_piece_model, load_vocabulary

PIECE_MODEL_FILE = "piece_bpe_32k.model"
VOCABULARY_FILES = (PIECE_MODEL_FILE, "byte_bpe_multi_50k.tiktoken")
STANDARD_TARGETS = MixTargets(
    domains={"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def standard_vocabularies(spark: SparkSession) -> list[Vocabulary]:
    """Load the SentencePiece and multilingual byte-level vocabularies."""
    return [load_vocabulary(spark, file_name) for file_name in VOCABULARY_FILES]


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``domain``: toxic if flagged, otherwise low_quality or clean, or null if undetermined."""
    quality = col("quality")
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when(quality == 1, "clean")
    )
    return read(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def fit_standard_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> MixModel:
    """Fit sampling rates to meet ``STANDARD_TARGETS``: mostly clean text, with sources rebalanced."""
    return fit_mix(
        docs,
        train_domain_classifier(docs, labelled_domains(spark, data_dir)),
        STANDARD_TARGETS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in characters."""
    pages = with_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, token metrics and whether it passes the quality rules."""
    quality_df = evaluate_quality(
        read(spark, data_dir, "documents"), standard_vocabularies(spark)
    )
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *METRIC_COLUMNS,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = with_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and sampled copy count under the standard targets."""
    docs = read(spark, data_dir, "documents")
    rates_df = with_mix_rates(docs, fit_standard_mix(spark, docs, data_dir))
    posteriors = [
        try_element_at("posteriors", lit(name)).alias(f"p_{name}")
        for name in STANDARD_TARGETS.domains
    ]
    return rates_df.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates (Jaccard >= 0.8 on four-word shingles)."""
    components_df = with_near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHasher(shingle_words=4)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the group's retained document."""
    return find_exact_duplicate_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word span, and hash the remaining words."""
    deduplicated_df = with_repeats_removed(read(spark, data_dir, "documents"))
    normalized_text = trim(single_spaced(col("kept_text")))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 hashes of its token ids and decoded text."""
    model = load_piece_model(spark, PIECE_MODEL_FILE)
    tokenized_df = with_token_ids(
        read(spark, data_dir, "documents"), model, packed=True, decode=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, using trigram models trained on documents labelled clean."""
    docs = read(spark, data_dir, "documents")
    return evaluate_perplexity(
        docs,
        train_on_trusted(
            docs, labelled_domains(spark, data_dir).filter("domain = 'clean'")
        ),
    )
