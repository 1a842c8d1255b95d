"""Five-stage pipeline that turns raw documents into a tokenized training mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.llm.exact_dedup import drop_exact_duplicates
from slotcast.llm.frames import store, sanitize_text
from slotcast.llm.language_id import filter_identified_docs, fit_language_profiles
from slotcast.llm.mixing import sample_mix
from slotcast.llm.near_dedup import drop_near_duplicates
from slotcast.llm.piece_coding import with_token_ids
from slotcast.llm.queries import PIECE_MODEL_FILE, read, fit_standard_mix
from slotcast.llm.vocabularies import load_piece_model


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit profiles on the declared languages, set ``lang`` to the prediction, and drop unidentified documents."""
    return filter_identified_docs(docs, fit_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target token proportions per domain and source."""
    return sample_mix(docs, fit_standard_mix(spark, docs, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether decoding round-trips."""
    encoded_df = with_token_ids(
        docs, load_piece_model(spark, PIECE_MODEL_FILE), decode=True
    )
    round_trips = (col("decoded_text") == sanitize_text()).alias("round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
