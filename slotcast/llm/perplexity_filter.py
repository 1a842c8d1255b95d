"""Filter out documents whose perplexity under a model of trusted text is unusually high for their language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    percentile,
    pmod,
    rint,
    when,
    xxhash64,
)

from slotcast.llm.frames import store, sanitize_text
from slotcast.llm.kneser_ney import NgramModels, train_ngram_models
from slotcast.llm.ngram_scoring import log_probabilities
from slotcast.operators.lookup import Lookup

DEFAULT_QUANTILE_RANGE = (0.0, 0.9)

# Log-perplexities are quantized to 0.001 for comparison, so exact quantiles need only a bounded histogram.
_STEPS = 1_000


def train_on_trusted(
    docs: DataFrame, trusted_ids: DataFrame, order: int = 3
) -> NgramModels:
    """Train two n-gram models, one per fold, on the documents whose ``doc_id`` is in ``trusted_ids``.

    A model overestimates the likelihood of its training data, so texts are split into two folds by hash and each
    fold is later scored by the other fold's model. Each row with a trusted id counts once, even if the id is
    duplicated in ``trusted_ids``. Null ids are never trusted.
    """
    trusted_lookup = Lookup.of_keys(trusted_ids.select("doc_id").dropna(), ["doc_id"])
    trusted_docs = trusted_lookup.join(docs.select("doc_id", "text"), how="left_semi")
    return train_ngram_models(
        trusted_docs.select(_fold_id().alias("model"), "text"), order
    )


def evaluate_perplexity(
    docs: DataFrame,
    models: NgramModels,
    quantile_range: tuple[float, float] = DEFAULT_QUANTILE_RANGE,
) -> DataFrame:
    """Return ``doc_id, lang, n_words, perplexity, min_perplexity, max_perplexity, kept`` for each input row.

    The thresholds are inclusive and are the per-language perplexity quantiles given by ``quantile_range``. A null
    language forms its own group, and duplicate rows each count. Texts that are null or have no words get a null
    perplexity and are rejected. If there was no trusted text, all perplexities are null and every document with
    words is kept; if only one fold had any, its model scores both. Texts are not truncated. Other columns are ignored.
    """
    trained_folds = list(models.word_constants)
    model_id = 1 - _fold_id() if len(trained_folds) > 1 else lit(sum(trained_folds))
    input_df = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        model_id.alias("model"),
        "text",
    )
    has_words = col("n_words") > 0
    log_perplexity = when(
        has_words & lit(bool(trained_folds)),
        -col("log_probability") / (col("n_words") + 1),
    )
    scored_df = log_probabilities(input_df, models).select(
        "doc_id", "lang", "n_words", log_perplexity.alias("surprise")
    )
    scored_df = store(scored_df, "perplexities")

    quantized_score = rint(col("surprise") * _STEPS)
    low, high = (percentile(quantized_score, quantile) for quantile in quantile_range)
    thresholds_df = scored_df.groupBy("lang").agg(low.alias("low"), high.alias("high"))
    joined_df = Lookup(store(thresholds_df, "limits"), ["lang"]).join(
        scored_df, spread_by=["doc_id", "n_words"]
    )
    return joined_df.select(
        "doc_id",
        "lang",
        "n_words",
        exp("surprise").alias("perplexity"),
        exp(col("low") / _STEPS).alias("min_perplexity"),
        exp(col("high") / _STEPS).alias("max_perplexity"),
        coalesce(quantized_score.between(col("low"), col("high")), has_words).alias(
            "kept"
        ),
    )


def _fold_id() -> Column:
    return pmod(xxhash64(sanitize_text()), lit(2)).cast("int")
