"""Document quality rules based on tokenizer fertility.

Tokenizers are trained on ordinary prose, so low-quality text tokenizes differently: noise and symbols yield few
characters per token, corrupt encodings trigger byte fallback, and lists and repetition have low token entropy.
Typical values vary by language and document length, so the outlier bands are computed from the corpus itself.

The text is scanned once and never shuffled. Only one row of metrics per document is materialized and aggregated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    percentile,
    rint,
    struct,
    when,
)

from slotcast.llm.arrays import list_array
from slotcast.llm.frames import (
    map_texts,
    store,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from slotcast.llm.text_measures import fertility, detect_dominant_scripts, word_counts
from slotcast.llm.vocabularies import Vocabulary
from slotcast.operators.lookup import Lookup

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "fallback_share", "entropy")

# Grouping keys in fallback order. A document is compared with the first group that has enough documents.
_PEER_GROUPS = (("lang", "script", "length_class"), ("lang", "script"), ("script",))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and outlier bands.

    A band extends either side of the median by ``spreads`` times the distance to the nearer quartile. Low-quality
    text skews only one quartile, so the nearer one still reflects the clean documents. Script-level bands use the
    farther quartile to allow for multiple languages. A band's half-width is at least ``min_relative_width`` times
    the median, and at least ``min_width``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 7.0
    min_relative_width: float = 0.06
    min_width: float = 0.05
    min_peers: int = 20


def with_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add ``COUNT_COLUMNS``, the dominant ``script``, and ``METRIC_COLUMNS`` as arrays of one value per vocabulary."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        vocab_metrics = [fertility(texts, vocabulary) for vocabulary in vocabularies]
        offsets = np.arange(len(texts) + 1) * len(vocab_metrics)
        metric_arrays = {
            name: list_array(
                np.column_stack([metrics[name] for metrics in vocab_metrics]).ravel(),
                offsets,
            )
            for name in METRIC_COLUMNS
        }
        return struct_array(
            **word_counts(texts), script=detect_dominant_scripts(texts), **metric_arrays
        )

    fields = [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "script string",
        *(f"{name} array<double>" for name in METRIC_COLUMNS),
    ]
    return with_struct_fields(
        docs, map_texts(compute_metrics, ", ".join(fields), sanitize_text())
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id, lang``, the ``with_fertility`` columns and ``base_failed, reason, kept`` for each input row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Otherwise it is
    rejected if any metric is outside its band for any vocabulary, and ``reason`` names that metric. Bands are
    inclusive. A document with a null or rare language falls back to its script's bands, and is kept if the
    script is also rare. Duplicate rows each count towards the bands; other columns are ignored.
    """
    metrics_df = with_fertility(
        docs.select("doc_id", col("lang").cast("string"), "text"), vocabularies
    ).drop("text")
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    derived_cols = {
        "base_failed": base_failed,
        "length_class": floor(log2(n_words + 1)),
    }
    metrics_df = store(metrics_df.withColumns(derived_cols), "fertility")

    metric_cols = {
        f"{name}_{i}": col(name)[i]
        for name in METRIC_COLUMNS
        for i in range(len(vocabularies))
    }
    enriched_df = metrics_df.withColumns(metric_cols)
    bands_df = store(
        _compute_outlier_bands(
            enriched_df.filter("NOT base_failed"), list(metric_cols), rules
        ),
        "fertility-bands",
    )
    band_cols = [
        f"{metric}_{stat}" for metric in metric_cols for stat in ("centre", "width")
    ]
    for level, group_keys in enumerate(_PEER_GROUPS):
        level_bands_df = bands_df.filter(col("level") == level).selectExpr(
            *group_keys, *(f"{name} AS {name}_{level}" for name in band_cols)
        )
        enriched_df = Lookup(level_bands_df, group_keys).join(
            enriched_df, spread_by=["doc_id", "word_chars"], how="left"
        )

    outlier_reasons = [
        when(_is_outlier(metric), metric.rpartition("_")[0]) for metric in metric_cols
    ]
    result_df = enriched_df.select(
        *metrics_df.columns,
        coalesce(when(base_failed, "base"), *outlier_reasons).alias("reason"),
    )
    return result_df.drop("length_class").withColumn("kept", isnull("reason"))


def _is_outlier(metric: str) -> Column:
    """Return whether the metric is outside the band of the first peer group that has one, or null if none does."""
    levels = range(len(_PEER_GROUPS))
    return coalesce(
        *(
            expr(f"abs({metric} - {metric}_centre_{level}) > {metric}_width_{level}")
            for level in levels
        )
    )


def _compute_outlier_bands(
    metrics_df: DataFrame, metric_names: list[str], rules: QualityRules
) -> DataFrame:
    """Compute each metric's band centre and half-width for every peer group with at least ``min_peers`` rows."""

    def build_grouping_key(level: int, group_keys: Sequence[str]) -> Column:
        fields = [
            when(lit(name in group_keys), col(name)).alias(name)
            for name in _PEER_GROUPS[0]
        ]
        return struct(lit(level).alias("level"), *fields)

    def build_band_aggs(metric: str) -> list[Column]:
        # Exact percentiles keep one count per distinct value, so round to bound the cardinality.
        quartiles = percentile(rint(col(metric) * 1000) / 1000, [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] for i in range(3))
        quartile_distances = median - q1, q3 - median
        spread = when(isnull("lang"), greatest(*quartile_distances)).otherwise(
            least(*quartile_distances)
        )
        half_width = greatest(
            rules.spreads * spread,
            rules.min_relative_width * median,
            lit(rules.min_width),
        )
        return [median.alias(f"{metric}_centre"), half_width.alias(f"{metric}_width")]

    return (
        metrics_df.select(
            inline(
                array(
                    *(
                        build_grouping_key(*grouping)
                        for grouping in enumerate(_PEER_GROUPS)
                    )
                )
            ),
            *metric_names,
        )
        .filter(isnotnull("lang") | (col("level") == _PEER_GROUPS.index(("script",))))
        .groupBy("level", *_PEER_GROUPS[0])
        .agg(
            count("*").alias("peers"),
            *(agg for metric in metric_names for agg in build_band_aggs(metric)),
        )
        .filter(col("peers") >= rules.min_peers)
    )
