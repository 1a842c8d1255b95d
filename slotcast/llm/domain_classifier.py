"""Bag-of-words softmax classifier that predicts domain probabilities for a text."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, explode, lit, try_divide

from slotcast.llm.arrays import Words, distinct_per_row, list_array
from slotcast.llm.frames import sample_labelled_docs, map_texts
from slotcast.sources.small_tables import collect_at_most
from slotcast.sources.storage import working_tables

MAX_DOMAINS = 100
MAX_EXAMPLES = 5_000
NUM_FEATURE_WORDS = 512

_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier. ``weights`` has one row per feature word hash in ``cues`` and one column per domain."""

    domains: tuple[str, ...]
    cues: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and per-domain posterior probabilities for each text."""
        words = Words(pc.ascii_lower(texts))
        logits = (
            _feature_presence_matrix(self.cues, words) @ self.weights + self.intercepts
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return words.counts, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_features: int = NUM_FEATURE_WORDS,
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` documents that appear in ``labels`` (doc_id, domain).

    Fits a logistic regression on the top ``num_features`` words by chi-squared score. Label rows containing nulls are
    ignored. With a single domain, every text is assigned to it. With no examples, the classifier has no domains.
    """
    examples = sample_labelled_docs(
        docs, labels.select("doc_id", col("domain").cast("string")), max_examples
    )
    with working_tables(docs.sparkSession, "domain-examples") as materialize:
        examples = materialize(examples)
        class_counts = dict(
            sorted(
                collect_at_most(
                    examples.groupBy("domain").count(),
                    MAX_DOMAINS,
                    "the list of domains",
                )
            )
        )
        domains = lit(list(class_counts)).cast("array<string>")
        examples = examples.withColumn(
            "label", array_position(domains, col("domain")) - 1
        )
        feature_hashes = (
            _select_features(examples, list(class_counts.values()), num_features)
            if len(class_counts) > 1
            else np.zeros(0, np.uint64)
        )
        if not len(feature_hashes):
            return DomainClassifier(
                tuple(class_counts),
                feature_hashes,
                np.zeros((0, len(class_counts))),
                np.log(list(class_counts.values())),
            )

        presence = map_texts(
            partial(_feature_presence_lists, feature_hashes),
            "array<float>",
            col("text"),
        )
        train_df = materialize(examples.select("label", presence.alias("present")))
        train_df = train_df.coalesce(
            math.ceil(sum(class_counts.values()) / _EXAMPLES_PER_TASK)
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=30
        )
        model = estimator.fit(
            train_df.select("label", array_to_vector("present").alias("features"))
        )
    return DomainClassifier(
        tuple(class_counts),
        feature_hashes,
        model.coefficientMatrix.toArray().T,
        model.interceptVector.toArray(),
    )


def _select_features(
    examples: DataFrame, class_counts: list[int], num_features: int
) -> np.ndarray:
    """Return the hashes of the top words by chi-squared statistic between word presence and domain."""
    words = examples.select(
        "label",
        map_texts(_distinct_word_hashes, "array<long>", col("text")).alias("words"),
    )
    doc_counts = (
        words.select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    doc_fraction = F.sum("count") / sum(class_counts)
    sum_of_squares = F.sum(
        col("count") ** 2 / lit(class_counts)[col("label")]
    ) - doc_fraction**2 * sum(class_counts)
    scores = doc_counts.groupBy("word").agg(
        F.round(try_divide(sum_of_squares, doc_fraction * (1 - doc_fraction)), 6).alias(
            "score"
        )
    )
    top_words = (
        scores.where("score > 0").orderBy(desc("score"), "word").limit(num_features)
    )
    return np.array([row.word for row in top_words.collect()], np.int64).view(np.uint64)


def _distinct_word_hashes(texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    hashes, offsets = distinct_per_row(words.hashes(), words.bounds)
    return list_array(hashes.view(np.int64), offsets)


def _feature_presence_matrix(feature_hashes: np.ndarray, words: Words) -> np.ndarray:
    feature_idx = pd.Index(feature_hashes).get_indexer(words.hashes())
    matched_idx = np.flatnonzero(feature_idx >= 0)
    presence = np.zeros((len(words.counts), len(feature_hashes)), np.float32)
    presence[
        np.searchsorted(words.bounds, matched_idx, side="right") - 1,
        feature_idx[matched_idx],
    ] = 1
    return presence


def _feature_presence_lists(feature_hashes: np.ndarray, texts: pa.Array) -> pa.Array:
    presence = _feature_presence_matrix(feature_hashes, Words(pc.ascii_lower(texts)))
    return list_array(presence.ravel(), np.arange(len(texts) + 1) * len(feature_hashes))
