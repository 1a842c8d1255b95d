"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram is encoded by rotating each letter vector by its
position and multiplying the results (binding). A text vector is the sum of its n-gram vectors (bundling), and a
language prototype bundles that language's texts. Prediction picks the prototype with the highest cosine similarity.

Training is a single pass in which each task accumulates one vector per language. Prediction needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotcast.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    code_points,
    factorize,
    mix64,
    row_counts,
    row_numbers,
)
from slotcast.llm.frames import (
    blocks,
    map_texts,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from slotcast.sources.small_tables import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = "lang_pred string, score double"
# Bundling multiplies a count matrix by a matrix of n-gram vectors. These limits bound the size of both.
_TEXTS_PER_BATCH = 128
_COUNTS_PER_BATCH = 4_000_000
_NGRAMS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, ignoring case and treating each run of non-letters as a single separator."""

    dimensions: int = 2_048
    gram_size: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.gram_size <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, and at least 64 times the n-gram size"
            )

    def bundle(self, texts: pa.Array, together: bool = False) -> Iterator[np.ndarray]:
        """Yield text vectors in batches, or their sum if ``together``. Texts without letters get the zero vector."""
        letter_ids, alphabet, offsets = self._letters(texts)
        windows = np.lib.stride_tricks.sliding_window_view(letter_ids, self.gram_size)[
            : offsets[-1]
        ]
        keys = windows[:, 0].astype(np.int64)
        for position in range(1, self.gram_size):
            keys *= len(alphabet) | 1
            keys += windows[:, position]
        ngram_ids, unique_keys = factorize(keys)
        window_indices = np.empty(len(unique_keys), np.int64)
        window_indices[ngram_ids] = np.arange(len(ngram_ids))
        ngrams = windows[window_indices]
        bits = self._bind(ngrams, alphabet)
        has_letter = ngrams.any(axis=1)

        offsets = offsets[[0, -1]] if together else offsets
        batch_size = min(_TEXTS_PER_BATCH, 1 + _COUNTS_PER_BATCH // (len(ngrams) + 1))
        for start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            yield self._add_up(
                ngram_ids[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
                bits,
                has_letter,
            )

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each letter's alphabet index (0 for a separator), the alphabet, and each text's n-gram offsets."""
        codes, offsets = code_points(texts)
        lookup = np.zeros(codes.max(initial=0) + 1, np.int32)
        lookup[codes] = 1
        unique_codes = np.flatnonzero(lookup)
        alphabet, normalized_ids = np.unique(
            [SPACE, *map(_normalize_code_point, unique_codes.tolist())],
            return_inverse=True,
        )
        lookup[unique_codes] = normalized_ids[1:]
        letter_ids = lookup[codes]

        is_extra_separator = letter_ids == 0
        is_extra_separator[1:] &= letter_ids[:-1] == 0
        offsets = offsets - np.append(
            0, np.cumsum(row_counts(is_extra_separator, offsets))
        )
        padded = np.insert(
            letter_ids[~is_extra_separator], np.repeat(offsets, self.gram_size), 0
        )
        return padded, alphabet, offsets + self.gram_size * np.arange(len(offsets))

    def _bind(self, ngrams: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
        """Return n-gram vectors packed as one bit per dimension, so that sign multiplication becomes XOR."""
        counters = np.arange(self.dimensions // 64, dtype=np.uint64) * GOLDEN_RATIO_64
        letter_bits = mix64(
            mix64(alphabet.astype(np.uint64) + np.uint64(self.seed << 32))[:, None]
            + counters
        )
        bits = letter_bits[ngrams[:, 0]]
        for position in range(1, self.gram_size):
            bits ^= np.roll(letter_bits, position, axis=1)[ngrams[:, position]]
        return bits.view(np.uint8)

    def _add_up(
        self,
        ngram_ids: np.ndarray,
        offsets: np.ndarray,
        bits: np.ndarray,
        include_mask: np.ndarray,
    ) -> np.ndarray:
        num_rows = len(offsets) - 1
        used_ids = np.flatnonzero(
            include_mask & (np.bincount(ngram_ids, minlength=len(bits)) > 0)
        )
        id_to_index = np.full(len(bits), len(used_ids))
        id_to_index[used_ids] = np.arange(len(used_ids))
        counts = np.zeros((len(used_ids) + 1, num_rows), np.int32)
        np.add.at(
            counts.reshape(-1),
            id_to_index[ngram_ids] * num_rows + row_numbers(offsets),
            np.int32(1),
        )
        counts = counts[:-1]

        set_bits = np.zeros((num_rows, self.dimensions))
        for start in range(0, len(used_ids), _NGRAMS_PER_BATCH):
            tile = slice(start, start + _NGRAMS_PER_BATCH)
            set_bits += counts[tile].T.astype(np.float32) @ np.unpackbits(
                bits[used_ids[tile]], axis=1
            ).astype(np.float32)
        return counts.sum(axis=0)[:, None] - 2 * set_bits


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters, keep combining marks (vowels in many scripts), and map everything else to a space."""
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The cosine similarity that unrelated text rarely exceeds: three standard deviations for random vectors."""
        return 3 / self.encoder.dimensions**0.5

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the best-matching language and its cosine similarity for each text."""
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        pending_rows = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if self.languages:
            for vectors in self.encoder.bundle(texts.take(pending_rows)):
                rows, pending_rows = np.split(pending_rows, [len(vectors)])
                cosines = (
                    vectors
                    @ self.prototypes.T
                    / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)
                )
                predicted_ids[rows], scores[rows] = cosines.argmax(axis=1), cosines.max(
                    axis=1
                ).clip(0, 1).round(9)
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            score=scores,
        )


def fit_language_profiles(
    examples: DataFrame, encoder: Encoder = Encoder()
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Rows are not deduplicated. Input with more than ``MAX_LANGUAGES`` languages is rejected.
    """
    labelled_df = examples.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    lang_rows = sorted(
        collect_at_most(
            labelled_df.select("lang").distinct(),
            MAX_LANGUAGES,
            "the list of languages",
        )
    )
    lang_to_id = {lang: lang_id for lang_id, (lang,) in enumerate(lang_rows)}

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
        for block in (
            batch[row_slice] for batch in batches for row_slice in blocks(batch["text"])
        ):
            lang_indices, languages = factorize(block["lang"])
            for idx, lang in enumerate(languages.to_pylist()):
                (vectors,) = encoder.bundle(
                    block["text"].filter(lang_indices == idx), together=True
                )
                sums[lang_to_id[lang]] += vectors[0].astype(np.int64)
        for lang_id, vector in sums.items():
            yield pa.record_batch(
                {
                    "cell": lang_id * len(vector) + np.arange(len(vector)),
                    "value": vector,
                }
            )

    partial_sums_df = labelled_df.mapInArrow(bundle_partition, "cell long, value long")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    vectors = np.zeros((len(lang_rows), encoder.dimensions))
    vectors.reshape(-1)[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    fitted_languages = tuple(lang for lang, norm in zip(lang_to_id, norms) if norm)
    return LanguageProfiles(
        encoder, fitted_languages, vectors[norms > 0] / norms[norms > 0, None]
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity in [0, 1]), based solely on the full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if no language was fitted.
    Ties are broken alphabetically by language.
    """
    return with_struct_fields(
        docs, map_texts(profiles.predict, _PREDICTION_SCHEMA, sanitize_text())
    )


def filter_identified_docs(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Keep rows whose language is identified and set ``lang`` to it. ``min_score`` defaults to the chance score."""
    prediction = map_texts(profiles.predict, _PREDICTION_SCHEMA, sanitize_text())
    threshold = profiles.chance_score if min_score is None else min_score
    identified_df = docs.withColumn("lang", prediction).filter(
        (col("lang.score") >= threshold) & (col("lang.score") > 0)
    )
    return identified_df.withColumn("lang", col("lang.lang_pred"))
