"""Per-text counts and token statistics used by the quality rules, computed one block at a time."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    Words,
    binary_array,
    sizes_to_offsets,
    code_points,
    window_coverage_mask,
    factorize,
    row_counts,
    row_numbers,
)
from slotcast.llm.vocabularies import Vocabulary

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
NO_SCRIPT = "NONE"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WHITE_SPACE = " \t\n\v\f\r"


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's words, word characters, symbols, duplicate lines and words in repeated windows."""
    words = Words(texts)
    whitespace_counts = (
        np.diff(words.text_bounds)
        - 1
        - np.diff(sizes_to_offsets(words.ends - words.starts)[words.bounds])
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - whitespace_counts,
        "n_symbols": row_counts(_IS_SYMBOL[words.data], words.text_bounds),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()], np.int64
        ),
        "n_repeat_words": row_counts(_in_repeated_window(words), words.bounds),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in windows repeated within a text, extending exact n-gram ids word by word and pruning unique ones."""
    word_ids, vocabulary = factorize(binary_array(*words.single_spaced()))
    starts = np.flatnonzero(words.begins_window(REPEAT_WINDOW))
    ngram_ids = row_numbers(words.bounds)[starts] * len(vocabulary) + word_ids[starts]
    for step in range(1, REPEAT_WINDOW):
        ngram_ids, _ = factorize(
            ngram_ids.astype(np.int64) * len(vocabulary) + word_ids[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_start = np.zeros(len(words), bool)
    is_start[starts] = True
    return window_coverage_mask(is_start, REPEAT_WINDOW)


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most common script, based on its letters' Unicode name prefixes (LATIN, CYRILLIC, CJK, etc.)."""
    char_codes, offsets = code_points(texts)
    script_lookup = np.zeros(char_codes.max(initial=0) + 1, np.int16)
    script_lookup[char_codes] = 1
    unique_codes = np.flatnonzero(script_lookup)
    script_names = [
        unicodedata.name(char, "").partition(" ")[0] * char.isalpha()
        for char in map(chr, unique_codes.tolist())
    ]
    scripts, script_ids = np.unique(["", *script_names], return_inverse=True)
    script_lookup[unique_codes] = script_ids[1:]
    row_script_keys = (
        np.repeat(np.arange(len(texts)) * len(scripts), np.diff(offsets))
        + script_lookup[char_codes]
    )
    counts = np.bincount(row_script_keys, minlength=len(texts) * len(scripts)).reshape(
        len(texts), -1
    )
    counts[:, 0] = 0
    return pa.array([NO_SCRIPT, *scripts[1:].tolist()]).take(counts.argmax(axis=1))


def fertility(texts: pa.Array, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Compute each text's characters per token, fraction of byte-fallback tokens and token entropy in bits."""
    token_ids, offsets = vocabulary.encode(texts)
    n_tokens = np.maximum(np.diff(offsets), 1)
    vocab_size = len(vocabulary.is_fallback)
    row_token_keys = (row_numbers(offsets) * vocab_size + token_ids).astype(
        np.min_scalar_type(len(texts) * vocab_size)
    )
    row_token_keys, counts = np.unique(row_token_keys, return_counts=True)
    row_indices = (row_token_keys // vocab_size).astype(np.int64)
    probs = counts / n_tokens[row_indices]
    return {
        "chars_per_token": pc.utf8_length(texts).to_numpy() / n_tokens,
        "fallback_share": row_counts(vocabulary.is_fallback[token_ids], offsets)
        / n_tokens,
        "entropy": np.bincount(row_indices, -probs * np.log2(probs), len(texts)).astype(
            np.float64
        ),
    }
