"""A common interface to public tokenizer vocabularies, used for token counts and statistics."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession

from slotcast.llm.arrays import (
    SPACE,
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    list_array,
)
from slotcast.llm.piece_model import PieceModel, encode_by_word
from slotcast.sources.storage import Folder

# The pre-tokenization pattern expected by byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# tiktoken's own splitter overflows its stack on a run of about a million spaces.
_MAX_SPLIT_LENGTH = 200_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer. ``encode`` returns a block's token ids and offsets; ``is_fallback`` flags partial-character tokens."""

    version: str
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    is_fallback: np.ndarray


def load_piece_model(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> PieceModel:
    """Load a SentencePiece model from any file system Spark can access. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return _parse_piece_model(_read(spark, file_name, folder))


def load_vocabulary(
    spark: SparkSession, file_name: str, folder: str | None = None
) -> Vocabulary:
    """Load a SentencePiece ``.model`` or a ``.tiktoken`` rank file, versioned by its name and content hash."""
    content = _read(spark, file_name, folder)
    name, _, extension = file_name.rpartition(".")
    version = f"{name}@{hashlib.sha256(content).hexdigest()[:8]}"
    if extension == "model":
        model = _parse_piece_model(content)
        return Vocabulary(
            version, model.encode, np.isin(np.arange(len(model)), model.byte_ids[0x80:])
        )
    if extension == "tiktoken":
        tokenizer = _ByteBpeTokenizer(content)
        return Vocabulary(version, tokenizer.encode, tokenizer.is_fallback)
    raise ValueError(f"{file_name} is neither a .model nor a .tiktoken file")


def _read(spark: SparkSession, file_name: str, folder: str | None) -> bytes:
    return Folder(
        spark, folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    ).read_bytes(file_name)


@lru_cache(maxsize=4)
def _parse_piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


class _ByteBpeTokenizer:
    """A byte-level BPE tokenizer that uses tiktoken to encode the distinct words of a block."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._splitting = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._whole = tiktoken.Encoding(
            "whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        token_ids = list(ranks.values())
        self._sizes = np.zeros(max(token_ids) + 1, np.int32)
        self.is_fallback = np.zeros(max(token_ids) + 1, bool)
        self._sizes[token_ids] = list(map(len, ranks))
        self.is_fallback[token_ids] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(texts)
        return encode_by_word(
            data, offsets, _pretoken_start_mask(data), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those the pattern is guaranteed to split again to reduce tiktoken calls."""
        data, offsets = flat_bytes(words)
        joins_previous = (
            _pretoken_start_mask(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (offsets[:-1] > 0)
        )
        runs = binary_array(data, offsets[np.append(~joins_previous, True)]).view(
            pa.string()
        )
        token_ids = np.concatenate(
            [np.zeros(0, np.int32), *map(self._encode_run, runs.to_pylist())],
            dtype=np.int32,
        )
        return list_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(self._sizes[token_ids]), offsets),
        )

    def _encode_run(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_SPLIT_LENGTH:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        pretokens = regex.findall(SPLIT_PATTERN, text)
        return np.array(
            [
                token
                for pretoken in pretokens
                for token in self._whole.encode_ordinary(pretoken)
            ]
        )


def _pretoken_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces not followed by whitespace, where ``SPLIT_PATTERN`` always starts a new pre-token."""
    space_indices = np.flatnonzero(data[:-1] == SPACE)
    next_bytes = data[space_indices + 1]
    mask = np.zeros(len(data), bool)
    mask[space_indices] = (next_bytes > SPACE) & ~np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    return mask
