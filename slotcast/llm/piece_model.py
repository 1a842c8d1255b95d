"""Vectorized SentencePiece BPE encoding and decoding of text blocks, using NumPy."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from slotcast.llm.arrays import (
    SPACE,
    binary_array,
    sizes_to_offsets,
    code_points,
    factorize,
    flat_bytes,
    flat_lists,
    list_array,
    positions_in_row,
    row_numbers,
)
from slotcast.llm.merge_rounds import NO_PIECE, MergeTable, pair_keys

# SentencePiece's whitespace marker, and the surface form of its unknown token.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# The lowest code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = np.array([0, 0x80, 0x800, 0x10000])
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
_PROBE_TEXT = "  Ｗide ﬁgures,\ttabs and  uncharacteristically rare signs \U0001d11e "


class PieceModel:
    """A BPE tokenizer with byte fallback and no normalization. Uses sentencepiece only to load and check the model."""

    def __init__(self, model_file: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        self._is_control = np.array(processor.is_control(ids))
        is_text = ~(
            self._is_control
            | processor.is_byte(ids)
            | processor.is_unknown(ids)
            | processor.is_unused(ids)
        )
        piece_to_id = {
            pieces[token_id]: token_id for token_id in np.flatnonzero(is_text).tolist()
        }

        ranks = np.unique(np.negative(processor.get_score(ids)), return_inverse=True)[1]
        self._merges = MergeTable(piece_to_id, ranks)
        char_ids = {
            ord(piece): token_id
            for piece, token_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._letter_ids = np.full(max(char_ids) + 2, self._unknown_id, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        char_bigrams = {
            pair for piece in piece_to_id for pair in pairwise(map(ord, piece))
        }
        self._neighbours = pd.Index(pair_keys(*np.array(sorted(char_bigrams)).T))
        self._space_period = self._find_space_period(piece_to_id, ranks)

        surfaces = [
            piece.encode() if is_text_piece else b""
            for piece, is_text_piece in zip(pieces, is_text)
        ]
        for value, token_id in enumerate(self.byte_ids):
            surfaces[token_id] = bytes([value])
        surfaces[self._unknown_id] = UNKNOWN_SURFACE.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = is_text & [piece.startswith(" ") for piece in pieces]

        spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)
        if spans_words or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "only BPE models with byte fallback, split at spaces and not normalised, are supported"
            )

    def __len__(self) -> int:
        return len(self._surfaces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, without BOS and EOS, and their row offsets."""
        prepared = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prepared = pc.if_else(
            pc.equal(prepared, ""), "", pc.binary_join_element_wise("", prepared, " ")
        )
        data, offsets = flat_bytes(prepared)
        is_word_start = data == SPACE
        is_word_start[1:] &= data[:-1] != SPACE
        return encode_by_word(data, offsets, is_word_start, self._encode_words)

    def with_ends(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add BOS and EOS to each row and return the updated ids and offsets."""
        num_rows = len(offsets) - 1
        wrapped_ids = np.insert(
            ids,
            np.repeat(offsets, 2)[1:-1],
            np.tile([self.begin_id, self.end_id], num_rows),
        )
        return wrapped_ids, offsets + 2 * np.arange(num_rows + 1)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self):
            raise ValueError(f"token ids must be in 0..{len(self) - 1}")
        data, token_offsets = flat_bytes(self._surfaces.take(ids))

        # Encoding prepends a space to each text, so strip it from the first non-control token.
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        has_prefix = first_indices < offsets[1:]
        has_prefix[has_prefix] = self._opens_word[ids[first_indices[has_prefix]]]
        text_offsets = token_offsets[offsets]
        texts = binary_array(
            np.delete(data, text_offsets[:-1][has_prefix]),
            text_offsets - sizes_to_offsets(has_prefix),
        )

        run_offsets = np.union1d(
            text_offsets, token_offsets[np.flatnonzero(self._is_control[ids])]
        )
        try:
            binary_array(data, run_offsets).cast(pa.string())
        except pa.ArrowInvalid:
            rows = zip(pairwise(offsets), has_prefix.tolist())
            return pa.array(
                [
                    self._decode_damaged(ids[start:end])[prefix:]
                    for (start, end), prefix in rows
                ]
            )
        return texts.view(pa.string())

    def _decode_damaged(self, ids: np.ndarray) -> str:
        runs = (
            self._surfaces.take(list(run)).to_pylist()
            for _, run in groupby(ids, self._is_control.__getitem__)
        )
        return "".join(
            b"".join(run).decode(errors="surrogateescape") for run in runs
        ).translate(_ESCAPED_BYTES)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chars, offsets = code_points(words)
        # No merge crosses a character bigram absent from the vocabulary, so split there into independent segments.
        is_segment_start = np.ones(len(chars), bool)
        is_segment_start[1:] = (
            self._neighbours.get_indexer(pair_keys(chars[:-1], chars[1:])) < 0
        )
        is_segment_start[offsets[:-1]] = True
        is_segment_start[self._space_cuts(words, offsets)] = True
        pieces = self._merges.merge(
            self._letter_ids.take(chars, mode="clip"), is_segment_start
        )

        token_counts = (pieces != NO_PIECE).astype(np.int64)
        unknown_indices = np.flatnonzero(pieces == self._unknown_id)
        token_counts[unknown_indices] = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, chars[unknown_indices], side="right"
        )
        ids = np.repeat(pieces, token_counts)
        fallback_bytes = chars[unknown_indices].tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown_id] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(ids, sizes_to_offsets(token_counts)[offsets])

    def _space_cuts(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the guaranteed token boundaries in long runs of spaces, to avoid one merge round per space."""
        if self._space_period is None:
            return np.zeros(0, np.int64)
        leading_spaces = (
            np.diff(offsets) - pc.utf8_length(pc.ascii_ltrim(words, " ")).to_numpy()
        )
        split_offsets = sizes_to_offsets((leading_spaces - 1) // self._space_period)
        return offsets[row_numbers(split_offsets)] + self._space_period * (
            positions_in_row(split_offsets) + 1
        )

    def _find_space_period(
        self, piece_to_id: dict[str, int], ranks: np.ndarray
    ) -> int | None:
        """Return the longest all-space piece's length if such pieces merge last at equal rank, hence left to right."""
        space_runs = [piece for piece in piece_to_id if "  " in piece]
        last_merged = {
            piece
            for piece, token_id in piece_to_id.items()
            if len(piece) > 1 and ranks[token_id] == ranks[piece_to_id[" "]]
        }
        if (
            not space_runs
            or set(space_runs) != last_merged
            or ranks[piece_to_id[" "]] != ranks.max()
            or "".join(space_runs).strip(" ")
        ):
            return None
        period = max(map(len, space_runs))
        merged = self._merges.merge(
            np.full(period, piece_to_id[" "]), np.arange(period) == 0
        )
        return period if (merged[1:] == NO_PIECE).all() else None


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and row offsets, encoding each distinct word once. Tokens must not cross word boundaries."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices, unique_words = factorize(
        binary_array(data, boundaries).view(pa.string())
    )
    ids, word_offsets = flat_lists(encode_words(unique_words).take(word_indices))
    return ids, word_offsets[np.searchsorted(boundaries, offsets)]
