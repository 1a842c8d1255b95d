"""Vectorized byte-pair encoding (BPE) merges, applied to many words in rounds over flat numpy arrays."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

NO_PIECE = -1

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table from a pair of pieces to the merged piece and its rank.

    A word is encoded by merging its lowest-ranked pair, the leftmost on a tie, until no mergeable pair remains.
    ``merge`` vectorizes that step across words, so the number of numpy calls depends only on the longest word.
    """

    def __init__(self, piece_ids: Mapping[str, int], ranks: np.ndarray) -> None:
        merge_rules = [
            (piece_ids[piece[:split_idx]], piece_ids[piece[split_idx:]], merged_id)
            for piece, merged_id in piece_ids.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in piece_ids and piece[split_idx:] in piece_ids
        ]
        left, right, merged_ids = np.array(merge_rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(pair_keys(left, right))
        # A failed lookup returns -1, which selects the sentinels appended here.
        self._products = np.append(merged_ids, np.int32(NO_PIECE))
        self._ranks = np.append(ranks, _NO_RANK).astype(np.int32)

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply all merges and return the piece starting at each symbol position, or ``NO_PIECE`` if none does."""
        pieces = np.full(len(symbols), NO_PIECE, np.int32)
        symbols, original_indices = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        merged_ids = np.full(len(symbols), NO_PIECE, np.int32)
        stale = np.flatnonzero(~is_word_start[1:])

        while len(symbols):
            merged_ids[stale] = self._product(symbols[stale], symbols[stale + 1])
            ranks = self._ranks[merged_ids]
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_word_start))[
                np.cumsum(is_word_start) - 1
            ]
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            pieces[original_indices[finished]] = symbols[finished]

            to_merge = self._due(
                np.flatnonzero(is_active & (ranks == min_ranks)),
                symbols,
                merged_ids,
                is_word_start,
            )
            symbols[to_merge], merged_ids[to_merge], is_active[to_merge + 1] = (
                merged_ids[to_merge],
                NO_PIECE,
                False,
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[to_merge] = True

            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            original_indices = original_indices[remaining]
            merged_ids = merged_ids[remaining]
            is_word_start = is_word_start[remaining]
            is_merged = is_merged[remaining]
            stale = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & ~is_word_start[1:]
            )
        return pieces

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._products[self._pairs.get_indexer(pair_keys(left, right))]

    def _due(
        self,
        candidates: np.ndarray,
        symbols: np.ndarray,
        merged_ids: np.ndarray,
        is_word_start: np.ndarray,
    ) -> np.ndarray:
        """Select the candidate pairs that can merge in this round with the same result as sequential merging.

        When pairs overlap, the leftmost takes precedence. If a merge creates a pair of equal or lower rank,
        that pair must merge next, so the word's remaining candidates are deferred to a later round.
        """
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        candidates = candidates[(candidates - run_starts) & 1 == 0]
        is_first_in_word = np.diff(np.cumsum(is_word_start)[candidates], prepend=0) > 0
        non_last = np.flatnonzero(~is_first_in_word[1:])

        positions = candidates[non_last]
        follows_merge = ~is_first_in_word[non_last] & (
            candidates[non_last - 1] == positions - 2
        )
        left = np.where(
            follows_merge, merged_ids[positions - 2], symbols[positions - 1]
        )
        left_merges = np.where(
            is_word_start[positions],
            NO_PIECE,
            self._product(left, merged_ids[positions]),
        )
        right_merges = self._product(merged_ids[positions], symbols[positions + 2])
        preempts_next = (
            np.minimum(self._ranks[left_merges], self._ranks[right_merges])
            <= self._ranks[merged_ids[positions]]
        )

        deferrals = np.zeros(len(candidates), np.int32)
        deferrals[non_last[preempts_next] + 1] = 1
        deferrals = np.cumsum(deferrals)
        return candidates[
            deferrals == np.maximum.accumulate(np.where(is_first_in_word, deferrals, 0))
        ]


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative int32 values as a unique int64 key."""
    return left.astype(np.int64) * 0x9E3779B1 + right
