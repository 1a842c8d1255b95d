"""Bit-pack columns of small integers into as few bytes per row as their value ranges allow.

Spark resends each cached block to a Python worker on every pass, and the transfer costs more than the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from slotcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

# One entry per column: [word index, bit offset, bit width, minimum value].
Layout = list[list[int]]

_WORD_BITS = 8


def pack_columns(columns: Sequence[np.ndarray]) -> tuple[Layout, list[bytes]]:
    """Bit-pack non-negative columns and return the layout and words. A column too wide to share gets its own word."""
    min_values = [int(column.min()) for column in columns]
    widths = [
        (int(column.max()) - min_value).bit_length()
        for column, min_value in zip(columns, min_values)
    ]
    layout = [[]] * len(columns)
    words = []
    used_bits = []
    for column_index in sorted(
        range(len(columns)), key=widths.__getitem__, reverse=True
    ):
        width, min_value = widths[column_index], min_values[column_index]
        word_index = next(
            (
                i
                for i, bits in enumerate(used_bits)
                if bits + width <= _WORD_BITS or not width
            ),
            len(words),
        )
        if word_index == len(words):
            words.append(
                np.zeros(
                    len(columns[column_index]), np.min_scalar_type((1 << width) - 1)
                )
            )
            used_bits.append(0)
        words[word_index] |= (columns[column_index] - min_value).astype(
            words[word_index].dtype
        ) << used_bits[word_index]
        layout[column_index] = [word_index, used_bits[word_index], width, min_value]
        used_bits[word_index] += width
    return layout, [word.tobytes() for word in words]


class LazyUnpackedColumns:
    """Unpacks each column of ``count`` packed rows on first access. ``places`` optionally selects rows by index."""

    def __init__(
        self,
        layout: Layout,
        words: Sequence[bytes],
        count: int,
        places: np.ndarray | None = None,
    ) -> None:
        word_arrays = [np.frombuffer(word, f"u{len(word) // count}") for word in words]
        self._words = (
            word_arrays
            if places is None
            else [word.take(places) for word in word_arrays]
        )
        self._layout = layout
        self._columns = [None] * len(layout)

    def __len__(self) -> int:
        return len(self._layout)

    def __getitem__(self, index: int) -> np.ndarray:
        if self._columns[index] is None:
            word_index, shift, width, min_value = self._layout[index]
            mask = (1 << width) - 1
            column = (
                self._words[word_index] >> shift if shift else self._words[word_index]
            ) & mask
            self._columns[index] = (
                column + np.min_scalar_type(min_value + mask).type(min_value)
                if min_value
                else column
            )
        return self._columns[index]
