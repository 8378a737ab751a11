"""Vectorized NumPy implementations of window functions, applied to whole blocks inside tasks.

Spark's windows copy each row for every level of helper columns and sort once per ordering. With dozens of functions,
that costs several times as much as processing the blocks in NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.operators.series import BLOCK, LENGTH, POSITION
from weirflow.operators.window_functions import (
    MAX_EXPONENT,
    PARTIAL_SUM_FACTOR,
    Change,
    DecayedSum,
    Lag,
    SumAfter,
    SumBefore,
    TrailingMean,
    TrailingSum,
    WindowFunction,
)

# On a sentinel row, holds each scan's carry-in value from the rows outside the block on that side.
BEYOND = "_beyond"

# Below this decay factor, the chunks of a decayed sum are too short to vectorize.
_MIN_DECAY = 0.1


class NullableArray(NamedTuple):
    numbers: np.ndarray
    is_known: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> NullableArray:
        return cls(column.fill_null(0).to_numpy(), column.is_valid().to_numpy())


def has_vectorized_form(function: WindowFunction, block_rows: int) -> bool:
    if isinstance(function, Lag | Change | TrailingSum):
        return isinstance(function.steps, int) and function.steps <= block_rows
    if isinstance(function, DecayedSum):
        return isinstance(function.decay, float) and _MIN_DECAY <= function.decay < 1
    return isinstance(function, SumBefore)


class Blocks:
    """A sorted batch of blocks, each padded with overlap rows from its neighbours and a sentinel row at either end.

    Results are valid only for rows where ``is_own`` is true.
    """

    def __init__(
        self, rows: pa.Table, keys: Sequence[str], block_rows: int, scans: Sequence[str]
    ) -> None:
        self.rows = rows = rows.sort_by(
            [(name, "ascending") for name in (*keys, BLOCK, POSITION)]
        )
        self.positions = rows[POSITION].to_numpy()
        self._lengths = rows[LENGTH].to_numpy()
        self._is_stand_in = (self.positions == -1) | (self.positions == self._lengths)
        self.is_own = (
            self.positions // block_rows == rows[BLOCK].to_numpy()
        ) & ~self._is_stand_in
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
            for name in (*keys, BLOCK)
        ]
        self._bounds = np.flatnonzero(
            np.concatenate([[True], np.any(key_changes, axis=0), [True]])
        )
        # For each row, the indices of the first and last rows of its block.
        sizes = np.diff(self._bounds)
        self.firsts, self.lasts = (
            self._bounds[:-1].repeat(sizes),
            self._bounds[1:].repeat(sizes) - 1,
        )
        self._beyond = rows[BEYOND].filter(self._is_stand_in)
        self._scans = list(scans)
        self._block_rows, self._runs = block_rows, {}

    def scanned(self, values: NullableArray, scan_name: str) -> NullableArray:
        """Return the input for a scan, with overlap rows set to null and sentinel rows set to their carry-in values."""
        data = np.where(self.is_own, values.numbers, 0)
        is_valid = values.is_known & self.is_own
        if len(self._beyond):
            carry_in = NullableArray.of(
                pc.list_element(self._beyond, self._scans.index(scan_name))
            )
            data[self._is_stand_in], is_valid[self._is_stand_in] = carry_in
        return NullableArray(data, is_valid)

    def compute(self, name: str, function: WindowFunction) -> NullableArray:
        """Evaluate a window function. It must satisfy ``has_vectorized_form`` and its value must be a column name."""
        values = NullableArray.of(self.rows[function.value])
        all_valid = np.ones(len(self.rows), bool)
        match function:
            case Lag():
                return self._shifted(values, function.shifts()[0].back)
            case Change():
                lagged = self._shifted(values, function.steps)
                return NullableArray(
                    values.numbers - lagged.numbers, values.is_known & lagged.is_known
                )
            case TrailingSum(steps=0):
                return NullableArray(
                    np.zeros(len(self.rows)),
                    all_valid != isinstance(function, TrailingMean),
                )
            case TrailingSum():
                return self._trailing(values, function)
            case DecayedSum():
                return NullableArray(
                    self._decayed(self.scanned(values, name).numbers, function.decay),
                    all_valid,
                )
        prefix_sums = np.append(0, self.scanned(values, name).numbers.cumsum())
        if isinstance(function, SumAfter):
            return NullableArray(
                prefix_sums[self.lasts + 1] - prefix_sums[1:], all_valid
            )
        return NullableArray(prefix_sums[:-1] - prefix_sums[self.firsts], all_valid)

    def _shifted(self, values: NullableArray, offset: int) -> NullableArray:
        in_bounds = (self.positions >= offset) & (
            self.positions - offset < self._lengths
        )
        return NullableArray(
            np.roll(values.numbers, offset),
            np.roll(values.is_known, offset) & in_bounds,
        )

    def _trailing(self, values: NullableArray, function: TrailingSum) -> NullableArray:
        """Aggregate each frame from the same partial sums as ``TrailingSum``, so floating-point rounding matches."""
        steps = function.steps
        previous = np.roll(values.numbers, 1)
        partial_sums = self._runs.setdefault(function.value, {1: values.numbers})
        while (max_length := max(partial_sums)) * PARTIAL_SUM_FACTOR <= steps:
            shifted_sums = (
                np.roll(partial_sums[max_length], -i * max_length)
                for i in range(PARTIAL_SUM_FACTOR)
            )
            partial_sums[max_length * PARTIAL_SUM_FACTOR] = reduce(np.add, shifted_sums)
        total = reduce(
            np.add,
            (
                np.roll(partial_sums[length], offset)
                for length, offset in function.tiles()
            ),
        )

        def none_in_window(mask: np.ndarray, window_size: int) -> np.ndarray:
            prefix_counts = mask.cumsum() - mask
            return prefix_counts == np.roll(prefix_counts, window_size)

        choices = (
            (previous, total / steps)
            if isinstance(function, TrailingMean)
            else (previous * steps, total)
        )
        is_valid = (self.positions >= steps) & none_in_window(~values.is_known, steps)
        return NullableArray(
            np.where(none_in_window(values.numbers != previous, steps - 1), *choices),
            is_valid,
        )

    def _decayed(self, values: np.ndarray, decay: float) -> np.ndarray:
        chunk_size = min(math.floor(MAX_EXPONENT / -math.log(decay)), self._block_rows)
        powers = decay ** np.arange(chunk_size + 1.0)
        sums = np.zeros(len(values))
        for block_start, block_end in pairwise(self._bounds):
            own_indices = block_start + np.flatnonzero(
                self.is_own[block_start:block_end]
            )
            carry_in = values[block_start] if self._is_stand_in[block_start] else 0.0
            for start in own_indices[::chunk_size]:
                count = min(chunk_size, own_indices[-1] + 1 - start)
                chunk_sums = sums[start : start + count]
                chunk_values = values[start : start + count]
                weights = powers[::-1][1:count]
                chunk_sums[1:] = (chunk_values[:-1] * weights).cumsum() / weights
                chunk_sums += carry_in * powers[:count]
                carry_in = chunk_sums[-1] * decay + chunk_values[-1]
        return sums
