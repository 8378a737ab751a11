"""Window functions that ``weirflow.operators.windows.add_windows`` computes over series.

An *offset* function reads rows at a known offset from the current row. A *scan* reads all preceding or all following rows.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from weirflow.functions.expressions import array, double, quoted
from weirflow.operators.series import (
    PRECEDING_FRAME,
    POSITION,
    CUMULATIVE_FRAME,
    FULL_FRAME,
    Series,
)

# A non-negative row count: an integer, or a SQL expression that is constant within each series.
Steps = int | str

# Weights down to exp(-500) are well clear of double underflow, and anything smaller is negligible in a sum.
MAX_EXPONENT = 500

# Length ratio between successive levels of the partial sums that make up a trailing sum.
PARTIAL_SUM_FACTOR = 4


class Shift(NamedTuple):
    """An expression lagged by ``back`` rows. A negative offset is a lead."""

    value: str
    back: int | str


@dataclass(frozen=True)
class OffsetFunction(ABC):
    value: str
    steps: Steps

    def shifts(self) -> list[Shift]:
        """Return the shifted values this function depends on."""
        return [Shift(self.value, self.steps)]

    @abstractmethod
    def sql(self, shifted_exprs: Sequence[str]) -> str:
        """Return SQL for the result, given one expression per entry in ``shifts``."""


class Lag(OffsetFunction):
    """The value ``steps`` rows before the current row, or null if there is no such row."""

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        return shifted_exprs[0]


class Lead(Lag):
    """The value ``steps`` rows after the current row, or null if there is no such row."""

    def shifts(self) -> list[Shift]:
        return [
            Shift(
                self.value,
                -self.steps if isinstance(self.steps, int) else f"(-{self.steps})",
            )
        ]


class Change(OffsetFunction):
    """The current value minus the value ``steps`` rows earlier."""

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        return f"{self.value} - {shifted_exprs[0]}"


class TrailingArray(OffsetFunction):
    """A null-padded array of the values from a fixed number of preceding rows through the current row."""

    def shifts(self) -> list[Shift]:
        return [Shift(self.value, offset) for offset in range(self.steps, -1, -1)]

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        return array(shifted_exprs)


class StridedSum(OffsetFunction):
    """The sum of ``PARTIAL_SUM_FACTOR`` values at a fixed stride of ``steps`` rows, from the current row forward."""

    def shifts(self) -> list[Shift]:
        return [Shift(self.value, -i * self.steps) for i in range(PARTIAL_SUM_FACTOR)]

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        return " + ".join(shifted_exprs)


@dataclass(frozen=True)
class ExtendedSum(OffsetFunction):
    """A trailing sum, extended by ``steps`` rows if ``where`` is true. ``run`` is the sum of the last ``steps`` rows."""

    run: str
    where: str = "true"

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        return (
            f"IF({self.where}, {self.run} + nvl({shifted_exprs[0]}, 0D), {self.value})"
        )


class TrailingSum(OffsetFunction):
    """The rolling sum of the ``steps`` rows before the current row, or null if any of them is missing or null.

    No subtraction is used, so a huge value outside the frame cannot affect the sum. A fixed-length frame is decomposed
    into partial sums (*runs*) of 1, 4, 16, ... rows, which all frames share and which reuse the series' sort order.
    If the length varies by series, the frame is built from partial sums of 1, 2, 4, ... rows, each included when the
    corresponding bit of the frame length is set. All offsets are then constant, so this needs no extra sort either.

    Constant frames are special-cased, which keeps a stuck sensor's features exactly constant.
    """

    def _helper(self, prefix: str) -> str:
        return f"_{prefix} of {self.value}"

    def _run(self, length: int) -> str:
        return (
            quoted(self._helper(f"run of {length}"))
            if length > 1
            else f"({self.value})"
        )

    @property
    def _frame(self) -> str:
        return self._helper(f"frame of {self.steps}")

    def levels(self, max_length: int) -> list[dict[str, OffsetFunction]]:
        """Return the helper columns for frames of up to ``max_length`` rows. Each level depends on the previous one."""
        if isinstance(self.steps, int):
            first_level, *remaining_levels = self._run_sums().values() or [{}]
            return [self._previous() | first_level, *remaining_levels]
        levels = [self._previous()]
        doubled_sum_col = self._helper("doubled run")
        partial_sum = quoted(self._helper("previous"))
        frame_sum = "0D"
        for bit in range(max(max_length.bit_length(), 1)):
            extended_sum = ExtendedSum(
                frame_sum,
                1 << bit,
                partial_sum,
                f"bit_get(bigint({self.steps}), {bit}) = 1",
            )
            levels.append(
                {
                    doubled_sum_col: ExtendedSum(partial_sum, 1 << bit, partial_sum),
                    self._frame: extended_sum,
                }
            )
            partial_sum = quoted(doubled_sum_col)
            frame_sum = quoted(self._frame)
        return levels

    def _run_sums(self) -> dict[int, dict[str, StridedSum]]:
        """Return the partial-sum helper columns for a fixed-length frame, keyed by length."""
        partial_sums, length = {}, PARTIAL_SUM_FACTOR
        while length <= self.steps:
            stride = length // PARTIAL_SUM_FACTOR
            partial_sums[length] = {
                self._helper(f"run of {length}"): StridedSum(self._run(stride), stride)
            }
            length *= PARTIAL_SUM_FACTOR
        return partial_sums

    def _previous(self) -> dict[str, Lag]:
        """Return the lag-1 helper column shared by all frames over the same value."""
        return {self._helper("previous"): Lag(self.value, 1)}

    def running(self) -> dict[str, ScanFunction]:
        """Return shared helper columns locating the last null and last value change. Requires the first of ``levels``."""
        has_changed = f"{self.value} != {quoted(self._helper('previous'))}"
        return {
            self._helper("last gap"): PreviousNonNull(
                f"IF({self.value} IS NULL, {POSITION}, NULL)"
            ),
            self._helper("last change"): PreviousNonNull(
                f"IF({has_changed}, {POSITION}, NULL)"
            ),
        }

    def shifts(self) -> list[Shift]:
        if isinstance(self.steps, str):
            return [Shift(quoted(self._frame), 0)]
        return [Shift(self._run(length), offset) for length, offset in self.tiles()]

    def tiles(self) -> list[tuple[int, int]]:
        """Decompose a fixed-length frame into partial-sum segments, as (length, lag of first row) pairs."""
        segments, remaining_rows = [], self.steps
        for length in sorted([1, *self._run_sums()], reverse=True):
            segments += [
                (length, offset)
                for offset in range(remaining_rows, length - 1, -length)
            ]
            remaining_rows %= length
        return segments

    def sql(self, shifted_exprs: Sequence[str]) -> str:
        previous_value, last_null_pos, last_change_pos = map(
            quoted, self._previous() | self.running()
        )
        empty_expr, constant_expr, varying_expr = self._outcomes(
            previous_value, f"({' + '.join(shifted_exprs) or '0D'})"
        )
        return f"""CASE WHEN {self.steps} = 0 THEN {empty_expr}
                        WHEN nvl({last_null_pos}, -1) >= {POSITION} - {self.steps} THEN NULL
                        WHEN nvl({last_change_pos}, 0) <= {POSITION} - {self.steps} THEN {constant_expr}
                        ELSE {varying_expr} END"""

    def _outcomes(self, constant_value: str, frame_sum: str) -> tuple[str, str, str]:
        """Return the result expressions for an empty frame, a constant frame and the general case."""
        return "0D", f"{constant_value} * {self.steps}", frame_sum


class TrailingMean(TrailingSum):
    """The rolling mean over the same frame as ``TrailingSum``."""

    def _outcomes(self, constant_value: str, frame_sum: str) -> tuple[str, str, str]:
        return "double(NULL)", constant_value, f"try_divide({frame_sum}, {self.steps})"


@dataclass(frozen=True)
class ScanFunction(ABC):
    """A window function over all preceding or all following rows, excluding the current row.

    Within each block, one extra carry-in row summarizes all other blocks in that direction. Its position is -1 or the
    series length, and its value is the same scan applied to those blocks' aggregates.
    """

    value: str
    looks_ahead: ClassVar[bool] = False

    @abstractmethod
    def sql(self, series: Series) -> str:
        """Return SQL for the scan within a single block."""

    @abstractmethod
    def block_total(self, series: Series) -> str:
        """Return the aggregate expression that summarizes a whole block."""

    def over_blocks(self, series: Series, total_expr: str) -> ScanFunction:
        """Return the equivalent scan over a series of per-block aggregates."""
        return replace(self, value=total_expr)


class PreviousNonNull(ScanFunction):
    """The last non-null value before the current row."""

    def sql(self, series: Series) -> str:
        return f"last({self.value}, true) {series.over(PRECEDING_FRAME, backwards=self.looks_ahead)}"

    def block_total(self, series: Series) -> str:
        return f"{'min' if self.looks_ahead else 'max'}_by({self.value}, IF({self.value} IS NULL, NULL, {POSITION}))"


class NextNonNull(PreviousNonNull):
    """The first non-null value after the current row."""

    looks_ahead = True


class SumBefore(ScanFunction):
    """The sum over all preceding rows, or zero if there are none."""

    def sql(self, series: Series) -> str:
        return f"coalesce(sum({self.value}) {series.over(PRECEDING_FRAME)}, 0)"

    def block_total(self, series: Series) -> str:
        return f"sum({self.value})"


class SumAfter(SumBefore):
    """The sum of a non-null count over all following rows. Subtraction is exact for counts and avoids a sort."""

    looks_ahead = True

    def sql(self, series: Series) -> str:
        return f"sum({self.value}) {series.over(FULL_FRAME)} - sum({self.value}) {series.over(CUMULATIVE_FRAME)}"


@dataclass(frozen=True)
class DecayedSum(ScanFunction):
    """The exponentially decayed sum ``y[i] = decay * y[i - 1] + value[i - 1]``, starting from zero.

    The recurrence is solved in closed form as a running sum weighted by powers of ``decay``. If the powers would
    underflow a double, the rows are split into segments and the weights reset for each one. Earlier contributions
    are negligible by the end of a segment, so only the previous segment's final value is carried over.
    """

    decay: float | str

    @property
    def _decay(self) -> str:
        return f"({self.decay})" if isinstance(self.decay, str) else double(self.decay)

    def _running(self, position: str, length: int | str, window: str) -> str:
        weighted_sum = f"sum({self.value} * power({self._decay}, {length} - 1 - {position})) {window}"
        return f"coalesce(try_divide({weighted_sum}, power({self._decay}, {length} - {position})), 0D)"

    def sql(self, series: Series) -> str:
        block_pos = f"({POSITION} % {series.block_rows})"
        if not isinstance(
            self.decay, str
        ) and self.decay**series.block_rows >= math.exp(-MAX_EXPONENT):
            return self._running(
                block_pos, series.block_rows, series.over(PRECEDING_FRAME)
            )

        segment_length = f"least(greatest(floor({MAX_EXPONENT} / -ln({self._decay})), 1), {series.block_rows})"
        segment_id = f"IF({POSITION} < 0, -1, {block_pos} DIV {segment_length})"
        segment_pos = f"({block_pos} % {segment_length})"
        segment_sum = self._running(
            segment_pos, segment_length, series.over(PRECEDING_FRAME, within=segment_id)
        )
        carry = f"""CASE WHEN {POSITION} < 0 THEN {self.value}
                          WHEN {segment_pos} = {segment_length} - 1 THEN {segment_sum} * {self._decay} + {self.value} END"""
        return f"{segment_sum} + coalesce(last({carry}, true) {series.over(PRECEDING_FRAME)}, 0D) * power({self._decay}, {segment_pos})"

    def block_total(self, series: Series) -> str:
        rows_to_end = f"{series.block_rows - 1} - {POSITION} % {series.block_rows}"
        return f"struct(sum({self.value} * power({self._decay}, {rows_to_end})) AS total, max({self._decay}) AS decay)"

    def over_blocks(self, series: Series, total_expr: str) -> ScanFunction:
        return DecayedSum(
            f"{total_expr}.total", f"power({total_expr}.decay, {series.block_rows})"
        )


WindowFunction = OffsetFunction | ScanFunction
