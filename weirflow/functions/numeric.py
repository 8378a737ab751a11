"""SQL expressions for arithmetic on sensor values."""

from __future__ import annotations

from collections.abc import Iterable

from weirflow.functions.expressions import double

# Added to the denominator to avoid division by zero when a reading is zero.
RATIO_OFFSET = 1e-6


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite, propagating null. Spark orders NaN above infinity."""
    return f"(abs(double({value})) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Cast a value to a double, replacing NaN and infinities with null."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to the lower bound, then the upper bound. Null values stay null; null bounds are ignored."""
    return f"IF({value} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


def total(values: Iterable[str]) -> str:
    """Sum values row-wise, treating nulls as zero."""
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def ratio(numerator: str, denominator: str) -> str:
    return f"try_divide({numerator}, {denominator} + {double(RATIO_OFFSET)})"


def floor_div(dividend: str, divisor: str | int) -> str:
    """Floor-divide integers exactly, so that timestamps before 1970 fall in the correct bucket."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV ({divisor}))"


def parse_number(text: str) -> str:
    """Parse a finite decimal number with optional sign, decimal point and exponent. Any other text becomes null."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    return f"IF({text} RLIKE r'{pattern}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"
