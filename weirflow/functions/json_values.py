"""Strict parsing of JSON documents whose values may be missing, null or of the wrong type.

Values are parsed as variants, which distinguish these three cases: a missing key is a SQL null, while a JSON
null is a variant null.
"""

from __future__ import annotations

from collections.abc import Iterable

from weirflow.functions.expressions import quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def object_schema(keys: Iterable[str]) -> str:
    """Build a schema that reads the given keys of a JSON object as variants and ignores the rest."""
    return "STRUCT<" + ", ".join(f"{quoted(key)}: VARIANT" for key in keys) + ">"


def parse_document(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``. The result is null unless the whole text is one well-formed value of that type.

    Spark ignores content after the first value and accepts an object in place of an array. Wrapping the text in an
    object prevents both, but lets it inject members or close the object early. Wrapped in a single-element array, it
    could only close the array. Text that is valid in both envelopes therefore has no trailing content.
    """
    object_envelope = f"""concat('{{"body":', {text}, ',"closed":true}}')"""
    parsed = f"from_json({object_envelope}, 'body {data_type}, closed BOOLEAN', {_STRICT_JSON_OPTIONS})"
    is_single_value = f"json_array_length(concat('[', {text}, ']')) = 1"
    return f"transform(array({parsed}), envelope -> IF(envelope.closed AND {is_single_value}, envelope.body, NULL))[0]"


def get_member(value: str, key: str) -> str:
    """Extract a member of a JSON object, or null if the key is missing or the value is not an object."""
    return f"try_variant_get({value}, '$.{key}')"


def as_string(value: str) -> str:
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def as_boolean(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS BOOLEAN), NULL)"


def as_integer(value: str, data_type: str = "INT") -> str:
    """Cast a JSON integer to ``data_type``. Out-of-range and non-integer values become null."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS {data_type}), NULL)"


def as_number(value: str) -> str:
    """Cast a JSON number to a double. Other values become null; strings and booleans are never coerced."""
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS DOUBLE))"
