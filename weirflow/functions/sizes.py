"""Estimate the in-memory size of rows from their data types and value lengths, without serializing them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)

from weirflow.functions.expressions import quoted

# Spark allocates one word per field, even if null. A row or struct adds one for its null bitmap; an array adds two.
WORD_BYTES = 8


def row_bytes(schema: StructType) -> str:
    """Build an expression that estimates a row's size in bytes. It reads only variable-length columns."""
    return _sum_terms(_field_size_terms("", schema, depth=0))


def _field_size_terms(
    prefix: str, struct: StructType, depth: int
) -> Iterator[int | str]:
    yield WORD_BYTES
    for field in struct:
        yield from _size_terms(prefix + quoted(field.name), field.dataType, depth)


def _size_terms(value: str, data_type: DataType, depth: int) -> Iterator[int | str]:
    """Yield the constants and expressions that sum to a value's size. ``depth`` is its array nesting level."""
    yield WORD_BYTES
    match data_type:
        case StructType():
            yield from _field_size_terms(f"{value}.", data_type, depth)
        case MapType():
            yield from _size_terms(
                f"map_keys({value})", ArrayType(data_type.keyType), depth
            )
            yield from _size_terms(
                f"map_values({value})", ArrayType(data_type.valueType), depth
            )
        case ArrayType(elementType=FloatType()):
            yield 2 * WORD_BYTES
            yield f"nvl(array_size({value}), 0) * {WORD_BYTES // 2}L"
        case ArrayType():
            acc, element = f"_total{depth}", f"_item{depth}"
            element_terms = list(_size_terms(element, data_type.elementType, depth + 1))
            yield 2 * WORD_BYTES
            if all(isinstance(term, int) for term in element_terms):
                yield f"nvl(array_size({value}), 0) * {_sum_terms(element_terms)}"
            else:
                yield f"nvl(aggregate({value}, 0L, ({acc}, {element}) -> {acc} + {_sum_terms(element_terms)}), 0)"
        case StringType() | BinaryType():
            yield f"nvl(octet_length({value}), 0)"
        case VariantType() | UserDefinedType():
            yield f"nvl(octet_length(string({value})), 0)"


def _sum_terms(terms: Iterable[int | str]) -> str:
    terms = list(terms)
    fixed_bytes = sum(term for term in terms if isinstance(term, int))
    return " + ".join(
        [f"{fixed_bytes}L", *(term for term in terms if isinstance(term, str))]
    )
