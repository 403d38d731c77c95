"""Strict JSON parsing in which a type mismatch affects only the mismatched value."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyhouse.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = StructField("#end", StringType())
# Randomized per process so that an input document cannot spoof the sentinel.
_SENTINEL_VALUE = uuid.uuid4().hex

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"


def parse(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a ``schema`` struct, or null if it is not exactly one JSON object.

    The text is parsed as a variant, which preserves decimal precision and casts each value
    independently. Valid documents that a variant cannot represent (duplicate keys or too large)
    fall back to ``from_json``, which yields the same values and keeps the last duplicate key.
    Both parsers ignore trailing content, so the text is wrapped in an array whose second element
    must be a sentinel.
    """
    wrapped = concat(
        lit("["), text, lit(f',{{"{_SENTINEL_FIELD.name}":"{_SENTINEL_VALUE}"}}]')
    )
    extended_schema = StructType([*schema.fields, _SENTINEL_FIELD])
    variant_result = try_variant_get(
        try_parse_json(wrapped), "$", f"array<struct<{extended_schema.toDDL()}>>"
    )
    sentinel_only = from_json(
        wrapped, ArrayType(StructType([_SENTINEL_FIELD])), _STRICT_JSON_OPTIONS
    )
    fallback = when(
        _extract_single_object(sentinel_only).isNotNull(),
        _parse_by_level(_tag_scalars(text), extended_schema),
    )
    return coalesce(_extract_single_object(variant_result), fallback)


def leaf_text(value: Column, path: str) -> Column:
    """Return a parsed leaf untrimmed, since whitespace in JSON strings is significant."""
    return value


def _extract_single_object(values: Column) -> Column:
    return evaluate_once(
        values,
        lambda items: when(
            get(items, 1)[_SENTINEL_FIELD.name] == _SENTINEL_VALUE, get(items, 0)
        ),
    )


def _tag_scalars(text: Column) -> Column:
    """Rewrite keys and strings as ``"|abc"``, and numbers as ``"1.50|"``.

    When values are read as text, this prevents strings from being mistaken for arrays or objects
    and numbers from being rounded.
    """
    return regexp_replace(
        text, f'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})', '"$2|$1"'
    )


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse one nesting level at a time, reading child values as strings.

    With a fully nested schema, a single type mismatch would null out an entire array.
    """
    if isinstance(data_type, ArrayType):
        elements = from_json(text, ArrayType(StringType()))
        return transform(
            elements, lambda item: _parse_by_level(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        string_schema = StructType(
            [StructField(f"|{f.name}", StringType()) for f in data_type]
        )
        return evaluate_once(
            from_json(text, string_schema),
            lambda node: struct(
                *(
                    _parse_by_level(node[f"|{f.name}"], f.dataType).alias(f.name)
                    for f in data_type
                )
            ),
        )
    untagged = regexp_replace(
        text, rf'(")\|({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN})\|"|\|\z', "$1$2$3"
    )
    non_string_value = try_parse_json(untagged).try_cast("string")
    return when(text.startswith("|"), substr(text, lit(2))).otherwise(non_string_value)
