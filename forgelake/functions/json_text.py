"""Strict JSON parsing.

Spark's parser stops after the first value, accepts some non-standard syntax and returns partial results
for malformed documents. These helpers wrap each document in an envelope ending with a sentinel field, and
accept it only if the parser reaches the sentinel without an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)

from forgelake.functions.evaluation import bind_value

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Fast path for the common case: an array of only strings needs no per-element type check.
_STRING_ARRAY_PATTERN = r'^\[(?:"(?:[^"\\]++|\\.)*+"[, ]*+)*+\]\z'


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse JSON as ``data_type``. Return null unless the entire input is one valid value of that type."""
    envelope = concat(lit('{"values":['), text, lit('],"end_of_envelope":true}'))
    parsed = from_json(
        envelope,
        f"values array<{data_type}>, end_of_envelope boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(result: Column) -> Column:
        is_valid = (
            result["end_of_envelope"]
            & result["damage"].isNull()
            & (size(result["values"]) == 1)
        )
        return when(is_valid, get(result["values"], 0))

    return bind_value(parsed, extract_value)


def array_elements(text: Column) -> Column:
    """Return the elements of a JSON array as strings, or null unless the entire input is a valid array."""
    return _parse_strict(text, "array<string>")


def object_text(text: Column) -> Column:
    """Return a JSON object as a string, or null unless the entire input is a valid object."""
    return when(text.rlike(r"^\s*\{"), _parse_strict(text, "string"))


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct with ``schema``. Return null unless the entire input is a valid object.

    Values that do not match their declared type become null. Only documents with such values are parsed twice.
    """
    return coalesce(
        _parse_strict(text, f"struct<{schema}>"), from_json(object_text(text), schema)
    )


def parse_objects(text: Column, schema: str) -> Column:
    """Parse each element of a JSON array as in :func:`parse_object`. Return null unless the array is valid."""
    parsed_elements = transform(
        array_elements(text), lambda element: from_json(element, schema)
    )
    return coalesce(_parse_strict(text, f"array<struct<{schema}>>"), parsed_elements)


def distinct_strings(text: Column) -> Column:
    """Return the distinct decoded strings in a JSON array, or an empty array if the input is not a valid array."""
    string_variants = F.filter(
        from_json(text, "array<variant>"),
        lambda value: schema_of_variant(value) == "STRING",
    )
    strings = (
        when(text == "[]", array())
        .when(text.rlike(_STRING_ARRAY_PATTERN), from_json(text, "array<string>"))
        .when(array_elements(text).isNotNull(), string_variants.cast("array<string>"))
    )
    return array_distinct(coalesce(strings, array()))


def default_if_absent(value: Column, data_type: str, default: object) -> Column:
    """Cast a ``variant`` field to ``data_type``, using ``default`` for a missing key. An explicit null stays null."""
    return when(value.isNull(), lit(default)).otherwise(value.try_cast(data_type))
