"""Strictly typed JSON decoders. Each returns null unless the value has exactly the expected type.

When parsed as strings, ``1`` and ``"1"`` are indistinguishable, and Spark's variant type rejects objects
with duplicate keys. Every string literal is therefore prefixed with a marker before parsing, so a field's
value is either a decoded string with the marker or the JSON text of a non-string value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)

from kinlake.functions.ids import UUID_PATTERN
from kinlake.functions.text import is_full_match
from kinlake.functions.times import parse_timestamp_lenient

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_MARKER = "'"

# Possessive quantifiers match the same input as greedy ones here, but avoid stack overflows on long strings.
STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
EMAIL_PATTERN = (
    r"[A-Za-z0-9_%+'-]++(?:\.[A-Za-z0-9_%+'-]++)*+@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}"
)


def parse_json_object(text: Column) -> Column:
    """Parse a single well-formed JSON object into a map for :func:`get_json_field`; otherwise return null."""
    return when(
        _is_single_json_value(text),
        _parse_fields(
            regexp_replace(text, STRING_LITERAL_PATTERN, f'"{STRING_MARKER}$1')
        ),
    )


def get_json_field(fields: Column, name: str) -> Column:
    """Return a field's value for decoding, or null if missing or null. Duplicate keys use the last value."""
    position = array_position(reverse(map_keys(fields)), STRING_MARKER + name)
    return get(map_values(fields), (size(fields) - position).cast("int"))


def json_string(value: Column) -> Column:
    """Decode a JSON string. Numbers are not coerced to strings."""
    return when(
        value.startswith(STRING_MARKER), substr(value, lit(len(STRING_MARKER) + 1))
    )


def json_integer(value: Column) -> Column:
    """Decode a 64-bit integer literal. Values such as ``"1"`` and ``1.0`` return null."""
    return when(is_full_match(value, "-?[0-9]+"), value.try_cast("bigint"))


def json_boolean(value: Column) -> Column:
    """Decode a JSON ``true`` or ``false``."""
    return when(value.isin("true", "false"), value == "true")


def json_uuid(value: Column) -> Column:
    """Decode a UUID string in 8-4-4-4-12 hex format and convert it to lowercase."""
    return when(
        is_full_match(value, STRING_MARKER + UUID_PATTERN), lower(json_string(value))
    )


def json_email(value: Column) -> Column:
    """Decode a string that is a valid email address. Whitespace is not trimmed."""
    return when(is_full_match(value, STRING_MARKER + EMAIL_PATTERN), json_string(value))


def json_timestamp(value: Column) -> Column:
    """Decode a valid ISO date or datetime string as a timestamp."""
    return parse_timestamp_lenient(json_string(value))


def json_ids(value: Column) -> Column:
    """Extract distinct integer IDs from an array of ``{"id": N}`` objects, skipping invalid entries."""
    entries = when(
        value.startswith("["), from_json(value, "array<string>", STRICT_JSON_OPTIONS)
    )
    ids = transform(
        transform(entries, _parse_fields),
        lambda entry: json_integer(get_json_field(entry, "id")),
    )
    return array_distinct(array_compact(ids))


def _parse_fields(marked: Column) -> Column:
    return from_json(marked, "map<string,string>", STRICT_JSON_OPTIONS)


def _is_single_json_value(text: Column) -> Column:
    """Check for exactly one JSON value. Wrap it in an array, since Spark otherwise ignores trailing content."""

    def wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    # A "]" in the input could close the array early, so verify that appending an element increases the length.
    return (wrapped_length(",0]") == 2) & (
        ~text.contains("]") | (wrapped_length("]") == 1)
    )
