"""Strict JSON parsing. Spark's defaults accept malformed input that signals a corrupt download."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel keys that `try_parse_envelope` puts around its input. Random, so input cannot spoof them.
_OPENING = uuid.uuid4().hex
_CLOSING = uuid.uuid4().hex


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON with an explicit schema. Fields with a type mismatch are null; others are kept."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _wrap_in_envelope(text: Column | str) -> Column:
    """Wrap the text in an object whose last field is parsed only if the text is a complete value.

    Without the envelope, Spark stops after the first value and ignores trailing content.
    """
    return F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))


def _is_single_value(text: Column | str) -> Column:
    """Check for exactly one value, rejecting text like `1,"x":2` that injects envelope fields."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def is_json(text: Column | str) -> Column:
    """Check whether the text is one complete JSON value with no trailing content."""
    is_complete = parse_json(_wrap_in_envelope(text), "complete boolean")[
        "complete"
    ].isNotNull()
    return is_complete & _is_single_value(text)


def try_parse_envelope(text: Column | str, data_type: str) -> Column:
    """Parse the text as `data_type` inside an envelope and return the parse result.

    Validate the result with `is_valid_json_result` and extract its value with `get_parsed_value`.
    The envelope is parsed as a map, which exposes any fields injected by the text, so a single pass
    both parses the value and detects trailing content.
    """
    prefix = f'{{"fields":{{"{_OPENING}":'
    suffix = f',"{_CLOSING}":null}}}}'
    wrapped = F.concat(F.lit(prefix), text, F.lit(suffix))
    schema = f"fields map<string, {data_type}>, _mishap string"
    return F.from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_mishap"},
    )


def get_parsed_value(parse_result: Column) -> Column:
    """Extract the parsed value from a `try_parse_envelope` result."""
    return parse_result["fields"][_OPENING]


def is_valid_json_result(parse_result: Column, text: Column | str) -> Column:
    """Check whether the text is valid JSON, like `is_json`, reusing an existing parse result.

    Spark reports type mismatches and syntax errors the same way, so the text is parsed again, but
    only if it was flagged as a corrupt record.
    """
    has_expected_keys = F.map_keys(parse_result["fields"]).eqNullSafe(
        F.lit([_OPENING, _CLOSING])
    )
    return F.when(parse_result["_mishap"].isNull(), has_expected_keys).otherwise(
        is_json(text)
    )


def _first_non_whitespace_char(text: Column | str) -> Column:
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null or contains only JSON whitespace."""
    return F.isnull(text) | (_first_non_whitespace_char(text) == "")


def starts_with_array(text: Column | str) -> Column:
    """Check whether the first non-whitespace character opens a JSON array."""
    return _first_non_whitespace_char(text) == "["


def starts_with_object(text: Column | str) -> Column:
    """Check whether the first non-whitespace character opens a JSON object."""
    return _first_non_whitespace_char(text) == "{"


def array_elements(text: Column | str) -> Column:
    """Parse a JSON array into strings, so that an invalid element cannot affect the others."""
    return parse_json(text, "array<string>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    json_types = F.expr(
        "map('object', 'object', 'array', 'array', 'string', 'string', 'boolean', 'boolean', "
        "'void', 'null')"
    )
    return F.when(
        F.isnotnull(value), F.coalesce(json_types[spark_type], F.lit("number"))
    )


def string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def strict_fields(record: Column, schema: StructType) -> dict[str, Column]:
    """Return the struct fields that are or contain variants, with `string_or_null` applied."""
    fields = {}
    for field in schema:
        if isinstance(field.dataType, VariantType):
            fields[field.name] = string_or_null(record[field.name])
        elif (
            isinstance(field.dataType, StructType)
            and "variant" in field.dataType.simpleString()
        ):
            fields[field.name] = with_strict_strings(record[field.name], field.dataType)
    return fields


def with_strict_strings(record: Column, schema: StructType) -> Column:
    """Apply `string_or_null` to a struct's variant fields, recursing into nested structs."""
    result = record
    for name, value in strict_fields(record, schema).items():
        result = result.withField(name, value)
    return result
