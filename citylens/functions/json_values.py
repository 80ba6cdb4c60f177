"""Strict JSON parsing using the variant type, which distinguishes a missing key from an explicit null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct with ``schema``, returning null unless it is exactly one complete JSON object.

    A nested value that does not match the schema becomes null without affecting other fields. Spark's parsers
    stop after the first value, so trailing content is detected by wrapping the text in an array whose second
    element must be a sentinel. The sentinel is a hash of the text, which the text cannot contain, so it is
    second only if the array has exactly two elements.
    """
    sentinel = F.sha2(text, 256)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))

    def unwrap(parsed_array: Column) -> Column:
        is_complete = F.try_variant_get(parsed_array, "$[1]", "string") == sentinel
        return F.when(is_complete, F.try_variant_get(parsed_array, "$[0]", schema))

    # Bind the parsed array to a lambda variable to avoid reparsing it on each use.
    parsed = F.transform(F.array(F.try_parse_json(wrapped_json)), unwrap)[0]

    # Variants reject duplicate keys, which are still valid JSON. Fall back to from_json, which keeps the last value.
    is_object = text.rlike(r"\A\s*\{") & (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    return F.coalesce(
        parsed, F.when(is_object, F.from_json(text, schema, _STRICT_JSON_OPTIONS))
    )


def json_number(value: Column, data_type: str = "double") -> Column:
    """Extract a JSON number as ``data_type``. Unlike a plain cast, this returns null for strings and booleans."""
    return F.when(~F.is_variant_null(value), F.to_json(value).try_cast(data_type))


def json_text(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
