"""Decode malformed payloads that can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    map_contains_key,
    regexp_extract,
    schema_of_variant,
    size,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from fieldtally.functions.columns import all_of, with_computed_columns
from fieldtally.schemas import double_field_names

_WRAPPED_OBJECT = r"(?s)\A\s*\[\s*(\{.*\})\s*\]\s*\z"
_QUOTED_DECIMAL = r"\A-?[0-9]+([.,][0-9]+)?\z"
_NUMBER_TYPES = "^(BIGINT|DECIMAL|DOUBLE)"


def _unwrap_singleton_array(payload: Column) -> Column:
    is_singleton = size(from_json(payload, "array<string>")) == 1
    inner_object = regexp_extract(payload, _WRAPPED_OBJECT, 1)
    return when(payload.rlike(_WRAPPED_OBJECT) & is_singleton, inner_object).otherwise(
        payload
    )


def decode_with_repairs(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``schema`` fields and a ``well_formed`` flag after applying three repairs to each payload.

    1. Unwrap an array whose only element is an object.
    2. Fall back to the uppercase key for a missing field. An explicit null does not count as missing.
    3. In numeric fields, parse quoted decimals with a point or comma separator. Whitespace is not trimmed.

    A payload is well-formed if it is a JSON object with a number or null in every numeric field.
    """
    payload = _unwrap_singleton_array(col("value").cast("string"))
    parsed_df = with_computed_columns(
        messages,
        _texts=from_json(payload, "map<string,string>"),
        _values=from_json(payload, "map<string,variant>"),
    )
    fields, checks = {}, [col("_texts").isNotNull()]
    for name in schema.names:
        key = when(map_contains_key("_texts", name), name).otherwise(name.upper())
        text = try_element_at("_texts", key)
        variant = try_element_at("_values", key)
        if name in double_field_names(schema):
            coerced_number = when(
                text.rlike(_QUOTED_DECIMAL),
                translate(text, ",", ".").try_cast("double"),
            )
            is_number = schema_of_variant(variant).rlike(_NUMBER_TYPES)
            fields[name] = when(is_number, variant.try_cast("double")).otherwise(
                coerced_number
            )
            checks.append(text.isNull() | col(name).isNotNull())
        else:
            fields[name] = text
    return (
        with_computed_columns(parsed_df, **fields)
        .withColumn("well_formed", all_of(checks))
        .drop("_texts", "_values")
    )
