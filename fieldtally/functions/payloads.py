"""Encode and decode the JSON payloads of the invoice and intervention topics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    from_json,
    length,
    lower,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from fieldtally.functions.columns import with_struct_fields
from fieldtally.schemas import STRING, double_field_names, make_schema

_REJECTED_TEXT = "_rejected_text"


def _payload_as_string() -> Column:
    return col("value").cast("string")


def decode(
    messages: DataFrame, schema: StructType, only: Sequence[str] = ()
) -> DataFrame:
    """Replace ``value`` with the parsed ``schema`` fields, or the subset listed in ``only``.

    No messages are dropped. A missing key or type mismatch sets that field to null, and a
    payload that is not a JSON object sets all fields to null.
    """
    read_schema = StructType([schema[name] for name in only]) if only else schema
    return with_struct_fields(
        messages, from_json(_payload_as_string(), read_schema)
    ).drop("value")


def decode_with_defects(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode messages, keeping ``value`` and adding ``defect``: null, ``empty``, ``malformed`` or ``wrong_type``."""
    parsed = from_json(
        _payload_as_string(),
        make_schema(schema, **{_REJECTED_TEXT: STRING}),
        {"columnNameOfCorruptRecord": _REJECTED_TEXT},
    )
    # Only the few corrupt records are re-parsed, to distinguish malformed JSON from a type mismatch.
    is_object = from_json(_payload_as_string(), "map<string,string>").isNotNull()
    defect = (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(
            col(_REJECTED_TEXT).isNotNull(),
            when(is_object, "wrong_type").otherwise("malformed"),
        )
        .when(~_payload_as_string().contains("{"), "malformed")
    )
    return (
        with_struct_fields(messages, parsed)
        .withColumn("defect", defect)
        .drop(_REJECTED_TEXT)
    )


def encode(schema: StructType) -> Column:
    """Serialize a row's ``schema`` fields, including nulls, to a UTF-8 JSON object that round-trips via ``decode``."""
    json_str = to_json(struct(*schema.names), {"ignoreNullFields": "false"})
    # Spark quotes NaN and +/-Infinity, but consumers treat a quoted number as a type mismatch.
    double_fields = double_field_names(schema)
    non_finite_pattern = f'([{{,]"(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"'
    has_non_finite = array_max(array(*map(F.abs, double_fields))) >= math.inf
    return (
        when(has_non_finite, regexp_replace(json_str, non_finite_pattern, "$1$2"))
        .otherwise(json_str)
        .cast("binary")
    )


def extract_field_types(messages: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per top-level key, with ``field_name`` and ``json_type``."""
    fields = explode(from_json(_payload_as_string(), "map<string,variant>")).alias(
        "field_name", "_content"
    )
    variant_type = col("_kind")
    json_type = (
        when(variant_type.isin("string", "boolean", "object", "array"), variant_type)
        .when(variant_type == "void", "null")
        .otherwise("number")
    )
    return (
        messages.select("*", fields)
        .withColumn(
            "_kind", lower(substring_index(schema_of_variant("_content"), "<", 1))
        )
        .withColumn("json_type", json_type)
        .drop("value", "_content", "_kind")
    )
