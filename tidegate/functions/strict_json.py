"""Strict JSON parsing that rejects a payload unless all of it is valid."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VARIANT_ARRAY_TYPE = "array<variant>"

# A variant is limited to 128 MB and is less than eight times the size of its JSON text.
_MAX_SAFE_VARIANT_BYTES = 16 << 20
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Accept duplicate object keys, which JSON permits. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def extract(
    payload: Column, payload_name: Column, target_type: str, *keys: str
) -> Column:
    """Extract the value at path ``keys`` as ``target_type``, with null for parts that fail to cast.

    Returns null unless the entire payload is exactly one JSON value. Spark's parsers stop after
    the first value and ignore trailing content. To detect this, the payload is wrapped in an array
    with its own hash as the second element. The parser only finds the hash at that position if it
    has accepted everything before it.

    A payload too large for a single variant is never treated as invalid. If it is requested as a
    top-level ``VARIANT_ARRAY_TYPE``, its elements are parsed individually; otherwise the read
    fails with an error that includes ``payload_name``.
    """
    checksum = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_large_json = (F.octet_length(payload) > _MAX_SAFE_VARIANT_BYTES) & (
        F.json_array_length(wrapped) == 2
    )
    if target_type == VARIANT_ARRAY_TYPE and not keys:
        fallback = F.from_json(payload, target_type, _STRICT_JSON_OPTIONS)
    else:
        fallback = F.raise_error(
            F.concat(F.lit("Too large to parse: the payload of "), payload_name)
        )

    def extract_value(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "long") == checksum
        value = F.try_variant_get(parsed, ".".join(["$[0]", *keys]), target_type)
        return F.when(is_valid, value).when(parsed.isNull() & is_large_json, fallback)

    return F.transform(F.array(F.try_parse_json(wrapped)), extract_value)[0]


def as_string(value: Column) -> Column:
    """Cast a variant holding a JSON string to a string; return null for all other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast an integer or digit-string variant to a long; return null otherwise or on overflow."""
    value_type = F.schema_of_variant(value)
    text = value.cast("string")
    is_integer = (value_type == "BIGINT") | (
        (value_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return F.when(is_integer, text.try_cast("long"))
