"""Repair malformed messages that have an unambiguous fix."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    ifnull,
    lit,
    map_contains_key,
    map_keys,
    schema_of_variant,
    struct,
    to_json,
    transform,
    translate,
    when,
    zip_with,
)

from accesslake.functions.messages import (
    expand_once,
    parse_fields_as_strings,
    parse_fields_as_variants,
)
from accesslake.operators.audits import with_error_reason
from accesslake.schema import LOG_FIELDS

_INTEGER_FIELDS = ("status_code", "bytes_sent")
_NUMBER_FIELDS = (*_INTEGER_FIELDS, "response_time")
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repaired_messages(invalid_df: DataFrame) -> DataFrame:
    """Return the messages that are valid after repair, with the corrected JSON in `repaired`.

    1. A missing field is filled from the key that matches its name case-insensitively. If several
       keys match, the message is not repaired.
    2. In a numeric field, a string that is exactly a JSON number is converted to that number.
    3. In an integer field, a number with an integral value, such as 200.0, becomes an integer.

    Only JSON objects are repaired, and their other fields are preserved.
    """
    value = col("value")
    string_fields = col("_texts")
    fields = struct(
        parse_fields_as_strings(value).alias("_texts"),
        parse_fields_as_variants(value).alias("_variants"),
    )

    def normalize_key(key: Column) -> Column:
        lowercase_key = translate(key, ascii_uppercase, ascii_lowercase)
        should_rename = lowercase_key.isin(*LOG_FIELDS) & ~map_contains_key(
            string_fields, lowercase_key
        )
        return when(should_rename, lowercase_key).otherwise(key)

    def serialize_member(original_key: Column, key: Column) -> Column:
        json_value = _json_value(
            key, string_fields[original_key], col("_variants")[original_key]
        )
        return concat(to_json(key.cast("variant")), lit(":"), json_value)

    json_members = array_join(
        zip_with(map_keys(string_fields), "_names", serialize_member), ","
    )
    rewritten_df = (
        invalid_df.select(struct("*").alias("_original"), expand_once(fields))
        .withColumn("_names", transform(map_keys(string_fields), normalize_key))
        .filter(
            col("_variants").isNotNull() & (array_distinct("_names") == col("_names"))
        )
        .select("_original", concat(lit("{"), json_members, lit("}")).alias("value"))
    )
    valid_df = with_error_reason(rewritten_df).filter(col("reason").isNull())
    return valid_df.select("_original.*", value.alias("repaired"))


def _json_value(field_name: Column, text: Column, variant: Column) -> Column:
    """Serialize a field value as JSON. `text` is unquoted for strings and JSON for other types."""
    is_number = field_name.isin(*_NUMBER_FIELDS) & text.rlike(_JSON_NUMBER_PATTERN)
    as_decimal = text.try_cast("decimal(38, 27)")
    as_long = as_decimal.cast("long")
    is_integral = (as_decimal == as_long.try_cast("decimal(38, 27)")) & (
        text.try_cast("double") == as_long
    )
    return (
        when(
            is_number & field_name.isin(*_INTEGER_FIELDS) & is_integral,
            as_long.cast("string"),
        )
        .when(~is_number & (schema_of_variant(variant) == "STRING"), to_json(variant))
        .otherwise(ifnull(text, lit("null")))
    )
