"""Parsing and serialisation for the wire format: one UTF-8 JSON object per request."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from accesslake.schema import LOG_FIELDS

# Timestamp format and response time precision used by producers.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
WIRE_RESPONSE_TIME_DECIMALS = 3


def parse_value(value: Column, schema: DataType | str, **options: str) -> Column:
    """Parse a JSON payload using `schema`. The string "NaN" is not accepted as a number."""
    return from_json(
        value.cast("string"), schema, {"allowNonNumericNumbers": "false", **options}
    )


def expand_once(record: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    With a plain projection, Catalyst would inline the expression into each downstream filter and
    parse every message several times. The generator acts as a barrier to predicate pushdown.
    """
    return inline(array(record))


def parse_fields_as_strings(value: Column) -> Column:
    """Parse top-level fields into a string map, or null if `value` isn't a complete JSON object."""
    return parse_value(value, "map<string,string>")


def parse_fields_as_variants(value: Column) -> Column:
    """Like `parse_fields_as_strings`, but with variant values that preserve their JSON types."""
    return try_variant_get(
        try_parse_json(value.cast("string")), "$", "map<string,variant>"
    )


def may_be_long_integer(variant: Column, variant_schema: Column) -> Column:
    """Check whether a DECIMAL or DOUBLE variant could be a JSON integer that overflowed BIGINT."""
    is_decimal_or_double = variant_schema.startswith("DECIMAL") | (
        variant_schema == "DOUBLE"
    )
    return is_decimal_or_double & (F.abs(variant.try_cast("double")) >= float(2**63))


def json_type(variant_schema: Column, text: Column) -> Column:
    """Infer a field's JSON type from its `schema_of_variant`.

    The field's `text` is required only where `may_be_long_integer` is true, and may otherwise be
    null.
    """
    return (
        when(variant_schema == "STRING", "string")
        .when((variant_schema == "BIGINT") | text.rlike(r"\A-?\d+\z"), "integer")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.isNull() | (variant_schema == "VOID"), "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("decimal")
    )


def is_malformed() -> Column:
    """Check whether all log fields in a raw row are null, as they are when parsing fails."""
    return reduce(and_, (col(name).isNull() for name in LOG_FIELDS))


def encode_message() -> Column:
    """Serialise a log row as a single line of JSON, omitting null fields."""
    fields = {name: col(name) for name in LOG_FIELDS}
    fields["response_time"] = F.round("response_time", WIRE_RESPONSE_TIME_DECIMALS)
    record = struct(*(column.alias(name) for name, column in fields.items()))
    return to_json(record, {"timestampNTZFormat": WIRE_TIME_FORMAT})
