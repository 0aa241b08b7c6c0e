"""Data quality audits: malformed messages, unknown fields and column profiles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    schema_of_variant,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from accesslake.functions.messages import (
    expand_once,
    parse_fields_as_strings,
    parse_fields_as_variants,
    is_malformed,
    json_type,
    may_be_long_integer,
    parse_value,
)
from accesslake.functions.times import parse_event_time
from accesslake.schema import LOG_FIELDS, RAW_SCHEMA, with_columns


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ingestion can't fully parse, each with its error `reason`."""
    return with_error_reason(messages).dropna(subset="reason")


def with_error_reason(messages: DataFrame) -> DataFrame:
    """Add a `reason` column with each message's first parse error, or null if it is valid.

    - empty: the payload is null or empty.
    - not_object: the payload isn't a complete JSON object.
    - wrong_type: a numeric field has a value incompatible with its column type.
    - no_fields: all seven fields are missing or null.
    - bad_time: the timestamp is missing or unparseable.

    Other missing fields, extra fields and unusual values are not errors.
    """
    value = col("value")
    is_corrupt = col("_damaged").isNotNull()
    schema = with_columns(RAW_SCHEMA, _damaged=StringType())
    record = parse_value(value, schema, columnNameOfCorruptRecord="_damaged")
    # Only messages already flagged as corrupt or malformed are parsed a second time.
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(
            (is_corrupt | is_malformed()) & parse_fields_as_strings(value).isNull(),
            "not_object",
        )
        .when(is_corrupt, "wrong_type")
        .when(is_malformed(), "no_fields")
        .when(parse_event_time(col("timestamp")).isNull(), "bad_time")
    )
    parsed = messages.select("*", expand_once(record))
    return parsed.select(*messages.columns, reason.alias("reason"))


def field_census(messages: DataFrame) -> DataFrame:
    """Count the top-level fields of the messages by name and JSON type.

    Ingestion silently drops fields that aren't `in_schema` and values of the wrong type. This
    report identifies them, with message counts and first and last seen times.
    """
    value = col("value")
    fields = messages.select(
        "broker_time",
        value,
        explode(parse_fields_as_variants(value)).alias("field_name", "variant"),
    ).withColumn("variant_schema", schema_of_variant("variant"))
    # Carry the payload through the aggregation only for the few messages that need reparsing.
    is_ambiguous = may_be_long_integer(col("variant"), col("variant_schema"))
    counts = (
        fields.withColumn("value", when(is_ambiguous, value))
        .groupBy("field_name", "variant_schema", "value")
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
    )
    field_text = parse_fields_as_strings(value)[col("field_name")]
    return (
        counts.groupBy(
            "field_name",
            json_type(col("variant_schema"), field_text).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*LOG_FIELDS))
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, minimum and maximum.

    For strings, the minimum and maximum are lengths. Each column is scanned and aggregated
    separately, which needs no extra I/O on a columnar table and is much faster than several
    distinct counts in one aggregation.
    """
    return reduce(
        DataFrame.union, (_profile_column(raw, field) for field in raw.schema)
    )


def _profile_column(raw: DataFrame, field: StructField) -> DataFrame:
    value, frequency = col("value"), col("count")
    measure = length(value) if field.dataType == StringType() else value
    value_counts = raw.groupBy(raw[field.name].alias("value")).count()
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(frequency)).alias("row_count"),
        zeroifnull(F.sum(when(value.isNull(), frequency))).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(measure).cast("double").alias("min_value"),
        F.max(measure).cast("double").alias("max_value"),
    )
