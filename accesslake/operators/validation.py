"""Field-level validation rules and violation reporting for log events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from accesslake.functions.measures import percent
from accesslake.functions.times import HOUR, floor_time
from accesslake.operators.joins import lookup_join, estimate_total_bytes

_OCTET_PATTERN = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"
_ALLOWLIST_FIELDS = ("endpoint", "user_agent")


@dataclass(frozen=True)
class ValueRules:
    """Request validation rules. Values are not trimmed or case-folded, and null fails every rule.

    The IP must be IPv4. The endpoint and the user agent must be in `allowed_values`, an allowlist
    of (field_name, allowed_value) rows. The other defaults are the status codes and inclusive
    ranges that producers emit. The timestamp is checked only if `require_time` is set.
    """

    allowed_values: DataFrame
    status_codes: tuple[int, ...] = (200, 201, 400, 401, 403, 404, 500)
    response_time: tuple[float, float] = (0.1, 5.0)
    bytes_sent: tuple[int, int] = (100, 10000)
    require_time: bool = False


def _build_field_checks(
    logs: DataFrame, rules: ValueRules
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `logs` joined to the allowlists, and a validity predicate for each field."""
    allowlist_df = rules.allowed_values.select("field_name", "allowed_value").dropna()
    size_bytes = estimate_total_bytes(allowlist_df)
    for field in _ALLOWLIST_FIELDS:
        lookup_df = allowlist_df.filter(col("field_name") == field).select(
            col("allowed_value").alias(field), lit(True).alias(f"_listed_{field}")
        )
        logs = lookup_join(
            logs, lookup_df.distinct(), [field], "left", max_bytes=size_bytes
        )
    checks = {"timestamp": col("timestamp").isNotNull()} if rules.require_time else {}
    return logs, checks | {
        "ip": col("ip").rlike(_IPV4_PATTERN),
        **{field: col(f"_listed_{field}").isNotNull() for field in _ALLOWLIST_FIELDS},
        "status_code": col("status_code").isin(list(rules.status_codes)),
        "response_time": col("response_time").between(*rules.response_time),
        "bytes_sent": col("bytes_sent").between(*rules.bytes_sent),
    }


def with_violations(logs: DataFrame, rules: ValueRules) -> DataFrame:
    """Add `violations`, a comma-separated list of null or invalid fields, empty for valid rows."""
    joined_df, checks = _build_field_checks(logs, rules)
    failed_fields = (
        when(is_valid, None).otherwise(field) for field, is_valid in checks.items()
    )
    return joined_df.select(
        *logs.columns, concat_ws(",", *failed_fields).alias("violations")
    )


def violations_by_hour(logs: DataFrame, rules: ValueRules) -> DataFrame:
    """Count missing and invalid values per hour and field to track data quality over time.

    Rows without a timestamp are grouped under a null hour. All fields are counted in one
    aggregation.
    """
    joined_df, checks = _build_field_checks(logs, rules)
    field_stats = (
        struct(
            lit(field).alias("field_name"),
            count("*").alias("rows_checked"),
            (count("*") - count(field)).alias("missing_count"),
            (count(field) - count_if(is_valid)).alias("invalid_count"),
        )
        for field, is_valid in checks.items()
    )
    hour_start = floor_time(col("timestamp"), HOUR).alias("hour_start")
    hourly_df = joined_df.groupBy(hour_start).agg(array(*field_stats).alias("fields"))
    violation_rate = percent(
        col("missing_count") + col("invalid_count"), "rows_checked"
    )
    return hourly_df.select("hour_start", inline("fields")).withColumn(
        "violation_rate", violation_rate
    )
