"""Schemas for topic messages and the tables derived from them.

All timestamps are timezone-naive UTC. A column named `*_date` is the table's partition column.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_columns(schema: StructType, /, **types: DataType) -> StructType:
    """Return `schema` with the given column types, preserving order and appending new columns."""
    return columns(**{field.name: field.dataType for field in schema} | types)


# A single topic record.
MESSAGE_SCHEMA = columns(
    msg_partition=LongType(),
    msg_offset=LongType(),
    broker_time=TimestampNTZType(),
    value=BinaryType(),
)
POSITION_FIELDS = ("msg_partition", "msg_offset")

# A request as sent by producers and landed in the raw table. The timestamp is still a string.
RAW_SCHEMA = columns(
    timestamp=StringType(),
    ip=StringType(),
    endpoint=StringType(),
    user_agent=StringType(),
    status_code=IntegerType(),
    response_time=DoubleType(),
    bytes_sent=IntegerType(),
)
LOG_FIELDS = tuple(RAW_SCHEMA.fieldNames())

# A request with its parsed event time.
LOG_SCHEMA = with_columns(RAW_SCHEMA, timestamp=TimestampNTZType())
DATED_LOG_SCHEMA = with_columns(LOG_SCHEMA, log_date=DateType())

# A look-back query. `route` is 'endpoints', 'ip', 'top-ips' or 'response-times'.
CALL_SCHEMA = columns(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    route=StringType(),
    ip=StringType(),
    look_back_hours=IntegerType(),
    row_limit=IntegerType(),
)

# An allowlist entry for the 'endpoint' or 'user_agent' field.
ALLOWED_VALUE_SCHEMA = columns(field_name=StringType(), allowed_value=StringType())

# The start is inclusive and the end is exclusive.
WINDOW_TYPE = columns(start=TimestampNTZType(), end=TimestampNTZType())

# Each mean is stored with its count and sum so that late-arriving requests can be merged exactly.
# created_by and updated_by identify the batches that inserted and last updated a row, if any.
METRICS_SCHEMA = columns(
    time_window=WINDOW_TYPE,
    endpoint=StringType(),
    request_count=LongType(),
    avg_response_time=DoubleType(),
    timed_count=LongType(),
    response_time_sum=DoubleType(),
    created_by=StringType(),
    updated_by=StringType(),
    window_date=DateType(),
)

_WINDOW_BOUNDS = columns(window_start=TimestampNTZType(), window_end=TimestampNTZType())

IP_FEATURES_SCHEMA = with_columns(
    _WINDOW_BOUNDS,
    ip=StringType(),
    request_count=LongType(),
    avg_response_time=DoubleType(),
    window_date=DateType(),
)

DISTINCT_IPS_SCHEMA = with_columns(
    _WINDOW_BOUNDS,
    request_count=LongType(),
    distinct_ips=LongType(),
    window_date=DateType(),
)

RESPONSE_TIMES_SCHEMA = with_columns(
    _WINDOW_BOUNDS,
    request_count=LongType(),
    min_response_time=DoubleType(),
    max_response_time=DoubleType(),
    avg_response_time=DoubleType(),
    stddev_response_time=DoubleType(),
    window_date=DateType(),
)

TOP_IPS_SCHEMA = columns(
    hour_start=TimestampNTZType(),
    ip_rank=IntegerType(),
    ip=StringType(),
    request_count=LongType(),
    log_date=DateType(),
)

HOURLY_COUNTS_SCHEMA = columns(
    hour_start=TimestampNTZType(),
    ip=StringType(),
    request_count=LongType(),
    log_date=DateType(),
)

ANOMALY_SCHEMA = columns(
    window=WINDOW_TYPE,
    ip=StringType(),
    request_count=LongType(),
    avg_response_time=DoubleType(),
    cluster=IntegerType(),
    distance=DoubleType(),
    run_stamp=StringType(),
)

EPISODE_SCHEMA = columns(
    ip=StringType(),
    episode_start=TimestampNTZType(),
    episode_end=TimestampNTZType(),
    window_count=LongType(),
    total_requests=LongType(),
    max_distance=DoubleType(),
    end_date=DateType(),
)

ENDPOINT_ANOMALY_SCHEMA = with_columns(
    _WINDOW_BOUNDS,
    endpoint=StringType(),
    request_count=LongType(),
    avg_response_time=DoubleType(),
    cluster=IntegerType(),
    distance=DoubleType(),
    threshold=DoubleType(),
    verdict=StringType(),
    window_date=DateType(),
)

# A closed window with its score, and the model version and micro-batch that produced the score.
SCORED_WINDOW_SCHEMA = with_columns(
    _WINDOW_BOUNDS,
    ip=StringType(),
    request_count=LongType(),
    avg_response_time=DoubleType(),
    model_version=IntegerType(),
    centres=StringType(),
    cluster=IntegerType(),
    distance=DoubleType(),
    is_anomaly=BooleanType(),
    window_date=DateType(),
    batch=StringType(),
)
