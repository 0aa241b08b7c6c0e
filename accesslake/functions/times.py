"""Event-time utilities.

All timestamps are UTC and stored as TIMESTAMP_NTZ. Spark's `date_trunc`, `date_format` and casts
convert such values through the session time zone. These expressions avoid that conversion, so
results are the same in every session.
"""

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    left,
    length,
    lit,
    pmod,
    right,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DEFAULT_HOURS = 24

# ISO 8601 with required seconds, optional fractional seconds and an optional UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
    r"(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_UTC_OFFSET_LENGTH = len("+00:00")


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal that allows predicate pushdown into Parquet scans."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", timestamp - time_literal(EPOCH), lit(MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", micros, time_literal(EPOCH))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return from_epoch_micros(unix_micros(instant))


def floor_time(timestamp: Column, duration: timedelta) -> Column:
    """Round `timestamp` down to an epoch-aligned multiple of `duration`, preserving nulls."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, lit(to_micros(duration))))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """A cheaper alternative to `floor_time` for grouping. Spark drops rows with null timestamps."""
    return window(timestamp, format_interval(duration))["start"]


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp, returning null for invalid input.

    The regex validates the format, since casts are lenient, and the cast rejects invalid dates.
    Strings without an offset are treated as UTC.
    """
    offset = right(text, lit(_UTC_OFFSET_LENGTH))
    has_offset = ~text.endswith("Z") & (offset.startswith("+") | offset.startswith("-"))
    local_ts = left(text, length(text) - _UTC_OFFSET_LENGTH).try_cast("timestamp_ntz")
    utc_ts = when(has_offset, local_ts - offset.try_cast("interval hour to minute"))
    return when(
        text.rlike(_TIMESTAMP_PATTERN), utc_ts.otherwise(text.try_cast("timestamp_ntz"))
    )


@dataclass(frozen=True)
class LookBack:
    """An inclusive time range of `hours` ending at `end`. Empty if `hours` is negative."""

    end: datetime = field(default_factory=utc_now)
    hours: float = DEFAULT_HOURS

    def __post_init__(self) -> None:
        object.__setattr__(self, "end", as_utc(self.end))

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "LookBack":
        """Create a look-back of whole hours that starts before `start` and ends at `end`."""
        return cls(end, (as_utc(end) - as_utc(start)) // HOUR + 1)

    @property
    def start(self) -> datetime:
        """The start of the look-back, clamped to the `datetime` range on overflow."""
        try:
            return self.end - timedelta(hours=self.hours)
        except OverflowError:
            return datetime.min if self.hours > 0 else datetime.max

    def covers(self, timestamp: Column) -> Column:
        """Check whether a timestamp falls within the look-back."""
        return timestamp.between(time_literal(self.start), time_literal(self.end))

    def touches(self, date: Column) -> Column:
        """Check whether a date overlaps the look-back. Used for date partition pruning."""
        start_date, end_date = (
            time_literal(dt).cast("date") for dt in (self.start, self.end)
        )
        return date.between(start_date, end_date)
