"""Build CLI options from function parameters, using annotations for types and names for help."""

import argparse
import inspect
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

HELP = {
    # Message sources and sinks
    "brokers": "Kafka bootstrap servers, as host:port",
    "topic_name": "the Kafka topic",
    "archive_path": "a folder of messages archived as Parquet, instead of Kafka",
    "lines_path": "a folder of messages as JSON lines, instead of Kafka",
    "topic_options": "options for Spark's Kafka or file connector, each as key=value",
    # Tables and directories
    "raw_path": "the raw table",
    "logs_path": "the logs table",
    "metrics_path": "the metrics table",
    "quarantine_path": "the table of what is set aside",
    "resent_path": "the table of the messages that were repaired and sent again",
    "report_path": "the table of the files that have unreadable rows",
    "source_path": "Parquet files of typed log rows",
    "output_path": "the folder that the job writes to",
    "lake_path": "the folder that holds all tables and checkpoints of the chain",
    "hourly_path": "the table of hourly metrics",
    "daily_path": "the table of daily metrics",
    "sketches_path": "the table of hourly address sketches",
    "calls_path": "the table of look-back calls to answer",
    "allowed_values_path": "the table of permitted endpoints and user agents",
    "model_path": "the folder that holds the model's versions",
    "models_path": "the table of models by endpoint",
    "detectors_path": "the table of calibrated detectors by endpoint",
    "anomalies_path": "the folder in which a detector has saved its anomalies",
    "folder_path": "the landing folder",
    "pattern": "the names of the folder's data files",
    # Streaming
    "checkpoint": "the job's own folder for its position and state",
    "start": "where to read the topic from at the first start: latest or earliest",
    "drain": "stop once the input that is there has been processed",
    "interval": "the time between micro-batches",
    "max_clock_lead": "skip events that are dated more than this after their arrival",
    "positions": "also store each message's partition and offset",
    "lateness": "how long after its end a window still takes events",
    "retrain_every": "how far the model may fall behind the scored windows",
    "wait_for_refits": "hold scoring up while a new model is fitted, for a repeatable run",
    # Time
    "end": "when the look-back ends, by default now",
    "hours": "how many hours to look back",
    "retention_hours": "how many hours of requests to keep",
    "day": "the UTC date to rebuild",
    "length": "the length of a window",
    "slide": "the time between the starts of two windows",
    "gap": "the longest pause within a visit",
    "allowance_seconds": "the lateness allowances to compare",
    "run_time": "the time of the run, by default now",
    "after": "take only the windows that end later than this",
    "until": "take only the windows that end no later than this",
    # Table and file maintenance
    "batch": "a name for this set of rows",
    "target_file_bytes": "how many bytes of small files to put into one new file",
    "rows": "how many rows of each file to show",
    "expected": "the columns that every file should have, in order",
    # Reports
    "ip": "the address, exactly as it is logged",
    "limit": "how many addresses to list",
    "weighted": "weight each window's mean response time by its requests",
    "share": "the share of a day's requests from which an address is reported",
    "rank_error": "how far an estimate's rank may be off, as a share of the values",
    "baseline": "how far back a window's baseline reaches",
    "min_windows": "the fewest windows that make a baseline or a detector",
    "min_stddev": "the spread that a baseline must exceed",
    "min_z_score": "how many standard deviations slower than its baseline a spike is",
    "min_errors": "the fewest server errors in a failing window",
    "min_error_rate": "the lowest percentage of server errors in a failing window",
    # Validation rules
    "status_codes": "the valid statuses",
    "response_time": "the least and the greatest valid response time",
    "bytes_sent": "the least and the greatest valid response size",
    "require_time": "also count a missing or unreadable time as a violation",
    # Anomaly detection
    "k": "the number of centres",
    "counts": "the numbers of centres to compare",
    "seed": "the seed for choosing the first centres",
    "scaled": "standardise both features before fitting",
    "threshold": "the distance beyond which a window is an anomaly, by default the model's or 2.0",
    "thresholds": "the thresholds to compare",
    "normal_share": "the share of the windows that should stay within their threshold",
}

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration string such as 30s, 5m, 2h or 1d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
}


def add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter. Unsupported types are skipped and keep their defaults."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    kwargs = {}
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) in (Sequence, tuple):
        param_type = get_args(param_type)[0]
        kwargs["nargs"] = "+"

    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=HELP[parameter.name])
    elif param_type in _PARSERS:
        help_text = HELP[parameter.name]
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs["default"] = parameter.default
            help_text += " (default: %(default)s)" if parameter.default else ""
        parser.add_argument(flag, type=_PARSERS[param_type], help=help_text, **kwargs)
