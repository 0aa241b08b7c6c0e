"""Factories that build command inputs (tables, topics and models) from CLI options."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from accesslake.anomaly.incidents import get_latest_records
from accesslake.anomaly.model import AnomalyModel, ModelStore
from accesslake.anomaly.scoring import build_ip_points, score
from accesslake.anomaly.training import TrainingSet
from accesslake.functions.times import DEFAULT_HOURS, LookBack, utc_now
from accesslake.jobs.detection import read_anomalies, read_recent_points
from accesslake.landing.folder import DATA_FILE_PATTERN, LandingFolder
from accesslake.operators.validation import ValueRules
from accesslake.sources.catalog import (
    raw_table,
    read_allowed_values,
    read_calls,
    read_logs,
    read_metrics,
)
from accesslake.sources.topics import (
    DEFAULT_TOPIC,
    ArchivedTopic,
    JsonLinesTopic,
    KafkaTopic,
    Topic,
    WritableTopic,
)
from accesslake.streaming.run import StreamRun


def _build_topic(
    brokers: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
    archive_path: str | None = None,
    lines_path: str | None = None,
    topic_options: Sequence[str] = (),
) -> Topic:
    options = dict(option.split("=", 1) for option in topic_options)
    if sum(map(bool, (brokers, archive_path, lines_path))) != 1:
        raise ValueError(
            "name the topic with one of --brokers, --archive-path and --lines-path"
        )
    if brokers:
        return KafkaTopic(brokers, topic_name, options)
    if archive_path:
        return ArchivedTopic(archive_path, options)
    return JsonLinesTopic(lines_path, options)


def _build_destination(
    brokers: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
    lines_path: str | None = None,
    topic_options: Sequence[str] = (),
) -> WritableTopic:
    if bool(brokers) == bool(lines_path):
        raise ValueError("name the destination with one of --brokers and --lines-path")
    return _build_topic(brokers, topic_name, None, lines_path, topic_options)


def _read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    return topic.read(spark)


def _read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return raw_table(spark, raw_path).read()


def _read_logs(spark: SparkSession, logs_path: str) -> DataFrame:
    return read_logs(spark, logs_path)


def _read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    return read_metrics(spark, metrics_path)


def _read_sketches(spark: SparkSession, sketches_path: str) -> DataFrame:
    return spark.read.parquet(sketches_path)


def _build_look_back(
    end: datetime | None = None, hours: float = DEFAULT_HOURS
) -> LookBack:
    return LookBack(end or utc_now(), hours)


def _folder(
    spark: SparkSession, folder_path: str, pattern: str = DATA_FILE_PATTERN
) -> LandingFolder:
    return LandingFolder(spark, folder_path, pattern)


def _load_model(spark: SparkSession, model_path: str) -> AnomalyModel:
    return ModelStore(spark, model_path).load()


def _read_detectors(spark: SparkSession, detectors_path: str) -> DataFrame:
    return spark.read.parquet(detectors_path)


def _build_points(logs: DataFrame) -> DataFrame:
    return build_ip_points(logs)


def _read_anomalies(spark: SparkSession, anomalies_path: str) -> DataFrame:
    return get_latest_records(read_anomalies(spark, anomalies_path))


def _build_training_set(
    spark: SparkSession, logs_path: str, look_back: LookBack
) -> TrainingSet:
    return TrainingSet.of(read_recent_points(spark, logs_path, look_back))


# Parameters with these names are injected from the matching factory instead of a CLI option.
INPUTS: dict[str, Callable] = {
    "topic": _build_topic,
    "destination": _build_destination,
    "messages": _read_messages,
    "raw": _read_raw,
    "logs": _read_logs,
    "metrics": _read_metrics,
    "calls": read_calls,
    "sketches": _read_sketches,
    "allowed_values": read_allowed_values,
    "rules": ValueRules,
    "run": StreamRun,
    "look_back": _build_look_back,
    "folder": _folder,
    "model": _load_model,
    "detectors": _read_detectors,
    "points": _build_points,
    "scored": score,
    "anomalies": _read_anomalies,
    "training": _build_training_set,
}
