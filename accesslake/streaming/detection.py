"""Streaming jobs that detect anomalies in windows as they close."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from accesslake.anomaly.endpoints import endpoint_anomalies
from accesslake.anomaly.incidents import episodes
from accesslake.anomaly.model import AnomalyModel, ModelStore
from accesslake.anomaly.scoring import as_anomaly_records, find_anomalies
from accesslake.functions.times import LookBack, utc_now
from accesslake.jobs.detection import train_model
from accesslake.operators.windows import (
    ALLOWED_LATENESS,
    window_metrics,
    with_window_date,
)
from accesslake.sources.catalog import (
    anomaly_table,
    endpoint_anomalies_table,
    episodes_table,
)
from accesslake.sources.storage import checkpoint_dataframe
from accesslake.sources.topics import Topic
from accesslake.streaming.run import StreamRun


def start_scoring(
    spark: SparkSession,
    topic: Topic,
    model: AnomalyModel | None,
    output_path: str,
    run: StreamRun,
    threshold: float | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Score the topic with a pretrained model and write the anomalies as JSON.

    Each anomaly is written once, when its window closes, to a directory named after this run's
    start time. The job fails to start if `model` is None.
    """
    events = run.events(spark, topic, ["ip", "response_time"])
    records = as_anomaly_records(
        find_anomalies(events, model, threshold, lateness), utc_now()
    )
    return run.launch(anomaly_table(spark, output_path).stream_writer(records))


def start_detector(
    spark: SparkSession,
    topic: Topic,
    logs_path: str,
    model_path: str,
    output_path: str,
    run: StreamRun,
    look_back: LookBack,
    threshold: float | None = None,
) -> StreamingQuery:
    """Train a model on the logs in the look-back period, then detect anomalies in the topic.

    Every start trains and saves a new model, and fails if there is no training data. Open windows
    are restored from the checkpoint, and no anomaly is written twice.
    """
    train_model(spark, logs_path, model_path, look_back)
    model = ModelStore(spark, model_path).load()
    return start_scoring(spark, topic, model, output_path, run, threshold)


def start_episodes(
    spark: SparkSession,
    topic: Topic,
    model: AnomalyModel | None,
    output_path: str,
    run: StreamRun,
    threshold: float | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Sessionize each IP's anomalies into episodes and append one row per completed episode.

    Open episodes are held in streaming state and survive a restart.
    """
    events = run.events(spark, topic, ["ip", "response_time"])
    closed_episodes = episodes(find_anomalies(events, model, threshold, lateness))
    output_df = closed_episodes.withColumn("end_date", col("episode_end").cast("date"))
    return run.launch(episodes_table(spark, output_path).stream_writer(output_df))


def start_endpoint_scoring(
    spark: SparkSession,
    topic: Topic,
    detectors: DataFrame,
    output_path: str,
    run: StreamRun,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append closed windows that are anomalous or whose endpoint has no detector.

    The query uses a snapshot of the detectors, so they can be retrained while it runs. A restart
    picks up the new ones.
    """
    events = run.events(spark, topic, ["endpoint", "response_time"])
    anomalies = endpoint_anomalies(
        window_metrics(events, lateness=lateness), checkpoint_dataframe(detectors)
    )
    table = endpoint_anomalies_table(spark, output_path)
    return run.launch(table.stream_writer(with_window_date(anomalies)))
