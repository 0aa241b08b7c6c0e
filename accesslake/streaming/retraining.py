"""Streaming anomaly detection with periodic background retraining."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from accesslake.anomaly.grouped import DEFAULT_CLUSTERS
from accesslake.anomaly.model import FEATURES, ModelStore
from accesslake.anomaly.scoring import build_ip_points, score
from accesslake.anomaly.training import NoTrainingPointsError, TrainingSet
from accesslake.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    LookBack,
    epoch_micros,
    time_literal,
)
from accesslake.jobs.detection import train_model
from accesslake.operators.lookback import filter_by_window_end
from accesslake.operators.windows import WINDOW_LENGTH, ip_features, with_window_date
from accesslake.sources.catalog import read_logs, scored_windows_table
from accesslake.sources.journal import MicroBatch
from accesslake.sources.table import Table
from accesslake.sources.topics import Topic
from accesslake.streaming.run import StreamRun

_log = logging.getLogger(__name__)


class RetrainingQuery(StreamingQuery):
    """A streaming query that awaits any pending refit on termination and propagates its error."""

    def __init__(self, query: StreamingQuery, detector: "_RetrainingDetector") -> None:
        super().__init__(query._jsq)
        self._detector = detector

    def await_refit(self) -> None:
        """Block until any pending refit has saved its model."""
        self._detector.check_refit(wait=True)

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        self._detector.check_refit(wait=not self.isActive)
        return terminated

    def stop(self) -> None:
        super().stop()
        self.await_refit()


def start_retraining_detector(
    spark: SparkSession,
    topic: Topic,
    logs_path: str,
    model_path: str,
    output_path: str,
    run: StreamRun,
    look_back: LookBack,
    retrain_every: timedelta = HOUR,
    k: int = DEFAULT_CLUSTERS,
    threshold: float | None = None,
    wait_for_refits: bool = False,
) -> RetrainingQuery:
    """Score every closed window and refit the model when it lags by `retrain_every` in event time.

    If no saved model exists, the first is trained on the logs in `look_back`. Refits use a period
    of the same length ending at the latest scored window. Models are swapped between micro-batches
    of a single query, which preserves the state of open windows. A model saved to `model_path` by
    another job is picked up in the same way.

    The current model keeps scoring during a refit so that alerts are not delayed. With
    `wait_for_refits`, the next micro-batch waits for the new model, which makes runs reproducible.

    Every window is saved with the model version that scored it: anomalies for alerting, and the
    rest as training data for the next refit.
    """
    models = ModelStore(spark, model_path)
    if not models.versions():
        train_model(spark, logs_path, model_path, look_back, k)
    first_model = models.load(models.versions()[0])
    detector = _RetrainingDetector(
        logs_path=logs_path,
        history=replace(look_back, end=first_model.trained_until or look_back.end),
        models=models,
        scored=scored_windows_table(spark, output_path).ensure_exists(),
        retrain_every=retrain_every,
        k=k,
        threshold=threshold,
        wait_for_refits=wait_for_refits,
    )
    windows = ip_features(run.events(spark, topic, ["ip", "response_time"]))
    return RetrainingQuery(run.launch_batches(windows, detector.handle), detector)


@dataclass
class _RetrainingDetector:
    """Scores micro-batches and schedules refits.

    Training windows come from the logs up to the end of `history`, and from the stream after that.
    """

    logs_path: str
    history: LookBack
    models: ModelStore
    scored: Table
    retrain_every: timedelta
    k: int
    threshold: float | None
    wait_for_refits: bool
    _trainer: ThreadPoolExecutor = field(
        default_factory=lambda: ThreadPoolExecutor(1), init=False
    )
    _refit: Future | None = field(default=None, init=False)
    _newest_end: datetime | None = field(default=None, init=False)

    def handle(self, windows: DataFrame, batch: MicroBatch) -> None:
        """Score and write a micro-batch's closed windows, overwriting any previous attempt."""
        self.check_refit(self.wait_for_refits)
        version = (
            self._resume(batch)
            if self._newest_end is None
            else self.models.newest_version()
        )
        model = self.models.load(version)
        metadata = {
            "model_version": lit(version),
            "centres": lit(model.centres_text()),
            "batch": lit(str(batch)),
        }
        scored_df = score(with_window_date(windows), model, self.threshold).withColumns(
            metadata
        )
        observation = Observation()
        max_end = epoch_micros(F.max("window_end")).alias("end")
        self.scored.overwrite_partitions(scored_df.observe(observation, max_end))
        if observation.get["end"] is not None:
            self._newest_end = max(
                self._newest_end, EPOCH + observation.get["end"] * MICROSECOND
            )
        if self.check_refit(wait=False):
            self._start_refit_if_due()

    def check_refit(self, wait: bool) -> bool:
        """Return True if no refit is still running. Re-raise the error if the last one failed."""
        refit = self._refit
        if refit is None:
            return True
        if is_done := wait or refit.done():
            refit.result()
        return is_done

    def _resume(self, batch: MicroBatch) -> int:
        """Restore progress from previous runs at startup and return the model version for `batch`.

        A replayed batch reuses its original version, as a newer model may have been trained on it.
        """
        since = (self.models.load().trained_until or self.history.end) - WINDOW_LENGTH
        batch_version = F.max(when(col("batch") == str(batch), col("model_version")))
        max_end, version = (
            self._scored_after(since).agg(F.max("window_end"), batch_version).first()
        )
        self._newest_end = max_end or since
        return version or self.models.newest_version()

    def _start_refit_if_due(self) -> None:
        model = self.models.load()
        until = self._newest_end
        if until - (model.trained_until or self.history.end) >= self.retrain_every:
            points = self._points_of(replace(self.history, end=until))
            self._refit = self._trainer.submit(
                self._train, points, until, bool(model.scaling)
            )

    def _train(self, points: DataFrame, until: datetime, standardise: bool) -> None:
        training_set = (
            TrainingSet.standardised(points) if standardise else TrainingSet.of(points)
        )
        try:
            self.models.save(replace(training_set.fit(self.k), trained_until=until))
        except NoTrainingPointsError:
            _log.warning("no windows to retrain on up to %s; the model stays", until)

    def _points_of(self, period: LookBack) -> DataFrame:
        points = self._scored_after(max(period.start, self.history.end)).select(
            *FEATURES
        )
        if period.start >= self.history.end:
            return points
        logs = read_logs(self.scored.spark, self.logs_path, period)
        history_points = build_ip_points(
            filter_by_window_end(logs, period.start, self.history.end)
        )
        return points.unionByName(history_points.select(*FEATURES))

    def _scored_after(self, cutoff: datetime) -> DataFrame:
        scored_df = self.scored.read_dates(cutoff.date())
        return scored_df.filter(col("window_end") > time_literal(cutoff))
