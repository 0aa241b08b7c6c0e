"""The trained anomaly model and its versioned storage."""

import json
import logging
import re
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from accesslake.functions.centres import Point
from accesslake.sources.storage import Location

_log = logging.getLogger(__name__)

FEATURES = ("request_count", "avg_response_time")

_VERSION_FILE = re.compile(r"version-(\d+)\.json")


class ModelMissingError(ValueError):
    """Raised when scoring requires a trained model and none is available."""


class Scale(NamedTuple):
    """A feature's mean and standard deviation. A zero-variance feature is scaled to 0."""

    mean: float
    stddev: float

    def applied_to(self, feature: Column) -> Column:
        return (feature - self.mean) / self.stddev if self.stddev else lit(0.0)


def scale_features(scaling: tuple[Scale, Scale] | None = None) -> list[Column]:
    """Return the feature columns as doubles, standardised if `scaling` is given."""
    features = [col(name).cast("double") for name in FEATURES]
    if scaling is None:
        return features
    return [scale.applied_to(feature) for scale, feature in zip(scaling, features)]


@dataclass(frozen=True)
class AnomalyModel:
    """A k-means model of normal traffic.

    `centres` are (request_count, avg_response_time) pairs indexed from 0, expressed as z-scores
    if `scaling` is set. `thresholds` holds one calibrated distance threshold per cluster.
    `trained_until` is the end of the training period.
    """

    centres: tuple[Point, ...]
    scaling: tuple[Scale, Scale] | None = None
    thresholds: tuple[float, ...] | None = None
    trained_until: datetime | None = None

    def __post_init__(self) -> None:
        if not self.centres:
            raise ModelMissingError("a model needs at least one centre")
        if self.thresholds is not None and len(self.thresholds) != len(self.centres):
            raise ValueError("a model needs one threshold for each centre")

    def centres_text(self) -> str:
        """Return the centres as a JSON list of pairs, used to identify the model in results."""
        return json.dumps(self.centres)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "AnomalyModel":
        data = json.loads(text)
        scaling, thresholds, cutoff = map(
            data.get, ("scaling", "thresholds", "trained_until")
        )
        return cls(
            centres=tuple(map(tuple, data["centres"])),
            scaling=scaling and tuple(Scale(*scale) for scale in scaling),
            thresholds=thresholds and tuple(thresholds),
            trained_until=cutoff and datetime.fromisoformat(cutoff),
        )


class ModelStore:
    """A directory of versioned JSON model files. The latest version is the active model.

    Saves are atomic, so a running detector never reads a partially written model. Earlier
    versions are retained to explain the alerts they raised.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Location(spark, path)

    def versions(self) -> list[int]:
        """Return the saved version numbers, oldest first."""
        matches = map(_VERSION_FILE.fullmatch, self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def save(self, model: AnomalyModel) -> int:
        """Save `model` as the active model and return its version number."""
        version = max(self.versions(), default=0) + 1
        self._file(version).create_text(model.to_json())
        _log.info(
            "saved model %d in %s: %s", version, self._folder.path, model.centres_text()
        )
        return version

    def newest_version(self) -> int:
        versions = self.versions()
        if not versions:
            raise ModelMissingError(f"no model has been saved in {self._folder.path}")
        return versions[-1]

    def load(self, version: int | None = None) -> AnomalyModel:
        """Load the given model `version`, defaulting to the latest."""
        return AnomalyModel.from_json(
            self._file(version or self.newest_version()).read_text()
        )

    def _file(self, version: int) -> Location:
        return self._folder / f"version-{version:06d}.json"
