"""Default parameter values for the plans."""

from datetime import datetime

from accesslake.anomaly.model import AnomalyModel
from accesslake.functions.times import LookBack

# Look-back periods for the last day of stored history and for the day the topic covers.
HISTORY_LOOK_BACK = LookBack(datetime(2025, 3, 5, 23, 2))
TOPIC_LOOK_BACK = LookBack(datetime(2025, 3, 6, 23, 2))

EXPIRY_RUN_TIMES = (datetime(2025, 3, 4, 15, 2), datetime(2025, 3, 5, 15, 2))

PROXY_IP = "203.0.113.7"

# Centroids for light, moderate and heavy users, as (request_count, avg_response_time).
BASELINE_MODEL = AnomalyModel(centres=((1.5, 0.6), (5.3, 0.8), (24.5, 0.7)))
