"""Column expressions and small DataFrame helpers shared by many queries."""

from ridelake.functions.durations import (
    duration_micros,
    duration_millis,
    epoch_seconds,
    micros_to_interval,
    rounded_mean_micros,
)
from ridelake.functions.versions import current_trips, distinct_by_key, distinct_events, keep_last

__all__ = [
    "current_trips",
    "distinct_by_key",
    "distinct_events",
    "duration_micros",
    "duration_millis",
    "epoch_seconds",
    "keep_last",
    "micros_to_interval",
    "rounded_mean_micros",
]
