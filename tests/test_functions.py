"""Duration helpers are exact against Python's datetime arithmetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridelake.functions import durations

EPOCH = datetime(1970, 1, 1)


def _random_pairs(n: int, seed: int) -> list[tuple[datetime, datetime]]:
    rng = random.Random(seed)
    pairs = []
    for _ in range(n):
        start = datetime(1950, 1, 1) + timedelta(microseconds=rng.randrange(0, 100 * 365 * 86400 * 10**6))
        span = rng.choice([rng.randrange(-10**6, 10**6), rng.randrange(-10**11, 10**11), rng.randrange(-999, 999)])
        pairs.append((start, start + timedelta(microseconds=span)))
    pairs.append((datetime(2026, 1, 1, 0, 0, 0, 900000), datetime(2026, 1, 1, 0, 0, 1, 100000)))
    pairs.append((datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1, 0, 0, 0, 500000)))
    return pairs


def _micros(d: timedelta) -> int:
    return (d.days * 86400 + d.seconds) * 10**6 + d.microseconds


def test_durations_are_exact(spark):
    pairs = _random_pairs(400, 11)
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(
        "s",
        "e",
        durations.duration_micros("s", "e").alias("us"),
        durations.duration_millis("s", "e").alias("ms"),
        durations.epoch_seconds("s").alias("es"),
        durations.epoch_micros("e").alias("eu"),
    ).collect()
    for r in got:
        us = _micros(r.e - r.s)
        assert r.us == us
        assert r.ms == (abs(us) // 1000) * (1 if us >= 0 else -1)
        assert r.es == math.floor(_micros(r.s - EPOCH) / 10**6) == _micros(r.s - EPOCH) // 10**6
        assert r.eu == _micros(r.e - EPOCH)


def test_rounded_interval_mean_rounds_halves_up(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (-3, 2), (7, 3), (-7, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(durations.rounded_mean_micros(F.col("s"), F.col("n"))).collect()]
    assert got == [3, -2, -1, 2, -2, None]
