"""Stream jobs: final tables equal the batch answers, also across stops and restarts.

The feeds are split into several files and read one file per micro-batch; a
job is stopped after part of the files and started again on the same target,
so a restart has to continue from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.sources.schemas import SCHEMAS
from ridelake.streaming import jobs
from tests.conftest import TABLES, assert_same_rows, duck

STREAM_CASES = [
    (jobs.load_trip_events_stream, jobs.LOAD_TRIP_EVENTS_STREAM_SQL),
    (jobs.stream_event_type_counts, jobs.STREAM_EVENT_TYPE_COUNTS_SQL),
    (jobs.stream_error_trips, jobs.STREAM_ERROR_TRIPS_SQL),
    (jobs.stream_trip_upsert, jobs.STREAM_TRIP_UPSERT_SQL),
    (jobs.stream_station_departures, jobs.STREAM_STATION_DEPARTURES_SQL),
    (jobs.stream_user_stats, jobs.STREAM_USER_STATS_SQL),
    (jobs.stream_embed_events, jobs.STREAM_EMBED_EVENTS_SQL),
]


def _split_copy(src_dir: str, parts: int) -> tuple[str, list[tuple[str, list]]]:
    """A dataset folder whose feeds are folders of ``parts`` files, written later by the test."""
    work = tempfile.mkdtemp(prefix="ridelake-feeds-")
    pending = []
    for t in TABLES:
        table = pq.read_table(f"{src_dir}/{t}.parquet")
        if t in ("trips", "trip_events"):
            os.makedirs(f"{work}/{t}.parquet")
            step = -(-table.num_rows // parts)
            chunks = [table.slice(i * step, step) for i in range(parts)]
            pending.append((t, chunks))
        else:
            shutil.copy(f"{src_dir}/{t}.parquet", f"{work}/{t}.parquet")
    return work, pending


def _release(work: str, pending, upto: int, start: int = 0) -> None:
    for t, chunks in pending:
        for i in range(start, upto):
            pq.write_table(chunks[i], f"{work}/{t}.parquet/part-{i:03d}.parquet")


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_batch_answer(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, duck(odd))


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_resumes_after_stop(spark, odd, job, sql):
    work, pending = _split_copy(odd, 4)
    target = tempfile.mkdtemp(prefix="ridelake-stream-")
    _release(work, pending, 2)
    job(spark, work, target=target, max_files_per_trigger=1)
    _release(work, pending, 4, start=2)
    result = job(spark, work, target=target, max_files_per_trigger=1)
    assert_same_rows(result, sql, duck(work))
    again = job(spark, work, target=target, max_files_per_trigger=1)
    assert_same_rows(again, sql, duck(work))


def test_embedding_works_out_the_trips_of_a_batch_once(spark, monkeypatch):
    base, at = tempfile.mkdtemp(prefix="ridelake-feeds-"), lambda day: datetime(2026, 5, day)
    trips = [(key, 1, 2, 3, at(1), at(2), 1.0, at(day)) for key, day in [(1, 3), (1, 4), (1, 4), (2, 3), (None, 3)]]
    events = [(i, key, kind, at(1), "v", at(2)) for i, key, kind in [(5, 1, "B"), (4, 1, None), (5, 1, "B"), (6, None, "A"), (7, 9, "A")]]
    for name, rows in (("trips", trips), ("trip_events", events)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    kept, buckets_of = [], jobs.buckets_of

    def noted(touched, *args):
        kept.append(touched.storageLevel.useMemory)
        return buckets_of(touched, *args)

    monkeypatch.setattr(jobs, "buckets_of", noted)
    found = jobs.stream_embed_events(spark, base).collect()
    assert {r.trip_id: [e.event_type for e in r.events] for r in found} == {1: [None, "B"], 2: []}
    assert len(found) == 2 and kept == [True]


def test_rider_totals_keep_trips_once(spark, odd):
    target = tempfile.mkdtemp(prefix="ridelake-totals-")
    jobs.stream_user_stats(spark, odd, target=target)
    # Trips are in the stored table that totals are corrected from, and not in streaming state as well.
    assert os.path.isdir(f"{target}/trips") and not os.path.exists(f"{target}/checkpoint/state")


def test_event_windows_count_each_event_once(spark, odd):
    result = jobs.stream_event_windows(spark, odd)
    expected = duck(odd).sql(
        """
        SELECT count(DISTINCT event_id) FROM trip_events WHERE received_at <= event_time + INTERVAL 1 HOUR
        """
    ).fetchall()[0][0]
    assert result.agg({"events": "sum"}).first()[0] == expected
    starts = result.select("window_start", "window_end").distinct().collect()
    assert all((r.window_end - r.window_start).total_seconds() == 600 for r in starts)
    assert all(r.window_start.minute % 10 == 0 and r.window_start.second == 0 for r in starts)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_replayed_batch_changes_nothing(spark, odd, job, sql):
    # Removing the last commit marker makes Spark run the last micro-batch again,
    # as after a crash between the sink's write and the commit.
    work, pending = _split_copy(odd, 3)
    target = tempfile.mkdtemp(prefix="ridelake-replay-")
    _release(work, pending, 3)
    job(spark, work, target=target, max_files_per_trigger=1)
    commits = sorted(
        (f for f in os.listdir(f"{target}/checkpoint/commits") if f.isdigit()), key=int
    )
    os.remove(f"{target}/checkpoint/commits/{commits[-1]}")
    crc = f"{target}/checkpoint/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    result = job(spark, work, target=target, max_files_per_trigger=1)
    assert_same_rows(result, sql, duck(work))


def _by_arrival(src_dir: str, parts: int) -> tuple[str, list[tuple[str, list]]]:
    """Like ``_split_copy``, with both feeds cut at the same arrival times."""
    work, pending = _split_copy(src_dir, 1)
    ordered = []
    for (name, (table,)), arrival in zip(pending, ("updated_at", "received_at")):
        table = table.sort_by(arrival)
        times = table[arrival].to_numpy()
        lowest, highest = np.datetime64("2026-01-01", "us"), np.datetime64("2027-01-01", "us")
        cuts = np.searchsorted(times, lowest + (highest - lowest) * np.arange(1, parts) // parts)
        bounds = [0, *cuts.tolist(), table.num_rows]
        ordered.append((name, [table.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]))
    return work, ordered


def test_events_during_trips_across_a_restart(spark, sf01):
    work, pending = _by_arrival(sf01, 6)
    target = tempfile.mkdtemp(prefix="ridelake-joined-")
    _release(work, pending, 3)
    jobs.stream_events_during_trips(spark, work, target=target, max_files_per_trigger=1)
    _release(work, pending, 6, start=3)
    result = jobs.stream_events_during_trips(spark, work, target=target, max_files_per_trigger=1)
    assert_same_rows(result, jobs.STREAM_EVENTS_DURING_TRIPS_SQL, duck(work))
    # Rows that nothing can match any more are forgotten.
    progress = spark.read.format("statestore").load(f"{target}/checkpoint", operatorId=0, joinSide="left")
    assert progress.count() < duck(work).sql("SELECT count(*) FROM trip_events").fetchall()[0][0] / 4


def test_events_during_trips_in_one_batch(spark, odd):
    assert_same_rows(jobs.stream_events_during_trips(spark, odd), jobs.STREAM_EVENTS_DURING_TRIPS_SQL, duck(odd))


def test_events_during_trips_scan_a_batch_four_times(spark, monkeypatch):
    base, at = tempfile.mkdtemp(prefix="ridelake-feeds-"), lambda day, hour=0: datetime(2026, 5, day, hour)
    trip = lambda key, user, day, end: (key, user, 2, 3, at(1), end, 1.0, at(day))
    event = lambda key, of, time, day: (key, of, None, time, "v", at(day))
    feeds = {
        "trips": [trip(1, None, 3, at(2)), trip(1, 7, 4, at(2)), trip(1, 7, 4, at(2)), trip(2, 7, 3, None), trip(None, 7, 3, at(2))],
        "trip_events": [
            event(1, 1, at(1, 5), 3), event(1, 1, at(1, 5), 3), event(2, 1, at(1, 5), 5), event(3, 1, at(2, 5), 3),
            event(4, 1, None, 3), event(5, None, at(1, 5), 3), event(6, 2, at(1, 5), 3), event(7, 1, at(2), 9),
        ],
    }
    read = spark.sparkContext.accumulator(0)

    def counted(feed):
        count = F.udf(lambda key: read.add(1) or True, "boolean").asNondeterministic()
        return lambda *args: feed(*args).where(count("trip_id"))

    for name, rows in feeds.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    for feed in ("trip_feed", "event_feed"):
        monkeypatch.setattr(jobs, feed, counted(getattr(jobs, feed)))
    found = jobs.stream_events_during_trips(spark, base).collect()
    assert sorted((r.event_id, r.updated_at, r.user_id) for r in found) == [(1, at(3), None), (1, at(4), 7), (2, at(4), 7)]
    # For the latest arrivals, for the rows shared with other batches and for both sides of the join.
    assert read.value == 4 * sum(len(rows) for rows in feeds.values())


def test_events_during_trips_keep_only_shared_rows_in_state(spark, sf01):
    target = tempfile.mkdtemp(prefix="ridelake-joined-")
    jobs.stream_events_during_trips(spark, sf01, target=target)
    events = pq.read_metadata(f"{sf01}/trip_events.parquet").num_rows
    # What arrived in one batch with all that it can match never enters the state, not even for that batch.
    state = spark.read.format("statestore").option("batchId", 0)
    assert state.load(f"{target}/checkpoint", operatorId=0, joinSide="left").count() < events / 20


@pytest.mark.parametrize("ahead", [0, 2])
def test_events_during_trips_with_copies_in_other_batches(spark, ahead):
    # Made-up feeds of 40 days: rows come in order of arrival, some again up to 20 hours later.
    rng = np.random.default_rng(5)
    day, first = 86_400_000_000, np.datetime64("2026-03-01", "us")
    n = 800
    start = rng.integers(0, 40 * day, n)
    end = start + rng.integers(0, day // 4, n)
    written = end + rng.integers(0, day, n)
    trips = {
        "trip_id": np.arange(n) // 2, "user_id": np.arange(n) % 7, "start_station": np.ones(n, int),
        "end_station": np.ones(n, int), "start_time": first + start, "end_time": first + end,
        "total_cost": np.ones(n), "updated_at": first + written,
    }
    of = rng.integers(0, n, 3 * n)
    at = start[of] + rng.integers(0, day // 4, 3 * n)
    received = at + rng.integers(0, 2 * day, 3 * n)
    events = {
        "event_id": np.arange(3 * n), "trip_id": of // 2, "event_type": np.full(3 * n, "GPS"),
        "event_time": first + at, "event_value": np.full(3 * n, "ok"), "received_at": first + received,
    }
    work, target = tempfile.mkdtemp(prefix="ridelake-feeds-"), tempfile.mkdtemp(prefix="ridelake-joined-")
    pending, con = [], duckdb.connect()
    for name, columns, arrival in (("trips", trips, written), ("trip_events", events, received)):
        again = rng.random(len(arrival)) < 0.2
        came = np.concatenate([arrival, arrival[again] + rng.integers(0, day * 20 // 24, again.sum())])
        table = pa.table({c: np.concatenate([v, v[again]]) for c, v in columns.items()}).take(np.argsort(came))
        cuts = np.searchsorted(np.sort(came), [0, 11 * day, 22 * day, 33 * day, 99 * day]).tolist()
        os.makedirs(f"{work}/{name}.parquet")
        pending.append((name, [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]))
        con.register(name, table)
    for part in range(4):
        # The trip feed may be ahead of the event feed.
        _release(work, pending[:1], min(part + ahead + 1, 4), start=min(part + ahead, 4) if part else 0)
        if ahead and not part:
            assert jobs.stream_events_during_trips(spark, work, target=target).count() == 0
        _release(work, pending[1:], part + 1, start=part)
        result = jobs.stream_events_during_trips(spark, work, target=target)
    assert_same_rows(result, jobs.STREAM_EVENTS_DURING_TRIPS_SQL, con)
