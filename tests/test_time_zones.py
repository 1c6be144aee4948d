"""Results do not depend on the session time zone: all times are zone-free."""

from __future__ import annotations

import pytest

from ridelake.plans import documents, reports
from ridelake.streaming import jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    (reports.user_trip_stats_seconds, reports.USER_TRIP_STATS_SECONDS_SQL),
    (reports.station_hourly_departures, reports.STATION_HOURLY_DEPARTURES_SQL),
    (reports.trips_with_event_lookup, reports.TRIPS_WITH_EVENT_LOOKUP_SQL),
    (documents.trip_docs_json_round_trip, documents.TRIP_DOCS_JSON_ROUND_TRIP_SQL),
    (documents.trip_docs_user_stats, documents.TRIP_DOCS_USER_STATS_SQL),
]


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_zone(far_zone, odd, job, sql):
    assert_same_rows(job(far_zone, odd), sql, duck(odd))


def test_daily_riders_use_the_wall_clock_date(far_zone, odd):
    days = {r.day for r in reports.approx_daily_riders(far_zone, odd).collect()}
    expected = {r[0] for r in duck(odd).sql("SELECT DISTINCT CAST(start_time AS DATE) FROM trips WHERE start_time IS NOT NULL").fetchall()}
    assert days == expected


def test_event_windows_align_to_the_wall_clock(far_zone, odd):
    rows = jobs.stream_event_windows(far_zone, odd).collect()
    assert rows and all(r.window_start.minute % 10 == 0 and r.window_start.second == 0 for r in rows)
    count = duck(odd).sql(
        "SELECT count(DISTINCT event_id) FROM trip_events WHERE received_at <= event_time + INTERVAL 1 HOUR"
    ).fetchall()[0][0]
    assert sum(r.events for r in rows) == count
