"""Physical plans: batch jobs stay on the JVM, read only what they need, and
reduce hot keys before shuffling them."""

from __future__ import annotations

import contextlib
import io
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelake.plans import documents, graph, quality, reports
from tests.conftest import TABLES, assert_same_rows, duck

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


BATCH_JOBS = [
    reports.trip_details,
    reports.user_trip_stats,
    reports.user_trip_stats_interval,
    reports.station_traffic,
    reports.trips_with_event,
    reports.trips_with_event_lookup,
    reports.country_rider_stats,
    reports.approx_distinct_riders_per_station,
    documents.trip_docs_with_event,
    documents.load_trip_documents,
    graph.top_stations,
    graph.all_user_stations,
    quality.integrity_summary,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_no_python(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_station_traffic_scans_trips_once_with_needed_columns(spark, sf01):
    text = plan_text(reports.station_traffic(spark, sf01))
    trip_scans = [line for line in text.splitlines() if line.startswith("Location:") and "trips.parquet" in line]
    assert len(trip_scans) == 1
    assert "ReadSchema: struct<trip_id:bigint,start_station:bigint,end_station:bigint,updated_at:timestamp_ntz>" in text


def scans(df, table: str) -> int:
    lines = plan_text(df).splitlines()
    return sum(line.startswith("Location:") and f"{table}.parquet" in line for line in lines)


def test_integrity_checks_pass_over_each_table_once(spark, sf01):
    assert scans(quality.trip_reference_violations(spark, sf01), "trips") == 1
    widths = quality.width_violations(spark, sf01)
    assert [scans(widths, t) for t in ("users", "stations", "trip_events")] == [1, 1, 1]
    # Keys, references and, for events, their parents; keys, references and widths.
    summary = quality.integrity_summary(spark, sf01)
    assert scans(summary, "trips") == scans(summary, "trip_events") == 3


def test_hub_filter_runs_before_the_reference_checks(spark, sf01):
    text = plan_text(graph.hub_trip_neighbors(spark, sf01), "simple")
    assert text.rindex("LeftSemi") < text.index(" = 1) OR ")  # inputs of a join are printed below it


def test_event_type_filter_reaches_the_scan(spark, sf01):
    text = plan_text(reports.trips_with_event(spark, sf01))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,ERROR)" in text


def test_version_pick_aggregates_before_the_shuffle_without_a_sort(spark, sf01):
    text = plan_text(reports.current_trips(spark, sf01), "simple")
    exchange = text.index("Exchange hashpartitioning(trip_id")
    assert "partial_max_by" in text[exchange:] and "Sort" not in text


def test_per_rider_stats_aggregate_before_the_shuffle(spark, sf01):
    text = plan_text(reports.user_trip_stats(spark, sf01), "simple")
    exchange = text.index("Exchange hashpartitioning(user_id")
    assert "partial_count" in text[exchange:]


@pytest.fixture(scope="module")
def hot_rider_dataset(odd) -> str:
    """The odd-row copy with one made-up fleet rider given a third of all trips."""
    work = tempfile.mkdtemp(prefix="ridelake-hot-")
    for t in TABLES:
        table = pq.read_table(f"{odd}/{t}.parquet")
        if t == "trips":
            n = table.num_rows
            start = datetime(2026, 3, 1)
            extra = {
                "trip_id": [10_000_000_000 + i for i in range(n // 2)],
                "user_id": [int(pq.read_table(f"{odd}/users.parquet")["user_id"][0].as_py())] * (n // 2),
                "start_station": [1 + i % 5 for i in range(n // 2)],
                "end_station": [1 + (i * 7) % 5 for i in range(n // 2)],
                "start_time": [start + timedelta(minutes=i) for i in range(n // 2)],
                "end_time": [start + timedelta(minutes=i + 12) for i in range(n // 2)],
                "total_cost": [2.0] * (n // 2),
                "updated_at": [start] * (n // 2),
            }
            table = pa.concat_tables([table, pa.table(extra, schema=table.schema)])
        pq.write_table(table, f"{work}/{t}.parquet")
    return work


HOT_CASES = [
    (reports.user_trip_stats, reports.USER_TRIP_STATS_SQL),
    (reports.country_rider_stats, reports.COUNTRY_RIDER_STATS_SQL),
    (reports.trip_details, reports.TRIP_DETAILS_SQL),
    (graph.all_user_stations, graph.ALL_USER_STATIONS_SQL),
    (reports.user_error_trips, reports.USER_ERROR_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", HOT_CASES, ids=[c[0].__name__ for c in HOT_CASES])
def test_hot_rider_results_stay_whole(spark, hot_rider_dataset, job, sql):
    assert_same_rows(job(spark, hot_rider_dataset), sql, duck(hot_rider_dataset))
