"""A six-trip network small enough to check every operator by hand.

Riders 0 to 3 (3 never rides); stations 0 to 5 where 2 is a namesake of 0 and
5 is idle; trip i starts at 2026-01-01 08:00 plus i hours. The names and values
are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.versions import current_trips, keep_last
from ridelake.operators import algorithms, documents, graph, quality, reports
from ridelake.sources.schemas import STATIONS, TRIP_EVENTS, TRIPS, USERS

BASE = datetime(2026, 1, 1, 8, 0)
STAMP = datetime(2026, 2, 1)

# (trip_id, user_id, start, end, minutes, cost)
TRIPS_ROWS = [
    (0, 0, 0, 1, 10, 2.50),
    (1, 0, 0, 1, 20, 3.00),
    (2, 2, 1, 0, 5, 1.00),
    (3, 2, 0, 2, 60, 9.75),
    (4, 2, 1, 1, 25, 4.00),
    (5, 1, 3, 4, 7, 1.50),
]
# (event_id, trip_id, type)
EVENT_ROWS = [(0, 0, "ERROR"), (1, 0, "GPS"), (2, 0, "ERROR"), (3, 1, "BATTERY"), (4, 3, "DELAY"), (5, 3, "ERROR")]


def trip_row(trip_id, user_id, start, end, minutes, cost, stamp=STAMP, start_time=None, end_time=None):
    s = start_time or BASE + timedelta(hours=trip_id)
    e = end_time if end_time is not None or start_time is not None else s + timedelta(minutes=minutes)
    return (trip_id, user_id, start, end, s, e, cost, stamp)


@pytest.fixture(scope="module")
def net(spark: SparkSession):
    users = spark.createDataFrame(
        [(0, "Ada", "Neri", None, None), (1, "Bo", "Riva", None, None), (2, "Cy", "Sala", None, None), (3, "Di", "Tosi", None, None)],
        USERS,
    )
    stations = spark.createDataFrame(
        [(0, "Elm", "A", 10), (1, "Oak", "A", 10), (2, "Elm", "B", 10), (3, "Fir", "B", 10), (4, "Ash", "C", 10), (5, "Yew", "C", 10)],
        STATIONS,
    )
    trips = spark.createDataFrame([trip_row(*r) for r in TRIPS_ROWS], TRIPS)
    events = spark.createDataFrame(
        [(eid, tid, et, BASE + timedelta(hours=tid, minutes=1), "v", STAMP) for eid, tid, et in EVENT_ROWS], TRIP_EVENTS
    )
    return users, stations, trips, events


def rows(df: DataFrame, *cols) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def station_graph_of(net):
    users, stations, trips, _ = net
    g = graph.property_graph(users, stations, trips)
    return graph.station_vertices(stations), graph.station_edges(g)


def test_trip_details_drop_nothing_here_and_keep_namesakes(net):
    users, stations, trips, _ = net
    details = reports.trip_details(trips, users, stations)
    assert details.count() == 6
    t3 = details.where("trip_id = 3").first()
    assert (t3.surname, t3.start_station_name, t3.end_station_name) == ("Sala", "Elm", "Elm")
    nested = reports.trip_details_nested(trips, users, stations).where("trip_id = 3").first()
    assert nested.user.surname == "Sala" and nested.end_station.name == "Elm"


def test_user_stats_all_precisions(net):
    _, _, trips, _ = net
    expected = [(0, 2, 15.0), (1, 1, 7.0), (2, 3, 30.0)]
    assert rows(reports.user_trip_stats(trips), "user_id", "num_trips", "avg_duration_minutes") == expected
    assert rows(reports.user_trip_stats(trips, "second"), "user_id", "num_trips", "avg_duration_minutes") == expected
    interval = rows(reports.user_trip_stats_interval(trips), "user_id", "trips", "avg_duration")
    assert interval == [(0, 2, timedelta(minutes=15)), (1, 1, timedelta(minutes=7)), (2, 3, timedelta(minutes=30))]


def test_station_traffic_and_degrees_agree(net):
    users, stations, trips, _ = net
    traffic = rows(reports.station_traffic(stations, trips), "station_id", "trips_starting", "trips_ending")
    assert traffic == [(0, 3, 1), (1, 2, 3), (2, 0, 1), (3, 1, 0), (4, 0, 1), (5, 0, 0)]
    degrees = rows(graph.station_degrees(graph.property_graph(users, stations, trips)), "station_id", "outgoing", "incoming")
    assert degrees == traffic


def test_error_trips_agree_across_representations(net):
    _, _, trips, events = net
    flat = rows(reports.trips_with_event(trips, events), "trip_id")
    lookup = documents.trips_with_event_lookup(trips, events)
    docs = documents.embed_events(trips, events).withColumnRenamed("trip_id", "_id")
    embedded = rows(documents.trip_docs_with_event(docs), "_id")
    assert flat == rows(lookup, "trip_id") == embedded == [(0,), (3,)]
    sizes = {r.trip_id: len(r.events) for r in lookup.collect()}
    assert sizes == {0: 3, 3: 2}


def test_embedded_events_keep_id_order_and_empty_arrays(net):
    _, _, trips, events = net
    docs = {r.trip_id: r.events for r in documents.embed_events(trips, events).collect()}
    assert [len(docs[i]) for i in range(6)] == [3, 1, 0, 2, 0, 0]
    assert [e.event_type for e in docs[0]] == ["ERROR", "GPS", "ERROR"]


def test_user_stations_is_two_hops_and_collapses_namesakes(net):
    users, stations, trips, _ = net
    g = graph.property_graph(users, stations, trips)
    assert rows(graph.user_stations(g, 2), "name") == [("Elm",), ("Oak",)]


def test_top_stations_breaks_ties_by_id(net):
    users, stations, trips, _ = net
    top = graph.top_stations(graph.property_graph(users, stations, trips)).collect()
    assert [(r.name, r.total_trips) for r in top] == [("Oak", 5), ("Elm", 4), ("Elm", 1)]
    assert top[2].station_id == 2


def test_property_graph_size(net):
    users, stations, trips, _ = net
    g = graph.property_graph(users, stations, trips)
    assert g.users.count() + g.stations.count() + g.trips.count() == 16
    assert g.edges.count() == 18
    vertices, edges = station_graph_of(net)
    assert graph.graph_size(vertices, edges).first().asDict() == {"vertices": 6, "edges": 6}


def test_pagerank_values(net):
    vertices, edges = station_graph_of(net)
    ranks = {r.id: r.pagerank for r in algorithms.pagerank(vertices, edges).collect()}
    expected = {0: 1.355506, 1: 2.132233, 2: 0.826280, 3: 0.437917, 4: 0.810146, 5: 0.437917}
    assert {k: round(v, 6) for k, v in ranks.items()} == expected
    assert sum(ranks.values()) == pytest.approx(6.0)


def test_label_propagation_counts_rounds_exactly(net):
    vertices, edges = station_graph_of(net)
    ten = {r.id: r.label for r in algorithms.label_propagation(vertices, edges, 10).collect()}
    nine = {r.id: r.label for r in algorithms.label_propagation(vertices, edges, 9).collect()}
    assert ten == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    assert nine == {0: 1, 1: 0, 2: 0, 3: 4, 4: 3, 5: 5}


def test_components(net):
    vertices, edges = station_graph_of(net)
    comps = {r.id: r.component for r in algorithms.connected_components(vertices, edges).collect()}
    assert comps == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}


def test_no_trips_gives_neutral_graph_results(spark, net):
    users, stations, trips, _ = net
    empty = trips.limit(0)
    vertices = graph.station_vertices(stations)
    edges = graph.station_edges(graph.property_graph(users, stations, empty))
    assert {round(r.pagerank, 9) for r in algorithms.pagerank(vertices, edges).collect()} == {1.0}
    assert all(r.id == r.label for r in algorithms.label_propagation(vertices, edges).collect())
    assert all(r.id == r.component for r in algorithms.connected_components(vertices, edges).collect())
    assert rows(reports.station_traffic(stations, empty), "trips_starting", "trips_ending") == [(0, 0)] * 6


def test_unknown_and_null_riders(spark, net):
    users, stations, trips, _ = net
    extra = spark.createDataFrame([trip_row(6, 99, 0, 1, 5, 1.0), trip_row(7, None, 0, 1, 5, 1.0)], TRIPS)
    more = trips.unionByName(extra)
    assert reports.trip_details(more, users, stations).count() == 6
    assert graph.property_graph(users, stations, more).trips.count() == 6
    stats = {r.user_id: r.num_trips for r in reports.user_trip_stats(more).collect()}
    assert stats[99] == 1 and stats[None] == 1
    bad = rows(quality.trip_reference_violations(more, users, stations), "trip_id", "column_name", "value")
    assert bad == [(6, "user_id", 99)]
    starts = dict(rows(reports.station_traffic(stations, more), "station_id", "trips_starting"))
    assert starts[0] == 5


def test_orphan_event_is_reported_and_dropped(spark, net):
    users, stations, trips, events = net
    orphan = spark.createDataFrame([(9, 99, "GPS", BASE, "v", STAMP)], TRIP_EVENTS)
    more = events.unionByName(orphan)
    assert rows(quality.event_reference_violations(more, trips), "event_id", "trip_id") == [(9, 99)]
    assert sum(len(r.events) for r in documents.embed_events(trips, more).collect()) == 6
    g = graph.attach_event_vertices(graph.property_graph(users, stations, trips), more)
    assert g.events.count() == 6


def test_later_version_wins_and_repeats_are_reported(spark, net):
    _, _, trips, _ = net
    later = spark.createDataFrame([trip_row(0, 0, 0, 1, 10, 7.77, stamp=STAMP + timedelta(days=3))], TRIPS)
    feed = trips.unionByName(later).unionByName(trips.where("trip_id = 5"))
    cur = current_trips(feed)
    assert cur.count() == 6
    assert cur.where("trip_id = 0").first().total_cost == 7.77
    assert keep_last(feed, "trip_id", "updated_at").count() == 6
    viol = rows(quality.primary_key_violations(feed, "trip_id", versions="updated_at"), "trip_id", "rows", "versions")
    assert viol == [(0, 2, 2), (5, 2, 1)]


def test_width_limit_is_exclusive(spark):
    users = spark.createDataFrame(
        [(1, "A", "x" * 50, None, None), (2, "B", "y" * 51, None, None), (3, "C", "é" * 50, None, None)], USERS
    )
    stations = spark.createDataFrame([], STATIONS)
    events = spark.createDataFrame([], TRIP_EVENTS)
    found = rows(quality.width_violations(users, stations, events), "table_name", "row_key", "column_name", "length")
    assert found == [("users", 2, "surname", 51)]


@pytest.mark.parametrize(
    "start,end,ms_minutes,second_minutes",
    [
        ("00:00:00.9", "00:00:01.1", 0.2 / 60, 1 / 60),
        ("00:00:05.0", "00:00:00.0", -5 / 60, -5 / 60),
    ],
)
def test_duration_precisions(spark, start, end, ms_minutes, second_minutes):
    def at(t: str) -> datetime:
        return datetime.strptime("2026-03-01 " + t, "%Y-%m-%d %H:%M:%S.%f")

    trips = spark.createDataFrame([trip_row(1, 1, 0, 0, 0, 1.0, start_time=at(start), end_time=at(end))], TRIPS)
    ms = reports.user_trip_stats(trips).first().avg_duration_minutes
    sec = reports.user_trip_stats(trips, "second").first().avg_duration_minutes
    assert ms == pytest.approx(ms_minutes) and sec == pytest.approx(second_minutes)


def test_null_end_time_counts_as_trip_but_not_in_mean(spark):
    trips = spark.createDataFrame(
        [trip_row(1, 1, 0, 0, 10, 1.0), trip_row(2, 1, 0, 0, 0, 1.0, start_time=BASE, end_time=None)], TRIPS
    )
    only_null = trips.where("trip_id = 2").withColumn("user_id", F.lit(2).cast("long"))
    stats = {r.user_id: (r.num_trips, r.avg_duration_minutes) for r in reports.user_trip_stats(trips.unionByName(only_null)).collect()}
    assert stats[1] == (2, 10.0) and stats[2] == (1, None)


def test_stored_graph_answers_like_the_built_graph(net):
    users, stations, trips, _ = net
    built = graph.property_graph(users, stations, trips)
    edges_only = graph.PropertyGraph(built.users, built.stations, built.trips, built.edges)
    for g in (built, edges_only):
        assert rows(graph.user_stations(g, 2), "name") == [("Elm",), ("Oak",)]
        assert rows(graph.station_edges(g), "trip_id", "src", "dst") == sorted((t[0], t[2], t[3]) for t in TRIPS_ROWS)
        assert [r.station_id for r in graph.top_stations(g).collect()] == [1, 0, 2]
    assert rows(graph.all_user_stations(built), "user_id", "name") == rows(graph.all_user_stations(edges_only), "user_id", "name")


def test_expand_follows_edges_both_ways(spark, net):
    users, stations, trips, _ = net
    g = graph.property_graph(users, stations, trips)
    rider = spark.createDataFrame([(2,)], "id long")
    out = rows(graph.expand(g.edges, rider, [graph.PERFORMED], "out"), "neighbor", "rel")
    assert out == [(2, "PERFORMED"), (3, "PERFORMED"), (4, "PERFORMED")]
    station = spark.createDataFrame([(1,)], "id long")
    back = rows(graph.expand(g.edges, station, [graph.STARTS_AT], "in"), "neighbor")
    assert back == [(2,), (4,)]


def test_compare_tables_suffixes_only_clashing_columns(spark):
    left = spark.createDataFrame([(1, 2, 10.0, "x")], "k1 int, k2 int, t double, only_left string")
    right = spark.createDataFrame([(1, 2, 20.0, "y"), (9, 9, 1.0, "z")], "k1 int, k2 int, t double, only_right string")
    merged = reports.compare_tables(left, right, ["k1", "k2"], ("_a", "_b"))
    assert merged.columns == ["k1", "k2", "t_a", "only_left", "t_b", "only_right"]
    assert [tuple(r) for r in merged.collect()] == [(1, 2, 10.0, "x", 20.0, "y")]


def test_list_members_orders_by_group_then_id(spark):
    labels = spark.createDataFrame([(5, 1), (2, 1), (9, 0), (1, 3)], "id long, label long")
    assert [tuple(r) for r in algorithms.list_members(labels, "label", 3).collect()] == [(9, 0), (2, 1), (5, 1)]
