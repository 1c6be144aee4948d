"""The trip property graph and the station graph projected from it.

Vertices: ``User`` (user_id, first_name, surname), ``Station`` (station_id,
name, city), ``Trip`` (trip_id, start_time, end_time) and, when attached,
``Event``. Edges live in one ``(src, dst, rel)`` table: ``PERFORMED`` from user
to trip, ``STARTS_AT`` and ``ENDS_AT`` from trip to station, ``HAS_EVENT`` from
trip to event. Ids of different vertex labels may collide, so every query
filters edges on ``rel`` before joining on an id.

Only *graph trips* enter the graph: current trips whose rider and both stations
are non-null and exist. Other trips are dropped silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERFORMED, STARTS_AT, ENDS_AT, HAS_EVENT = "PERFORMED", "STARTS_AT", "ENDS_AT", "HAS_EVENT"


@dataclass(frozen=True)
class PropertyGraph:
    """Vertex tables per label and one typed edge table.

    ``trip_rows`` optionally keeps the graph trips the edges were made from
    (``trip_id, user_id, start_station, end_station``). All three edges of a
    trip come from one such row, so patterns anchored on a trip (rider to trip
    to station) can be answered from the rows in one pass instead of joining
    edge sets; a graph read back from storage has only its edges, and the same
    queries then join them.
    """

    users: DataFrame
    stations: DataFrame
    trips: DataFrame
    edges: DataFrame
    events: DataFrame | None = None
    trip_rows: DataFrame | None = None


def graph_trips(trips: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips whose rider and both stations are non-null and exist (semi joins)."""
    station_ids = stations.select("station_id")
    return (
        trips.join(users.select("user_id"), "user_id", "left_semi")
        .join(station_ids.withColumnRenamed("station_id", "start_station"), "start_station", "left_semi")
        .join(station_ids.withColumnRenamed("station_id", "end_station"), "end_station", "left_semi")
    )


def trip_edges(trips: DataFrame) -> DataFrame:
    """The three edges of every trip: rider to trip, trip to start, trip to end."""
    edge = F.inline(
        F.array(
            F.struct(F.col("user_id").alias("src"), F.col("trip_id").alias("dst"), F.lit(PERFORMED).alias("rel")),
            F.struct(F.col("trip_id").alias("src"), F.col("start_station").alias("dst"), F.lit(STARTS_AT).alias("rel")),
            F.struct(F.col("trip_id").alias("src"), F.col("end_station").alias("dst"), F.lit(ENDS_AT).alias("rel")),
        )
    )
    return trips.select(edge)


def property_graph(users: DataFrame, stations: DataFrame, trips: DataFrame) -> PropertyGraph:
    """Build the property graph from users, stations and current trips."""
    return graph_of_trips(users, stations, graph_trips(trips, users, stations))


def graph_of_trips(users: DataFrame, stations: DataFrame, kept: DataFrame) -> PropertyGraph:
    """Build the property graph from users, stations and the graph trips themselves."""
    return PropertyGraph(
        users=users.select("user_id", "first_name", "surname"),
        stations=stations.select("station_id", "name", "city"),
        trips=kept.select("trip_id", "start_time", "end_time"),
        edges=trip_edges(kept),
        trip_rows=kept.select("trip_id", "user_id", "start_station", "end_station"),
    )


def attach_event_vertices(graph: PropertyGraph, events: DataFrame) -> PropertyGraph:
    """Add ``Event`` vertices and ``HAS_EVENT`` edges for events of graph trips.

    Events are taken once per ``event_id``; events of null, unknown or dropped
    trips are left out. The returned graph's ``events`` table carries the
    owning ``trip_id`` next to the vertex properties.
    """
    kept = (
        events.where(F.col("trip_id").isNotNull())
        .join(graph.trips.select("trip_id"), "trip_id", "left_semi")
        .dropDuplicates(["event_id"])
        .select("event_id", "trip_id", "event_type", "event_time", "event_value")
    )
    has_event = kept.select(F.col("trip_id").alias("src"), F.col("event_id").alias("dst"), F.lit(HAS_EVENT).alias("rel"))
    return PropertyGraph(graph.users, graph.stations, graph.trips, graph.edges.unionByName(has_event), kept, graph.trip_rows)


def expand(edges: DataFrame, start: DataFrame, rels: list[str], direction: str = "out") -> DataFrame:
    """One hop from the vertex ids in ``start`` (column ``id``) along edges of ``rels``.

    ``direction='out'`` follows edges from ``src``; ``'in'`` follows them
    backwards from ``dst``. Returns ``(id, neighbor, rel)``.
    """
    typed = edges.where(F.col("rel").isin(rels))
    here, there = ("src", "dst") if direction == "out" else ("dst", "src")
    return typed.join(start.select(F.col("id").alias(here)), here).select(
        F.col(here).alias("id"), F.col(there).alias("neighbor"), "rel"
    )


def hub_trip_neighbors(graph: PropertyGraph, station_id: int = 1) -> DataFrame:
    """Trips with a ``STARTS_AT`` or ``ENDS_AT`` edge to one station: ``(trip_id, rel)``.

    With trip rows at hand, only those of the station have their references checked.
    """
    if graph.trip_rows is not None:
        starts, ends = F.col("start_station") == F.lit(station_id), F.col("end_station") == F.lit(station_id)
        rels = F.array_compact(F.array(F.when(starts, F.lit(STARTS_AT)), F.when(ends, F.lit(ENDS_AT))))
        return graph.trip_rows.where(starts | ends).select("trip_id", F.explode(rels).alias("rel"))
    hub = graph.stations.where(F.col("station_id") == F.lit(station_id)).select(F.col("station_id").alias("id"))
    return expand(graph.edges, hub, [STARTS_AT, ENDS_AT], direction="in").select(
        F.col("neighbor").alias("trip_id"), "rel"
    )


def station_edges(graph: PropertyGraph) -> DataFrame:
    """The station graph's edges ``(trip_id, src, dst)``: start to end station per trip.

    Joins each trip's ``STARTS_AT`` edge to its ``ENDS_AT`` edge on the trip id,
    or reads both ends off the trip rows when the graph keeps them; parallel
    edges and self-loops are kept.
    """
    if graph.trip_rows is not None:
        return station_edges_from_trips(graph.trip_rows)
    starts = graph.edges.where(F.col("rel") == STARTS_AT).select(F.col("src").alias("trip_id"), F.col("dst").alias("src"))
    ends = graph.edges.where(F.col("rel") == ENDS_AT).select(F.col("src").alias("trip_id"), F.col("dst").alias("dst"))
    return starts.join(ends, "trip_id")


def station_vertices(stations: DataFrame) -> DataFrame:
    """The station graph's vertices ``(id, name)``: every station, idle ones included."""
    return stations.select(F.col("station_id").alias("id"), "name")


def station_edges_from_trips(trips: DataFrame) -> DataFrame:
    """Station graph edges straight from graph trips (same rows as ``station_edges``)."""
    return trips.select("trip_id", F.col("start_station").alias("src"), F.col("end_station").alias("dst"))


def station_degrees(graph: PropertyGraph) -> DataFrame:
    """Every station with ``outgoing`` (trips starting) and ``incoming`` (trips ending), 0 when none.

    Each graph trip has exactly one edge of each type, so counting edges counts
    distinct trips; the counts are taken before joining to the stations.
    """
    if graph.trip_rows is not None:
        ends = F.explode(
            F.array(
                F.struct(F.col("start_station").alias("station_id"), F.lit(STARTS_AT).alias("rel")),
                F.struct(F.col("end_station").alias("station_id"), F.lit(ENDS_AT).alias("rel")),
            )
        ).alias("e")
        typed = graph.trip_rows.select(ends).select(F.col("e.station_id").alias("dst"), F.col("e.rel").alias("rel"))
    else:
        typed = graph.edges.where(F.col("rel").isin(STARTS_AT, ENDS_AT))
    counts = typed.groupBy(F.col("dst").alias("station_id")).agg(
        F.count_if(F.col("rel") == STARTS_AT).alias("outgoing"),
        F.count_if(F.col("rel") == ENDS_AT).alias("incoming"),
    )
    return graph.stations.select("station_id").join(counts, "station_id", "left").select(
        "station_id",
        F.coalesce("outgoing", F.lit(0)).alias("outgoing"),
        F.coalesce("incoming", F.lit(0)).alias("incoming"),
    )


def top_stations(graph: PropertyGraph, k: int = 3) -> DataFrame:
    """The ``k`` stations with most departures plus arrivals, ties to the lowest id."""
    totals = station_degrees(graph).select("station_id", (F.col("outgoing") + F.col("incoming")).alias("total_trips"))
    return (
        totals.join(graph.stations.select("station_id", "name"), "station_id")
        .orderBy(F.col("total_trips").desc(), F.col("station_id").asc())
        .limit(k)
        .select("station_id", "name", "total_trips")
    )


def rider_stations(graph: PropertyGraph) -> DataFrame:
    """Distinct ``(user_id, station_id)`` pairs where a rider started or ended a trip."""
    if graph.trip_rows is not None:
        ends = F.explode(F.array("start_station", "end_station")).alias("station_id")
        return graph.trip_rows.select("user_id", ends).distinct()
    performed = graph.edges.where(F.col("rel") == PERFORMED).select(F.col("src").alias("user_id"), F.col("dst").alias("trip_id"))
    visits = graph.edges.where(F.col("rel").isin(STARTS_AT, ENDS_AT)).select(
        F.col("src").alias("trip_id"), F.col("dst").alias("station_id")
    )
    return performed.join(visits, "trip_id").select("user_id", "station_id").distinct()


def all_user_stations(graph: PropertyGraph) -> DataFrame:
    """Per rider, the distinct names of stations where they started or ended a trip.

    Names compare exactly, so namesake stations collapse into one row; a null
    name gives one null row.
    """
    names = graph.stations.select("station_id", "name")
    return rider_stations(graph).join(names, "station_id").select("user_id", "name").distinct()


def user_stations(graph: PropertyGraph, user_id: int) -> DataFrame:
    """Distinct names of the stations where one rider started or ended a trip.

    Two fixed hops (rider to trips, trips to stations), not a transitive search.
    """
    if graph.trip_rows is not None:
        ends = F.explode(F.array("start_station", "end_station")).alias("station_id")
        stations = graph.trip_rows.where(F.col("user_id") == F.lit(user_id)).select(ends).distinct()
    else:
        rider = graph.edges.where((F.col("rel") == PERFORMED) & (F.col("src") == F.lit(user_id))).select(
            F.col("dst").alias("trip_id")
        )
        visits = graph.edges.where(F.col("rel").isin(STARTS_AT, ENDS_AT)).select(
            F.col("src").alias("trip_id"), F.col("dst").alias("station_id")
        )
        stations = visits.join(rider, "trip_id", "left_semi").select("station_id").distinct()
    return stations.join(graph.stations.select("station_id", "name"), "station_id").select("name").distinct()


def station_pair_flows(edges: DataFrame) -> DataFrame:
    """The weighted station graph: ``trips`` per ordered ``(src, dst)`` pair."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("trips"))


def edge_weight(edges: DataFrame) -> Column:
    """How many edges a row stands for: its ``w`` if pairs are counted already, else 1."""
    return F.col("w") if "w" in edges.columns else F.lit(1)


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: ``vertices`` and ``edges`` counts (parallel edges and self-loops count)."""
    tagged = vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("v"), edge_weight(edges).alias("e"))
    )
    return tagged.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("vertices"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("edges"),
    )
