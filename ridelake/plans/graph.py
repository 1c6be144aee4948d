"""Graph jobs: the trip property graph, the station graph and its algorithms.

The station graph has every station as a vertex and one directed edge from the
start to the end station of every graph trip (a current trip whose rider and
both stations are non-null and exist). Idle stations are vertices without edges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import algorithms, graph, routes
from ridelake.plans.inputs import CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE, TripTables, with_ctes
from ridelake.sources.graphs import append_event_vertices, read_graph, write_graph
from ridelake.sources.workspace import materialize, run_dir


def _station_graph(t: TripTables) -> tuple[DataFrame, DataFrame]:
    """``(vertices(id, name), edges(trip_id, src, dst))`` of a dataset's station graph."""
    return graph.station_vertices(t.stations()), graph.station_edges_from_trips(t.graph_trips())


def _station_pairs(t: TripTables) -> tuple[DataFrame, DataFrame]:
    """The station graph with its edges counted per station pair and stored, for jobs that read them often."""
    vertices, edges = _station_graph(t)
    return vertices, materialize(algorithms.weighted_edges(edges))


def _graph_to_store(t: TripTables) -> graph.PropertyGraph:
    """The property graph over graph trips that are worked out once, for its vertices and edges."""
    return graph.graph_of_trips(t.users(), t.stations(), materialize(t.graph_trips()))


def station_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """One edge ``(trip_id, src, dst)`` per graph trip, projected from the property graph."""
    return graph.station_edges(TripTables(spark, base_dir).graph)


def station_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per ordered pair of start and end stations."""
    _, edges = _station_graph(TripTables(spark, base_dir))
    return graph.station_pair_flows(edges)


def hub_trip_neighbors(spark: SparkSession, base_dir: str, station_id: int = 1) -> DataFrame:
    """Trips with a ``STARTS_AT`` or ``ENDS_AT`` edge to one station."""
    return graph.hub_trip_neighbors(TripTables(spark, base_dir).graph, station_id)


def station_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station with graph trips leaving and reaching it, zeros included."""
    return graph.station_degrees(TripTables(spark, base_dir).graph)


def top_stations(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest stations of the trip graph, ties to the lowest id."""
    return graph.top_stations(TripTables(spark, base_dir).graph, k)


def user_stations(spark: SparkSession, base_dir: str, user_id: int = 1000007) -> DataFrame:
    """Distinct names of the stations where one rider started or ended a graph trip."""
    return graph.user_stations(TripTables(spark, base_dir).graph, user_id)


def all_user_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider, the distinct names of stations they started or ended a graph trip at."""
    return graph.all_user_stations(TripTables(spark, base_dir).graph)


def graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex and edge counts of the station graph."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return graph.graph_size(vertices, edges)


def station_pagerank(spark: SparkSession, base_dir: str, reset_probability: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank of every station (ranks sum to the number of stations)."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return algorithms.pagerank(vertices, edges, reset_probability, max_iter)


def top_ranked_stations(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-ranked stations with their names."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return algorithms.top_ranked(algorithms.pagerank(vertices, edges), vertices, k)


def station_label_propagation(spark: SparkSession, base_dir: str, max_iter: int = 10) -> DataFrame:
    """Community label of every station after ``max_iter`` synchronous rounds."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return algorithms.label_propagation(vertices, edges, max_iter)


def community_members(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` stations ordered by community label, then id."""
    return algorithms.list_members(station_label_propagation(spark, base_dir), "label", n)


def community_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of stations per label-propagation community."""
    return algorithms.group_sizes(station_label_propagation(spark, base_dir), "label")


def station_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weakly connected components of the station graph, named by their lowest station id."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return algorithms.connected_components(vertices, edges)


def component_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations and graph trips (by start station) per connected component."""
    vertices, pairs = _station_pairs(TripTables(spark, base_dir))
    return algorithms.component_traffic(algorithms.connected_components(vertices, pairs), pairs)


def station_hops(spark: SparkSession, base_dir: str, station_id: int = 1) -> DataFrame:
    """Fewest graph trips in a row that lead from one station to each station; null where none do."""
    vertices, edges = _station_graph(TripTables(spark, base_dir))
    return algorithms.hops_from(vertices, edges, station_id).withColumnRenamed("id", "station_id")


# When the fault that arrivals are traced for began at the hub.
TRACED_SINCE = datetime(2026, 1, 1, 8)


def earliest_arrivals(
    spark: SparkSession, base_dir: str, station_id: int = 1, since: datetime = TRACED_SINCE
) -> DataFrame:
    """Earliest time at which graph trips can have brought a vehicle from one station to each station."""
    t = TripTables(spark, base_dir)
    trips = t.graph_trips().select(
        F.col("start_station").alias("src"), F.col("end_station").alias("dst"), "start_time", "end_time"
    )
    found = routes.earliest_arrivals(graph.station_vertices(t.stations()), trips, station_id, since)
    return found.withColumnRenamed("id", "station_id")


def station_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's number of linked stations, and how many pairs of these are linked to each other."""
    return routes.triangles(*_station_graph(TripTables(spark, base_dir))).withColumnRenamed("id", "station_id")


def station_circuits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations that graph trips connect both ways share a circuit, named by its lowest station."""
    return routes.circuits(*_station_graph(TripTables(spark, base_dir))).withColumnRenamed("id", "station_id")


def load_property_graph(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store users, stations and graph trips as a property graph; return its edges as read back.

    Writes ``User``, ``Station`` and ``Trip`` vertices and edges partitioned by
    ``rel`` under ``target``, replacing any earlier graph there.
    """
    target = target or run_dir(spark, "property_graph")
    write_graph(_graph_to_store(TripTables(spark, base_dir)), target)
    return read_graph(spark, target).edges


def attach_event_vertices(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the property graph, append its trips' events, return the ``Event`` vertices.

    Each returned row is an event vertex with the ``trip_id`` its ``HAS_EVENT``
    edge comes from, as read back from the stored graph.
    """
    t = TripTables(spark, base_dir)
    target = target or run_dir(spark, "property_graph_events")
    write_graph(_graph_to_store(t), target)
    stored = read_graph(spark, target)
    append_event_vertices(graph.attach_event_vertices(stored, t.trip_events()), target)
    full = read_graph(spark, target, with_events=True)
    links = full.edges.where(F.col("rel") == graph.HAS_EVENT).select(F.col("dst").alias("event_id"), F.col("src").alias("trip_id"))
    return full.events.drop("trip_id").join(links, "event_id").select(
        "event_id", "trip_id", "event_type", "event_time", "event_value"
    )


def station_graph_report(spark: SparkSession, base_dir: str, show: bool = True) -> DataFrame:
    """Rank stations by PageRank and group them by label propagation: ``(id, name, pagerank, label)``.

    With ``show``, prints the top 3 stations by rank, the first 50 stations by
    label then id, and the vertex and edge counts. Both algorithms checkpoint
    their state to the shared checkpoint folder.
    """
    vertices, pairs = _station_pairs(TripTables(spark, base_dir))
    ranks = algorithms.pagerank(vertices, pairs)
    labels = algorithms.label_propagation(vertices, pairs)
    report = vertices.join(ranks, "id").join(labels, "id").select("id", "name", "pagerank", "label")
    if show:
        algorithms.top_ranked(ranks, vertices, 3).show(truncate=False)
        algorithms.list_members(labels, "label", 50).show(50, truncate=False)
        graph.graph_size(vertices, pairs).show()
    return report


# Reference SQL (DuckDB) for the graph jobs above. The iterative algorithms are
# unrolled into one materialized step per round.

_GT = with_ctes(CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE)


def _station_counts(source: str) -> str:
    return f"""
SELECT s.station_id, coalesce(a.n, 0) AS outgoing, coalesce(b.n, 0) AS incoming, s.name
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM {source} GROUP BY 1) a ON a.k = s.station_id
LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM {source} GROUP BY 1) b ON b.k = s.station_id
"""


STATION_GRAPH_SQL = _GT + "SELECT trip_id, start_station AS src, end_station AS dst FROM gt"

STATION_PAIR_FLOWS_SQL = _GT + "SELECT start_station AS src, end_station AS dst, count(*) AS trips FROM gt GROUP BY 1, 2"

HUB_TRIP_NEIGHBORS_SQL = _GT + """
SELECT trip_id, 'STARTS_AT' AS rel FROM gt WHERE start_station = 1
UNION ALL
SELECT trip_id, 'ENDS_AT' AS rel FROM gt WHERE end_station = 1
"""

STATION_DEGREES_SQL = _GT + f"SELECT station_id, outgoing, incoming FROM ({_station_counts('gt')})"

TOP_STATIONS_SQL = _GT + f"""
SELECT station_id, name, outgoing + incoming AS total_trips FROM ({_station_counts('gt')})
ORDER BY total_trips DESC, station_id LIMIT 3
"""

USER_STATIONS_SQL = _GT + """
SELECT DISTINCT s.name FROM (
  SELECT start_station AS sid FROM gt WHERE user_id = 1000007
  UNION SELECT end_station FROM gt WHERE user_id = 1000007
) x JOIN stations s ON s.station_id = x.sid
"""

ALL_USER_STATIONS_SQL = _GT + """
SELECT DISTINCT x.user_id, s.name FROM (
  SELECT user_id, start_station AS sid FROM gt UNION SELECT user_id, end_station FROM gt
) x JOIN stations s ON s.station_id = x.sid
"""

GRAPH_SIZE_SQL = _GT + "SELECT (SELECT count(*) FROM stations) AS vertices, (SELECT count(*) FROM gt) AS edges"

LOAD_PROPERTY_GRAPH_SQL = _GT + """
SELECT user_id AS src, trip_id AS dst, 'PERFORMED' AS rel FROM gt
UNION ALL SELECT trip_id, start_station, 'STARTS_AT' FROM gt
UNION ALL SELECT trip_id, end_station, 'ENDS_AT' FROM gt
"""

ATTACH_EVENT_VERTICES_SQL = _GT + """
SELECT DISTINCT ON (event_id) event_id, trip_id, event_type, event_time, event_value
FROM trip_events WHERE trip_id IN (SELECT trip_id FROM gt)
"""

_WEIGHTED = """v AS (SELECT station_id AS id FROM stations),
w AS (SELECT start_station AS src, end_station AS dst, count(*) AS w FROM gt GROUP BY 1, 2)"""


def _pagerank_ctes(rounds: int = 10, reset: float = 0.15) -> str:
    steps = [
        "o AS (SELECT src, sum(w) AS out FROM w GROUP BY src)",
        "l AS (SELECT w.src, w.dst, CAST(w.w AS DOUBLE) / o.out AS p FROM w JOIN o ON o.src = w.src)",
        "r0 AS (SELECT id, CAST(1.0 AS DOUBLE) AS rank FROM v)",
    ]
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT v.id, {reset} + {1 - reset} * coalesce(s.s, 0.0) AS rank FROM v "
            f"LEFT JOIN (SELECT l.dst AS id, sum(r{i - 1}.rank * l.p) AS s FROM l JOIN r{i - 1} ON r{i - 1}.id = l.src "
            f"GROUP BY l.dst) s ON s.id = v.id)"
        )
    steps.append(
        f"pr AS (SELECT id, rank * ((SELECT count(*) FROM r{rounds}) / (SELECT sum(rank) FROM r{rounds})) AS pagerank FROM r{rounds})"
    )
    return ",\n".join(steps)


def _label_ctes(rounds: int = 10) -> str:
    steps = [
        'vi AS (SELECT frm, "to", sum(w) AS w FROM (SELECT src AS frm, dst AS "to", w FROM w '
        'UNION ALL SELECT dst, src, w FROM w) GROUP BY 1, 2)',
        "q0 AS (SELECT id, id AS label FROM v)",
    ]
    for i in range(1, rounds + 1):
        steps.append(
            f"q{i} AS MATERIALIZED (SELECT p.id, coalesce(b.best, p.label) AS label FROM q{i - 1} p LEFT JOIN ("
            f'SELECT id, label AS best FROM (SELECT "to" AS id, label, row_number() OVER (PARTITION BY "to" '
            f"ORDER BY votes DESC, label) AS rn FROM (SELECT vi.\"to\", q.label, sum(vi.w) AS votes FROM vi "
            f"JOIN q{i - 1} q ON q.id = vi.frm GROUP BY 1, 2)) WHERE rn = 1) b ON b.id = p.id)"
        )
    steps.append(f"lp AS (SELECT id, label FROM q{rounds})")
    return ",\n".join(steps)


_COMPONENTS = """e AS (SELECT start_station AS a, end_station AS b FROM gt UNION SELECT end_station, start_station FROM gt),
reach(id, c) AS (SELECT id, id FROM v UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.id),
cc AS (SELECT id, min(c) AS component FROM reach GROUP BY id)"""

_PR = with_ctes(CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE, _WEIGHTED, _pagerank_ctes())
_LP = with_ctes(CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE, _WEIGHTED, _label_ctes())
_CC = "WITH RECURSIVE " + ",\n".join([CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE, _WEIGHTED, _COMPONENTS]) + "\n"

STATION_PAGERANK_SQL = _PR + "SELECT id, pagerank FROM pr"

TOP_RANKED_STATIONS_SQL = _PR + """
SELECT pr.id, s.name, pr.pagerank FROM pr JOIN stations s ON s.station_id = pr.id
ORDER BY round(pr.pagerank, 6) DESC, pr.id LIMIT 3
"""

STATION_LABEL_PROPAGATION_SQL = _LP + "SELECT id, label FROM lp"

COMMUNITY_MEMBERS_SQL = _LP + "SELECT id, label FROM lp ORDER BY label, id LIMIT 50"

COMMUNITY_SIZES_SQL = _LP + "SELECT label, count(*) AS stations FROM lp GROUP BY label"

STATION_COMPONENTS_SQL = _CC + "SELECT id, component FROM cc"

COMPONENT_TRAFFIC_SQL = _CC + """
SELECT cc.component, count(*) AS stations, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS trips
FROM cc LEFT JOIN (SELECT start_station AS id, count(*) AS n FROM gt GROUP BY 1) t ON t.id = cc.id
GROUP BY cc.component
"""

# A route never needs more trips than there are stations.
STATION_HOPS_SQL = "WITH RECURSIVE " + ",\n".join([CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE]) + """,
links AS MATERIALIZED (SELECT DISTINCT start_station AS src, end_station AS dst FROM gt),
reach(id, hops) AS (
  SELECT station_id, 0 FROM stations WHERE station_id = 1
  UNION SELECT l.dst, r.hops + 1 FROM reach r JOIN links l ON l.src = r.id
  WHERE r.hops < (SELECT count(*) FROM stations)
)
SELECT s.station_id, CAST(min(r.hops) AS INTEGER) AS hops
FROM stations s LEFT JOIN reach r ON r.id = s.station_id GROUP BY s.station_id
"""

STATION_GRAPH_REPORT_SQL = with_ctes(CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE, _WEIGHTED, _pagerank_ctes(), _label_ctes()) + """
SELECT s.station_id AS id, s.name, pr.pagerank, lp.label
FROM stations s JOIN pr ON pr.id = s.station_id JOIN lp ON lp.id = s.station_id
"""

STATION_TRIANGLES_SQL = _GT.rstrip() + """,
links AS (
  SELECT DISTINCT least(start_station, end_station) AS a, greatest(start_station, end_station) AS b
  FROM gt WHERE start_station <> end_station
),
ends AS (SELECT a AS id FROM links UNION ALL SELECT b FROM links),
corners AS (
  SELECT unnest([x.a, x.b, y.b]) AS id
  FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b
)
SELECT station_id, (SELECT count(*) FROM ends WHERE id = station_id) AS neighbours,
       (SELECT count(*) FROM corners WHERE id = station_id) AS triangles
FROM stations
"""

STATION_CIRCUITS_SQL = "WITH RECURSIVE " + ",\n".join([CURRENT_TRIPS_CTE, GRAPH_TRIPS_CTE]) + """,
links AS MATERIALIZED (SELECT DISTINCT start_station AS src, end_station AS dst FROM gt),
reach AS (
  SELECT station_id AS a, station_id AS b FROM stations
  UNION
  SELECT reach.a, links.dst FROM reach JOIN links ON links.src = reach.b
)
SELECT there.a AS station_id, min(there.b) AS circuit
FROM reach there JOIN reach back ON back.a = there.b AND back.b = there.a GROUP BY there.a
"""
