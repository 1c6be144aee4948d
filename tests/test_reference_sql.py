"""Every job with a reference SQL statement returns exactly that statement's rows.

Runs on the 0.01 scale tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ridelake.plans import documents, graph, loads, quality, reports
from tests.conftest import assert_same_rows, duck

CASES = [
    (reports.current_trips, reports.CURRENT_TRIPS_SQL, False),
    (reports.monthly_revenue_close, reports.MONTHLY_REVENUE_CLOSE_SQL, False),
    (reports.scan_trips_typed, reports.SCAN_TRIPS_TYPED_SQL, False),
    (reports.trip_details, reports.TRIP_DETAILS_SQL, False),
    (reports.trip_details_nested, reports.TRIP_DETAILS_NESTED_SQL, False),
    (reports.user_trip_stats, reports.USER_TRIP_STATS_SQL, False),
    (reports.user_trip_stats_seconds, reports.USER_TRIP_STATS_SECONDS_SQL, False),
    (reports.user_trip_stats_interval, reports.USER_TRIP_STATS_INTERVAL_SQL, False),
    (reports.first_user_stats, reports.FIRST_USER_STATS_SQL, True),
    (reports.station_traffic, reports.STATION_TRAFFIC_SQL, False),
    (reports.trips_with_event, reports.TRIPS_WITH_EVENT_SQL, False),
    (reports.trips_with_event_lookup, reports.TRIPS_WITH_EVENT_LOOKUP_SQL, False),
    (reports.city_traffic, reports.CITY_TRAFFIC_SQL, False),
    (reports.round_trip_counts, reports.ROUND_TRIP_COUNTS_SQL, False),
    (reports.top_stations_by_city, reports.TOP_STATIONS_BY_CITY_SQL, False),
    (reports.user_error_trips, reports.USER_ERROR_TRIPS_SQL, False),
    (reports.country_rider_stats, reports.COUNTRY_RIDER_STATS_SQL, False),
    (reports.station_event_counts, reports.STATION_EVENT_COUNTS_SQL, False),
    (reports.store_timing_means, reports.STORE_TIMING_MEANS_SQL, False),
    (reports.trip_cost_model, reports.TRIP_COST_MODEL_SQL, False),
    (reports.station_hourly_departures, reports.STATION_HOURLY_DEPARTURES_SQL, False),
    (reports.station_net_flow, reports.STATION_NET_FLOW_SQL, False),
    (graph.station_graph_report, graph.STATION_GRAPH_REPORT_SQL, False),
    (documents.trip_docs_with_event, documents.TRIP_DOCS_WITH_EVENT_SQL, False),
    (documents.trip_docs_details, documents.TRIP_DOCS_DETAILS_SQL, False),
    (documents.trip_docs_user_stats_ms, documents.TRIP_DOCS_USER_STATS_MS_SQL, False),
    (documents.trip_docs_station_traffic, documents.TRIP_DOCS_STATION_TRAFFIC_SQL, False),
    (documents.conform_trip_docs, documents.CONFORM_TRIP_DOCS_SQL, False),
    (documents.trip_docs_json_round_trip, documents.TRIP_DOCS_JSON_ROUND_TRIP_SQL, False),
    (documents.load_trip_documents, documents.LOAD_TRIP_DOCUMENTS_SQL, False),
    (documents.enriched_trip_documents, documents.ENRICHED_TRIP_DOCUMENTS_SQL, False),
    (graph.station_graph, graph.STATION_GRAPH_SQL, False),
    (graph.station_pair_flows, graph.STATION_PAIR_FLOWS_SQL, False),
    (graph.hub_trip_neighbors, graph.HUB_TRIP_NEIGHBORS_SQL, False),
    (graph.station_degrees, graph.STATION_DEGREES_SQL, False),
    (graph.top_stations, graph.TOP_STATIONS_SQL, True),
    (graph.user_stations, graph.USER_STATIONS_SQL, False),
    (graph.all_user_stations, graph.ALL_USER_STATIONS_SQL, False),
    (graph.graph_size, graph.GRAPH_SIZE_SQL, False),
    (graph.load_property_graph, graph.LOAD_PROPERTY_GRAPH_SQL, False),
    (graph.attach_event_vertices, graph.ATTACH_EVENT_VERTICES_SQL, False),
    (graph.station_pagerank, graph.STATION_PAGERANK_SQL, False),
    (graph.top_ranked_stations, graph.TOP_RANKED_STATIONS_SQL, True),
    (graph.station_label_propagation, graph.STATION_LABEL_PROPAGATION_SQL, False),
    (graph.community_members, graph.COMMUNITY_MEMBERS_SQL, True),
    (graph.community_sizes, graph.COMMUNITY_SIZES_SQL, False),
    (graph.station_components, graph.STATION_COMPONENTS_SQL, False),
    (graph.component_traffic, graph.COMPONENT_TRAFFIC_SQL, False),
    (loads.trips_csv_round_trip, loads.TRIPS_CSV_ROUND_TRIP_SQL, False),
    (loads.cluster_trips_by_user, loads.CLUSTER_TRIPS_BY_USER_SQL, False),
    (loads.cluster_events_by_type, loads.CLUSTER_EVENTS_BY_TYPE_SQL, False),
    (loads.merge_trip_versions, loads.MERGE_TRIP_VERSIONS_SQL, False),
    (loads.compare_store_timings, loads.COMPARE_STORE_TIMINGS_SQL, False),
    (loads.load_relational_tables, loads.LOAD_RELATIONAL_TABLES_SQL, False),
    (loads.reconcile_trip_stores, loads.RECONCILE_TRIP_STORES_SQL, False),
    (reports.station_dock_needs, reports.STATION_DOCK_NEEDS_SQL, False),
    (graph.station_hops, graph.STATION_HOPS_SQL, False),
    (graph.station_triangles, graph.STATION_TRIANGLES_SQL, False),
    (graph.station_circuits, graph.STATION_CIRCUITS_SQL, False),
    (reports.event_trip_versions, reports.EVENT_TRIP_VERSIONS_SQL, False),
    (reports.overlong_trips, reports.OVERLONG_TRIPS_SQL, False),
    (quality.trip_key_violations, quality.TRIP_KEY_VIOLATIONS_SQL, False),
    (quality.event_key_violations, quality.EVENT_KEY_VIOLATIONS_SQL, False),
    (quality.trip_reference_violations, quality.TRIP_REFERENCE_VIOLATIONS_SQL, False),
    (quality.event_reference_violations, quality.EVENT_REFERENCE_VIOLATIONS_SQL, False),
    (quality.width_violations, quality.WIDTH_VIOLATIONS_SQL, False),
    (quality.integrity_summary, quality.INTEGRITY_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, dataset, job, sql, ordered):
    base = f"{data_root}/{dataset}"
    assert_same_rows(job(spark, base), sql, duck(base), ordered=ordered)
