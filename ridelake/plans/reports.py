"""Report jobs over the current trips of a dataset folder.

Each job reads the raw tables under declared schemas, reduces the trip change
feed to current trips (latest ``updated_at`` per ``trip_id``) where the report
is about trips, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import documents, matching, reports, statistics
from ridelake.plans.inputs import CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE, TripTables, with_ctes


def current_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last version of every trip in the change feed, eight columns unchanged."""
    return TripTables(spark, base_dir).current_trips()


def monthly_revenue_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's trips and revenue as known at month's end, next to today's figures."""
    return reports.monthly_revenue_close(TripTables(spark, base_dir).trips())


def station_dock_needs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's capacity next to the docks its busiest day needs."""
    t = TripTables(spark, base_dir)
    return reports.station_dock_needs(t.stations(), t.current_trips())


def event_trip_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was on record about its trip when each event arrived, before later corrections."""
    t = TripTables(spark, base_dir)
    return matching.event_trip_versions(t.trip_events(), t.trips())


def vehicle_handovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which arriving trip supplied the vehicle of each departure, null for vehicles parked since before the day."""
    return matching.vehicle_handovers(TripTables(spark, base_dir).current_trips())


def duplicate_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of riders probably entered twice: name and birthdate at most two edits apart."""
    return matching.duplicate_riders(TripTables(spark, base_dir).users())


def overlong_trips(spark: SparkSession, base_dir: str, times: int = 3) -> DataFrame:
    """Trips longer than ``times`` the median from the same station, where a vehicle may not have been locked."""
    return statistics.overlong_trips(TripTables(spark, base_dir).current_trips(), times)


# The month that departures are forecast for.
FORECAST_FROM = date(2026, 12, 1)


def station_demand_forecast(spark: SparkSession, base_dir: str, first_day: date = FORECAST_FROM) -> DataFrame:
    """Forecast and actual departures of every station for the 31 days from ``first_day``."""
    t = TripTables(spark, base_dir)
    return reports.station_demand_forecast(t.stations(), t.current_trips(), first_day)


def scan_trips_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the raw trips table under its declared schema, copies and old versions included."""
    return TripTables(spark, base_dir).trips()


def trip_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current trips with a known rider and stations, with the rider's and stations' names."""
    t = TripTables(spark, base_dir)
    return reports.trip_details(t.current_trips(), t.users(), t.stations())


def trip_details_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """``trip_details`` shaped as documents with nested rider and station records."""
    t = TripTables(spark, base_dir)
    return reports.trip_details_nested(t.current_trips(), t.users(), t.stations())


def user_trip_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider: current trips and mean duration in minutes at millisecond precision."""
    return reports.user_trip_stats(TripTables(spark, base_dir).current_trips(), "millisecond")


def user_trip_stats_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider: current trips and mean duration in minutes from whole epoch seconds."""
    return reports.user_trip_stats(TripTables(spark, base_dir).current_trips(), "second")


def user_trip_stats_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider: current trips and mean duration as a day-to-second interval."""
    return reports.user_trip_stats_interval(TripTables(spark, base_dir).current_trips())


def first_user_stats(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """``user_trip_stats`` for the ``n`` lowest user ids, the null group first."""
    return reports.first_user_stats(user_trip_stats(spark, base_dir), n)


def station_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station with current trips starting and ending there, 0 when idle."""
    t = TripTables(spark, base_dir)
    return reports.station_traffic(t.stations(), t.current_trips())


def trips_with_event(spark: SparkSession, base_dir: str, event_type: str = "ERROR") -> DataFrame:
    """Current trips with at least one event of ``event_type``, each once."""
    t = TripTables(spark, base_dir)
    return reports.trips_with_event(t.current_trips(), t.trip_events(), event_type)


def trips_with_event_lookup(spark: SparkSession, base_dir: str, event_type: str = "ERROR") -> DataFrame:
    """Current trips having an ``event_type`` event, with all their events attached."""
    t = TripTables(spark, base_dir)
    return documents.trips_with_event_lookup(t.current_trips(), t.trip_events(), event_type)


def city_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals per city value, over its stations."""
    t = TripTables(spark, base_dir)
    return reports.city_traffic(t.stations(), t.current_trips())


def round_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station with the current trips that returned to it."""
    t = TripTables(spark, base_dir)
    return reports.round_trip_counts(t.stations(), t.current_trips())


def top_stations_by_city(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest stations of each city by departures plus arrivals."""
    t = TripTables(spark, base_dir)
    return reports.top_stations_by_city(t.stations(), t.current_trips(), k)


def user_error_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider: current trips and how many of them reported an ERROR event."""
    t = TripTables(spark, base_dir)
    return reports.user_error_trips(t.current_trips(), t.trip_events())


def country_rider_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders with current trips and their trips, per country of origin."""
    t = TripTables(spark, base_dir)
    return reports.country_rider_stats(t.current_trips(), t.users())


def station_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per departure station of current trips and event type."""
    t = TripTables(spark, base_dir)
    return reports.station_event_counts(t.current_trips(), t.trip_events())


def store_timing_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean query time per store and benchmark configuration over distinct runs."""
    return reports.store_timing_means(TripTables(spark, base_dir).run_timings())


def approx_distinct_riders_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders departing from each station (HLL sketches)."""
    return statistics.approx_distinct_riders_per_station(TripTables(spark, base_dir).current_trips())


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip duration per departure station."""
    return statistics.approx_duration_quantiles(TripTables(spark, base_dir).current_trips())


def approx_daily_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders per calendar day of trip start."""
    return statistics.approx_daily_riders(TripTables(spark, base_dir).current_trips())


def trip_cost_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trip cost as a line of duration in minutes."""
    return statistics.trip_cost_model(TripTables(spark, base_dir).current_trips())


def odd_cost_trips(spark: SparkSession, base_dir: str, tolerance: float = 5.0) -> DataFrame:
    """Current trips priced more than ``tolerance`` away from the fitted cost line."""
    trips = TripTables(spark, base_dir).current_trips()
    return statistics.flag_odd_costs(trips, statistics.trip_cost_model(trips), tolerance)


def station_cost_outliers(spark: SparkSession, base_dir: str, tolerance: float = 5.0) -> DataFrame:
    """Per departure station: priced trips, those far from the fitted cost line, and their share."""
    trips = TripTables(spark, base_dir).current_trips()
    return statistics.station_cost_outliers(trips, statistics.trip_cost_model(trips), tolerance)


def station_hourly_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures of current trips per start station and hour of day, the station load profile."""
    return reports.station_hourly_departures(TripTables(spark, base_dir).current_trips())


def station_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals minus departures of current trips per station, the rebalancing need."""
    t = TripTables(spark, base_dir)
    return reports.station_net_flow(t.stations(), t.current_trips())


# Reference SQL (DuckDB) for the reports above.

_CUR = with_ctes(CURRENT_TRIPS_CTE)
_TRIP7 = "c.trip_id, c.user_id, c.start_station, c.end_station, c.start_time, c.end_time, c.total_cost"
_MS = "(epoch_us(end_time) - epoch_us(start_time)) // 1000"


def _floor_seconds(ts: str) -> str:
    return f"((epoch_us({ts}) - ((epoch_us({ts}) % 1000000) + 1000000) % 1000000) // 1000000)"


CURRENT_TRIPS_SQL = _CUR + "SELECT * FROM cur"

SCAN_TRIPS_TYPED_SQL = "SELECT * FROM trips"

TRIP_DETAILS_SQL = _CUR + f"""
SELECT {_TRIP7}, u.first_name, u.surname, s1.name AS start_station_name, s2.name AS end_station_name
FROM cur c
JOIN users u ON c.user_id = u.user_id
JOIN stations s1 ON c.start_station = s1.station_id
JOIN stations s2 ON c.end_station = s2.station_id
"""

TRIP_DETAILS_NESTED_SQL = _CUR + """
SELECT c.trip_id, c.start_time, c.end_time, c.total_cost,
       {'first_name': u.first_name, 'surname': u.surname} AS "user",
       {'name': s1.name} AS start_station, {'name': s2.name} AS end_station
FROM cur c
JOIN users u ON c.user_id = u.user_id
JOIN stations s1 ON c.start_station = s1.station_id
JOIN stations s2 ON c.end_station = s2.station_id
"""

USER_TRIP_STATS_SQL = _CUR + f"""
SELECT user_id, count(*) AS num_trips,
       CAST(sum(ms) AS DOUBLE) / (count(ms) * 60000) AS avg_duration_minutes
FROM (SELECT user_id, {_MS} AS ms FROM cur)
GROUP BY user_id
"""

USER_TRIP_STATS_SECONDS_SQL = _CUR + f"""
SELECT user_id, count(*) AS num_trips,
       CAST(sum(sec) AS DOUBLE) / (count(sec) * 60) AS avg_duration_minutes
FROM (SELECT user_id, {_floor_seconds('end_time')} - {_floor_seconds('start_time')} AS sec FROM cur)
GROUP BY user_id
"""

USER_TRIP_STATS_INTERVAL_SQL = _CUR + """
SELECT user_id, trips,
       CASE WHEN n > 0 THEN to_microseconds(CAST(
         CASE WHEN 2 * s + n >= 0 THEN (2 * s + n) // (2 * n) ELSE -((-(2 * s + n) + 2 * n - 1) // (2 * n)) END
       AS BIGINT)) END AS avg_duration
FROM (
  SELECT user_id, count(*) AS trips, CAST(sum(us) AS HUGEINT) AS s, count(us) AS n
  FROM (SELECT user_id, epoch_us(end_time) - epoch_us(start_time) AS us FROM cur)
  GROUP BY user_id
)
"""

FIRST_USER_STATS_SQL = f"SELECT * FROM ({USER_TRIP_STATS_SQL}) ORDER BY user_id NULLS FIRST LIMIT 10"

STATION_TRAFFIC_SQL = _CUR + """
SELECT s.station_id, s.name, coalesce(a.n, 0) AS trips_starting, coalesce(b.n, 0) AS trips_ending
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM cur GROUP BY 1) a ON a.k = s.station_id
LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM cur GROUP BY 1) b ON b.k = s.station_id
"""

TRIPS_WITH_EVENT_SQL = _CUR + f"""
SELECT {_TRIP7}, 'ERROR' AS event_type
FROM cur c
WHERE c.trip_id IN (SELECT trip_id FROM trip_events WHERE event_type = 'ERROR')
"""

TRIPS_WITH_EVENT_LOOKUP_SQL = with_ctes(CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE, EVENT_ARRAYS_CTE) + f"""
SELECT {_TRIP7}, ea.events
FROM cur c JOIN ea ON ea.trip_id = c.trip_id
WHERE c.trip_id IN (SELECT trip_id FROM trip_events WHERE event_type = 'ERROR')
"""

CITY_TRAFFIC_SQL = _CUR + """
SELECT s.city, count(*) AS stations,
       CAST(sum(coalesce(a.n, 0)) AS BIGINT) AS trips_starting,
       CAST(sum(coalesce(b.n, 0)) AS BIGINT) AS trips_ending
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM cur GROUP BY 1) a ON a.k = s.station_id
LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM cur GROUP BY 1) b ON b.k = s.station_id
GROUP BY s.city
"""

ROUND_TRIP_COUNTS_SQL = _CUR + """
SELECT s.station_id, coalesce(r.n, 0) AS round_trips
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM cur WHERE start_station = end_station GROUP BY 1) r
  ON r.k = s.station_id
"""

TOP_STATIONS_BY_CITY_SQL = _CUR + """
SELECT city, CAST(rk AS INTEGER) AS rank, station_id, total_trips FROM (
  SELECT s.city, s.station_id, coalesce(a.n, 0) + coalesce(b.n, 0) AS total_trips,
         row_number() OVER (PARTITION BY s.city ORDER BY coalesce(a.n, 0) + coalesce(b.n, 0) DESC, s.station_id) AS rk
  FROM stations s
  LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM cur GROUP BY 1) a ON a.k = s.station_id
  LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM cur GROUP BY 1) b ON b.k = s.station_id
) WHERE rk <= 3
"""

USER_ERROR_TRIPS_SQL = _CUR + """
SELECT user_id, count(*) AS trips,
       count(*) FILTER (WHERE trip_id IN (SELECT trip_id FROM trip_events WHERE event_type = 'ERROR')) AS error_trips
FROM cur GROUP BY user_id
"""

COUNTRY_RIDER_STATS_SQL = _CUR + """
SELECT u.country_origin, count(DISTINCT c.user_id) AS riders, count(*) AS trips
FROM cur c JOIN users u ON u.user_id = c.user_id
GROUP BY u.country_origin
"""

STATION_EVENT_COUNTS_SQL = with_ctes(CURRENT_TRIPS_CTE, DISTINCT_EVENTS_CTE) + """
SELECT c.start_station, ev.event_type, count(*) AS events
FROM ev JOIN cur c ON c.trip_id = ev.trip_id
GROUP BY 1, 2
"""

STORE_TIMING_MEANS_SQL = """
SELECT store, users, trips, events_per_trip, count(*) AS runs,
       avg(q1_time) AS q1_mean, avg(q2_time) AS q2_mean, avg(q3_time) AS q3_mean, avg(q4_time) AS q4_mean
FROM (SELECT DISTINCT * FROM run_timings)
GROUP BY store, users, trips, events_per_trip
"""

TRIP_COST_MODEL_SQL = _CUR + """
SELECT avg(y) - (CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END) * avg(x) AS intercept,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       count(*) AS "rows"
FROM (
  SELECT CAST((epoch_us(end_time) - epoch_us(start_time)) // 1000 AS DOUBLE) / 60000.0 AS x, total_cost AS y
  FROM cur WHERE total_cost IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)
"""

STATION_HOURLY_DEPARTURES_SQL = _CUR + """
SELECT start_station AS station_id, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS departures
FROM cur WHERE start_station IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2
"""

STATION_NET_FLOW_SQL = _CUR + """
SELECT s.station_id, s.name, coalesce(a.n, 0) AS departures, coalesce(b.n, 0) AS arrivals,
       coalesce(b.n, 0) - coalesce(a.n, 0) AS net_flow
FROM stations s
LEFT JOIN (SELECT start_station AS k, count(*) AS n FROM cur GROUP BY 1) a ON a.k = s.station_id
LEFT JOIN (SELECT end_station AS k, count(*) AS n FROM cur GROUP BY 1) b ON b.k = s.station_id
"""

MONTHLY_REVENUE_CLOSE_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', start_time)::DATE AS month FROM trips WHERE start_time IS NOT NULL),
closed AS (
    SELECT DISTINCT ON (m.month, t.trip_id) m.month, t.start_time, t.total_cost
    FROM months m JOIN trips t ON t.updated_at < m.month + INTERVAL 1 MONTH
    ORDER BY m.month, t.trip_id, t.updated_at DESC
),
present AS (SELECT DISTINCT ON (trip_id) start_time, total_cost FROM trips ORDER BY trip_id, updated_at DESC),
both_states AS (
    SELECT month, total_cost, 1 AS stood, 0 AS now FROM closed WHERE date_trunc('month', start_time) = month
    UNION ALL
    SELECT date_trunc('month', start_time)::DATE, total_cost, 0, 1 FROM present WHERE start_time IS NOT NULL
)
SELECT month, sum(stood)::BIGINT AS trips_at_close, coalesce(sum(total_cost) FILTER (stood = 1), 0) AS revenue_at_close,
       sum(now)::BIGINT AS trips_now, coalesce(sum(total_cost) FILTER (now = 1), 0) AS revenue_now
FROM both_states GROUP BY month
"""

STATION_DOCK_NEEDS_SQL = _CUR.rstrip() + """,
changes AS (
  SELECT station_id, moment, sum(change) AS change FROM (
    SELECT start_station AS station_id, start_time AS moment, -1 AS change FROM cur
    UNION ALL SELECT end_station, end_time, 1 FROM cur
  ) WHERE moment IS NOT NULL GROUP BY 1, 2
),
balances AS (
  SELECT station_id, moment::DATE AS day, sum(change) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance FROM changes
),
needs AS (
  SELECT station_id, greatest(max(balance), 0) - least(min(balance), 0) AS need FROM balances GROUP BY station_id, day
)
SELECT s.station_id, s.capacity, CAST(coalesce(max(need), 0) AS BIGINT) AS docks_needed,
       CASE WHEN s.capacity IS NOT NULL THEN count(*) FILTER (need > s.capacity) END AS days_short
FROM stations s LEFT JOIN needs n ON n.station_id = s.station_id GROUP BY s.station_id, s.capacity
"""

EVENT_TRIP_VERSIONS_SQL = with_ctes(DISTINCT_EVENTS_CTE) + """
SELECT event_id, ev.trip_id, received_at, t.updated_at, user_id, start_station, end_station, start_time, end_time, total_cost
FROM ev ASOF LEFT JOIN (SELECT DISTINCT * FROM trips) t ON t.trip_id = ev.trip_id AND t.updated_at <= ev.received_at
"""

OVERLONG_TRIPS_SQL = _CUR.rstrip() + """,
timed AS (
  SELECT *, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS millis
  FROM cur WHERE start_station IS NOT NULL AND end_time >= start_time
),
medians AS (SELECT start_station, median(millis) AS middle FROM timed GROUP BY start_station)
SELECT trip_id, user_id, start_station, millis / 60000 AS minutes, middle / 60000 AS median_minutes
FROM timed JOIN medians USING (start_station) WHERE millis > 3 * middle
"""
