"""Integrity report jobs over the raw tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import quality
from ridelake.plans.inputs import TripTables


def trip_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids in more than one row (and a null id), with their rows and versions."""
    return quality.primary_key_violations(TripTables(spark, base_dir).trips(), "trip_id", versions="updated_at")


def event_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids in more than one row (and a null id), with their rows."""
    return quality.primary_key_violations(TripTables(spark, base_dir).trip_events(), "event_id")


def trip_reference_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip rows whose rider or station reference matches no row."""
    t = TripTables(spark, base_dir)
    return quality.trip_reference_violations(t.trips(), t.users(), t.stations())


def event_reference_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose trip id matches no trip of any version."""
    t = TripTables(spark, base_dir)
    return quality.event_reference_violations(t.trip_events(), t.trips())


def width_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than their declared widths."""
    t = TripTables(spark, base_dir)
    return quality.width_violations(t.users(), t.stations(), t.trip_events())


def integrity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One violation count per table and check."""
    t = TripTables(spark, base_dir)
    return quality.integrity_summary(t.users(), t.stations(), t.trips(), t.trip_events())


# Reference SQL (DuckDB) for the integrity reports above.

TRIP_KEY_VIOLATIONS_SQL = """
SELECT trip_id, count(*) AS "rows", count(DISTINCT updated_at) AS versions
FROM trips GROUP BY trip_id HAVING count(*) > 1 OR trip_id IS NULL
"""

EVENT_KEY_VIOLATIONS_SQL = """
SELECT event_id, count(*) AS "rows" FROM trip_events GROUP BY event_id HAVING count(*) > 1 OR event_id IS NULL
"""

TRIP_REFERENCE_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips)
SELECT trip_id, updated_at, 'user_id' AS column_name, user_id AS value FROM d
 WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = d.user_id)
UNION ALL
SELECT trip_id, updated_at, 'start_station', start_station FROM d
 WHERE start_station IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.start_station)
UNION ALL
SELECT trip_id, updated_at, 'end_station', end_station FROM d
 WHERE end_station IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = d.end_station)
"""

EVENT_REFERENCE_VIOLATIONS_SQL = """
SELECT DISTINCT ON (event_id) event_id, trip_id FROM trip_events e
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = e.trip_id)
"""

# Declared widths, one (table, key, column, width) per checked column.
_WIDTH_CHECKS = [
    ("users", "user_id", "first_name", 50),
    ("users", "user_id", "surname", 50),
    ("users", "user_id", "country_origin", 100),
    ("stations", "station_id", "name", 100),
    ("stations", "station_id", "city", 50),
    ("trip_events", "event_id", "event_type", 100),
    ("trip_events", "event_id", "event_value", 100),
]

WIDTH_VIOLATIONS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > {w}"
    for t, k, c, w in _WIDTH_CHECKS
)

_KEYS = [("users", "user_id"), ("stations", "station_id"), ("trips", "trip_id"), ("trip_events", "event_id")]

INTEGRITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'null_key' AS check_name, count(*) AS violations FROM {t} WHERE {k} IS NULL" for t, k in _KEYS]
    + [
        f"SELECT '{t}', 'repeated_key', count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        for t, k in _KEYS
    ]
    + [
        f"SELECT 'trips', 'missing_reference', count(*) FROM ({TRIP_REFERENCE_VIOLATIONS_SQL})",
        f"SELECT 'trip_events', 'missing_reference', count(*) FROM ({EVENT_REFERENCE_VIOLATIONS_SQL})",
    ]
    + [
        f"SELECT '{t}', 'too_long', count(*) FROM ({WIDTH_VIOLATIONS_SQL}) WHERE table_name = '{t}'"
        for t in ("users", "stations", "trip_events")
    ]
)
