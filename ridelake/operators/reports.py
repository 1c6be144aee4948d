"""Tabular reports over trips, riders, stations and events.

Every function takes DataFrames and returns a DataFrame; nothing runs until the
caller acts. Inputs are expected as the queries need them: ``trips`` here is a
table of current trips (one row per ``trip_id``; see
``ridelake.functions.current_trips``), ``events`` may still hold re-deliveries.

Design notes for large inputs:

- Aggregations run before joins wherever the result allows it, so a rider or
  station with a large share of all trips is reduced by Spark's partial
  (map-side) aggregation before any shuffle.
- Station and rider dimensions are joined by key; Spark broadcasts them when
  their measured size is under the broadcast threshold and otherwise uses a
  sort-merge join whose skewed partitions AQE splits.
- Repeated events are collapsed inside the aggregation that needs them (a
  distinct count or a set), not by a separate shuffle on ``event_id``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.durations import (
    duration_micros,
    duration_millis,
    epoch_seconds,
    micros_to_interval,
    rounded_mean_micros,
)

TRIP_FIELDS = ["trip_id", "user_id", "start_station", "end_station", "start_time", "end_time", "total_cost"]


def _station_names(stations: DataFrame, role: str) -> DataFrame:
    return stations.select(F.col("station_id").alias(role), F.col("name").alias(f"{role}_name"))


def trip_details(trips: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """Each trip with its rider's names and both station names.

    Inner joins: a trip whose rider or either station is null or unknown is
    left out. Station names are returned as ``start_station_name`` and
    ``end_station_name``; namesake stations keep their own ids.
    """
    riders = users.select("user_id", "first_name", "surname")
    return (
        trips.select(*TRIP_FIELDS)
        .join(riders, "user_id")
        .join(_station_names(stations, "start_station"), "start_station")
        .join(_station_names(stations, "end_station"), "end_station")
        .select(*TRIP_FIELDS, "first_name", "surname", "start_station_name", "end_station_name")
    )


def nest_trip_details(details: DataFrame, key: str = "trip_id") -> DataFrame:
    """Reshape flat trip details into the document form with nested records."""
    return details.select(
        F.col(key).alias("trip_id"),
        "start_time",
        "end_time",
        "total_cost",
        F.struct("first_name", "surname").alias("user"),
        F.struct(F.col("start_station_name").alias("name")).alias("start_station"),
        F.struct(F.col("end_station_name").alias("name")).alias("end_station"),
    )


def trip_details_nested(trips: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """The rows of ``trip_details`` shaped as documents.

    Columns: ``trip_id``, times, cost, ``user{first_name, surname}``,
    ``start_station{name}`` and ``end_station{name}``.
    """
    return nest_trip_details(trip_details(trips, users, stations))


def user_trip_stats(trips: DataFrame, precision: str = "millisecond") -> DataFrame:
    """Per rider: ``num_trips`` and ``avg_duration_minutes``.

    ``precision='millisecond'`` measures each trip in whole milliseconds
    (truncated toward zero); ``precision='second'`` subtracts whole epoch seconds
    of both ends. Trips with a null time count as trips but not in the mean,
    which is null when no trip qualifies. Null ``user_id`` forms a group.
    """
    if precision == "millisecond":
        amount, scale = duration_millis("start_time", "end_time"), 60_000
    elif precision == "second":
        amount, scale = epoch_seconds("end_time") - epoch_seconds("start_time"), 60
    else:
        raise ValueError(f"precision must be 'millisecond' or 'second', not {precision!r}")
    stats = trips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum(amount).alias("__total"),
        F.count(amount).alias("__timed"),
    )
    mean = F.when(F.col("__timed") > 0, F.col("__total").cast("double") / (F.col("__timed") * scale).cast("double"))
    return stats.select("user_id", "num_trips", mean.alias("avg_duration_minutes"))


def user_trip_stats_interval(trips: DataFrame) -> DataFrame:
    """Per rider: ``trips`` and ``avg_duration`` as a day-to-second interval.

    The mean is exact in microseconds (integer sum divided once) and rounded to
    the nearest microsecond, halves up.
    """
    micros = duration_micros("start_time", "end_time")
    stats = trips.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(micros).alias("__total"),
        F.count(micros).alias("__timed"),
    )
    mean = micros_to_interval(rounded_mean_micros(F.col("__total"), F.col("__timed")))
    return stats.select("user_id", "trips", mean.alias("avg_duration"))


def first_user_stats(stats: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of per-user statistics by ``user_id``, null group first."""
    return stats.orderBy(F.col("user_id").asc_nulls_first()).limit(n)


def endpoint_counts(trips: DataFrame) -> DataFrame:
    """Per station id: trips starting and ending there, from one scan of ``trips``.

    Each trip contributes one row per endpoint, so a round trip counts in both
    columns of its station. Null station ids are dropped.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("start_station").alias("station_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
            F.struct(F.col("end_station").alias("station_id"), F.lit(0).alias("s"), F.lit(1).alias("e")),
        )
    ).alias("p")
    return (
        trips.select(ends)
        .select("p.*")
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.sum("s").cast("long").alias("trips_starting"), F.sum("e").cast("long").alias("trips_ending"))
    )


def station_traffic(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station with ``trips_starting`` and ``trips_ending``, 0 when idle.

    Trips whose station is null or unknown add to no row; a round trip adds one
    to both counts of its station.
    """
    counts = endpoint_counts(trips)
    return stations.select("station_id", "name").join(counts, "station_id", "left").select(
        "station_id",
        "name",
        F.coalesce("trips_starting", F.lit(0)).alias("trips_starting"),
        F.coalesce("trips_ending", F.lit(0)).alias("trips_ending"),
    )


def trips_having_event(events: DataFrame, event_type: str) -> DataFrame:
    """Distinct trip ids with at least one event of exactly ``event_type``."""
    return events.where((F.col("event_type") == F.lit(event_type)) & F.col("trip_id").isNotNull()).select("trip_id").distinct()


def trips_with_event(trips: DataFrame, events: DataFrame, event_type: str = "ERROR") -> DataFrame:
    """Trips with at least one event of ``event_type`` (case-sensitive), each once.

    A semi join: a trip with many matching events still appears once. The
    parameter is returned in an ``event_type`` column.
    """
    hits = trips_having_event(events, event_type)
    return trips.select(*TRIP_FIELDS).join(hits, "trip_id", "left_semi").withColumn("event_type", F.lit(event_type))


def city_traffic(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Per city value (exact, null one group): its stations and their departures and arrivals."""
    per_station = station_traffic(stations, trips).join(stations.select("station_id", "city"), "station_id")
    return per_station.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("trips_starting").cast("long").alias("trips_starting"),
        F.sum("trips_ending").cast("long").alias("trips_ending"),
    )


def round_trip_counts(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station with the number of trips that started and ended there."""
    loops = (
        trips.where(F.col("start_station") == F.col("end_station"))
        .groupBy(F.col("start_station").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("round_trips"))
    )
    return stations.select("station_id").join(loops, "station_id", "left").select(
        "station_id", F.coalesce("round_trips", F.lit(0)).alias("round_trips")
    )


def station_totals(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station with ``total_trips`` = departures + arrivals (0 when idle)."""
    return station_traffic(stations, trips).select(
        "station_id", "name", (F.col("trips_starting") + F.col("trips_ending")).alias("total_trips")
    )


def top_stations_by_city(stations: DataFrame, trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest stations of every city value, ties to the lowest station id."""
    totals = station_totals(stations, trips).join(stations.select("station_id", "city"), "station_id")
    w = Window.partitionBy("city").orderBy(F.col("total_trips").desc(), F.col("station_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int").alias("rank"), "station_id", "total_trips")
    )


def user_error_trips(trips: DataFrame, events: DataFrame, event_type: str = "ERROR") -> DataFrame:
    """Per rider (null one group): ``trips`` and ``error_trips`` with an ``event_type`` event."""
    flagged = trips_having_event(events, event_type).withColumn("__hit", F.lit(1))
    return (
        trips.select("trip_id", "user_id")
        .join(flagged, "trip_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.count("__hit").alias("error_trips"))
    )


def country_rider_stats(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Per country of origin (exact, null one group): riders with trips and their trips.

    Trips are first counted per rider, so the join to ``users`` sees one row per
    rider however many trips a rider has.
    """
    per_rider = trips.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_rider.join(users.select("user_id", "country_origin"), "user_id")
        .groupBy("country_origin")
        .agg(F.count(F.lit(1)).alias("riders"), F.sum("n").cast("long").alias("trips"))
    )


def station_event_counts(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct events per departure station and event type (null groups included).

    Events are counted per trip and type first (distinct ``event_id``), then
    matched to current trips; events of unknown trips are left out.
    """
    per_trip = (
        events.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id", "event_type")
        .agg(F.count_distinct("event_id").alias("n"))
    )
    return (
        per_trip.join(trips.select("trip_id", "start_station"), "trip_id")
        .groupBy("start_station", "event_type")
        .agg(F.sum("n").cast("long").alias("events"))
    )


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str], suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Inner-join two keyed tables, suffixing the clashing non-key columns of each side."""
    clash = [c for c in left.columns if c in right.columns and c not in keys]
    lhs = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rhs = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lhs.join(rhs, keys)


def store_timing_means(timings: DataFrame) -> DataFrame:
    """Mean query time per store and configuration over distinct runs.

    Outliers are kept; a mean is null when every time of that query is null.
    """
    keys = ["store", "users", "trips", "events_per_trip"]
    return (
        timings.distinct()
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            *[F.avg(f"q{i}_time").alias(f"q{i}_mean") for i in range(1, 5)],
        )
    )


def compare_store_timings(timings: DataFrame, left: str = "relational", right: str = "document") -> DataFrame:
    """Two stores' runs side by side, matched on sweep, run and configuration."""
    keys = ["sweep", "run", "users", "trips", "events_per_trip"]
    times = [f"q{i}_time" for i in range(1, 5)]
    rows = timings.distinct()

    def side(store: str) -> DataFrame:
        return rows.where(F.col("store") == F.lit(store)).select(*keys, *times)

    merged = compare_tables(side(left), side(right), keys, (f"_{left}", f"_{right}"))
    return merged.select(*keys, *[f"{t}_{left}" for t in times], *[f"{t}_{right}" for t in times])



def station_hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and hour of day (0-23) of the start time."""
    return (
        trips.where(F.col("start_station").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.col("start_station").alias("station_id"), F.hour("start_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def station_net_flow(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station's arrivals minus departures: positive stations fill up, negative ones empty."""
    return station_traffic(stations, trips).select(
        "station_id",
        "name",
        F.col("trips_starting").alias("departures"),
        F.col("trips_ending").alias("arrivals"),
        (F.col("trips_ending") - F.col("trips_starting")).alias("net_flow"),
    )


def monthly_revenue_close(trips: DataFrame) -> DataFrame:
    """Per calendar month, trips and revenue as known at its end and as known now.

    A version of a trip stood at the end of its start month if it was written
    before that end and the next version was not. Months without such a version
    or a current one are left out.
    """
    next_version = F.lead("updated_at").over(Window.partitionBy("trip_id").orderBy("updated_at"))
    versions = trips.dropDuplicates(["trip_id", "updated_at"]).withColumn("next", next_version)
    month = F.trunc("start_time", "month")
    end = F.add_months("month", 1).cast("timestamp_ntz")
    stood = (F.col("updated_at") < end) & (F.col("next").isNull() | (F.col("next") >= end))
    dated = versions.where(F.col("start_time").isNotNull()).withColumn("month", month)
    flagged = dated.select("month", "total_cost", stood.alias("stood"), F.col("next").isNull().alias("current"))

    def revenue(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("total_cost"))), F.lit(0.0))

    return (
        flagged.where("stood OR current")
        .groupBy("month")
        .agg(
            F.count_if("stood").alias("trips_at_close"),
            revenue("stood").alias("revenue_at_close"),
            F.count_if("current").alias("trips_now"),
            revenue("current").alias("revenue_now"),
        )
    )


def reconcile_trip_stores(trips: DataFrame, events: DataFrame, documents: DataFrame, graph_trips: DataFrame) -> DataFrame:
    """Trips missing from the tables or the graph, or with other events in the tables than in their document.

    Each store gives its counts per trip, and one aggregation brings them together.
    """
    counts = ("in_tables", "in_graph", "table_events", "document_events")

    def held(store: DataFrame, key: str, **given):
        return store.select(F.col(key).alias("trip_id"), *[given.get(c, F.lit(0)).cast("long").alias(c) for c in counts])

    one = F.lit(1)
    stores = (
        held(trips, "trip_id", in_tables=one)
        .unionByName(held(events.where("trip_id IS NOT NULL"), "trip_id", table_events=one))
        .unionByName(held(documents, "trip_id", document_events=F.coalesce(F.size("events"), F.lit(0))))
        .unionByName(held(graph_trips, "trip_id", in_graph=one))
    )
    return (
        stores.groupBy("trip_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .withColumns({c: F.col(c) > 0 for c in ("in_tables", "in_graph")})
        .where("NOT in_tables OR NOT in_graph OR table_events <> document_events")
    )


def station_dock_needs(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Every station's capacity, the docks its busiest day needs, and the days that need more than it has.

    A trip takes a vehicle from its start station and adds one to its end
    station. A day needs as many docks as lie between the lowest and the highest
    balance since midnight. Balances are followed minute by minute first and then
    over the minutes of the day, so a busy station's day is split over many tasks.
    """
    change = lambda station, at, by: F.struct(
        F.col(station).alias("station_id"), F.col(at).alias("at"), F.lit(by).alias("change")
    )
    changes = (
        trips.select(F.inline(F.array(change("start_station", "start_time", -1), change("end_station", "end_time", 1))))
        .where("station_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("station_id", "at")
        .agg(F.sum("change").alias("change"))
        .withColumns({"day": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    )
    so_far = Window.partitionBy("station_id", "day", "minute").orderBy("at")
    earlier = Window.partitionBy("station_id", "day").orderBy("minute")
    needs = (
        changes.withColumn("balance", F.sum("change").over(so_far))
        .groupBy("station_id", "day", "minute")
        .agg(F.sum("change").alias("change"), F.min("balance").alias("low"), F.max("balance").alias("high"))
        .withColumn("before", F.sum("change").over(earlier) - F.col("change"))
        .groupBy("station_id", "day")
        .agg(
            (
                F.greatest(F.max(F.col("before") + F.col("high")), F.lit(0))
                - F.least(F.min(F.col("before") + F.col("low")), F.lit(0))
            ).alias("need")
        )
    )
    return (
        stations.select("station_id", "capacity")
        .join(needs, "station_id", "left")
        .groupBy("station_id", "capacity")
        .agg(
            F.coalesce(F.max("need"), F.lit(0)).alias("docks_needed"),
            F.when(F.col("capacity").isNotNull(), F.count_if(F.col("need") > F.col("capacity"))).alias("days_short"),
        )
    )


def station_demand_forecast(
    stations: DataFrame, trips: DataFrame, first_day: date, days: int = 31, history_days: int = 334
) -> DataFrame:
    """Departures of every station on each day from ``first_day``, and their forecast from the days before.

    The forecast is the station's mean of the ``history_days`` before
    ``first_day``, times how much busier than the average day that weekday is over
    all stations: a single station has too few days to tell its own weekdays apart.
    """
    start, end = first_day - timedelta(days=history_days), first_day + timedelta(days=days)
    counts = (
        trips.select(F.col("start_station").alias("station_id"), F.to_date("start_time").alias("day"))
        .where(F.col("day").between(F.lit(start), F.lit(end - timedelta(days=1))))
        .join(stations.select("station_id"), "station_id", "left_semi")
        .groupBy("station_id", "day")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    past = counts.where(F.col("day") < F.lit(first_day))
    means = past.groupBy("station_id").agg((F.sum("departures") / history_days).alias("mean"))
    calendar = stations.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1)))).alias("day")
    )
    per_weekday = (
        calendar.where(F.col("day") < F.lit(first_day))
        .join(past.groupBy("day").agg(F.sum("departures").alias("departures")), "day", "left")
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.avg(F.coalesce("departures", F.lit(0))).alias("busy"))
    )
    total = past.agg((F.sum("departures") / history_days).alias("average"))
    ahead = calendar.where(F.col("day") >= F.lit(first_day)).withColumn("weekday", F.weekday("day"))
    factors = ahead.join(per_weekday, "weekday", "left").join(F.broadcast(total)).select(
        "day", F.coalesce(F.col("busy") / F.col("average"), F.lit(1.0)).alias("factor")
    )
    wanted = stations.select("station_id").join(means, "station_id", "left").join(F.broadcast(factors))
    return wanted.join(counts, ["station_id", "day"], "left").select(
        "station_id",
        "day",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        (F.coalesce("mean", F.lit(0.0)) * F.col("factor")).alias("forecast"),
    )
