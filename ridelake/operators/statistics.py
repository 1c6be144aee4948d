"""Approximate distinct counts, duration quantiles, exact medians and a linear trip-cost model.

All but the medians are single aggregations with mergeable partial states (HLL sketches,
quantile summaries, co-moments), so a station or rider holding a large share
of the trips is reduced map-side before any shuffle and no group is ever
collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.durations import duration_millis

# Size of the HLL sketches (Apache DataSketches, as built into Spark): 2^12
# registers give a relative standard error near 1.6% in at most 4 KB per group.
# Small groups stay in the sketch's list and set modes, which keep 26-bit hashes
# of the values seen, so counts under a few hundred come out (almost) exact.
DISTINCT_LG_K = 12

# Accuracy of the quantile summaries: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def duration_minutes(start: str = "start_time", end: str = "end_time"):
    """Trip duration in minutes from whole milliseconds (truncated toward zero)."""
    return duration_millis(start, end).cast("double") / F.lit(60_000.0)


def distinct_estimate(column: str, lg_k: int = DISTINCT_LG_K):
    """Estimated number of distinct non-null values of ``column`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_riders_per_station(trips: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per departure station: estimated distinct non-null riders."""
    return (
        trips.where(F.col("start_station").isNotNull())
        .groupBy(F.col("start_station").alias("station_id"))
        .agg(distinct_estimate("user_id", lg_k).alias("riders"))
    )


def approx_daily_riders(trips: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per calendar day of trip start (no zone conversion): estimated distinct riders."""
    return (
        trips.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(distinct_estimate("user_id", lg_k).alias("riders"))
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per departure station: approximate median (``p50``) and 90th percentile (``p90``) duration."""
    timed = trips.where(
        F.col("start_station").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).select(F.col("start_station").alias("station_id"), duration_minutes().alias("minutes"))
    q = timed.groupBy("station_id").agg(
        F.percentile_approx("minutes", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q")
    )
    return q.select("station_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def trip_cost_model(trips: DataFrame) -> DataFrame:
    """Least-squares line ``total_cost = intercept + slope * minutes`` over priced, timed trips.

    Uses population co-moments, which Spark merges stably across partitions.
    Returns one row ``(intercept, slope, rows)``; slope and intercept are null
    when every duration is the same.
    """
    rows = trips.where(
        F.col("total_cost").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).select(duration_minutes().alias("x"), F.col("total_cost").alias("y"))
    m = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return m.select(
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        "rows",
    )


def flag_odd_costs(trips: DataFrame, model: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Trips whose cost is more than ``tolerance`` away from the model's price.

    ``model`` is the one-row output of ``trip_cost_model``; its two coefficients
    are read once and applied as literals, so trips are neither joined nor
    shuffled. A model without a slope flags nothing.
    """
    coeffs = model.select("intercept", "slope").first()
    if coeffs is None or coeffs["slope"] is None:
        return trips.limit(0).withColumn("expected_cost", F.lit(None).cast("double"))
    expected = F.lit(coeffs["intercept"]) + F.lit(coeffs["slope"]) * duration_minutes()
    return trips.withColumn("expected_cost", expected).where(
        F.abs(F.col("total_cost") - F.col("expected_cost")) > F.lit(tolerance)
    )


def station_cost_outliers(trips: DataFrame, model: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Per departure station: priced, timed trips, how many are odd, and their share.

    A trip is odd when its cost is more than ``tolerance`` away from the line of
    ``model`` (the one-row output of ``trip_cost_model``). Counts are summed
    per station with map-side partial aggregation.
    """
    coeffs = model.select("intercept", "slope").first()
    priced = trips.where(
        F.col("start_station").isNotNull()
        & F.col("total_cost").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
    )
    if coeffs is None or coeffs["slope"] is None:
        odd = F.lit(False)
    else:
        expected = F.lit(coeffs["intercept"]) + F.lit(coeffs["slope"]) * duration_minutes()
        odd = F.abs(F.col("total_cost") - expected) > F.lit(tolerance)
    return (
        priced.groupBy(F.col("start_station").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(odd).alias("odd_trips"))
        .withColumn("odd_share", F.col("odd_trips").cast("double") / F.col("trips").cast("double"))
    )


def exact_medians(rows: DataFrame, key: str, value: str, step: int = 1 << 18) -> DataFrame:
    """``key, twice_median``: twice the exact median of a whole-numbered ``value`` for each key.

    Doubling keeps the mean of two middle values whole. Values are first counted in
    steps; only the steps that hold a middle value are then counted value by value.
    All counts are reduced before they are shuffled, so a key with a third of all
    rows is no larger task than its distinct steps, or ``step`` distinct values.
    Null values are left out.
    """
    known = rows.where(F.col(value).isNotNull()).select(key, F.col(value).cast("long").alias("value"))
    in_order = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = known.groupBy(key, F.floor(F.col("value") / step).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(key))
    middle = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
        .withColumn("low", F.floor((total + 1) / 2))
        .withColumn("high", F.floor((total + 2) / 2))
        .where("high > before AND low <= before + n")
        .select(key, "bucket", "before", "low", "high")
    )
    within = Window.partitionBy(key, "bucket").orderBy("value")
    values = (
        known.withColumn("bucket", F.floor(F.col("value") / step))
        .join(middle, [key, "bucket"])
        .groupBy(key, "bucket", "value", "before", "low", "high")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("last", F.col("before") + F.sum("n").over(within))
    )

    def holds(rank: str) -> Column:
        return F.col(rank).between(F.col("last") - F.col("n") + 1, F.col("last")).cast("long")

    return values.groupBy(key).agg(F.sum(F.col("value") * (holds("low") + holds("high"))).alias("twice_median"))


def overlong_trips(trips: DataFrame, times: int = 3) -> DataFrame:
    """Current trips that took more than ``times`` the median of all trips from the same station."""
    millis = duration_millis("start_time", "end_time")
    sound = trips.where(F.col("start_station").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    timed = sound.select("trip_id", "user_id", "start_station", millis.alias("millis"))
    medians = exact_medians(timed, "start_station", "millis")
    return (
        timed.join(medians, "start_station")
        .where(2 * F.col("millis") > times * F.col("twice_median"))
        .select(
            "trip_id",
            "user_id",
            "start_station",
            (F.col("millis") / 60000).alias("minutes"),
            (F.col("twice_median") / 2 / 60000).alias("median_minutes"),
        )
    )
