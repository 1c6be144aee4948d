"""Jobs that generate stand-in tables as large as a dataset's own tables.

The sizes come from the dataset (counted on the cluster); the rows themselves
are generated on the executors, deterministically for a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import synth
from ridelake.plans.inputs import TripTables


def synth_users(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """As many stand-in riders as the users table holds."""
    return synth.synth_users(spark, TripTables(spark, base_dir).users().count(), seed)


def synth_stations(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """As many stand-in stations as the stations table holds."""
    return synth.synth_stations(spark, TripTables(spark, base_dir).stations().count(), seed)


def synth_trips(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """One stand-in trip per distinct trip id, referring to existing riders and stations."""
    t = TripTables(spark, base_dir)
    n = t.trips().agg(F.count_distinct("trip_id")).first()[0]
    return synth.synth_trips(spark, n, t.users(), t.stations(), seed)


def synth_events(spark: SparkSession, base_dir: str, per_trip: int = 2, seed: int = 7) -> DataFrame:
    """``per_trip`` stand-in events inside each current trip."""
    return synth.synth_events(TripTables(spark, base_dir).current_trips(), per_trip, seed)


def synth_trip_docs(spark: SparkSession, base_dir: str, per_trip: int = 2, seed: int = 7) -> DataFrame:
    """As many stand-in trip documents as the collection holds, riders drawn from 1 to the users count."""
    t = TripTables(spark, base_dir)
    return synth.synth_trip_docs(spark, t.trip_docs().count(), t.users().count(), per_trip, seed)
