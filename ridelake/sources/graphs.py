"""Storing and scanning the property graph.

Layout under one folder: ``vertices/<Label>`` per vertex label and ``edges``
partitioned by ``rel``, so a query that follows one edge type reads only that
type's folder. Writing replaces any earlier graph at the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.graph import HAS_EVENT, PropertyGraph

USER_VERTEX = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("first_name", T.StringType()), T.StructField("surname", T.StringType())]
)
STATION_VERTEX = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("city", T.StringType())]
)
TRIP_VERTEX = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)
EVENT_VERTEX = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_value", T.StringType()),
    ]
)
EDGE = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()), T.StructField("rel", T.StringType())])


def write_graph(graph: PropertyGraph, path: str, format: str = "parquet") -> None:
    """Store every vertex label and the typed edges, replacing an earlier graph."""
    graph.users.write.mode("overwrite").format(format).save(f"{path}/vertices/User")
    graph.stations.write.mode("overwrite").format(format).save(f"{path}/vertices/Station")
    graph.trips.write.mode("overwrite").format(format).save(f"{path}/vertices/Trip")
    events = graph.users.sparkSession.createDataFrame([], EVENT_VERTEX) if graph.events is None else graph.events
    events.write.mode("overwrite").format(format).save(f"{path}/vertices/Event")
    graph.edges.write.mode("overwrite").format(format).partitionBy("rel").save(f"{path}/edges")


def append_event_vertices(graph: PropertyGraph, path: str, format: str = "parquet") -> None:
    """Add a graph's ``Event`` vertices and ``HAS_EVENT`` edges to a stored graph.

    The ``HAS_EVENT`` edge folder is replaced as a whole, so appending the same
    events twice leaves one copy.
    """
    if graph.events is None:
        raise ValueError("the graph has no Event vertices to append")
    graph.events.write.mode("overwrite").format(format).save(f"{path}/vertices/Event")
    # Built from the events: the graph's own edges may already hold stored ones.
    edges = graph.events.select(F.col("trip_id").alias("src"), F.col("event_id").alias("dst"), F.lit(HAS_EVENT).alias("rel"))
    (
        edges.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(format)
        .partitionBy("rel")
        .save(f"{path}/edges")
    )


def read_graph(spark: SparkSession, path: str, format: str = "parquet", with_events: bool = False) -> PropertyGraph:
    """Scan a stored graph under its declared schemas."""

    def scan(schema: T.StructType, sub: str) -> DataFrame:
        return spark.read.schema(schema).format(format).load(f"{path}/{sub}")

    return PropertyGraph(
        users=scan(USER_VERTEX, "vertices/User"),
        stations=scan(STATION_VERTEX, "vertices/Station"),
        trips=scan(TRIP_VERTEX, "vertices/Trip"),
        edges=spark.read.schema(EDGE).format(format).load(f"{path}/edges").select("src", "dst", "rel"),
        events=scan(EVENT_VERTEX, "vertices/Event") if with_events else None,
    )
