"""Routes and rings in the station network: reach over time, triangles and circuits.

Loops work on distinct station pairs or on the trips that can still matter, write
every step as a reliable checkpoint and run until nothing changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.workspace import materialize


def earliest_arrivals(vertices: DataFrame, trips: DataFrame, start: int, since: datetime) -> DataFrame:
    """``(id, arrives_at)``: the earliest time at which trips lead from ``start`` to every vertex; null if never.

    A route's first trip starts at ``start`` at or after ``since``, each further one
    where the last ended, not before it ended. ``trips`` has ``src, dst, start_time,
    end_time``; those with a null or that end before they start are left out.

    When a vertex turns out to be reached earlier than known, only its trips between
    the new and the old time are looked at, so every trip is followed once.
    """
    since_then = F.lit(since).cast("timestamp_ntz")
    usable = trips.where((F.col("start_time") >= since_then) & (F.col("end_time") >= F.col("start_time")))
    usable = materialize(usable.select("src", "dst", "start_time", "end_time"))
    reached = vertices.where(F.col("id") == F.lit(start)).select("id", since_then.alias("arrives_at")).distinct()
    reached = materialize(reached.withColumn("before", F.lit(None).cast("timestamp_ntz")).withColumn("new", F.lit(True)))
    while not reached.where("new").isEmpty():
        news = reached.where("new").select(F.col("id").alias("src"), "arrives_at", "before")
        in_time = (F.col("start_time") >= F.col("arrives_at")) & (
            F.col("before").isNull() | (F.col("start_time") < F.col("before"))
        )
        found = usable.join(news, "src").where(in_time).groupBy(F.col("dst").alias("id")).agg(F.min("end_time").alias("found"))
        earlier = F.col("arrives_at").isNull() | (F.col("found") < F.col("arrives_at"))
        reached = materialize(
            reached.join(found, "id", "full").select(
                "id",
                F.least("arrives_at", "found").alias("arrives_at"),
                F.col("arrives_at").alias("before"),
                F.coalesce(F.col("found").isNotNull() & earlier, F.lit(False)).alias("new"),
            )
        )
    return vertices.select("id").distinct().join(reached.select("id", "arrives_at"), "id", "left")


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbours, triangles)`` for every vertex, whatever the edges' direction and number.

    Every link points to its end with more neighbours (Schank and Wagner, 2005). A
    triangle is then found from one corner only, and no vertex, however busy, points to
    more than about the square root of twice all links. Each vertex sends every end it
    points to the ends that come after it, as one list, and those that this end points
    to as well close a triangle. So lists are shuffled and not each pair of ends.
    """
    pairs = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = materialize(pairs.where("a != b").distinct())
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
    sizes = [degrees.select(F.col("id").alias(c), F.struct("neighbours", "id").alias(f"n_{c}")) for c in ("a", "b")]
    directed = links.join(sizes[0], "a").join(sizes[1], "b").select(
        F.least("n_a", "n_b")["id"].alias("corner"), F.greatest("n_a", "n_b").alias("end")
    )
    in_order = F.sort_array(F.collect_list("end"))["id"]
    lists = materialize(directed.groupBy("corner").agg(in_order.alias("ends")))
    sent = lists.select("corner", "ends", F.posexplode("ends").alias("place", "end")).where("place + 1 < size(ends)")
    sent = sent.select("corner", "end", F.expr("slice(ends, place + 2, size(ends))").alias("later"))
    own = lists.select(F.col("corner").alias("end"), "ends")
    # What is sent is far more than the lists it is made from, so it is never broadcast.
    closed = sent.hint("merge").join(own, "end").select("corner", "end", F.array_intersect("later", "ends").alias("third"))
    corners = F.expr(
        """concat(array(struct(corner AS id, size(third) AS n), struct(end AS id, size(third) AS n)),
        transform(third, t -> struct(t AS id, 1 AS n)))"""
    )
    found = closed.where("size(third) > 0").select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))
    counted = vertices.select("id").distinct().join(degrees, "id", "left").join(found, "id", "left")
    return counted.select("id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "triangles")])


def _spread(labels: DataFrame, links: DataFrame, max_rounds: int, rounds_at_once: int = 3) -> DataFrame:
    """Hand labels on along links until every vertex has the lowest label that reaches it."""

    def state(found: DataFrame) -> tuple:
        # Labels only appear or fall, so equal sums mean equal labels.
        return tuple(found.agg(F.count("label"), F.sum(F.col("label").cast("decimal(38,0)"))).first())

    labels = materialize(labels)
    before, now = None, state(labels)
    for _ in range(0, max_rounds, rounds_at_once):
        if before == now:
            return labels
        for _ in range(rounds_at_once):
            handed = links.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
            labels = labels.unionByName(handed).groupBy("id").agg(F.min("label").alias("label"))
        labels = materialize(labels)
        before, now = now, state(labels)
    raise RuntimeError(f"labels still change after {max_rounds} rounds")


def circuits(vertices: DataFrame, edges: DataFrame, max_rounds: int = 300) -> DataFrame:
    """``(id, circuit)``: strongly connected components, each named by its lowest id.

    Every vertex takes the lowest id that leads to it as its colour (Orzan, 2004).
    Those of its colour that lead back to that id form its component; the rest goes
    into the next pass, where only links within a colour are left. ``RuntimeError``
    is raised if ``max_rounds`` passes, or rounds of a pass, leave anything open.
    """
    left = materialize(vertices.select("id").distinct())
    links = materialize(edges.where("src != dst").select("src", "dst").distinct())
    found = left.limit(0).withColumn("circuit", F.col("id"))
    for _ in range(max_rounds):
        if left.isEmpty():
            return found
        colours = _spread(left.withColumn("label", F.col("id")), links, max_rounds)
        ends = [colours.select(F.col("id").alias(c), F.col("label").alias(f"{c}_colour")) for c in ("src", "dst")]
        links = materialize(links.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour").select("src", "dst"))
        back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        circuit = _spread(colours.where("id = label"), back, max_rounds).withColumnRenamed("label", "circuit")
        found = materialize(found.unionByName(circuit))
        left = materialize(left.join(circuit, "id", "left_anti"))
        links = links.join(left.withColumnRenamed("id", "src"), "src", "left_semi")
        links = materialize(links.join(left.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    raise RuntimeError(f"circuits are still open after {max_rounds} passes")
