"""Iterative algorithms on the station graph, as loops of DataFrame joins and aggregates.

Trips are first collapsed to weighted station pairs ``(src, dst, w)``, so every
round costs distinct station pairs rather than trips, and a busy hub station is
one row per neighbour instead of one per trip. Weights are never dropped.

Each loop keeps its plan short with reliable checkpoints written to the
session's checkpoint folder (``spark.checkpoint.dir``): they cut the lineage and
let a lost executor's work be recomputed from the last checkpoint instead of
from the first round.

- ``pagerank``: fixed iterations of ``r(v) = reset + (1 - reset) * sum(r(u) w(u,v) / out(u))``;
  rank reaching a vertex without out-edges is not passed on; ranks are rescaled
  once at the end to sum to the number of vertices.
- ``label_propagation``: synchronous rounds (Raghavan, Albert and Kumara, 2007);
  each edge votes in both directions with its weight, a vertex takes the label
  with most votes, ties to the lowest label, and a vertex without edges keeps
  its own. Labels may oscillate, so the state after exactly ``max_iter`` rounds
  is the result.
- ``connected_components``: alternating large-star and small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) run to
  a fixed point; each component is named by its lowest vertex id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph import edge_weight
from ridelake.sources.workspace import materialize

# Per-vertex state (an id and a rank or label) is broadcast to the edge join
# only when the vertex count, counted first, is at most this; beyond it the
# state is joined by a shuffle instead.
BROADCAST_VERTICES = 1_000_000


def weighted_edges(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)``: the number of edges per ordered vertex pair.

    Every algorithm here takes plain edges or these pairs, which are used as they
    are; jobs that run several algorithms count the pairs once.
    """
    if "w" in edges.columns:
        return edges
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    reset_probability: float = 0.15,
    max_iter: int = 10,
    checkpoint_every: int = 5,
    broadcast_vertices: int = BROADCAST_VERTICES,
) -> DataFrame:
    """Fixed-iteration PageRank: ``(id, pagerank)`` for every vertex.

    Every vertex starts at 1.0; after ``max_iter`` synchronous updates the ranks
    are rescaled so they sum to the vertex count. A round carries only the sums
    received by vertices with in-links: any other vertex has rank
    ``reset_probability``, filled in where the sums meet the links. The sums
    reach the links by broadcast when the vertex count (counted first) allows,
    else by a shuffle join; all vertices are joined once, at the end.
    """
    vertex_ids = vertices.select("id").distinct()
    n = vertex_ids.count()
    if max_iter == 0:
        return vertex_ids.withColumn("pagerank", F.lit(1.0))
    small = n <= broadcast_vertices
    w = weighted_edges(edges)
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    links = _checkpoint(w.join(out, "src").select("src", "dst", (F.col("w").cast("double") / F.col("out")).alias("p")).repartition("dst"))
    damping = 1.0 - reset_probability

    def rank_of(received):
        return F.lit(reset_probability) + F.lit(damping) * F.coalesce(received, F.lit(0.0))

    sums = links.groupBy("dst").agg(F.sum("p").alias("s"))  # every rank is 1.0 in the first round
    for i in range(1, max_iter):
        if i % checkpoint_every == 0:
            sums = _checkpoint(sums)
        sent = sums.select(F.col("dst").alias("src"), rank_of(F.col("s")).alias("rank"))
        sums = (
            links.join(F.broadcast(sent) if small else sent, "src", "left")
            .groupBy("dst")
            .agg(F.sum(F.coalesce("rank", rank_of(F.lit(None))) * F.col("p")).alias("s"))
        )
    received = sums.withColumnRenamed("dst", "id")
    ranks = _checkpoint(vertex_ids.join(received, "id", "left").select("id", rank_of(F.col("s")).alias("rank")))
    if n == 0:
        return ranks.select("id", F.col("rank").alias("pagerank"))
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") * F.lit(float(n) / float(total))).alias("pagerank"))


def top_ranked(ranks: DataFrame, vertices: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest ranks with names; ranks are compared at 6 decimals, ties to the lowest id."""
    return (
        ranks.join(vertices.select("id", "name"), "id")
        .orderBy(F.round("pagerank", 6).desc(), F.col("id").asc())
        .limit(k)
        .select("id", "name", "pagerank")
    )


def label_propagation(
    vertices: DataFrame,
    edges: DataFrame,
    max_iter: int = 10,
    checkpoint_every: int = 5,
    broadcast_vertices: int = BROADCAST_VERTICES,
) -> DataFrame:
    """Community labels after ``max_iter`` synchronous rounds: ``(id, label)``.

    Every vertex with an edge receives votes in every round, so a round carries
    only the labels chosen by voted vertices; a vertex without edges keeps its
    own id. The chosen labels reach the votes by broadcast when the vertex
    count (counted first) allows, else by a shuffle join; all vertices are
    joined once, at the end.
    """
    vertex_ids = vertices.select("id").distinct()
    small = vertex_ids.count() <= broadcast_vertices
    w = weighted_edges(edges)
    # Each edge carries votes both ways: "to" receives the label of "frm" w times.
    votes_in = _checkpoint(
        w.select(F.col("src").alias("frm"), F.col("dst").alias("to"), "w")
        .unionByName(w.select(F.col("dst").alias("frm"), F.col("src").alias("to"), "w"))
        .groupBy("frm", "to")
        .agg(F.sum("w").alias("w"))
    )
    chosen = None
    for i in range(max_iter):
        if chosen is None:
            ballots = votes_in.withColumn("label", F.col("frm"))
        else:
            if i % checkpoint_every == 0:
                chosen = _checkpoint(chosen)
            sent = chosen.select(F.col("id").alias("frm"), F.col("best").alias("label"))
            ballots = votes_in.join(F.broadcast(sent) if small else sent, "frm", "left").withColumn(
                "label", F.coalesce("label", "frm")
            )
        # One shuffle on the receiving vertex serves both the tally and the choice.
        tally = ballots.repartition("to").groupBy("to", "label").agg(F.sum("w").alias("votes"))
        chosen = tally.groupBy(F.col("to").alias("id")).agg(
            F.max_by("label", F.struct(F.col("votes"), -F.col("label"))).alias("best")
        )
    if chosen is None:
        return vertex_ids.select("id", F.col("id").alias("label"))
    return _checkpoint(vertex_ids.join(chosen, "id", "left").select("id", F.coalesce("best", "id").alias("label")))


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(src > dst)`` without self-loops."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest id around that vertex."""
    nbrs = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    low = nbrs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nbrs.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to its smallest neighbour."""
    down = e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(low.select(F.col("u").alias("src"), F.col("m").alias("dst"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when each source has one target and no target is a source (depth-one stars)."""
    multi = e.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chained = e.join(e.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
    flags = multi.select(F.lit(1).alias("x")).unionByName(chained.select(F.lit(1).alias("x"))).limit(1)
    return not flags.take(1)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Weakly connected components ``(id, component)``, component = lowest id in it.

    Edge direction is ignored and a vertex without edges is its own component.
    Rounds run to a fixed point; ``RuntimeError`` is raised if ``max_rounds``
    pairs of rounds do not reach it. The edges after every pair of rounds are
    checkpointed, so a failure restarts from the last pair rather than the first.
    """
    e = _checkpoint(_undirected(edges))
    for _ in range(max_rounds):
        # The large-star edges feed only the next small-star step (which reads
        # them twice), so they are cached; the pair's result is checkpointed.
        linked = _large_star(e).persist()
        e = _checkpoint(_small_star(linked))
        linked.unpersist()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    ids = vertices.select("id").distinct()
    return ids.join(e.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("component")
    )


def hops_from(vertices: DataFrame, edges: DataFrame, start: int, rounds_at_once: int = 3) -> DataFrame:
    """``(id, hops)``: the fewest directed edges leading from ``start`` to every vertex.

    0 for ``start`` itself and null where no route leads. A round follows the
    edges of the vertices reached last; rounds go on until they reach nothing
    new, with a checkpoint after every ``rounds_at_once``.
    """
    links = _checkpoint(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    reached = vertices.where(F.col("id") == F.lit(start)).select("id", F.lit(0).alias("hops")).distinct()
    known, before, hops = reached.count(), 0, 0
    while known > before:
        for hops in range(hops + 1, hops + 1 + rounds_at_once):
            last = reached.where(F.col("hops") == hops - 1).select(F.col("id").alias("src"))
            ahead = links.join(last, "src", "left_semi").select(F.col("dst").alias("id"), F.lit(hops).alias("hops"))
            reached = reached.unionByName(ahead).groupBy("id").agg(F.min("hops").alias("hops"))
        reached = _checkpoint(reached)
        known, before = reached.count(), known
    return vertices.select("id").distinct().join(reached, "id", "left")


def list_members(assignments: DataFrame, group: str = "label", n: int = 50) -> DataFrame:
    """The first ``n`` vertices ordered by their group, then id."""
    return assignments.orderBy(F.col(group).asc(), F.col("id").asc()).limit(n).select("id", group)


def group_sizes(assignments: DataFrame, group: str = "label") -> DataFrame:
    """Number of vertices per group value: ``(group, stations)``."""
    return assignments.groupBy(group).agg(F.count(F.lit(1)).alias("stations"))


def component_traffic(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component: its number of stations and of edges (trips) starting in it."""
    sizes = group_sizes(components, "component")
    trips = (
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.sum(edge_weight(edges)).alias("n"))
        .join(components, "id")
        .groupBy("component")
        .agg(F.sum("n").cast("long").alias("trips"))
    )
    return sizes.join(trips, "component", "left").select(
        "component", "stations", F.coalesce("trips", F.lit(0)).alias("trips")
    )
