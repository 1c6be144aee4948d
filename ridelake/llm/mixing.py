"""Mixing sources to target weights by order sampling.

A source that is to give r times its own words gives every document ``floor(r)``
whole copies; the remaining share r - floor(r) is drawn. Longer documents are a
little more likely to be drawn than short ones, as they hold more connected text:
twice the length makes a document 1.19 times as likely. Probabilities are set so
that the words expected from a source are those it still misses.

Pareto order sampling (Rosen, 1997) draws with such unequal probabilities: every
document gets a random number, documents are ranked by its odds divided by the odds
of their own inclusion, and the first ones are taken. Size is counted in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.text import word_count
from ridelake.sources.workspace import materialize, stored

# Ranks are first summed in so many equal steps; only the step in which a source
# reaches its target is sorted.
STEPS = 1 << 16
# By what a document's probability grows when its length doubles.
DOUBLING = 2**0.25
# Certain documents stay a little short of certainty, so that odds stay finite.
ALMOST_CERTAIN = 1 - 1e-6
# Above every rank: the stop of a source whose fitting documents are all drawn.
NO_STOP = 2.0


def _share_out(parts: DataFrame, group: list[str], name: str, total: Column) -> DataFrame:
    """Add ``share``, with which ``least(limit, share * weight)`` sums to ``total`` in each group; null if all are full.

    Parts are ordered by the share at which they are full.
    """
    together = Window.partitionBy(*group)
    by_full = together.orderBy("full", F.col(name).asc_nulls_last())
    # The share if exactly the parts before this one were full.
    full_before = F.coalesce(F.sum("limit").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing))
    fits = F.when(F.col("share") <= F.col("full") * (1 + 1e-12), F.struct("place", "share"))
    shared = parts.withColumn("full", F.col("limit") / F.col("weight")).withColumn("share", (total - full_before) / weight_left)
    shared = shared.withColumn("place", F.row_number().over(by_full))
    return shared.withColumn("share", F.min(fits).over(together)["share"]).drop("full", "place")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the size of all. A target stops at ``max_copies`` times its source, and the
    excess goes to the others by weight until none is above.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    )
    shared = _share_out(sources, [], "source", F.sum("source_size").over(Window.partitionBy()))
    return shared.select("source", "source_size", F.least("limit", F.col("share") * F.col("weight")).alias("target"))


def _likelihood(size: Column) -> Column:
    """How likely a document is to be drawn, next to one of a single word; equal between powers of two."""
    return F.pow(F.lit(DOUBLING), F.floor(F.log2(size)))


def _draw_shares(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``key, share``: a document of a source is drawn with ``share`` times its likelihood, at most with certainty."""
    lengths = (
        sizes.where("size > 0")
        .groupBy("key", _likelihood(F.col("size")).alias("likelihood"))
        .agg(F.sum("size").cast("double").alias("limit"))
        .withColumn("weight", F.col("limit") * F.col("likelihood"))
        .join(targets.where("missing > 0").select("key", "missing"), "key")
    )
    shared = _share_out(lengths, ["key"], "likelihood", F.col("missing"))
    return shared.groupBy("key").agg(F.coalesce(F.max("share"), F.lit(1.0)).alias("share"))


def _chance(doc_id: Column, seed: Column) -> Column:
    """A random number in (0, 1) that depends on id and seed only."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) + 0.5) / float(1 << 53)


def inclusion(size: Column, share: Column) -> Column:
    """The probability that a document is drawn beyond its whole copies."""
    return F.least(F.lit(ALMOST_CERTAIN), share * _likelihood(F.greatest(size, F.lit(1))))


def _rank(chance: Column, included: Column) -> Column:
    """The Pareto rank, odds of the random number by odds of inclusion, brought into (0, 1)."""
    odds = chance / (1 - chance) * (1 - included) / included
    return odds / (1 + odds)


def _next_stops(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """``key, stop, gap``: where each source first meets a document that no longer fits, and what it misses there.

    ``gaps`` has the same columns: after rank ``stop``, documents of at most
    ``gap`` words are drawn. Sources without such documents are left out.
    """
    fitting = rows.join(gaps, "key").where("rank > stop AND size BETWEEN 1 AND gap")
    up_to = Window.partitionBy("key").orderBy("step")
    reached = (
        fitting.groupBy("key", "step", "gap")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .withColumn("is_last", F.lead("step").over(up_to).isNull())
        .where("before <= gap AND (before + words > gap OR is_last)")
        .select("key", "step", "before")
    )
    within = Window.partitionBy("key").orderBy("rank")  # rows of equal rank count together
    fits = F.col("sum") <= F.col("gap")
    return (
        fitting.join(reached, ["key", "step"])
        .withColumn("sum", F.col("before") + F.sum("size").over(within))
        .groupBy("key", "gap", "before")
        .agg(F.min(F.when(~fits, F.col("rank"))).alias("stop"), F.max(F.when(fits, F.col("sum"))).alias("sum"))
        .select(
            "key",
            F.coalesce("stop", F.lit(NO_STOP)).alias("stop"),
            (F.col("gap") - F.coalesce("sum", "before")).alias("gap"),
        )
    )


def _all_stops(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """The stops of all sources, found one after the other until no later document fits.

    Every stop leaves a smaller gap. As ranks are random, gaps shrink fast and few
    passes are needed, each over the documents that can still fit.
    """
    found, lowest, largest = gaps.limit(0), 0.0, float("inf")
    while lowest is not None:
        can_fit = rows.where((F.col("rank") > lowest) & (F.col("size") <= largest))
        stops = materialize(_next_stops(can_fit, gaps))
        found = found.union(stops)
        gaps = stops.where((F.col("stop") < NO_STOP) & (F.col("gap") >= 1))
        lowest, largest = gaps.agg(F.min("stop"), F.max("gap")).first()
    return found


def _key(source: Column) -> Column:
    """A source's name for joins, never null."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source.cast("string")))


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 1,
) -> DataFrame:
    """One row for each source: its target, and what decides how often each of its documents is taken.

    Documents are drawn in rank order, each one that still fits the target; one too
    long for what is missing is passed over. One more, whose size is closest to what
    is then missing, is added if that brings the source nearer its target.
    """
    source = F.col(source_col).cast("string")
    sizes = materialize(
        docs.select(
            _chance(F.col(id_col), F.lit(seed)).alias("chance"), source.alias("source"), word_count(F.col(text_col)).alias("size")
        ).withColumn("key", _key(F.col("source")))
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.nullif("source_size", F.lit(0))).otherwise(0.0)
    targets = materialize(
        source_targets(sizes, weights, max_copies)
        .withColumn("whole", F.floor(ratio + 1e-12).cast("int"))
        .withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("part", F.when(F.col("part") > 1e-12, F.col("part")).otherwise(0.0))
        .select(
            _key(F.col("source")).alias("key"),
            "source_size",
            "target",
            "whole",
            "part",
            (F.col("part") * F.col("source_size")).alias("missing"),
        )
    )
    shares = materialize(_draw_shares(sizes, targets))
    ranked = sizes.join(shares, "key").where("size > 0")
    rank = _rank(F.col("chance"), inclusion(F.col("size"), F.col("share")))
    rows = materialize(ranked.select("key", "size", rank.alias("rank")))
    gaps = targets.where("part > 0").select("key", F.lit(0.0).alias("stop"), F.col("missing").alias("gap"))
    stops = (
        _all_stops(rows.withColumn("step", F.floor(F.col("rank") * STEPS)), gaps)
        .groupBy("key")
        .agg(F.collect_list(F.struct("stop", "gap")).alias("stops"))
    )
    plan = targets.join(shares, "key", "left").join(stops, "key", "left")
    # Documents not drawn are longer than what is left, so the shortest comes closest.
    left = F.coalesce(F.array_min(F.col("stops.gap")), F.col("missing"))
    closing = (
        rows.join(plan, "key")
        .where(~_drawn(F.col("size"), F.col("rank")))
        .groupBy("key", "rank", left.alias("left"))
        .agg(F.sum("size").alias("together"))
        .where("together < 2 * left")
        .groupBy("key")
        .agg(F.min(F.struct("together", "rank"))["rank"].alias("closing"))
    )
    return stored(plan.join(closing, "key", "left").withColumn("seed", F.lit(seed)), "mix")


def _drawn(size: Column, rank: Column) -> Column:
    """Whether a document is drawn by the ``missing`` words and ``stops`` of its source."""
    passed = F.exists("stops", lambda s: (s["stop"] == rank) | ((s["stop"] < rank) & (s["gap"] < size)))
    return (size <= F.col("missing")) & ~F.coalesce(passed, F.lit(False))


def with_copies(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Add ``mixed``, a struct of ``size, source_size, target, copies``, by the plan of ``plan_mix``.

    Each row is decided by itself, so texts are not shuffled.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"),
        _key(F.col(source_col)).alias("key"),
        word_count(F.col(text_col)).alias("size"),
        F.col(id_col).alias("id"),
    ).join(plan, "key")
    chance = _chance(F.col("id"), F.col("seed"))
    rank = _rank(chance, inclusion(F.col("size"), F.col("share")))
    drawn = F.when(F.col("size") == 0, chance < F.col("part")).otherwise(_drawn(F.col("size"), rank) | (rank == F.col("closing")))
    copies = F.col("whole") + F.when((F.col("part") > 0) & drawn, 1).otherwise(0)
    return rows.select("doc.*", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mixed"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    seed: int = 1,
) -> DataFrame:
    """For every row, how many of its words the mix takes, whole copies only.

    Returns ``id_col, size, source_size, target, copies, taken`` with
    ``taken = copies * size``. Draws depend on id and seed only, so reruns agree.

    - A null text has size 0; a text without words takes no words and is drawn
      with the share that its source draws.
    - Null is a source of its own, the last one.
    - An empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(id_col, text_col, source_col)
    plan = plan_mix(docs, id_col, text_col, source_col, weights, max_copies, seed)
    found = with_copies(docs, plan, id_col, text_col, source_col)
    taken = (F.col("mixed.copies") * F.col("mixed.size")).cast("long")
    return found.select(id_col, "mixed.*", taken.alias("taken"))
