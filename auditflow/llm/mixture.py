"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but at most
``max_epochs`` times its own size; what a full source cannot take is shared
out again among the others.  A source's share is then taken as whole
repetitions of all its documents plus a seeded sample for the fraction.

The sample is stated as limits on a hash of the key, a few numbers per source.
So documents are chosen one by one where they lie, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.shared import saved

# A source is searched in this many steps (as a power of two) of the hash; only
# the rows of one step are ever sorted.
STEP_BITS = 14
STEP_SIZE = 1 << (63 - STEP_BITS)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, share: float, max_epochs: float) -> float:
    """The level L at which the targets ``min(weight * L, max_epochs * total)``
    sum to ``share`` of all sources' totals; infinite if even full sources
    do not reach it.

    Each pass clamps the sources the level overfills and spreads the rest of
    the mix over the others; the level only rises, so it ends once no further
    source fills up.
    """
    cap = F.col("total") * max_epochs
    mix = (sources.agg(F.sum("total")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = F.col("weight") * level >= cap
        clamped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return float("inf") if mix > 0 else 0.0
        new = (mix - (clamped or 0.0)) / float(weight)
        if new <= level * (1 + 1e-12):
            return level
        level = new


def sampling_order(key: Column, seed: int) -> Column:
    """The seeded random order of documents: a hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)


def sample_limits(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """How far the sample of each source goes in the random order.

    ``rows`` has ``source``, ``order`` and ``size`` > 0; ``goals`` has ``of`` (a
    source) and ``goal``, the words to take.  Returns per source with rows
    ``of``, ``until`` (the last ``order`` taken) and ``taken`` (words up to
    there).  Rows of the same ``order`` are taken together.
    """
    rows = rows.withColumn("step", F.shiftright("order", 63 - STEP_BITS))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # Steps before the last one that starts below the goal are taken whole.
    last = saved(
        steps.join(goals, F.col("source").eqNullSafe(F.col("of"))).where("before <= goal")
        .groupBy("of", "goal").agg(F.max(F.struct("step", "before")).alias("last")),
        "last-steps",
    )
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("last.step")))
    inside = inside.groupBy("of", "goal", "last", "order").agg(F.sum("size").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy("of").orderBy("order"))
    fits = F.col("last.before") + F.col("up_to") - F.col("size") / 2 <= F.col("goal")
    return inside.withColumn("up_to", up_to).groupBy("of", "last").agg(
        F.max(F.when(fits, F.col("order"))).alias("until"), F.max(F.when(fits, F.col("up_to"))).alias("more")
    ).select(
        "of", F.coalesce("until", F.col("last.step") * F.lit(STEP_SIZE) - 1).alias("until"),
        (F.col("last.before") + F.coalesce("more", F.lit(0))).alias("taken"),
    )


def mixing_plan(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """What the mix takes of each source, from ``sizes`` (``source``,
    ``order``, ``size``): one row per source with ``total``, ``mean``,
    ``target``, ``whole`` (repetitions of every document) and the limits
    ``long_until`` and ``short_until`` of one more repetition.

    That repetition takes documents until their words reach the rest of the
    target, first among those above the source's mean size, then among the
    others, which make up for the rounding of the first.  So a source misses
    its target by about half a short document.
    """
    is_long = F.col("size") > F.col("mean")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"), F.avg("size").alias("mean"))
    sources = saved(
        totals.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left")
        .select("source", "total", "mean", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")),
        "sources",
    )
    level = water_level(sources.where("weight > 0"), share, max_epochs)
    target = F.when(F.col("weight") > 0, F.least(F.col("total") * float(max_epochs), F.col("weight") * level)).otherwise(0.0)
    sources = sources.withColumn("target", target).withColumn("whole", F.floor(F.coalesce(F.col("target") / F.nullif("total", F.lit(0)), F.lit(0.0))))
    sources = sources.select(F.col("source").alias("of"), "total", "mean", "target", "whole", (F.col("target") - F.col("whole") * F.col("total")).alias("rest"))

    rows = sizes.where("size > 0").join(sources.select("of", "mean"), F.col("source").eqNullSafe(F.col("of"))).select("source", "order", "size", is_long.alias("long"))
    long_rows, short_rows = rows.where("long"), rows.where("not long")
    long_totals = long_rows.groupBy("source").agg(F.sum("size").alias("long_total"))
    goals = long_totals.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("of", (F.col("rest") * F.col("long_total") / F.col("total")).alias("goal"))
    limits = sample_limits(long_rows, goals).select(F.col("of").alias("_long"), F.col("until").alias("long_until"), "taken")
    sources = saved(sources.join(limits, F.col("of").eqNullSafe(F.col("_long")), "left").drop("_long"), "long-limits")
    goals = sources.select("of", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("goal"))
    limits = sample_limits(short_rows, goals).select(F.col("of").alias("_short"), F.col("until").alias("short_until"))
    return saved(
        sources.join(limits, F.col("of").eqNullSafe(F.col("_short")), "left")
        .select(F.col("of").alias("source"), "total", "mean", "target", "whole", "long_until", "short_until"),
        "mixing-plan",
    )


def with_plan(rows: DataFrame, source: str, plan: DataFrame) -> DataFrame:
    """``rows`` with the struct ``_plan`` of their source.  The plan is a small
    stored table, which Spark broadcasts by its size; rows stay in place."""
    plan = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    return rows.join(plan, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def repeats(order: Column, size: Column) -> Column:
    """How often ``_plan`` takes a document.  Empty documents are repeated by
    the whole repetitions only."""
    until = F.when(size > F.col("_plan.mean"), F.col("_plan.long_until")).otherwise(F.col("_plan.short_until"))
    return F.col("_plan.whole") + F.coalesce((size > 0) & (order <= until), F.lit(False)).cast("long")


def document_sizes(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    columns = F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    return saved(docs.select(*columns, sampling_order(F.col(key), seed).alias("order")), "sizes")


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has one row per source: ``source`` (null for documents
    without one) and ``weight`` > 0.  Returns per document ``key``, ``size``
    (words), ``source_size``, ``target`` (words of its source in the mix),
    ``taken`` (words taken, repeats counted) and ``repeats``.  Sources
    missing from ``weights`` get nothing.
    """
    sizes = document_sizes(docs, key, text, source, seed)
    times = repeats(F.col("order"), F.col("size"))
    return with_plan(sizes, "source", mixing_plan(sizes, weights, share, max_epochs)).select(
        F.col("id").alias(key), "size", F.col("_plan.total").alias("source_size"), "_plan.target", (times * F.col("size")).alias("taken"), times.alias("repeats")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    share: float = 1.5, max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    plan = mixing_plan(document_sizes(docs, key, text, source, seed), weights, share, max_epochs)
    times = repeats(sampling_order(F.col(key), seed), word_count(F.col(text)))
    return with_plan(docs, source, plan).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), times.cast("int"))).alias("_time")).drop("_time")
