"""Mixing documents of several sources to target sizes, by order sampling.

Sources get target sizes in words. Within a source every document has an expected number of copies, up to
``CAP``; its whole part is certain, and the fraction is the probability of one more copy. Which documents
get that copy is settled by Pareto sampling: each draws random odds, divided by the odds of its
probability, and those with the lowest values are taken until the target is reached. The draws come from
hashes of the ids, so that reruns agree.

The order is cut without sorting a source: a histogram finds the narrow band of values that holds the cut, and
only the documents of that band are sorted. A few documents of each length then gain or lose their copy to close
the gap that whole documents leave.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.session import materialize

#: Most copies of a document, and most words of a source's target for each of its words.
CAP = 2.0
#: Bands of the histogram that finds the cut.
BANDS = 4096
#: Expected copies fall with the fourth root of a document's length, so that a few long ones don't fill a mix.
LENGTH_POWER = -0.25
#: Documents of each source and octave of length, with and without a drawn copy, that may close the last gap.
SWITCHED = 6


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(total: Column, weight: Column, cap: Column, within: list[Column]) -> Column:
    """A share of ``total`` for each row, by weight but at most ``cap``; what is cut off goes to the others by weight.

    Rows that reach their cap are those with the lowest ratio of cap to weight. With the rows in that order,
    the level ``(total - caps before) / (weights from here on)`` is highest where the capped rows end.
    """
    ordered = Window.partitionBy(*within).orderBy(cap / weight, weight)
    before = F.coalesce(F.sum(cap).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum(weight).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    return (total - before) / onward


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """``sizes`` (source_key, source, source_size) with ``target``.

    Sources in order of their names, null last, weigh ``weights`` in turn and share ``share`` times all words.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    all_words = F.sum("source_size").over(Window.partitionBy())
    placed = sizes.withColumn("weight", weight).withColumn("total", all_words * share).withColumn("cap", F.col("source_size") * CAP)
    level = placed.withColumn("level", capped_shares(F.col("total"), F.col("weight"), F.col("cap"), [F.lit(0)]))
    return level.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy()))).select(*sizes.columns, "target")


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _octave(size: Column) -> Column:
    """Documents of 1, 2 to 3, 4 to 7 and so on words; 0 for none."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def _draw(doc_id: Column, chance: Column, seed: int) -> Column:
    """Random odds over the odds of ``chance``, brought to the range from 0 to 1."""
    luck = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(2.0 ** 53) + F.lit(2.0 ** -54)
    return luck * (1 - chance) / (luck * (1 - chance) + (1 - luck) * chance)


def plan_mix(spark: SparkSession, docs: DataFrame, weights: list[float], share: float = 1.5, seed: int = 7) -> DataFrame:
    """One row per source: what :func:`take_mix` needs to tell every document's copies.

    Documents without words are in no mix; a null source is a source of its own. Rows that repeat an id
    share their draw.
    """
    sized = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")), spark, "sizes")
    sized = sized.withColumn("source_key", _key(F.col("source"))).withColumn("octave", _octave(F.col("size")))
    groups = sized.groupBy("source_key", "source", "octave").agg(F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source_key", "source").agg(F.sum("words").alias("source_size")), weights, share)

    by_octave = groups.where("words > 0").select("source_key", "octave", "words").join(targets, "source_key")
    weight = F.col("words") * F.pow(F.lit(2.0), F.col("octave") * LENGTH_POWER)
    # Only a source that is taken twice as a whole has documents that are certain to be; others keep some chance to close a gap.
    cap = CAP - (CAP - F.col("target") / F.col("source_size")) / 10
    level = capped_shares(F.col("target"), weight, F.col("words") * cap, [F.col("source_key")])
    copies = F.least(cap, F.pow(F.lit(2.0), F.col("octave") * LENGTH_POWER) * F.max("level").over(Window.partitionBy("source_key")))
    expected = (by_octave.withColumn("level", level).withColumn("copies", copies).groupBy("source_key")
                .agg(F.map_from_entries(F.collect_list(F.struct("octave", "copies"))).alias("expected"),
                     F.sum(F.floor("copies") * F.col("words")).alias("certain")))
    plan = materialize(targets.join(expected, "source_key", "left"), spark, "mix-plan")

    drawn = _chances(sized.where("size > 0").drop("source").join(plan, "source_key"), seed).where("chance > 0")
    drawn = drawn.withColumn("band", F.floor(F.col("draw") * BANDS)).withColumn("rest", F.col("target") - F.col("certain"))
    running = Window.partitionBy("source_key").orderBy("band")
    bands = (drawn.groupBy("source_key", "rest", "band").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(running) - F.col("words")))
    edge = bands.where("before <= rest and before + words > rest").select("source_key", "band", "before")
    running = Window.partitionBy("source_key").orderBy("draw", "doc_id")
    inner = (drawn.join(edge, ["source_key", "band"]).withColumn("sum", F.col("before") + F.sum("size").over(running))
             .where("sum <= rest").groupBy("source_key").agg(F.max("draw").alias("cut")))
    # Without an edge, all drawn documents together do not reach the target.
    cuts = (plan.join(edge, "source_key", "left").join(inner, "source_key", "left")
            .withColumn("cut", F.coalesce("cut", F.col("band") / BANDS - 1e-12, F.lit(1.0))).select(*plan.columns, "cut")
            .withColumn("switched", F.array().cast("array<long>")))
    cuts = materialize(cuts, spark, "mix-plan")

    state = _copies(_chances(sized.drop("source").join(cuts, "source_key"), seed))
    gaps = state.groupBy("source_key").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    place = F.row_number().over(Window.partitionBy("source_key", "octave", "more").orderBy("draw", "doc_id"))
    movable = state.where("chance > 0 and size > 0 and doc_id is not null").select("source_key", "octave", "more", "draw", "doc_id", "size")
    movable = movable.withColumn("place", place).where(F.col("place") <= SWITCHED)
    switched = movable.join(gaps, "source_key").groupBy("source_key").applyInPandas(_close_gap, "source_key string, found array<long>")
    return materialize(cuts.join(switched, "source_key", "left").withColumn("switched", F.coalesce("found", "switched")).drop("found"), spark, "mix-plan")


def _close_gap(rows: pd.DataFrame) -> pd.DataFrame:
    """From long to short documents, switch each one's drawn copy where that brings the source nearer to its target."""
    rows = rows.sort_values(["size", "doc_id"], ascending=False)
    gap, found = rows["gap"].iloc[0], []
    for doc_id, size, more in zip(rows["doc_id"], rows["size"], rows["more"]):
        change = -size if more else size
        if doc_id not in found and abs(gap - change) < abs(gap):
            gap -= change
            found.append(doc_id)
    return pd.DataFrame({"source_key": [rows["source_key"].iloc[0]], "found": [found]})


def _chances(rows: DataFrame, seed: int) -> DataFrame:
    rows = rows.withColumn("whole", F.coalesce(F.element_at("expected", F.col("octave")), F.lit(0.0)))
    rows = rows.withColumn("chance", F.col("whole") - F.floor("whole")).withColumn("whole", F.floor("whole"))
    return rows.withColumn("draw", _draw(F.col("doc_id"), F.col("chance"), seed))


def _copies(rows: DataFrame) -> DataFrame:
    drawn = (F.col("chance") > 0) & (F.col("draw") <= F.col("cut"))
    switched = F.coalesce(F.array_contains("switched", F.col("doc_id")), F.lit(False))
    rows = rows.withColumn("more", drawn != switched)
    return rows.withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + F.col("more").cast("long")).otherwise(0))


def take_mix(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, the number of times the mix takes each.

    The plan has a row for each source, so that documents stay where they are. Columns of ``docs`` with one
    of the new names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*(c for c in docs.columns if c in added))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _key(F.col("source").cast("string")).alias("source_key"),
                       word_count(F.col("text")).alias("size")).withColumn("octave", _octave(F.col("size")))
    return _copies(_chances(rows.join(plan.drop("source"), "source_key"), seed)).select("row.*", *added)
