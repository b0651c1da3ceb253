"""Mixing sources to target weights by repeating and leaving out documents.

The words of each source are added up, its share of the mix gives a repetition
rate, and every document is emitted floor(rate) times, plus once more with the
probability of the remaining fraction. That draw is a hash of the document and a
seed, so a rerun makes the same mix; each source uses the seed that serves it best.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.texts import free_name, words
from tunestar.sources.warehouse import written

#: Draws that are compared for each source.
SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, target, rate): the words each source has and should give to the mix.

    `sizes` has a row (source, size) for every document. Sources in code-point
    order, NULL last, get the weights in turn and share the total number of words
    by them. A source gives at most `most` times its own words; what it cannot give
    is shared among the others by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sums.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "room", most * F.col("source_size") / F.col("weight")
    )
    # In order of room, a source is full when the level at which all later ones could share is above its room.
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most * F.col("source_size")).over(earlier), F.lit(0.0))
    levelled = weighted.withColumn("level", left / F.sum("weight").over(later))
    level = F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(every)
    target = F.when(F.col("room") <= F.col("level"), most * F.col("source_size")).otherwise(F.col("weight") * level)
    return levelled.withColumn("target", target).select(
        "source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )


def draws(key: Column, seed: Column, rate: Column) -> Column:
    """Copies of a document: the whole part of the rate, and one more as often as its fraction says."""
    chance = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def best_seeds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with the `seed`, of SEEDS, whose draws bring each source nearest to its target.

    A few long documents can carry a source far off its target in a single draw.
    The words that every seed would take are added up before any shuffle.
    """
    tried = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        targets["source"], "target", "rate", "size", "key", F.explode(F.sequence(F.lit(0), F.lit(SEEDS - 1))).alias("seed")
    )
    taken = tried.groupBy("source", "seed", "target").agg(F.sum(F.col("size") * draws(F.col("key"), F.col("seed"), F.col("rate"))).alias("taken"))
    best = taken.groupBy(F.col("source").alias("of")).agg(F.min(F.struct(F.abs(F.col("taken") - F.col("target")), "seed"))["seed"].alias("seed"))
    return targets.join(best, targets["source"].eqNullSafe(best["of"])).drop("of")


def with_copies(
    documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """A struct `mix` (size, source_size, target, copies) beside the columns of each document, in place of one called so.

    Texts without words and NULL texts have size 0 and count nothing towards a
    target. Repeated rows are drawn alike. An empty table gives no rows.
    """
    size, key = F.size(words(F.col(text_col))).cast("bigint"), F.xxhash64(F.col(id_col), F.col(text_col))
    sizes = written(documents.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")), "mix-sizes")
    # Stored, the table of sources has a known size, by which Spark chooses how to join it.
    targets = written(source_targets(sizes, weights, most), "mix-targets")
    plan = written(best_seeds(sizes, targets).withColumnRenamed("source", "mix_source"), "mix-plan")
    return documents.join(plan, F.col(source_col).eqNullSafe(F.col("mix_source")), "left").select(
        *[documents[c] for c in documents.columns if c != "mix"],
        F.struct(size.alias("size"), plan["source_size"], plan["target"], draws(key, plan["seed"], plan["rate"]).alias("copies")).alias("mix"),
    )


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns, repeated ones as several equal rows."""
    own_mix = free_name(documents, "own_mix")
    planned = with_copies(documents.withColumnRenamed("mix", own_mix), **options)
    repeated = planned.where("mix.copies > 0").withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return repeated.drop("mix").withColumnRenamed(own_mix, "mix").select(*documents.columns)
