"""Estimates with stated error bounds, and a reproducible stratified sample.

Distinct counts of few groups use Spark's HyperLogLog++ (`approx_count_distinct`), whose
registers merge across partitions, so no task ever holds a set of users. Where groups are
many, distinct pairs are smaller than a sketch for each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.time import utc_date
from tunestar.plans.activity import is_play
from tunestar.plans.snapshot import staged_events, star_from_inputs
from tunestar.plans.star import FACT_TUPLE
from tunestar.sources.warehouse import Warehouse

# Relative standard deviation asked of HyperLogLog++: 1%, so the 5% bound is five deviations.
HLL_RSD = 0.01
# Stored sketches of 2**14 registers have a relative standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    ev = staged_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return ev.groupBy(utc_date(F.col("ts")).alias("activity_date")).agg(
        F.approx_count_distinct("user_id", HLL_RSD).alias("users_estimate")
    )


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners of every song in the fact table.

    A sketch of the allowed error takes 13 KB for each song and task, more than the listeners
    of nearly every song. Each (song, listener) pair is kept once and counted instead, so the
    estimate carries no error.
    """
    pairs = star_from_inputs(spark, data_dir).fact.select("song_id", "user_id").distinct()
    return pairs.groupBy("song_id").agg(F.count("user_id").alias("listeners_estimate"))


def add_daily_listeners(wh: Warehouse, events: DataFrame) -> None:
    """Store one HyperLogLog sketch of the listeners of every date in `events`.

    A date may come again, with the same records or further ones: sketches of one date merge.
    """
    plays = events.where(is_play() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    days = plays.groupBy(utc_date(F.col("ts")).alias("play_date")).agg(F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("listeners"))
    wh.save({"daily_listeners": days}, "append")


def listeners_between(wh: Warehouse, ranges: DataFrame | None = None) -> DataFrame:
    """(first_date, last_date, listeners_estimate) of date ranges, both ends included, from stored sketches alone.

    `ranges` has first_date and last_date; without it, every calendar month with a listener is asked for.
    """
    days = wh.table("daily_listeners", "play_date date, listeners binary")
    if ranges is None:
        month = F.trunc("play_date", "month")
        ranges = days.select(month.alias("first_date"), F.last_day("play_date").alias("last_date"))
    ranges = ranges.select("first_date", "last_date").distinct()
    low, high = days.agg(F.min("play_date"), F.max("play_date")).first()
    # Only dates inside the stored span, so that a range without end stays short.
    begin, end = F.greatest("first_date", F.lit(low)), F.least("last_date", F.lit(high))
    dates = ranges.where((begin <= end) & F.lit(low is not None)).select("*", F.explode(F.sequence(begin, end)).alias("play_date"))
    merged = dates.join(days, "play_date").groupBy("first_date", "last_date").agg(F.hll_union_agg("listeners").alias("listeners"))
    return ranges.join(merged, ["first_date", "last_date"], "left").select(
        "first_date", "last_date", F.coalesce(F.hll_sketch_estimate("listeners"), F.lit(0)).cast("bigint").alias("listeners_estimate")
    )


def listeners_in_date_range(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[date, date]] | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Estimated distinct listeners of any ranges of dates, by default of every month.

    Only a warehouse without daily summaries reads the log.
    """
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "daily-listeners")
    if not wh.exists("daily_listeners"):
        add_daily_listeners(wh, staged_events(spark, data_dir))
    asked = None if ranges is None else spark.createDataFrame(list(ranges), "first_date date, last_date date")
    return listeners_between(wh, asked)


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Songs holding at least `share` of all fact rows, with their play counts.

    Per-song counts with partial aggregation are exact and cost one shuffle of
    one row per (task, song), less than a sketch that would still need a pass
    to list candidate songs, so the estimate here carries no error at all.
    """
    fact = star_from_inputs(spark, data_dir).fact
    counts = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays_estimate"))
    total = fact.count()
    return counts.where(F.col("plays_estimate") >= F.lit(share * total))


def uniform_of_row(cols: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the row's values and the seed, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_by_level(fact: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each fact row kept with probability `fraction`, decided by its own values and the seed.

    Every row is an independent draw, so each level (NULL included) keeps the
    same expected fraction, and the same seed always keeps the same rows.
    """
    return fact.where(uniform_of_row(FACT_TUPLE, seed) < F.lit(fraction))


def sample_plays_by_level(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified random sample of fact plays: the same fraction from each subscription level."""
    return sample_by_level(star_from_inputs(spark, data_dir).fact, fraction, seed)
