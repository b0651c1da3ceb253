"""Listening sessions: summaries, length distribution, co-played songs and
song-to-song transitions, plus per-period rankings of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.operators.sequence import with_previous
from tunestar.operators.topk import by_count_then, rank_within, top_k
from tunestar.plans.activity import is_play
from tunestar.plans.snapshot import distinct_events, star_from_inputs
from tunestar.sources.staging import STAGING_CTES_SQL


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log session id: user, span, records, plays, distinct songs and seconds."""
    ev = distinct_events(spark, data_dir).where(F.col("session_id").isNotNull())
    play = is_play()
    song_pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return ev.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.countDistinct(song_pair).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("seconds"),
    )


def plays_per_session(records: DataFrame) -> DataFrame:
    """(session_id, n) for every session id with at least one play, over distinct records."""
    return (
        records.where(F.col("session_id").isNotNull() & is_play())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def nearest_rank_percentiles(values: DataFrame, col: str, quantiles: dict[str, int]) -> DataFrame:
    """Count, exact nearest-rank percentiles (in whole percent) and maximum of an integer column.

    The value histogram (one row per distinct value) is small, so the running
    count over it runs in one task whatever the number of input rows.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = hist.select(col, F.sum("c").over(running).alias("cum"), F.sum("c").over(everything).alias("total"))
    aggs = [F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("count")]
    for name, pct in quantiles.items():
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col(col))).cast("long").alias(name))
    aggs.append(F.max(col).cast("long").alias("max"))
    return cum.agg(*aggs)


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of plays per session, and the longest session."""
    n = plays_per_session(distinct_events(spark, data_dir))
    pct = nearest_rank_percentiles(n, "n", {"p50": 50, "p90": 90, "p99": 99})
    return pct.select(F.col("count").alias("sessions"), "p50", "p90", "p99", F.col("max").alias("max_plays"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of plays per session with rank error below 1 / `accuracy`."""
    n = plays_per_session(distinct_events(spark, data_dir))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return n.agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "sessions", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def session_transitions(fact: DataFrame, value: str) -> DataFrame:
    """(session_id, prev_<value>, <value>) for consecutive fact rows of each session.

    Rows are ordered by start_time then song_id; the first row of a session has
    no predecessor and is dropped.
    """
    rows = fact.where(F.col("session_id").isNotNull()).select(
        "session_id", "start_time", "song_id", *([value] if value != "song_id" else [])
    )
    prev = with_previous(rows, key="session_id", ts="start_time", values=[value], tiebreak=["song_id"])
    return prev.where(F.col(f"prev_{value}").isNotNull())


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each song directly follows another inside a session."""
    fact = star_from_inputs(spark, data_dir).fact
    t = session_transitions(fact, "song_id")
    return t.groupBy(F.col("prev_song_id").alias("from_song"), F.col("song_id").alias("to_song")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def song_pairs_in_sessions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k song pairs found together in most sessions.

    Exact top-k without enumerating every pair of every session: a pair seen in
    at least s sessions consists of two songs each seen in at least s sessions.
    Starting from a high support threshold, pairs are formed only among songs
    that reach it; once k pairs reach the threshold they are the exact top k
    (any pair not formed has support below it). Otherwise the threshold halves
    and the step repeats, ending with all songs at threshold 1.
    """
    fact = star_from_inputs(spark, data_dir).fact
    session_songs = fact.where(F.col("session_id").isNotNull()).select("session_id", "song_id").distinct()
    return top_pairs(session_songs, "session_id", "song_id", k)


def top_pairs(baskets: DataFrame, basket: str, item: str, k: int) -> DataFrame:
    support = baskets.groupBy(item).agg(F.count(F.lit(1)).alias("support"))
    ranked = support.orderBy(F.col("support").desc()).limit(k + 1).collect()
    threshold = ranked[-1]["support"] if ranked else 1
    while True:
        frequent = support.where(F.col("support") >= threshold).select(item)
        kept = baskets.join(frequent, item, "left_semi")
        a, b = kept.alias("a"), kept.alias("b")
        pairs = (
            a.join(b, (F.col(f"a.{basket}") == F.col(f"b.{basket}")) & (F.col(f"a.{item}") < F.col(f"b.{item}")))
            .groupBy(F.col(f"a.{item}").alias("song_a"), F.col(f"b.{item}").alias("song_b"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= threshold)
        )
        best = top_k(pairs, k, by_count_then("sessions", "song_a", "song_b"))
        if threshold <= 1 or best.count() >= k:
            return best
        threshold = max(1, threshold // 2)


def top_songs_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every play date, the k most played song ids ranked 1..k."""
    fact = star_from_inputs(spark, data_dir).fact
    counted = fact.groupBy(F.to_date("start_time").alias("play_date"), "song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = rank_within(counted, ["play_date"], by_count_then("plays", "song_id"), k)
    return ranked.select("play_date", F.col("rank").cast("int"), "song_id", "plays")


def top_artists_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every calendar month, the k most played artist ids ranked 1..k."""
    fact = star_from_inputs(spark, data_dir).fact
    counted = fact.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "artist_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    ranked = rank_within(counted, ["year", "month"], by_count_then("plays", "artist_id"), k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "artist_id", "plays")


_ST = "WITH " + STAGING_CTES_SQL + """,
records AS (SELECT DISTINCT * EXCLUDE (file_name, raw_page) FROM staging_events)"""
# Reports on the star schema also read its written tables.
_STAR = "WITH " + STAGING_CTES_SQL

# One summary row per session id, in DuckDB SQL.
SESSION_SUMMARY_SQL = _ST + """
SELECT session_id, min(user_id) AS user_id, min(ts) AS started, max(ts) AS ended, count(*) AS records,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS seconds
FROM records WHERE session_id IS NOT NULL GROUP BY 1"""

# Nearest-rank percentiles of plays per session, in DuckDB SQL.
SESSION_LENGTH_PERCENTILES_SQL = _ST + """,
n AS (SELECT session_id, count(*) AS n FROM records WHERE session_id IS NOT NULL AND page = 'NextSong' GROUP BY 1)
SELECT count(*) AS sessions,
  CAST(quantile_disc(n, 0.5) AS BIGINT) AS p50, CAST(quantile_disc(n, 0.9) AS BIGINT) AS p90,
  CAST(quantile_disc(n, 0.99) AS BIGINT) AS p99, max(n) AS max_plays
FROM n"""

# Song-to-song transitions inside sessions, in DuckDB SQL.
NEXT_SONG_TRANSITIONS_SQL = _STAR + """,
t AS (SELECT lag(song_id) OVER (PARTITION BY session_id ORDER BY start_time, song_id) AS from_song, song_id AS to_song
      FROM fact_songplays WHERE session_id IS NOT NULL)
SELECT from_song, to_song, count(*) AS transitions FROM t WHERE from_song IS NOT NULL GROUP BY 1, 2"""

# The 100 song pairs found together in most sessions, in DuckDB SQL.
SONG_PAIRS_IN_SESSIONS_SQL = _STAR + """,
s AS (SELECT DISTINCT session_id, song_id FROM fact_songplays WHERE session_id IS NOT NULL)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 ORDER BY sessions DESC, song_a, song_b LIMIT 100"""

# Three most played songs per day, in DuckDB SQL.
TOP_SONGS_PER_DAY_SQL = _STAR + """,
c AS (SELECT CAST(start_time AS DATE) AS play_date, song_id, count(*) AS plays FROM fact_songplays GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY play_date ORDER BY plays DESC, song_id) AS rank FROM c)
SELECT play_date, CAST(rank AS INTEGER) AS rank, song_id, plays FROM r WHERE rank <= 3"""

# Five most played artists per month, in DuckDB SQL.
TOP_ARTISTS_PER_MONTH_SQL = _STAR + """,
c AS (SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, artist_id,
             count(*) AS plays FROM fact_songplays GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, artist_id) AS rank FROM c)
SELECT year, month, CAST(rank AS INTEGER) AS rank, artist_id, plays FROM r WHERE rank <= 5"""
