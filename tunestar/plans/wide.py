"""Tables for dashboards and feature jobs, made from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.time import weekday_sunday_zero
from tunestar.operators.sequence import as_of
from tunestar.plans.etl import (
    UPSERT_DIM_ARTISTS_CURRENT_SQL,
    UPSERT_DIM_USERS_CURRENT_SQL,
    artist_variant_counts,
    artists_current_view,
    dim_users_history,
    user_state,
    users_current_view,
)
from tunestar.plans.snapshot import staged_events, staged_songs, star_from_inputs
from tunestar.sources.warehouse import written
from tunestar.spec import DIM_SONGS


def one_row_per_song(songs: DataFrame) -> DataFrame:
    """dim_songs with the smallest row of every song id, NULLs counting as largest."""
    key = F.struct(
        "title", "artist_id", F.col("year").isNull().alias("no_year"), "year",
        F.col("duration").isNull().alias("no_duration"), "duration",
    )
    first = songs.groupBy("song_id").agg(F.min(key).alias("s"))
    return first.select("song_id", *[F.col(f"s.{c}").alias(c) for c in DIM_SONGS.columns if c != "song_id"])


def plays_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact play with the subscription period its listener was in at that moment.

    A play before a user's first period has none.
    """
    periods = dim_users_history(spark, data_dir).select(
        "user_id", "valid_from", F.col("valid_to").isNull().alias("open"), "valid_to", "level"
    )
    plays = as_of(star_from_inputs(spark, data_dir).fact, periods, "user_id", "start_time", "valid_from", "period")
    return plays.select(
        "songplay_id", "start_time", "user_id", "song_id", "session_id", F.col("level").alias("play_level"),
        F.col("period.level").alias("period_level"), "period.valid_from", "period.valid_to",
    )


def flat_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per fact play with its song, artist, listener and time attributes, as written.

    Every dimension is reduced to one row per key first, so no play is lost or repeated.
    """
    fact = star_from_inputs(spark, data_dir).fact
    users = users_current_view(user_state(staged_events(spark, data_dir)))
    artists = artists_current_view(artist_variant_counts(staged_songs(spark, data_dir)))
    songs = one_row_per_song(star_from_inputs(spark, data_dir).songs)
    flat = (
        fact.join(users.select("user_id", "first_name", "last_name", "gender"), "user_id", "left")
        .join(songs.drop("artist_id"), "song_id", "left")
        .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    )
    return written(
        flat.select(
            "songplay_id", "start_time", F.hour("start_time").alias("hour"),
            weekday_sunday_zero(F.col("start_time")).alias("weekday"), "user_id", "first_name", "last_name", "gender",
            "level", "session_id", "location", "user_agent", "song_id", "title", "year", "duration", "artist_id",
            "artist_name",
        ),
        "flat-songplays",
    )


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners by month, level and location, with all subtotals and the grand total.

    Plays are first counted per listener, so that only those counts are repeated for the eight groupings.
    """
    by = ["month", "level", "location"]
    fact = star_from_inputs(spark, data_dir).fact
    month = F.concat_ws("-", F.lpad(F.year("start_time").cast("string"), 4, "0"), F.lpad(F.month("start_time").cast("string"), 2, "0"))
    counted = fact.groupBy(month.alias("month"), "level", "location", "user_id").agg(F.count(F.lit(1)).alias("n"))
    cube = counted.cube(*by).agg(
        *[F.grouping(c).alias(f"no_{c}") for c in by],
        F.sum("n").alias("plays"), F.countDistinct("user_id").alias("listeners"),
    )
    grouped_by = F.concat_ws(",", *[F.when(F.col(f"no_{c}") == 0, F.lit(c)) for c in by])
    return cube.select(grouped_by.alias("grouped_by"), *by, "plays", "listeners")


# One wide row per fact play, in DuckDB SQL over the star tables.
FLAT_SONGPLAYS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year NULLS LAST,
             duration NULLS LAST) AS n FROM dim_songs)
SELECT f.songplay_id, f.start_time, CAST(hour(f.start_time) AS INTEGER), CAST(dayofweek(f.start_time) AS INTEGER),
       f.user_id, u.first_name, u.last_name, u.gender, f.level, f.session_id, f.location, f.user_agent, f.song_id,
       s.title, s.year, s.duration, f.artist_id, a.name
FROM fact_songplays f
LEFT JOIN ({UPSERT_DIM_USERS_CURRENT_SQL}) u ON u.user_id = f.user_id
LEFT JOIN s ON s.song_id = f.song_id AND s.n = 1
LEFT JOIN ({UPSERT_DIM_ARTISTS_CURRENT_SQL}) a ON a.artist_id = f.artist_id"""

# Plays and listeners of every grouping, in DuckDB SQL over the star tables.
LISTENING_CUBE_SQL = """
WITH f AS (SELECT strftime(start_time, '%Y-%m') AS month, level, location, user_id FROM fact_songplays)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END) AS grouped_by,
       month, level, location, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM f GROUP BY CUBE (month, level, location)"""
