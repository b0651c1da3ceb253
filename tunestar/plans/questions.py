"""The analytic questions asked of the star schema.

Each question counts plays per key, joins the counts to one or two dimensions,
adds them up per label and keeps the top k. Ties are broken by the label ascending with NULLs last, so
the answer is always one that a tie-agnostic warehouse could also return.
The `*_by_*` variants count each fact row once by its own key, which is immune
to repeated dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.operators.topk import by_count_then, top_k
from tunestar.plans.snapshot import star_from_inputs
from tunestar.plans.star import Star
from tunestar.sources.staging import STAGING_CTES_SQL

_N = "plays"


def _plays_per(fact: DataFrame, key: str) -> DataFrame:
    """Plays per join key: a busy song, artist or user then meets its dimension as one row."""
    return fact.groupBy(key).agg(F.count("songplay_id").alias(_N))


def most_played_titles(fact: DataFrame, songs: DataFrame, k: int = 1) -> DataFrame:
    counted = _plays_per(fact, "song_id").join(songs, "song_id").groupBy("title").agg(F.sum(_N).alias(_N))
    return top_k(counted, k, by_count_then(_N, "title")).select("title")


def busiest_hours(fact: DataFrame, time: DataFrame, k: int = 1) -> DataFrame:
    counted = _plays_per(fact, "start_time").join(time, "start_time").groupBy("hour").agg(F.sum(_N).alias(_N))
    return top_k(counted, k, by_count_then(_N, "hour")).select("hour")


def most_played_artist_names(fact: DataFrame, artists: DataFrame, k: int = 3) -> DataFrame:
    counted = (
        _plays_per(fact, "artist_id").join(artists, "artist_id")
        .groupBy(F.col("name").alias("artist"))
        .agg(F.sum(_N).alias(_N))
    )
    return top_k(counted, k, by_count_then(_N, "artist")).select("artist")


def heaviest_listeners_in_hour(
    fact: DataFrame, time: DataFrame, users: DataFrame, hour: int = 0, k: int = 5
) -> DataFrame:
    """Listeners with most plays in one hour of day, labelled 'first last'.

    The hour filter is applied to both sides before the join, so only one hour's
    instants and plays meet.
    """
    in_hour = time.where(F.col("hour") == F.lit(hour)).select("start_time")
    played = fact.where(F.hour("start_time") == F.lit(hour))
    counted = (
        _plays_per(played.join(in_hour, "start_time"), "user_id")
        .join(users.select("user_id", "first_name", "last_name"), "user_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum(_N).alias(_N))
    )
    ranked = top_k(counted, k, by_count_then(_N, "first_name", "last_name"))
    # concat is NULL when either part is NULL, as the || operator is.
    return ranked.select(F.concat("first_name", F.lit(" "), "last_name").alias("user"))


def top_songs(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Most played song titles: fact joined to dim_songs, counted per title."""
    star = star_from_inputs(spark, data_dir)
    return most_played_titles(star.fact, star.songs, k)


def peak_hours(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Busiest hours of day for plays across all dates."""
    star = star_from_inputs(spark, data_dir)
    return busiest_hours(star.fact, star.time, k)


def top_artists(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most played artist names: fact joined to dim_artists, counted per name."""
    star = star_from_inputs(spark, data_dir)
    return most_played_artist_names(star.fact, star.artists, k)


def top_listeners_in_hour(spark: SparkSession, data_dir: str, hour: int = 0, k: int = 5) -> DataFrame:
    """Heaviest listeners during one hour of day, by first and last name."""
    star = star_from_inputs(spark, data_dir)
    return heaviest_listeners_in_hour(star.fact, star.time, star.users, hour, k)


def questions_report(star: Star) -> DataFrame:
    """All four answers as (question, rank, answer) rows."""

    q1 = _numbered(most_played_titles(star.fact, star.songs, 1), "q1", "title")
    q2 = _numbered(busiest_hours(star.fact, star.time, 1), "q2", "hour")
    q3 = _numbered(most_played_artist_names(star.fact, star.artists, 3), "q3", "artist")
    q4 = _numbered(heaviest_listeners_in_hour(star.fact, star.time, star.users, 0, 5), "q4", "user")
    return q1.unionByName(q2).unionByName(q3).unionByName(q4)


def _numbered(answers: DataFrame, question: str, col: str) -> DataFrame:
    """Number the (at most k) answer rows in their returned order.

    The input is already the result of a top-k, so it is a handful of rows;
    the window over it is bounded by k.
    """
    with_pos = answers.select(F.col(col).cast("string").alias("answer"), F.monotonically_increasing_id().alias("_pos"))
    w = Window.orderBy("_pos")
    return with_pos.select(
        F.lit(question).alias("question"),
        F.row_number().over(w).cast("int").alias("rank"),
        "answer",
    )


def analytic_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers of the four analytic questions as one table."""
    return questions_report(star_from_inputs(spark, data_dir))


def top_songs_by_song_id(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most played song ids, each fact row counted once, with counts."""
    fact = star_from_inputs(spark, data_dir).fact
    counted = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias(_N))
    return top_k(counted, k, by_count_then(_N, "song_id"))


def top_artists_unique_keys(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Most played artist ids, each fact row counted once, with counts."""
    fact = star_from_inputs(spark, data_dir).fact
    counted = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias(_N))
    return top_k(counted, k, by_count_then(_N, "artist_id"))


def top_listeners_by_user_id(spark: SparkSession, data_dir: str, hour: int = 0, k: int = 5) -> DataFrame:
    """Heaviest listeners in one hour of day by user id, each fact row counted once."""
    fact = star_from_inputs(spark, data_dir).fact
    counted = (
        fact.where(F.hour("start_time") == F.lit(hour))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias(_N))
    )
    return top_k(counted, k, by_count_then(_N, "user_id"))


# Reports on the star schema also read its written tables.
_STAR = "WITH " + STAGING_CTES_SQL

# Most played title (k = 1) in DuckDB SQL.
TOP_SONGS_SQL = _STAR + """
SELECT title FROM (
  SELECT s.title, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_songs s ON f.song_id = s.song_id
  GROUP BY s.title ORDER BY n DESC, title ASC NULLS LAST LIMIT 1)"""

# Busiest hour of day (k = 1) in DuckDB SQL.
PEAK_HOURS_SQL = _STAR + """
SELECT hour FROM (
  SELECT t.hour, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_time t ON f.start_time = t.start_time
  GROUP BY t.hour ORDER BY n DESC, hour ASC LIMIT 1)"""

# Three most played artist names in DuckDB SQL.
TOP_ARTISTS_SQL = _STAR + """
SELECT artist FROM (
  SELECT a.name AS artist, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_artists a ON f.artist_id = a.artist_id
  GROUP BY a.name ORDER BY n DESC, artist ASC NULLS LAST LIMIT 3)"""

# Five heaviest listeners between 00:00 and 01:00, labelled by name, in DuckDB SQL.
TOP_LISTENERS_IN_HOUR_SQL = _STAR + """
SELECT first_name || ' ' || last_name AS "user" FROM (
  SELECT u.first_name, u.last_name, count(f.songplay_id) AS n
  FROM fact_songplays f JOIN dim_time t ON f.start_time = t.start_time JOIN dim_users u ON f.user_id = u.user_id
  WHERE t.hour = 0
  GROUP BY u.first_name, u.last_name
  ORDER BY n DESC, first_name ASC NULLS LAST, last_name ASC NULLS LAST LIMIT 5)"""

# Ten most played song ids with counts, in DuckDB SQL.
TOP_SONGS_BY_SONG_ID_SQL = _STAR + """
SELECT song_id, count(*) AS plays FROM fact_songplays GROUP BY song_id
ORDER BY plays DESC, song_id ASC LIMIT 10"""

# Three most played artist ids with counts, in DuckDB SQL.
TOP_ARTISTS_UNIQUE_KEYS_SQL = _STAR + """
SELECT artist_id, count(*) AS plays FROM fact_songplays GROUP BY artist_id
ORDER BY plays DESC, artist_id ASC LIMIT 3"""

# Five heaviest listeners by user id in hour 0, in DuckDB SQL.
TOP_LISTENERS_BY_USER_ID_SQL = _STAR + """
SELECT user_id, count(*) AS plays FROM fact_songplays WHERE hour(start_time) = 0 GROUP BY user_id
ORDER BY plays DESC, user_id ASC LIMIT 5"""

# The four answers as (question, rank, answer) rows, in DuckDB SQL.
ANALYTIC_QUESTIONS_REPORT_SQL = _STAR + """,
q1 AS (SELECT s.title AS a, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_songs s USING (song_id)
       GROUP BY 1 ORDER BY n DESC, a ASC NULLS LAST LIMIT 1),
q2 AS (SELECT t.hour AS h, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_time t USING (start_time)
       GROUP BY 1 ORDER BY n DESC, h ASC LIMIT 1),
q3 AS (SELECT a.name AS a, count(f.songplay_id) AS n FROM fact_songplays f JOIN dim_artists a USING (artist_id)
       GROUP BY 1 ORDER BY n DESC, a ASC NULLS LAST LIMIT 3),
q4 AS (SELECT u.first_name AS fn, u.last_name AS ln, count(f.songplay_id) AS n
       FROM fact_songplays f JOIN dim_time t USING (start_time) JOIN dim_users u USING (user_id)
       WHERE t.hour = 0 GROUP BY 1, 2 ORDER BY n DESC, fn ASC NULLS LAST, ln ASC NULLS LAST LIMIT 5)
SELECT 'q1' AS question, CAST(row_number() OVER (ORDER BY n DESC, a ASC NULLS LAST) AS INTEGER) AS rank, a AS answer FROM q1
UNION ALL SELECT 'q2', CAST(row_number() OVER (ORDER BY n DESC, h) AS INTEGER), CAST(h AS VARCHAR) FROM q2
UNION ALL SELECT 'q3', CAST(row_number() OVER (ORDER BY n DESC, a ASC NULLS LAST) AS INTEGER), a FROM q3
UNION ALL SELECT 'q4', CAST(row_number() OVER (ORDER BY n DESC, fn ASC NULLS LAST, ln ASC NULLS LAST) AS INTEGER),
  fn || ' ' || ln FROM q4"""
