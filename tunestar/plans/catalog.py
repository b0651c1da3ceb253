"""Data-quality reports on the catalog and on how plays match it.

Play-side inputs are first aggregated per (song, artist) — the only thing a
catalog lookup depends on — so joins and anti-joins run on distinct reported
songs rather than on every play record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans.activity import is_play
from tunestar.plans.snapshot import staged_events, staged_songs, star_from_inputs
from tunestar.sources.inputs import read_input
from tunestar.sources.staging import stage_events
from tunestar.sources.staging import STAGING_CTES_SQL
from tunestar.spec import RAW_LOG_COLUMNS


def catalog_keys(songs: DataFrame) -> DataFrame:
    """Distinct (title, artist_name) pairs a play can match exactly."""
    return (
        songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
        .select("title", "artist_name")
        .distinct()
    )


def plays_per_reported_song(events: DataFrame) -> DataFrame:
    """Play records (repeats included) per reported (song, artist)."""
    return (
        events.where(is_play())
        .groupBy("song", "artist")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("user_id").alias("users"),
            F.min("ts").alias("first_seen"),
        )
    )


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose catalog rows disagree on name, place or coordinates."""
    songs = staged_songs(spark, data_dir).where(F.col("artist_id").isNotNull())
    variant = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (
        songs.groupBy("artist_id")
        .agg(
            F.countDistinct(variant).alias("variants"),
            F.countDistinct("artist_name").alias("names"),
            F.countDistinct("artist_location").alias("locations"),
        )
        .where(F.col("variants") >= 2)
    )


def catalog_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, artist name) pairs held by several song ids, with the plays that name them."""
    songs = staged_songs(spark, data_dir).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("song_id").isNotNull()
    )
    collisions = (
        songs.groupBy("title", "artist_name")
        .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"))
        .where(F.size("song_ids") >= 2)
    )
    played = plays_per_reported_song(staged_events(spark, data_dir)).select(
        F.col("song").alias("title"), F.col("artist").alias("artist_name"), "plays"
    )
    return collisions.join(played, ["title", "artist_name"], "left").select(
        "title", "artist_name", "song_ids", F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported songs with no exact catalog match: plays, listeners and first sighting."""
    reported = plays_per_reported_song(staged_events(spark, data_dir)).where(F.col("song").isNotNull())
    keys = catalog_keys(staged_songs(spark, data_dir))
    matched = (reported["song"] == keys["title"]) & (reported["artist"] == keys["artist_name"])
    return reported.join(keys, matched, "left_anti").select("song", "artist", "plays", "users", "first_seen")


def relaxed_key(c: Column) -> Column:
    """Text without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def relaxed_song_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched exactly, and matched when case and surrounding white space are ignored."""
    reported = (
        staged_events(spark, data_dir).where(is_play()).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    )
    keys = catalog_keys(staged_songs(spark, data_dir))
    exact = keys.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit(True).alias("exact"))
    relaxed = keys.select(
        relaxed_key(F.col("title")).alias("rs"), relaxed_key(F.col("artist_name")).alias("ra")
    ).distinct().withColumn("relaxed", F.lit(True))
    flagged = (
        reported.join(exact, ["song", "artist"], "left")
        .withColumn("rs", relaxed_key(F.col("song")))
        .withColumn("ra", relaxed_key(F.col("artist")))
        .join(relaxed, ["rs", "ra"], "left")
    )
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("exact"), F.col("n"))), F.lit(0)).cast("long").alias("exact_matched"),
        F.coalesce(F.sum(F.when(F.col("relaxed"), F.col("n"))), F.lit(0)).cast("long").alias("relaxed_matched"),
    )


def length_duration_mismatch(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Songs whose played length and catalog duration differ by more than `tolerance` seconds."""
    reported = (
        staged_events(spark, data_dir)
        .where(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rows = staged_songs(spark, data_dir).where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_name", "duration"
    )
    pairs = reported.join(
        rows, (reported["song"] == rows["title"]) & (reported["artist"] == rows["artist_name"])
    )
    off = F.col("length").isNotNull() & F.col("duration").isNotNull() & (
        F.abs(F.col("length") - F.col("duration")) > F.lit(tolerance)
    )
    return (
        pairs.groupBy("song_id")
        .agg(F.sum("n").alias("pairs"), F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).alias("mismatched"))
        .where(F.col("mismatched") > 0)
    )


def songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """dim_songs song ids that no fact row refers to."""
    star = star_from_inputs(spark, data_dir)
    songs = star.songs.groupBy("song_id").agg(F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    return songs.join(star.fact.select("song_id").distinct(), "song_id", "left_anti")


def plays_per_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact plays and distinct songs per release decade of the played song (NULL when unknown)."""
    star = star_from_inputs(spark, data_dir)
    years = star.songs.groupBy("song_id").agg(F.max("year").alias("year"))
    decade = F.when(F.col("year").isNotNull() & (F.col("year") != 0), F.floor(F.col("year") / 10) * 10)
    return (
        star.fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
        .join(years, "song_id", "left")
        .groupBy(decade.cast("int").alias("decade"))
        .agg(F.sum("n").alias("plays"), F.count("song_id").alias("songs"))
    )


def plays_by_artist_geo_cell(spark: SparkSession, data_dir: str, cell_degrees: int = 10) -> DataFrame:
    """Fact plays and distinct artists per cell of the artist's coordinates."""
    star = star_from_inputs(spark, data_dir)
    coords = (
        star.artists.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("artist_id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("c"))
    )

    def cell(c: Column) -> Column:
        return (F.floor(c / cell_degrees) * cell_degrees).cast("int")

    return (
        star.fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
        .join(coords, "artist_id")
        .groupBy(cell(F.col("c.latitude")).alias("lat_cell"), cell(F.col("c.longitude")).alias("lon_cell"))
        .agg(F.sum("n").alias("plays"), F.count("artist_id").alias("artists"))
    )


def duplicate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log records delivered more than once, with their number of copies."""
    raw = read_input(spark, data_dir, "play_log").select(*RAW_LOG_COLUMNS)
    return raw.groupBy(*RAW_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def file_date(file_name: Column) -> Column:
    """The yyyy-MM-dd date written in a log file name."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files holding records of earlier days, with how late the latest of them is."""
    ev = stage_events(read_input(spark, data_dir, "play_log"), keep=("file_name",)).select(
        "file_name", file_date(F.col("file_name")).alias("fd"), F.to_date("ts").alias("rd")
    )
    late = F.col("rd") < F.col("fd")
    return (
        ev.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(late, F.lit(1))).alias("late_records"),
            F.max(F.when(late, F.datediff("fd", "rd"))).alias("max_days_late"),
        )
        .where(F.col("late_records") > 0)
    )


_ST = "WITH " + STAGING_CTES_SQL
# Reports on the star schema also read its written tables.
_STAR = _ST

# Artists with two or more catalog variants, in DuckDB SQL.
ARTIST_ATTRIBUTE_CONFLICTS_SQL = _ST + """
SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
       count(DISTINCT artist_name) AS names, count(DISTINCT artist_location) AS locations
FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) >= 2"""

# Title and artist pairs held by several song ids, in DuckDB SQL.
CATALOG_TITLE_COLLISIONS_SQL = _ST + """,
c AS (SELECT title, artist_name, list_sort(list(DISTINCT song_id)) AS song_ids FROM staging_songs
      WHERE title IS NOT NULL AND artist_name IS NOT NULL AND song_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2)
SELECT title, artist_name, song_ids,
  (SELECT count(*) FROM staging_events e WHERE e.page = 'NextSong' AND e.song = c.title AND e.artist = c.artist_name) AS plays
FROM c"""

# Reported songs without an exact catalog match, in DuckDB SQL.
UNMATCHED_PLAYS_REPORT_SQL = _ST + """
SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS users, min(ts) AS first_seen
FROM staging_events e WHERE page = 'NextSong' AND song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staging_songs s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY 1, 2"""

# Exact and relaxed catalog matches of plays, in DuckDB SQL.
RELAXED_SONG_LOOKUP_SQL = _ST + """,
p AS (SELECT * FROM staging_events WHERE page = 'NextSong')
SELECT count(*) AS plays,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM staging_songs s WHERE s.title = p.song AND s.artist_name = p.artist)) AS exact_matched,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM staging_songs s
     WHERE lower(regexp_replace(s.title, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(p.song, '^\\s+|\\s+$', '', 'g'))
       AND lower(regexp_replace(s.artist_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(p.artist, '^\\s+|\\s+$', '', 'g')))) AS relaxed_matched
FROM p"""

# Songs whose played length differs from the catalog duration, in DuckDB SQL.
LENGTH_DURATION_MISMATCH_SQL = _ST + """
SELECT s.song_id, count(*) AS pairs,
       count(*) FILTER (WHERE e.length IS NOT NULL AND s.duration IS NOT NULL AND abs(e.length - s.duration) > 1.0) AS mismatched
FROM staging_events e JOIN staging_songs s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong' AND s.song_id IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE e.length IS NOT NULL AND s.duration IS NOT NULL AND abs(e.length - s.duration) > 1.0) > 0"""

# dim_songs ids without a fact play, in DuckDB SQL.
SONGS_NEVER_PLAYED_SQL = _STAR + """
SELECT song_id, min(title) AS title, min(artist_id) AS artist_id FROM dim_songs
WHERE song_id NOT IN (SELECT song_id FROM fact_songplays) GROUP BY 1"""

# Plays and songs per release decade, in DuckDB SQL.
PLAYS_PER_RELEASE_DECADE_SQL = _STAR + """,
y AS (SELECT song_id, max(year) AS year FROM dim_songs GROUP BY 1)
SELECT CAST(CASE WHEN y.year IS NULL OR y.year = 0 THEN NULL ELSE floor(y.year / 10) * 10 END AS INTEGER) AS decade,
       count(*) AS plays, count(DISTINCT f.song_id) AS songs
FROM fact_songplays f LEFT JOIN y USING (song_id) GROUP BY 1"""

# Plays and artists per ten-degree cell, in DuckDB SQL.
PLAYS_BY_ARTIST_GEO_CELL_SQL = _STAR + """,
c AS (SELECT artist_id, min((latitude, longitude)) AS c FROM dim_artists
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)
SELECT CAST(floor(c.c[1] / 10) * 10 AS INTEGER) AS lat_cell, CAST(floor(c.c[2] / 10) * 10 AS INTEGER) AS lon_cell,
       count(*) AS plays, count(DISTINCT f.artist_id) AS artists
FROM fact_songplays f JOIN c USING (artist_id) GROUP BY 1, 2"""

# Raw log records delivered more than once, in DuckDB SQL.
DUPLICATE_LOG_RECORDS_SQL = """
SELECT *, count(*) AS copies FROM play_log GROUP BY ALL HAVING count(*) > 1"""

# Log files holding late records, in DuckDB SQL.
LATE_LOG_RECORDS_SQL = """
WITH r AS (SELECT file_name, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd,
                  CAST(epoch_ms(ts) AS DATE) AS rd FROM play_log)
SELECT file_name, count(*) AS records, count(*) FILTER (WHERE rd < fd) AS late_records,
       CAST(max(CASE WHEN rd < fd THEN fd - rd END) AS INTEGER) AS max_days_late
FROM r GROUP BY 1 HAVING count(*) FILTER (WHERE rd < fd) > 0"""
