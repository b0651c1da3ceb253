"""Stream jobs over stored tables: a table is laid out as the folder of files in which
a stream would receive it, and the job runs until every file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources.inputs import staged_songs
from tunestar.sources.staging import STAGING_CTES_SQL
from tunestar.sources.warehouse import Warehouse, new_run_dir
from tunestar.streaming import jobs

FILES_PER_LANDING = 24


def land(spark: SparkSession, data_dir: str, table: str, file_col: str, files: int = FILES_PER_LANDING) -> str:
    """Write `table` as `files` Parquet files, each holding whole source files in name order."""
    landing = new_run_dir(spark, f"landing-{table}")
    src = spark.read.parquet(f"{data_dir}/{table}.parquet")
    src.repartitionByRange(files, F.col(file_col)).sortWithinPartitions(file_col).write.parquet(landing)
    return landing


def land_in_order(spark: SparkSession, data_dir: str, table: str, file_col: str, steps: int = 12) -> str:
    """Write `table` file by file, so that source files also arrive in name order."""
    files = spark.read.parquet(land(spark, data_dir, table, file_col, steps))
    landing = new_run_dir(spark, f"landing-{table}")
    for name in sorted(files.inputFiles()):
        spark.read.schema(files.schema).parquet(name).coalesce(1).write.mode("append").parquet(landing)
    return landing


def _run(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    wh = Warehouse.fresh(spark, f"stream-{name}")
    return wh, f"{wh.root}/_checkpoint"


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = land(spark, data_dir, "log_lines", "file_path")
    wh, ckpt = _run(spark, "stage_events")
    paths = spark.read.parquet(f"{data_dir}/log_jsonpaths.parquet")
    return jobs.stream_stage_events(spark, landing, paths, wh, ckpt)


def stream_dedup_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "dedup")
    return jobs.stream_dedup_log_records(spark, land(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "plays_per_hour")
    return jobs.stream_plays_per_hour(spark, land(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_active_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "active_users")
    return jobs.stream_active_users_per_day(spark, land(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "top_songs")
    return jobs.stream_top_songs(spark, land(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "user_sessions")
    return jobs.stream_user_sessions(spark, land(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "fact_upsert")
    landing = land(spark, data_dir, "play_log", "file_name")
    return jobs.stream_fact_upsert(spark, landing, staged_songs(spark, data_dir), wh, ckpt)


def stream_plays_per_hour_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "final_hours")
    return jobs.stream_final_hours(spark, land_in_order(spark, data_dir, "play_log", "file_name"), wh, ckpt)


def stream_json_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, ckpt = _run(spark, "from_text")
    lines, files = land(spark, data_dir, "log_lines", "file_path", 16), land(spark, data_dir, "catalog_files", "file_path", 16)
    return jobs.stream_text_to_star(spark, lines, files, spark.read.parquet(f"{data_dir}/log_jsonpaths.parquet"), wh, ckpt)


# Each distinct raw log record once, in DuckDB SQL.
STREAM_DEDUP_LOG_RECORDS_SQL = "SELECT DISTINCT * FROM play_log"

# Plays per hour window, dropping rows more than two days older than their file, in DuckDB SQL.
STREAM_PLAYS_PER_HOUR_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT date_trunc('hour', ts) AS window_start, count(*) AS plays FROM staging_events
WHERE page = 'NextSong' AND ts IS NOT NULL
  AND CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) - CAST(ts AS DATE) <= 2
GROUP BY 1"""

# Distinct active users per day, in DuckDB SQL.
STREAM_ACTIVE_USERS_PER_DAY_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT CAST(ts AS DATE) AS activity_date, count(DISTINCT user_id) AS users FROM staging_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

# Ten most reported (song, artist) pairs, in DuckDB SQL.
STREAM_TOP_SONGS_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT song, artist, count(*) AS plays FROM staging_events WHERE page = 'NextSong' AND song IS NOT NULL
GROUP BY 1, 2 ORDER BY plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST LIMIT 10"""
