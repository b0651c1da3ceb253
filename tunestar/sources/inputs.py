"""Readers of the raw input tables held as Parquet under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.text import blank_as_null
from tunestar.sources.staging import stage_events, stage_songs


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table `name` (play_log, song_catalog, log_lines, ...) of `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, data_dir: str, name: str) -> tuple[int, int | None]:
    """Number of files behind a raw table, and a hash of their paths, sizes and times of change.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/{name}.parquet")
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    return tuple(seen.agg(F.count("file"), F.bit_xor("file")).first())


def staged_events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return stage_events(read_input(spark, data_dir, "play_log"), keep)


def staged_songs(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return stage_songs(read_input(spark, data_dir, "song_catalog"), keep)


def staged_events_with_raw_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_events rows plus `raw_page`, the page text before staging cut it to 10 bytes.

    Page names longer than the staged width ('Cancel Confirmed', 'Submit Downgrade')
    can only be told apart reliably in their uncut form.
    """
    raw = read_input(spark, data_dir, "play_log")
    return stage_events(raw.withColumn("raw_page", blank_as_null(F.col("page"))), keep=("raw_page",))
