"""Structured Streaming jobs over log files arriving in a landing folder.

Every job reads the folder with the file source and hands each micro-batch to
`foreachBatch`, which merges it into warehouse tables and commits the merge
under the id (query name, query id, batch id). The query id belongs to the
checkpoint, so batches of a new checkpoint are never taken for old ones. Spark replays an unfinished batch after a
restart from its checkpoint; the replay finds its commit already present and
does nothing, so each batch lands exactly once and nothing is ever deleted.

State lives in tables instead of in the streaming state store, so late rows
of any age are accepted: a batch only touches the keys it carries (the users,
days or tuples it holds), and "current" views are read from the tables. The one
exception is `stream_final_hours`, which gives up on late rows to emit each hour once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions.time import epoch_ms_to_timestamp, hour_start, timestamp_to_epoch_ms, utc_date
from tunestar.operators.keys import split_required, with_next_id
from tunestar.operators.merge import among, from_instant, not_stored, unseen
from tunestar.operators.topk import by_count_then, top_k
from tunestar.plans.activity import is_play, sessions_by_gap
from tunestar.plans.catalog import file_date
from tunestar.plans.star import FACT_TUPLE, fact_candidates
from tunestar.plans.upkeep import add_events, add_songs
from tunestar.sources.json_records import parse_log_lines, parse_song_files
from tunestar.sources.staging import stage_events
from tunestar.sources.warehouse import Warehouse, written
from tunestar.spec import FACT_SONGPLAYS, RAW_LOG_COLUMNS, STAGING_EVENTS, WAREHOUSE_TABLES

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()), T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()), T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()), T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()), T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: Batches of song counts kept beside each other before they are added up.
COUNT_PARTS = 16

RAW_FILES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("body", T.StringType())])


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """Parquet files arriving under `landing`, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_to_end(
    stream: DataFrame, name: str, wh: Warehouse, checkpoint: str, merge: Callable[[DataFrame, str], None]
) -> None:
    """Process everything that has arrived, merging each batch once, then stop."""

    def each(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        commit_id = f"{name}:{query_id}:{batch_id}"
        if not wh.has_commit(commit_id):
            merge(batch, commit_id)

    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_commit(wh: Warehouse, tables: dict[str, DataFrame], modes: dict[str, str], commit_id: str) -> None:
    parts = {name: wh.write_part(name, df) for name, df in tables.items()}
    wh.commit(parts, modes, commit_id)


# ------------------------------------------------------------------ staging


def stream_stage_events(
    spark: SparkSession, landing: str, jsonpaths: DataFrame, wh: Warehouse, checkpoint: str
) -> DataFrame:
    """Parse arriving raw log lines into staging_events rows, quarantining rejects."""

    def merge(batch: DataFrame, commit_id: str) -> None:
        parsed = parse_log_lines(batch, jsonpaths)
        _write_commit(
            wh,
            {"staging_events": parsed.accepted, "staging_events_quarantine": parsed.rejected},
            {"staging_events": "append", "staging_events_quarantine": "append"},
            commit_id,
        )

    run_to_end(read_landing(spark, landing, RAW_LINES_SCHEMA), "stage_events", wh, checkpoint, merge)
    schema = T.StructType([RAW_LINES_SCHEMA["file_path"], RAW_LINES_SCHEMA["line_no"], *STAGING_EVENTS.schema.fields])
    return wh.table("staging_events", schema)


def stream_dedup_log_records(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Each distinct raw log record once, whatever repeats arrive and whenever.

    A batch adds only records that are absent from the table, compared on all 19
    columns with NULLs being equal, and each of them once.
    """

    def merge(batch: DataFrame, commit_id: str) -> None:
        fresh = unseen(batch.select(*RAW_LOG_COLUMNS), wh.table("log_records", RAW_LOG_SCHEMA), "ts")
        _write_commit(wh, {"log_records": fresh}, {"log_records": "append"}, commit_id)

    run_to_end(read_landing(spark, landing, RAW_LOG_SCHEMA), "dedup_log_records", wh, checkpoint, merge)
    return wh.table("log_records", RAW_LOG_SCHEMA)


# ------------------------------------------------------------------ running aggregates


def stream_plays_per_hour(
    spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, max_days_late: int = 2
) -> DataFrame:
    """Play counts per hour of event time; rows more than `max_days_late` days older than their file are dropped."""
    staged = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA), keep=("file_name",))
    on_time = F.datediff(file_date(F.col("file_name")), utc_date(F.col("ts"))) <= max_days_late
    plays = staged.where(is_play() & F.col("ts").isNotNull() & on_time).select(
        hour_start(F.col("ts")).alias("window_start")
    )

    def merge(batch: DataFrame, commit_id: str) -> None:
        counts = batch.groupBy("window_start").agg(F.count(F.lit(1)).alias("plays"))
        _write_commit(wh, {"hourly_play_counts": counts}, {"hourly_play_counts": "append"}, commit_id)

    run_to_end(plays, "plays_per_hour", wh, checkpoint, merge)
    parts = wh.table("hourly_play_counts", "window_start timestamp_ntz, plays bigint")
    return parts.groupBy("window_start").agg(F.sum("plays").alias("plays"))


def stream_final_hours(
    spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, max_late: str = "2 days"
) -> DataFrame:
    """Plays per hour of event time, each hour once and for good.

    The watermark trails the latest play by `max_late`. Spark's state store holds the
    counts of the hours after it, and an hour is written when the watermark has passed
    its end; plays that arrive later for it are dropped.
    """
    plays = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA, 2)).where(is_play() & F.col("ts").isNotNull())
    # Watermarks need an instant; counting from the epoch keeps its hours those of UTC in any session time zone.
    instants = plays.select(F.timestamp_millis(timestamp_to_epoch_ms(F.col("ts"))).alias("played")).withWatermark("played", max_late)
    hours = instants.groupBy(F.window("played", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))

    def merge(batch: DataFrame, commit_id: str) -> None:
        final = batch.select(epoch_ms_to_timestamp(F.unix_millis("hour.start")).alias("window_start"), "plays")
        _write_commit(wh, {"final_hourly_plays": final}, {"final_hourly_plays": "append"}, commit_id)

    run_to_end(hours, "final_hours", wh, checkpoint, merge)
    return wh.table("final_hourly_plays", "window_start timestamp_ntz, plays bigint")


def stream_active_users_per_day(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Distinct active users per day; a batch adds only (user, day) pairs not seen before."""
    staged = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA))
    user_days = staged.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", utc_date(F.col("ts")).alias("activity_date")
    )

    def merge(batch: DataFrame, commit_id: str) -> None:
        batch = batch.distinct()
        known = wh.table("user_days", "user_id int, activity_date date")
        fresh = not_stored(batch, known, ["user_id", "activity_date"], "activity_date")
        _write_commit(wh, {"user_days": fresh}, {"user_days": "append"}, commit_id)

    run_to_end(user_days, "active_users_per_day", wh, checkpoint, merge)
    days = wh.table("user_days", "user_id int, activity_date date")
    return days.groupBy("activity_date").agg(F.count(F.lit(1)).alias("users"))


def stream_top_songs(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, k: int = 10) -> DataFrame:
    """Running top-k reported (song, artist) pairs by play records.

    Only songs of a batch gain plays, so it adds up the counts of these and of the leaders
    so far. After `COUNT_PARTS` batches the stored counts become one row per song again.
    """
    staged = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA))
    plays = staged.where(is_play() & F.col("song").isNotNull()).select("song", "artist")
    schema = "song string, artist string, plays bigint"

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("song", "artist").agg(F.sum("plays").alias("plays"))

    def merge(batch: DataFrame, commit_id: str) -> None:
        counts = written(batch.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")), "song-counts")
        every = wh.table("song_play_counts", schema).unionByName(counts)
        before = wh.table("top_songs", schema)
        contenders = counts.unionByName(before).select("song", "artist").distinct()
        leaders = top_k(total(among(every, contenders) if before.count() >= k else every), k, by_count_then("plays", "song", "artist"))
        many = len(wh.parts("song_play_counts")) >= COUNT_PARTS
        _write_commit(
            wh, {"song_play_counts": total(every) if many else counts, "top_songs": leaders},
            {"song_play_counts": "overwrite" if many else "append", "top_songs": "overwrite"}, commit_id,
        )

    run_to_end(plays, "top_songs", wh, checkpoint, merge)
    return wh.table("top_songs", schema)


# ------------------------------------------------------------------ sessions and fact


def current_sessions(versions: DataFrame) -> DataFrame:
    """Sessions that no later version has built anew.

    A version holds all sessions of a user from the instant `since` on, so it replaces
    earlier ones that start at or after it.
    """
    later = Window.partitionBy("user_id").orderBy(F.desc("version")).rangeBetween(Window.unboundedPreceding, -1)
    redone = versions.withColumn("redone_from", F.min("since").over(later))
    return redone.where(F.col("redone_from").isNull() | (F.col("started") < F.col("redone_from"))).drop("redone_from")


def stream_user_sessions(
    spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, gap_minutes: int = 30
) -> DataFrame:
    """Inactivity-gap sessions per user, kept exact under late rows.

    A batch appends its new distinct records. For each user among them it builds sessions
    anew from the first one that the user's earliest new record can touch; earlier sessions
    and the records behind them are not read. Sessions are numbered when they are read.
    """
    staged = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA))
    records_schema = STAGING_EVENTS.schema
    sessions_schema = (
        "user_id int, started timestamp_ntz, ended timestamp_ntz, records bigint, plays bigint, "
        "since timestamp_ntz, version bigint"
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def merge(batch: DataFrame, commit_id: str) -> None:
        known = wh.table("session_records", records_schema)
        part = wh.write_part("session_records", unseen(batch, known, "ts"))
        fresh = wh.part_rows("session_records", [part], records_schema)
        first = fresh.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("ts").alias("first_new"))
        near = from_instant(wh.table("user_sessions", sessions_schema), "ended", first.agg(F.min("first_new") - gap))
        touched = current_sessions(near).join(first, "user_id").where(F.col("ended") >= F.col("first_new") - gap)
        opened = touched.groupBy("user_id").agg(F.min("started").alias("opened"))
        since = written(
            first.where(F.col("first_new").isNotNull()).join(opened, "user_id", "left")
            .select("user_id", F.least("opened", "first_new").alias("since")),
            "sessions-since",
        )
        records = from_instant(known, "ts", since.agg(F.min("since"))).unionByName(fresh)
        rebuilt = sessions_by_gap(records.join(since, "user_id").where(F.col("ts") >= F.col("since")), gap_minutes)
        version = F.lit(wh.next_seq()).cast("bigint").alias("version")
        sessions = rebuilt.drop("session_no").join(since, "user_id").select("*", version)
        wh.commit({"session_records": part, "user_sessions": wh.write_part("user_sessions", sessions)}, "append", commit_id)

    run_to_end(staged, "user_sessions", wh, checkpoint, merge)
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("started")).alias("session_no")
    return current_sessions(wh.table("user_sessions", sessions_schema)).select(
        "user_id", number, "started", "ended", "records", "plays"
    )


def stream_fact_upsert(
    spark: SparkSession, landing: str, songs: DataFrame, wh: Warehouse, checkpoint: str
) -> DataFrame:
    """Merge each batch of plays into fact_songplays: only absent tuples are added, with new ids."""
    staged = stage_events(read_landing(spark, landing, RAW_LOG_SCHEMA))

    def merge(batch: DataFrame, commit_id: str) -> None:
        all_fact = wh.table("fact_songplays", FACT_SONGPLAYS.schema)
        candidates = written(fact_candidates(batch, songs), "fact-candidates")
        valid, rejects = split_required(candidates, FACT_SONGPLAYS.required)
        novel = not_stored(valid, all_fact, FACT_TUPLE, "start_time")
        max_id = all_fact.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
        known_rejects = wh.table("fact_rejects", rejects.schema)
        _write_commit(
            wh,
            {
                "fact_songplays": with_next_id(novel, "songplay_id", max_id),
                "fact_rejects": not_stored(rejects, known_rejects, FACT_TUPLE, "start_time"),
            },
            {"fact_songplays": "append", "fact_rejects": "append"},
            commit_id,
        )

    run_to_end(staged, "fact_upsert", wh, checkpoint, merge)
    return wh.table("fact_songplays", FACT_SONGPLAYS.schema)


def stream_text_to_star(
    spark: SparkSession, lines_landing: str, files_landing: str, jsonpaths: DataFrame, wh: Warehouse, checkpoint: str
) -> DataFrame:
    """Keep all warehouse tables current while raw log lines and catalog files arrive as JSON text.

    A call loads everything that has arrived in either folder since the last one, in any order:
    a play whose song is still missing is loaded when the song arrives. Text that cannot load
    is kept with its reason. Returns the rows that each table now holds.
    """

    def merge_lines(batch: DataFrame, commit_id: str) -> None:
        parsed = parse_log_lines(batch, jsonpaths)
        add_events(wh, parsed.accepted.drop("file_path", "line_no"), {"rejected_log_lines": parsed.rejected}, commit_id)

    def merge_files(batch: DataFrame, commit_id: str) -> None:
        parsed = parse_song_files(batch)
        add_songs(wh, parsed.accepted.drop("file_path"), {"rejected_song_files": parsed.rejected}, commit_id)

    run_to_end(read_landing(spark, lines_landing, RAW_LINES_SCHEMA), "star_lines", wh, f"{checkpoint}/lines", merge_lines)
    run_to_end(read_landing(spark, files_landing, RAW_FILES_SCHEMA), "star_files", wh, f"{checkpoint}/files", merge_files)
    return wh.row_counts([*[spec.name for spec in WAREHOUSE_TABLES], "rejected_log_lines", "rejected_song_files"])
