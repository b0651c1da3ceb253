"""Load jobs: stage the raw inputs, build the star schema and keep it current.

`run_etl` is the entry point. It writes both staging tables, reads them back
(so the JSON-derived staging work is done once, not once per star table),
builds the five star tables and commits them together. All required-column
checks run while the star tables are built and before their commit, so a
failing check leaves the visible tables unchanged, and a second run replaces
the tables instead of appending to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.text import was_blanked, was_cut
from tunestar.functions.time import timestamp_to_epoch_ms
from tunestar.operators.keys import repeated_keys, split_required, with_surrogate_id
from tunestar.operators.sequence import with_previous
from tunestar.plans.snapshot import loaded_warehouse, star_from_inputs
from tunestar.plans.snapshot import staged_events as loaded_events
from tunestar.plans.star import build_star, load_staging, load_star, stored_fact_candidates
from tunestar.sources.inputs import read_input, staged_events, staged_songs
from tunestar.sources.staging import (
    STAGED_EVENT_SQL_EXPRS,
    STAGING_CTES_SQL,
    stage_events,
    stage_songs,
    staged_event_exprs,
)
from tunestar.sources.warehouse import Warehouse
from tunestar.spec import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    LOG_KEYS,
    SPECS,
    STAGING_EVENTS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)

TABLE_NAMES = [s.name for s in WAREHOUSE_TABLES]


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, root) if root else Warehouse.fresh(spark, purpose)


def run_etl_into(wh: Warehouse, play_log: DataFrame, song_catalog: DataFrame, on_violation: str = "reject") -> DataFrame:
    load_staging(wh, play_log, song_catalog)
    load_star(wh, on_violation)
    return wh.row_counts(TABLE_NAMES)


def run_etl(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Stage both inputs, rebuild the five star tables and report all seven row counts."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    return run_etl_into(wh, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))


def row_count_report(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Row counts of the seven warehouse tables after a load of the inputs."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    if not wh.exists("fact_songplays"):
        run_etl_into(wh, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))
    return wh.row_counts(TABLE_NAMES)


def restart_etl_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "star_part") -> DataFrame:
    """Start the ETL again after a run that stopped part-way; report the seven row counts.

    The stopped run completes `stop_after` ('nothing', 'staging' or 'star_part':
    staging committed and the fact written but not committed). The restarted run
    redoes every step, so the warehouse ends as after one clean run.
    """
    wh = Warehouse.fresh(spark, "restart")
    play_log, songs = read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog")
    if stop_after in ("staging", "star_part"):
        load_staging(wh, play_log, songs)
    if stop_after == "star_part":
        candidates = stored_fact_candidates(
            wh.table("staging_events", STAGING_EVENTS.schema), wh.table("staging_songs", SPECS["staging_songs"].schema)
        )
        wh.write_part("fact_songplays", with_surrogate_id(split_required(candidates, SPECS["fact_songplays"].required)[0], "songplay_id"))
    return run_etl_into(wh, play_log, songs)


def _load_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one table from the inputs, write it to a fresh warehouse and read it back."""
    wh = Warehouse.fresh(spark, name)
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    if name == "staging_events":
        wh.save({name: events})
    elif name == "staging_songs":
        wh.save({name: songs})
    else:
        star = build_star(events, songs)
        if name in ("fact_songplays", "fact_rejects"):
            wh.save({"fact_songplays": star.fact, "fact_rejects": star.rejects})
        else:
            wh.save({name: star.tables()[name]})
    return wh.table(name)


def stage_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log staged into the written staging_events table."""
    return _load_one(spark, data_dir, "staging_events")


def stage_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog staged into the written staging_songs table."""
    return _load_one(spark, data_dir, "staging_songs")


def load_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """fact_songplays as written; its rejects are written beside it, apart."""
    return _load_one(spark, data_dir, "fact_songplays")


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact candidate tuples refused for a NULL required column, as written beside the fact."""
    return _load_one(spark, data_dir, "fact_rejects")


def dimension_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the dimension loads refused, counted per table, key and NULL required columns.

    The refused rows themselves are stored beside their tables by the load.
    """
    wh = loaded_warehouse(spark, data_dir)
    counts = [
        wh.table(f"{spec.name}_rejects", spec.refused_schema)
        .groupBy(F.col(spec.key).cast("string").alias("key_value"), "failed")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.name).alias("table_name"), "key_value", "failed", "rows")
        for spec in (DIM_USERS, DIM_SONGS, DIM_ARTISTS)
    ]
    return reduce(DataFrame.unionByName, counts)


def load_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "dim_users")


def load_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "dim_songs")


def load_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "dim_artists")


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_one(spark, data_dir, "dim_time")


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared keys held by two or more rows of the star tables built by the load rules."""
    star = star_from_inputs(spark, data_dir)
    tables = star.tables()
    out = None
    for spec in STAR_TABLES:
        df = tables[spec.name]
        found = repeated_keys(df, spec.key, spec.name)
        # The text of a time without zone does not follow the session's zone; it gets its milliseconds.
        text = F.col("key_value").cast("string")
        if spec.key == "start_time":
            text = F.rpad(F.when(F.length(text) > 19, text).otherwise(F.concat(text, F.lit("."))), 23, "0")
        found = found.withColumn("key_value", text)
        out = found if out is None else out.unionByName(found)
    return out


def write_partitioned_fact(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write fact_songplays partitioned by year and month of the play; report rows per partition."""
    wh = _warehouse(spark, warehouse_root, "partitioned")
    fact = star_from_inputs(spark, data_dir).fact
    with_parts = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    # Rebalancing splits a large month over several tasks and files.
    part = wh.write_part("fact_songplays", with_parts.hint("rebalance", "year", "month"), partition_by=("year", "month"))
    wh.commit({"fact_songplays": part}, "overwrite")
    return wh.table("fact_songplays").groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def compact_song_files(
    spark: SparkSession, data_dir: str, target_file_bytes: int = 1 << 30, warehouse_root: str | None = None
) -> DataFrame:
    """Stage the one-record-per-file catalog into a table of few large files.

    The number of output files is the staged text volume divided by
    `target_file_bytes` (at least one), measured with a distributed sum; with
    Parquet compression each file then holds well over 64 MB.
    """
    wh = _warehouse(spark, warehouse_root, "compact")
    staged = staged_songs(spark, data_dir, keep=("file_name",))
    raw_bytes = staged.agg(
        F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in staged.columns), F.lit(0)))
    ).first()[0] or 0
    files = max(1, int(raw_bytes // target_file_bytes))
    wh.save({"staging_songs": staged.repartition(files, "file_name")})
    return wh.table("staging_songs")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per staging_events column: rows, nulls, blanked, truncated, max bytes and distinct values.

    The wide row is unpivoted into (column_name, value) so every statistic,
    distinct counts included, is one grouped aggregation over 18 groups with
    partial aggregation, instead of 18 separate distinct aggregations.
    """
    source = {col: key for key, col in LOG_KEYS.items()}
    widths = STAGING_EVENTS.widths
    typed = staged_event_exprs(raw)
    rows = []
    for name in STAGING_EVENTS.columns:
        text = F.col(source[name]).cast("string")
        value = typed[name]
        if name in widths:
            blanked, cut, size = was_blanked(text), was_cut(text, widths[name]), F.octet_length(value)
        else:
            blanked = was_blanked(text) if name == "user_id" else F.lit(False)
            cut, size = F.lit(False), F.lit(None).cast("int")
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"), value.cast("string").alias("value"),
                blanked.alias("blanked"), cut.alias("truncated"), size.alias("bytes"),
            )
        )
    long = raw.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("nulls"),
        F.count(F.when(F.col("blanked"), F.lit(1))).alias("blanked"),
        F.count(F.when(F.col("truncated"), F.lit(1))).alias("truncated"),
        F.max("bytes").cast("int").alias("max_bytes"),
        F.countDistinct("value").alias("distinct_values"),
    )
    return stats.select("column_name", "rows", "nulls", "blanked", "truncated", "max_bytes", "distinct_values")


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load profile of staging_events, written beside the staging table."""
    wh = Warehouse.fresh(spark, "profile")
    raw = read_input(spark, data_dir, "play_log")
    wh.save({"staging_events": stage_events(raw), "staging_events_profile": profile_columns(raw)})
    return wh.table("staging_events_profile")


# ---------------------------------------------------------------- keyed upserts


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def user_state(events: DataFrame) -> DataFrame:
    """Per user: the best record (latest, then highest item, then smallest values) and first/last seen.

    "Best" is the minimum of one sortable struct, and first/last seen are a
    min and a max, so states of any batches combine with the same reduction.
    """
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    attrs = ["first_name", "last_name", "gender", "level", "location", "user_agent"]
    neg_ts = -timestamp_to_epoch_ms(F.col("ts"))
    neg_item = F.coalesce(-F.col("item_in_session").cast("long"), F.lit(2**62))
    key = F.struct(
        neg_ts.alias("k1"), neg_item.alias("k2"),
        *[x.alias(f"k_{a}_{i}") for a in attrs for i, x in enumerate(_asc_nulls_last(F.col(a)))],
        *[F.col(a).alias(a) for a in attrs],
    )
    return e.groupBy("user_id").agg(
        F.min(key).alias("best"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )


def merge_user_states(current: DataFrame, batch: DataFrame) -> DataFrame:
    both = current.unionByName(batch)
    return both.groupBy("user_id").agg(
        F.min("best").alias("best"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def users_current_view(state: DataFrame) -> DataFrame:
    attrs = ["first_name", "last_name", "gender", "level", "location", "user_agent"]
    return state.select("user_id", *[F.col(f"best.{a}").alias(a) for a in attrs], "first_seen", "last_seen")


def upsert_dim_users_current(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """One current row per user, merged from the log into a table keyed by user id.

    The log is merged in `batches` slices of its files; any split gives the same table.
    """
    wh = Warehouse.fresh(spark, "users_current")
    raw = read_input(spark, data_dir, "play_log")
    slot = F.abs(F.hash("file_name")) % F.lit(batches)
    for i in range(batches):
        batch = user_state(stage_events(raw.where(slot == i)))
        state = merge_user_states(wh.table("users_state"), batch) if wh.exists("users_state") else batch
        wh.save({"users_state": state})
    return users_current_view(wh.table("users_state"))


def artist_variant_counts(songs: DataFrame) -> DataFrame:
    """Staged rows per (artist_id, name, location, latitude, longitude); NULLs group together."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def merge_artist_variants(current: DataFrame, batch: DataFrame) -> DataFrame:
    return current.unionByName(batch).groupBy(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).agg(F.sum("rows").alias("rows"))


def artists_current_view(variants: DataFrame) -> DataFrame:
    """Per artist the most complete variant, then the most frequent, then the smallest."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in ("artist_location", "artist_latitude", "artist_longitude"))
    key = F.struct(
        (-filled).alias("k1"), (-F.col("rows")).alias("k2"),
        *[x.alias(f"k_{c}_{i}") for c in ("artist_name", "artist_location", "artist_latitude", "artist_longitude")
          for i, x in enumerate(_asc_nulls_last(F.col(c)))],
        F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )
    chosen = variants.groupBy("artist_id").agg(F.min(key).alias("v"), F.sum("rows").alias("song_rows"))
    return chosen.select(
        "artist_id", F.col("v.name").alias("name"), F.col("v.location").alias("location"),
        F.col("v.latitude").alias("latitude"), F.col("v.longitude").alias("longitude"), "song_rows",
    )


def upsert_dim_artists_current(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """One row per artist id, merged from the catalog in `batches` slices into a keyed table."""
    wh = Warehouse.fresh(spark, "artists_current")
    raw = read_input(spark, data_dir, "song_catalog")
    slot = F.abs(F.hash("file_name")) % F.lit(batches)
    for i in range(batches):
        batch = artist_variant_counts(stage_songs(raw.where(slot == i)))
        state = merge_artist_variants(wh.table("artist_variants"), batch) if wh.exists("artist_variants") else batch
        wh.save({"artist_variants": state})
    return artists_current_view(wh.table("artist_variants"))


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing user dimension: one row per user and run of an unchanged level, written."""
    ev = loaded_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    ).select("user_id", "ts", "item_in_session", "level").distinct()
    seq = with_previous(ev, key="user_id", ts="ts", values=["level"], tiebreak=["item_in_session", "level"])
    starts = seq.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    # Period starts are few (one per level change), so ordering them per user is cheap.
    w = Window.partitionBy("user_id").orderBy(F.col("ts"), F.col("item_in_session").asc_nulls_first(), "level")
    periods = starts.select(
        "user_id", "level", F.col("ts").alias("valid_from"), F.lead("ts").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    wh = Warehouse.fresh(spark, "users_history")
    wh.save({"dim_users_history": periods})
    return wh.table("dim_users_history")


# Reports on the star schema also read its written tables.
_STAR_SQL = "WITH " + STAGING_CTES_SQL

# Row counts of the seven warehouse tables after a load, in DuckDB SQL.
ROW_COUNT_REPORT_SQL = _STAR_SQL + """
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
UNION ALL SELECT 'fact_songplays', count(*) FROM fact_songplays
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_songs', count(*) FROM dim_songs
UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
UNION ALL SELECT 'dim_time', count(*) FROM dim_time"""

# Declared star keys held by several rows, in DuckDB SQL (surrogate ids never repeat).
PRIMARY_KEY_AUDIT_SQL = _STAR_SQL + """
SELECT 'dim_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows FROM dim_users
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_songs', song_id, count(*) FROM dim_songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_artists', artist_id, count(*) FROM dim_artists GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM dim_time
  GROUP BY 2 HAVING count(*) > 1"""

# Dimension rows without a required column, in DuckDB SQL.
DIMENSION_REJECTS_SQL = _STAR_SQL + """,
u AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events
      WHERE page = 'NextSong' AND user_id IS NOT NULL),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM staging_songs
      WHERE artist_id IS NOT NULL)
SELECT 'dim_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, ['first_name'] AS failed, count(*) AS rows
FROM u WHERE first_name IS NULL GROUP BY 2
UNION ALL SELECT 'dim_songs', song_id, CASE WHEN title IS NOT NULL THEN ['artist_id'] WHEN artist_id IS NOT NULL THEN ['title']
  ELSE ['title', 'artist_id'] END AS failed, count(*) FROM s WHERE title IS NULL OR artist_id IS NULL GROUP BY 2, 3
UNION ALL SELECT 'dim_artists', artist_id, ['name'], count(*) FROM a WHERE artist_name IS NULL GROUP BY 2"""

# Periods of unchanged level per user, in DuckDB SQL.
DIM_USERS_HISTORY_SQL = "WITH " + STAGING_CTES_SQL + """,
r AS (SELECT DISTINCT user_id, ts, item_in_session, level FROM staging_events
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
q AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_in_session NULLS FIRST, level) AS prev FROM r),
s AS (SELECT * FROM q WHERE prev IS NULL OR prev <> level),
p AS (SELECT user_id, level, ts AS valid_from,
             lead(ts) OVER (PARTITION BY user_id ORDER BY ts, item_in_session NULLS FIRST, level) AS valid_to FROM s)
SELECT user_id, level, valid_from, valid_to, valid_to IS NULL AS is_current FROM p"""

# One current row per user (latest record wins), in DuckDB SQL.
UPSERT_DIM_USERS_CURRENT_SQL = "WITH " + STAGING_CTES_SQL + """,
r AS (SELECT * FROM staging_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_in_session DESC NULLS LAST,
        first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, level NULLS LAST, location NULLS LAST,
        user_agent NULLS LAST) AS rn FROM r),
s AS (SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen FROM r GROUP BY 1)
SELECT b.user_id, first_name, last_name, gender, level, location, user_agent, first_seen, last_seen
FROM b JOIN s USING (user_id) WHERE rn = 1"""

# One row per artist from its most complete, most frequent variant, in DuckDB SQL.
UPSERT_DIM_ARTISTS_CURRENT_SQL = "WITH " + STAGING_CTES_SQL + """,
v AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
      FROM staging_songs WHERE artist_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY
        (CAST(artist_location IS NOT NULL AS INT) + CAST(artist_latitude IS NOT NULL AS INT)
         + CAST(artist_longitude IS NOT NULL AS INT)) DESC, n DESC, artist_name NULLS LAST,
        artist_location NULLS LAST, artist_latitude NULLS LAST, artist_longitude NULLS LAST) AS rn FROM v),
t AS (SELECT artist_id, sum(n) AS song_rows FROM v GROUP BY 1)
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude, CAST(song_rows AS BIGINT) AS song_rows
FROM c JOIN t USING (artist_id) WHERE rn = 1"""

# The staged catalog with each record's file name, in DuckDB SQL.
COMPACT_SONG_FILES_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT file_name, * EXCLUDE (file_name) FROM staging_songs"""

# Fact rows per (year, month) partition, in DuckDB SQL.
WRITE_PARTITIONED_FACT_SQL = _STAR_SQL + """
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS rows
FROM fact_songplays GROUP BY 1, 2"""


def _profile_sql() -> str:
    source = {col: key for key, col in LOG_KEYS.items()}
    pairs = ", ".join(
        f"{source[n]} AS r_{n}, {STAGED_EVENT_SQL_EXPRS[n]} AS s_{n}" for n in STAGING_EVENTS.columns
    )
    parts = []
    for name in STAGING_EVENTS.columns:
        raw, staged, width = f"r_{name}", f"s_{name}", STAGING_EVENTS.widths.get(name)
        blank = f"({raw} IS NOT NULL AND regexp_full_match(CAST({raw} AS VARCHAR), '\\s*'))"
        if width:
            blanked, cut, size = blank, f"({raw} IS NOT NULL AND NOT {blank} AND strlen({raw}) > {width})", \
                f"max(strlen({staged}))"
        else:
            blanked = blank if name == "user_id" else "false"
            cut, size = "false", "NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {staged} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {blanked}) AS blanked, count(*) FILTER (WHERE {cut}) AS truncated, "
            f"CAST({size} AS INTEGER) AS max_bytes, count(DISTINCT {staged}) AS distinct_values FROM paired"
        )
    return f"WITH paired AS (SELECT {pairs} FROM play_log)\n" + "\nUNION ALL\n".join(parts)


# Per-column load profile of staging_events, in DuckDB SQL.
PROFILE_STAGING_COLUMNS_SQL = _profile_sql()


def schema_report_of(wh: Warehouse) -> DataFrame:
    """(table_name, column_name, data_type) of the seven tables as stored, ordered by table name.

    The listing is read from the stored Parquet files; a table that was never
    written is listed as declared.
    """
    rows = [
        (spec.name, field.name, field.dataType.simpleString(), i)
        for spec in WAREHOUSE_TABLES
        for i, field in enumerate((wh.table(spec.name).schema if wh.exists(spec.name) else spec.schema).fields)
    ]
    listing = wh.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, pos int")
    return listing.orderBy("table_name", "pos").drop("pos")


def schema_report(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Column names and types of the seven warehouse tables after a load of the inputs."""
    wh = _warehouse(spark, warehouse_root, "warehouse")
    if not wh.exists("fact_songplays"):
        run_etl_into(wh, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))
    return schema_report_of(wh)
