"""Keeping a loaded warehouse current: new log and catalog files, erased users, emptied tables.

Every job ends with the rows that a full load of the changed inputs would give, while rows
that stay keep their ids. It writes first and makes everything visible in one commit, so a
stopped job changes nothing. Where rows must go, only the parts that hold them are written
again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.keys import split_required, with_next_id
from tunestar.operators.merge import among, not_stored, within_range
from tunestar.plans.catalog import file_date
from tunestar.plans.etl import TABLE_NAMES, run_etl_into
from tunestar.plans.star import (
    FACT_TUPLE,
    artist_rows,
    catalog_lookup,
    dim_time,
    fact_candidates,
    plays,
    song_rows,
    user_rows,
)
from tunestar.sources.inputs import read_input, staged_events_with_raw_page
from tunestar.sources.staging import stage_events, stage_songs
from tunestar.sources.warehouse import Warehouse, written
from tunestar.spec import DIM_ARTISTS, DIM_SONGS, DIM_TIME, DIM_USERS, FACT_SONGPLAYS, SPECS, STAGING_EVENTS, STAGING_SONGS, TableSpec

#: What a play brings to its fact tuple; the catalog adds the rest.
PLAY_COLUMNS = [c for c in FACT_TUPLE if c not in ("song_id", "artist_id")]

#: Tables that are kept beside another one and emptied with it.
BESIDE = {
    "staging_events": ["loaded_files"], "staging_songs": ["loaded_catalog_files"], "fact_songplays": ["fact_rejects"],
    "dim_users": ["dim_users_rejects"], "dim_songs": ["dim_songs_rejects"], "dim_artists": ["dim_artists_rejects"],
}


def _new_dimension_rows(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> dict[str, DataFrame]:
    """Rows that a dimension and its rejects lack."""
    valid, rejects = split_required(rows, spec.required)
    stored = wh.table(spec.name, spec.schema), wh.table(f"{spec.name}_rejects", rejects.schema)
    return {
        spec.name: not_stored(valid, stored[0], spec.columns),
        f"{spec.name}_rejects": not_stored(rejects, stored[1], spec.columns),
    }


def _new_fact_rows(wh: Warehouse, valid: DataFrame) -> DataFrame:
    """Fact tuples that the fact lacks, with the ids that follow its highest one."""
    fact = wh.table("fact_songplays", FACT_SONGPLAYS.schema)
    highest = fact.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
    return with_next_id(not_stored(valid, fact, FACT_TUPLE, "start_time"), "songplay_id", highest)


def add_events(
    wh: Warehouse, events: DataFrame, beside: dict[str, DataFrame] | None = None, commit_id: str | None = None
) -> DataFrame:
    """Append staged log records and what follows from them; returns the fact rows added.

    `beside` holds rows for further tables that belong to the same commit.
    """
    events = written(events, "new-events")
    candidates = written(fact_candidates(events, wh.table("staging_songs", STAGING_SONGS.schema)), "fact-candidates")
    valid, rejects = split_required(candidates, FACT_SONGPLAYS.required)
    known_rejects = wh.table("fact_rejects", rejects.schema)
    added = {
        "staging_events": events,
        "fact_songplays": _new_fact_rows(wh, valid),
        "fact_rejects": not_stored(rejects, known_rejects, FACT_TUPLE, "start_time"),
        "dim_time": not_stored(dim_time(events), wh.table("dim_time", DIM_TIME.schema), ["start_time"], "start_time"),
        **_new_dimension_rows(wh, DIM_USERS, user_rows(events)),
        **(beside or {}),
    }
    parts = {name: wh.write_part(name, rows) for name, rows in added.items()}
    wh.commit(parts, "append", commit_id)
    return wh.part_rows("fact_songplays", [parts["fact_songplays"]], FACT_SONGPLAYS.schema)


def add_songs(
    wh: Warehouse, songs: DataFrame, beside: dict[str, DataFrame] | None = None, commit_id: str | None = None
) -> DataFrame:
    """Append staged catalog records, and load the earlier plays that only now find their song.

    Only plays of titles that the catalog lacked are looked up again. Several plays can
    stand behind one rejected tuple, so all plays behind the tuples concerned are looked up,
    and the tuple stays as long as one of them finds no song. Returns the fact rows added.
    """
    songs = written(songs, "new-songs")
    known, events = wh.table("staging_songs", STAGING_SONGS.schema), wh.table("staging_events", STAGING_EVENTS.schema)
    # Stored, so that Spark knows how few they are and need not move all plays to meet them.
    fresh = written(not_stored(catalog_lookup(songs), catalog_lookup(known), ["title", "artist_name", "song_id", "artist_id"]), "new-titles")
    found = plays(events).join(fresh, (F.col("song") == fresh["title"]) & (F.col("artist") == fresh["artist_name"]), "left_semi")
    concerned = written(found.withColumnRenamed("ts", "start_time").select(*PLAY_COLUMNS).distinct(), "plays-with-new-songs")
    behind = concerned.withColumnRenamed("start_time", "ts")
    again = among(within_range(plays(events), behind, "ts"), behind)
    candidates = written(fact_candidates(again, known.unionByName(songs)), "fact-candidates")
    valid, rejects = split_required(candidates, FACT_SONGPLAYS.required)
    replaced = wh.parts_holding("fact_rejects", concerned)
    kept = among(wh.part_rows("fact_rejects", replaced, rejects.schema), concerned, "left_anti")
    added = {
        "staging_songs": songs,
        "fact_songplays": _new_fact_rows(wh, valid),
        "fact_rejects": kept.unionByName(rejects),
        **_new_dimension_rows(wh, DIM_SONGS, song_rows(songs)),
        **_new_dimension_rows(wh, DIM_ARTISTS, artist_rows(songs)),
        **(beside or {}),
    }
    parts = {name: wh.write_part(name, rows) for name, rows in added.items()}
    wh.commit(parts, "append", commit_id, removed={"fact_rejects": replaced})
    return wh.part_rows("fact_songplays", [parts["fact_songplays"]], FACT_SONGPLAYS.schema)


def _unloaded(wh: Warehouse, rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows of files that `table` doesn't list, the names of these files)."""
    fresh = rows.join(wh.table(table, "file_name string"), "file_name", "left_anti")
    return fresh, fresh.select("file_name").distinct()


def append_log_rows(wh: Warehouse, new_log: DataFrame) -> DataFrame:
    """Add the log rows of files not loaded before; returns the fact rows this load added."""
    fresh, files = _unloaded(wh, new_log, "loaded_files")
    return add_events(wh, stage_events(fresh), {"loaded_files": files})


def append_catalog_rows(wh: Warehouse, new_catalog: DataFrame) -> DataFrame:
    """Add the catalog rows of files not loaded before; returns the fact rows this load added."""
    fresh, files = _unloaded(wh, new_catalog, "loaded_catalog_files")
    if fresh.isEmpty():
        return wh.table("fact_songplays", FACT_SONGPLAYS.schema).limit(0)
    return add_songs(wh, stage_songs(fresh), {"loaded_catalog_files": files})


def append_new_log_day(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Load one day of log files into a warehouse holding all earlier days; returns the added fact rows.

    `day` (yyyy-MM-dd) is matched against the date in the file name; by default
    it is the latest file date of the log.
    """
    log = read_input(spark, data_dir, "play_log")
    fd = file_date(F.col("file_name"))
    if day is None:
        day = str(log.agg(F.max(fd)).first()[0])
    wh = Warehouse.fresh(spark, "incremental")
    earlier = log.where(fd < F.lit(day).cast("date"))
    run_etl_into(wh, earlier, read_input(spark, data_dir, "song_catalog"))
    wh.save({"loaded_files": earlier.select("file_name").distinct()}, "overwrite")
    return append_log_rows(wh, log.where(fd == F.lit(day).cast("date")))


def load_new_catalog_files(
    spark: SparkSession, data_dir: str, prefix: str = "song_data/A/", warehouse_root: str | None = None
) -> DataFrame:
    """Load the catalog files below `prefix` into a warehouse holding all others; returns the added fact rows.

    A warehouse under `warehouse_root` that is loaded already is taken as it is.
    """
    catalog = read_input(spark, data_dir, "song_catalog")
    arriving = F.col("file_name").startswith(F.lit(prefix))
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "new-catalog-files")
    if not wh.exists("fact_songplays"):
        run_etl_into(wh, read_input(spark, data_dir, "play_log"), catalog.where(~arriving))
        wh.save({"loaded_catalog_files": catalog.where(~arriving).select("file_name").distinct()})
    return append_catalog_rows(wh, catalog.where(arriving))


# ------------------------------------------------------------------ erasing


def erase_users(wh: Warehouse, users: DataFrame) -> None:
    """Remove everything stored about the ids in the column `user_id` of `users`.

    An instant leaves dim_time only when nobody else played then. Records without a user
    id stay, and so does the catalog. Users that the warehouse doesn't know change nothing.
    """
    users = written(users.where(F.col("user_id").isNotNull()).select(F.col("user_id").cast("int").alias("user_id")).distinct(), "erased-users")
    played = plays(wh.table("staging_events", STAGING_EVENTS.schema)).select(F.col("ts").alias("start_time"), "user_id")
    instants = written(played.join(users, "user_id", "left_semi").select("start_time").distinct(), "erased-instants")
    others = within_range(played, instants, "start_time").join(users, "user_id", "left_anti")
    silent = written(instants.join(others, "start_time", "left_anti"), "silent-instants")
    gone = {name: users for name in ("staging_events", "fact_songplays", "dim_users", "fact_rejects", "dim_users_rejects")}
    parts, removed = {}, {}
    for name, keys in {**gone, "dim_time": silent}.items():
        if held := wh.parts_holding(name, keys):
            rows = wh.part_rows(name, held, wh.table(name).schema)
            parts[name], removed[name] = wh.write_part(name, rows.join(keys, keys.columns, "left_anti").select(rows.columns)), held
    if parts:
        wh.commit(parts, "append", removed=removed)


def _before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def erase_user_data(
    spark: SparkSession, data_dir: str, user_ids: Iterable[int] | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Erase users from a loaded warehouse, by default all who cancelled; rows of each table before and after.

    Cancelling shows in the page as logged, which staging cuts. A warehouse under
    `warehouse_root` that is loaded already is taken as it is.
    """
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "erase-users")
    if not wh.exists("fact_songplays"):
        run_etl_into(wh, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))
    if user_ids is None:
        users = staged_events_with_raw_page(spark, data_dir).where("raw_page = 'Cancel Confirmed'").select("user_id")
    else:
        users = spark.createDataFrame([(user,) for user in user_ids], "user_id int")
    before = wh.row_counts(TABLE_NAMES)
    erase_users(wh, users)
    return _before_and_after(before, wh.row_counts(TABLE_NAMES))


# ------------------------------------------------------------------ single tables


def drop_tables(wh: Warehouse, names: Sequence[str] = tuple(TABLE_NAMES)) -> None:
    """Drop tables and what is kept beside them; a table that doesn't exist is no error."""
    every = [table for name in names for table in (name, *BESIDE.get(name, []))]
    if found := {name: wh.parts(name) for name in every if wh.exists(name)}:
        wh.commit({}, removed=found)


def create_tables(wh: Warehouse, names: Sequence[str] = tuple(TABLE_NAMES)) -> None:
    """Create tables without rows; one that exists stays as it is."""
    if missing := [name for name in names if not wh.exists(name)]:
        wh.save({name: wh.spark.createDataFrame([], SPECS[name].schema) for name in missing})


def reset_warehouse(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(TABLE_NAMES), warehouse_root: str | None = None
) -> DataFrame:
    """Drop tables of a loaded warehouse and create them again; rows before and after and columns of each table."""
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "reset")
    if not wh.exists("fact_songplays"):
        run_etl_into(wh, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))
    before = wh.row_counts(TABLE_NAMES)
    drop_tables(wh, names)
    create_tables(wh, names)
    columns = spark.createDataFrame([(name, wh.table(name).columns) for name in TABLE_NAMES], "table_name string, column_names array<string>")
    return _before_and_after(before, wh.row_counts(TABLE_NAMES)).join(columns, "table_name")
