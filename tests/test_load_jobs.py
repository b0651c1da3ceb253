"""Load jobs: staging and star tables against DuckDB, plus rerun, restart and incremental behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_with_star, rows_of
from tunestar.plans import etl, upkeep
from tunestar.sources.staging import STAGE_EVENTS_SQL, STAGE_SONGS_SQL
from tunestar.sources.warehouse import Warehouse
from tunestar.spec import STAGING_SONGS
from tunestar.streaming.jobs import RAW_LOG_SCHEMA

CASES = [
    (etl.stage_events_job, STAGE_EVENTS_SQL),
    (etl.stage_songs_job, STAGE_SONGS_SQL),
    (etl.row_count_report, etl.ROW_COUNT_REPORT_SQL),
    (etl.primary_key_audit, etl.PRIMARY_KEY_AUDIT_SQL),
    (etl.dim_users_history, etl.DIM_USERS_HISTORY_SQL),
    (etl.upsert_dim_users_current, etl.UPSERT_DIM_USERS_CURRENT_SQL),
    (etl.upsert_dim_artists_current, etl.UPSERT_DIM_ARTISTS_CURRENT_SQL),
    (etl.compact_song_files, etl.COMPACT_SONG_FILES_SQL),
    (etl.write_partitioned_fact, etl.WRITE_PARTITIONED_FACT_SQL),
    (etl.profile_staging_columns, etl.PROFILE_STAGING_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_load_matches_sql(spark, data_root, dataset, job, sql):
    data_dir = f"{data_root}/{dataset}"
    assert_same(job(spark, data_dir), duck_with_star(spark, data_dir), sql)


def _fact_without_ids(df):
    return rows_of(df.drop("songplay_id"))


def test_fail_mode_stops_on_a_dimension_without_name(spark):
    # Made-up rows: the play matches the catalog, but its user has no first name.
    event = {"page": "NextSong", "ts": 1, "userId": "1", "song": "S", "artist": "A", "level": "free", "file_name": "f"}
    log = spark.createDataFrame([tuple(event.get(f.name) for f in RAW_LOG_SCHEMA)], RAW_LOG_SCHEMA)
    song = {"song_id": "SO", "title": "S", "artist_id": "AR", "artist_name": "A", "file_name": "g"}
    kinds = {"num_songs": "int", "year": "int", "duration": "double", "artist_latitude": "double", "artist_longitude": "double"}
    names = ["file_name", *STAGING_SONGS.columns]
    songs = spark.createDataFrame([tuple(song.get(n) for n in names)], ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names))
    wh = Warehouse.fresh(spark, "test-required")
    with pytest.raises(ValueError, match="dim_users_rejects"):
        etl.run_etl_into(wh, log, songs, on_violation="fail")
    assert not wh.exists("dim_songs")
    etl.run_etl_into(wh, log, songs)
    assert wh.table("dim_users_rejects").count() == 1 and wh.table("fact_songplays").count() == 1


def test_rerun_replaces_and_restart_recovers(spark, sf001):
    wh = Warehouse.fresh(spark, "test-rerun")
    first = rows_of(etl.run_etl(spark, sf001, wh.root))
    second = rows_of(etl.run_etl(spark, sf001, wh.root))
    assert first == second
    for stop in ("nothing", "staging", "star_part"):
        assert rows_of(etl.restart_etl_after_stop(spark, sf001, stop)) == first
    ids = wh.table("fact_songplays").agg(F.count("songplay_id"), F.countDistinct("songplay_id")).first()
    assert ids[0] == ids[1]


def test_failed_check_leaves_star_tables(spark, sf001):
    wh = Warehouse.fresh(spark, "test-fail")
    log, songs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("play_log", "song_catalog"))
    etl.run_etl_into(wh, log, songs)
    before = wh.table("fact_songplays").count()
    with pytest.raises(Exception):
        etl.run_etl_into(wh, log.limit(1000), songs, on_violation="fail")
    assert wh.table("fact_songplays").count() == before


def test_append_day_adds_only_new_tuples(spark, sf001):
    log = spark.read.parquet(f"{sf001}/play_log.parquet")
    day = "2025-01-15"
    added = upkeep.append_new_log_day(spark, sf001, day)
    n_added = added.count()
    full = etl.load_fact_songplays(spark, sf001)
    # Build the warehouse again the same way and load the day twice: the second load adds nothing.
    wh = Warehouse.fresh(spark, "test-append")
    fd = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1))
    upto = log.where(fd <= F.lit(day).cast("date"))
    etl.run_etl_into(wh, log.where(fd < F.lit(day).cast("date")), spark.read.parquet(f"{sf001}/song_catalog.parquet"))
    wh.save({"loaded_files": log.where(fd < F.lit(day).cast("date")).select("file_name").distinct()})
    max_before = wh.table("fact_songplays").agg(F.max("songplay_id")).first()[0]
    first = upkeep.append_log_rows(wh, log.where(fd == F.lit(day).cast("date")))
    assert first.count() == n_added
    assert first.agg(F.min("songplay_id")).first()[0] > max_before
    staged_after_first = wh.table("staging_events").count()
    assert upkeep.append_log_rows(wh, log.where(fd == F.lit(day).cast("date"))).count() == 0
    assert wh.table("staging_events").count() == staged_after_first == upto.count()
    fact = wh.table("fact_songplays")
    expected = etl.build_star(
        etl.stage_events(upto), etl.stage_songs(spark.read.parquet(f"{sf001}/song_catalog.parquet"))
    ).fact
    assert _fact_without_ids(fact) == _fact_without_ids(expected)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert full.count() >= fact.count()


def test_partitioned_fact_round_trip(spark, sf001):
    wh = Warehouse.fresh(spark, "test-partitioned")
    report = etl.write_partitioned_fact(spark, sf001, wh.root)
    back = wh.table("fact_songplays")
    assert back.count() == report.agg(F.sum("rows")).first()[0]
    again = etl.write_partitioned_fact(spark, sf001, wh.root)
    assert rows_of(again.select("year", "month")) == rows_of(report.select("year", "month"))
    assert wh.table("fact_songplays").count() == back.count()


def test_compacted_catalog_keeps_every_record(spark, sf001):
    out = etl.compact_song_files(spark, sf001)
    src = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    assert out.count() == src.count()
    assert out.select("file_name").distinct().count() == src.count()
    assert len(out.inputFiles()) == 1


@pytest.mark.parametrize("batches", [2, 5])
def test_user_upsert_is_split_invariant(spark, sf001, batches):
    once = rows_of(etl.upsert_dim_users_current(spark, sf001, 1))
    assert rows_of(etl.upsert_dim_users_current(spark, sf001, batches)) == once


@pytest.mark.parametrize("batches", [3])
def test_artist_upsert_is_split_invariant(spark, sf001, batches):
    once = rows_of(etl.upsert_dim_artists_current(spark, sf001, 1))
    assert rows_of(etl.upsert_dim_artists_current(spark, sf001, batches)) == once
