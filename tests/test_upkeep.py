"""Jobs that change a loaded warehouse end with the rows of a full load of the changed inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tunestar.operators.keys import with_next_id
from tunestar.plans import etl, upkeep
from tunestar.sources.inputs import read_input
from tunestar.sources.warehouse import Warehouse

KEPT_BESIDE = ["fact_rejects", "dim_users_rejects", "dim_songs_rejects", "dim_artists_rejects"]


def contents(wh, names=(*etl.TABLE_NAMES, *KEPT_BESIDE)):
    return {name: rows_of(wh.table(name).drop("songplay_id")) for name in names}


def full_load(spark, log, catalog):
    wh = Warehouse.fresh(spark, "test-full")
    etl.run_etl_into(wh, log, catalog)
    return wh


def test_a_rejected_tuple_stays_while_one_play_behind_it_lacks_its_song(spark, data_root):
    # Made-up plays: two songs reported at the same instant, whose rejected tuples are the same.
    raw = read_input(spark, f"{data_root}/sf0.001", "play_log")
    one = raw.where("page = 'NextSong' AND userId <> '' AND ts IS NOT NULL AND firstName IS NOT NULL").limit(1)
    log = one.withColumn("song", F.explode(F.array(F.lit("First"), F.lit("Second")))).withColumn("artist", F.lit("Maker"))
    songs = read_input(spark, f"{data_root}/sf0.001", "song_catalog").where("song_id IS NOT NULL AND artist_id IS NOT NULL").limit(1)
    songs = songs.withColumn("artist_name", F.lit("Maker"))
    wh = full_load(spark, log, songs.limit(0))
    assert wh.table("fact_rejects").count() == 1
    counts = []
    for title in ("First", "Second", "Third"):
        song = songs.withColumn("title", F.lit(title)).withColumn("song_id", F.lit(f"SO{title}")).withColumn("file_name", F.lit(title))
        upkeep.append_catalog_rows(wh, song)
        counts.append((wh.table("fact_rejects").count(), wh.table("fact_songplays").count()))
    assert counts == [(1, 1), (0, 2), (0, 2)]


def test_only_parts_with_erased_users_are_written_again(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = full_load(spark, read_input(spark, data_dir, "play_log").where("userId <> '101'"), read_input(spark, data_dir, "song_catalog"))
    untouched = wh.parts("staging_events")
    upkeep.append_log_rows(wh, read_input(spark, data_dir, "play_log").where("userId = '101'"))
    upkeep.erase_users(wh, spark.createDataFrame([(101,)], "user_id int"))
    assert wh.parts("staging_events")[:1] == untouched and wh.table("staging_events").where("user_id = 101").isEmpty()


def test_single_tables_are_dropped_and_created(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = full_load(spark, read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog"))
    loaded = contents(wh)
    rows = {r.table_name: r for r in upkeep.reset_warehouse(spark, data_dir, ["dim_time", "staging_songs"], wh.root).collect()}
    assert {name for name, r in rows.items() if r.rows_after == 0} == {"dim_time", "staging_songs"}
    assert all(r.rows_before == len(loaded[name]) for name, r in rows.items())
    assert rows["dim_time"].column_names == ["start_time", "hour", "day", "week", "month", "year", "weekday"]
    wh.refresh()
    upkeep.drop_tables(wh, ["dim_time"])
    upkeep.drop_tables(wh, ["dim_time"])
    assert not wh.exists("dim_time") and wh.table("dim_songs").count() == len(loaded["dim_songs"])
    upkeep.create_tables(wh)
    upkeep.create_tables(wh)
    assert wh.table("dim_time").count() == 0 and wh.table("dim_songs").count() == len(loaded["dim_songs"])
    etl.run_etl(spark, data_dir, wh.root)
    assert contents(Warehouse(spark, wh.root)) == loaded


def test_appends_use_one_id_for_each_row(spark):
    rows = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "v")
    highest = 0
    for _ in range(3):
        got = sorted(r.n for r in with_next_id(rows, "n", highest).collect())
        assert got == list(range(highest + 1, highest + 1001))
        highest = got[-1]
    # So 200,000 appends to a fact whose first load used 10,000 partitions stay far from the end of a bigint.
    assert 10_000 * 2**33 + 200_000 * highest < 2**63
    assert with_next_id(rows.limit(0), "n", 5).count() == 0
