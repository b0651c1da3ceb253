"""Stream jobs: their final result equals the batch query, across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from tunestar.plans import activity, etl, loaders
from tunestar.sources.warehouse import Warehouse, new_run_dir
from tunestar.streaming import jobs
from tunestar.streaming import replay as sq


@pytest.fixture(scope="module")
def data_dir(sf001):
    return sf001


@pytest.mark.parametrize(
    "query,sql",
    [
        (sq.stream_dedup_log_records, sq.STREAM_DEDUP_LOG_RECORDS_SQL),
        (sq.stream_plays_per_hour, sq.STREAM_PLAYS_PER_HOUR_SQL),
        (sq.stream_active_users_per_day, sq.STREAM_ACTIVE_USERS_PER_DAY_SQL),
        (sq.stream_top_songs, sq.STREAM_TOP_SONGS_SQL),
        (sq.stream_user_sessions, activity.SESSIONIZE_BY_INACTIVITY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_equals_batch(spark, data_dir, query, sql):
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_fact_upsert_equals_batch_fact(spark, data_dir):
    streamed = sq.stream_fact_upsert(spark, data_dir)
    batch = etl.load_fact_songplays(spark, data_dir)
    assert rows_of(streamed.drop("songplay_id")) == rows_of(batch.drop("songplay_id"))
    assert streamed.select("songplay_id").distinct().count() == streamed.count()


def test_restart_with_late_files_and_replayed_batch(spark, data_dir):
    """Half the files arrive, the stream stops; the rest arrive and it restarts on the same checkpoint."""
    log = spark.read.parquet(f"{data_dir}/play_log.parquet")
    cut = "log_data/2025/01/2025-01-01"
    landing = new_run_dir(spark, "landing-restart")
    wh = Warehouse.fresh(spark, "stream-restart")
    ckpt = f"{wh.root}/_checkpoint"
    songs = etl.staged_songs(spark, data_dir)
    log.where(F.col("file_name") <= cut).repartition(6).write.parquet(landing)
    jobs.stream_fact_upsert(spark, landing, songs, wh, ckpt)
    sessions_wh = Warehouse.fresh(spark, "stream-restart-sessions")
    jobs.stream_user_sessions(spark, landing, sessions_wh, f"{sessions_wh.root}/_checkpoint")
    log.where(F.col("file_name") > cut).repartition(6).write.mode("append").parquet(landing)
    fact = jobs.stream_fact_upsert(spark, landing, songs, wh, ckpt)
    sessions = jobs.stream_user_sessions(spark, landing, sessions_wh, f"{sessions_wh.root}/_checkpoint")
    batch = etl.load_fact_songplays(spark, data_dir)
    assert rows_of(fact.drop("songplay_id")) == rows_of(batch.drop("songplay_id"))
    assert fact.select("songplay_id").distinct().count() == fact.count()
    assert_same(sessions, duck(data_dir), activity.SESSIONIZE_BY_INACTIVITY_SQL)
    # A batch replayed under a commit id that already landed changes nothing.
    before = wh.table("fact_songplays").count()
    committed = [r.commit_id for r in wh._log() if r.commit_id.startswith("fact_upsert:")]
    assert committed and wh.has_commit(committed[0])
    jobs.run_to_end(
        jobs.read_landing(spark, landing, jobs.RAW_LOG_SCHEMA), "fact_upsert", wh, ckpt, lambda b, c: None
    )
    assert wh.table("fact_songplays").count() == before


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_records_may_arrive_in_any_order(spark, data_root, dataset, monkeypatch):
    """Every batch holds records of all days, so each one extends, joins and adds sessions of earlier ones."""
    monkeypatch.setattr(jobs, "COUNT_PARTS", 2)
    data_dir = f"{data_root}/{dataset}"
    landing, wh = new_run_dir(spark, "landing-mixed"), Warehouse.fresh(spark, "stream-mixed")
    log = spark.read.parquet(f"{data_dir}/play_log.parquet")
    log.repartition(32, F.crc32(F.concat_ws("-", "ts", "itemInSession").cast("binary"))).write.parquet(landing)
    assert_same(
        jobs.stream_user_sessions(spark, landing, wh, f"{wh.root}/_sessions"), duck(data_dir),
        activity.SESSIONIZE_BY_INACTIVITY_SQL,
    )
    assert_same(jobs.stream_top_songs(spark, landing, wh, f"{wh.root}/_songs"), duck(data_dir), sq.STREAM_TOP_SONGS_SQL)
    assert len(wh.parts("song_play_counts")) <= 2


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_final_hours_are_complete_and_emitted_once(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    plays = [r for r in etl.staged_events(spark, data_dir, ("file_name",)).where("page = 'NextSong' AND ts IS NOT NULL").collect()]
    end = max(r.ts for r in plays) - dt.timedelta(days=2)
    every, on_time = {}, {}
    reached = dt.datetime.min
    for file in sorted({r.file_name for r in plays}):
        arrived = [r for r in plays if r.file_name == file]
        for r in arrived:
            hour = r.ts.replace(minute=0, second=0, microsecond=0)
            every[hour] = every.get(hour, 0) + 1
            on_time[hour] = on_time.get(hour, 0) + (r.ts >= reached)
        reached = max(reached, max(r.ts for r in arrived) - dt.timedelta(days=2))
    got = sq.stream_plays_per_hour_watermark(spark, data_dir).collect()
    final = {h for h in every if h + dt.timedelta(hours=1) <= end}
    assert len(got) == len({r.window_start for r in got})
    assert {h for h in final if on_time[h]} <= {r.window_start for r in got} <= final
    assert all(on_time[r.window_start] <= r.plays <= every[r.window_start] for r in got)


def test_hours_wait_for_the_watermark_across_a_restart(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/play_log.parquet").where("ts IS NOT NULL")
    landing, wh = new_run_dir(spark, "landing-hours"), Warehouse.fresh(spark, "stream-hours")
    sizes = []
    for day in ("2024-12-10", "2024-12-20"):
        part = log.where(F.col("file_name").contains(f"/{day}-"))
        part.coalesce(1).write.mode("append").parquet(landing)
        sizes.append(jobs.stream_final_hours(spark, landing, wh, f"{wh.root}/_checkpoint").collect())
    last = max(r.window_start for r in sizes[0])
    assert last < dt.datetime(2024, 12, 9) and {tuple(r) for r in sizes[0]} < {tuple(r) for r in sizes[1]}


@pytest.mark.parametrize("songs_first", [False, True])
def test_streamed_text_ends_like_one_load(spark, data_root, songs_first):
    data_dir = f"{data_root}/sf0.01"
    whole = Warehouse.fresh(spark, "test-text")
    want = rows_of(loaders.json_to_star_schema(spark, data_dir, whole.root))
    whole.refresh()
    lines, songs = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("log_lines", "catalog_files"))
    paths = spark.read.parquet(f"{data_dir}/log_jsonpaths.parquet")
    landings = [new_run_dir(spark, f"landing-{i}") for i in range(2)]
    lines.limit(0).write.parquet(landings[0])
    songs.limit(0).write.parquet(landings[1])
    wh, first_ids = Warehouse.fresh(spark, "stream-text"), {}
    half = F.crc32(F.col("file_path").cast("binary")) % 2
    steps = [(0, lines, 0), (1, songs, 0), (1, songs, 1), (0, lines, 1)]
    for place, rows, part in reversed(steps) if songs_first else steps:
        rows.where(half == part).coalesce(2).write.mode("append").parquet(landings[place])
        counts = jobs.stream_text_to_star(spark, *landings, paths, Warehouse(spark, wh.root), f"{wh.root}/_checkpoint")
        ids = {tuple(r)[1:]: r[0] for r in Warehouse(spark, wh.root).table("fact_songplays").collect()}
        assert all(ids[row] == i for row, i in first_ids.items()) and len(set(ids.values())) == len(ids)
        first_ids = ids
    assert rows_of(counts) == want
    for name in (*etl.TABLE_NAMES, "fact_rejects", "rejected_log_lines", "rejected_song_files"):
        assert rows_of(wh.table(name).drop("songplay_id")) == rows_of(whole.table(name).drop("songplay_id")), name
