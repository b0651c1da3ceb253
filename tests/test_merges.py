"""Streams, stored parts and strict records: nothing is lost, taken twice or half read."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.plans import etl
from tunestar.sources.warehouse import Warehouse, new_run_dir
from tunestar.streaming import jobs


def _landed(spark, ts: int) -> str:
    # A made-up log record with nothing but its instant, user and page.
    values = {"ts": ts, "userId": "1", "page": "NextSong", "song": "S"}
    path = new_run_dir(spark, "test-landing")
    spark.createDataFrame([tuple(values.get(f.name) for f in jobs.RAW_LOG_SCHEMA)], jobs.RAW_LOG_SCHEMA).write.parquet(path)
    return path


def test_a_new_checkpoint_adds_its_rows(spark):
    wh = Warehouse.fresh(spark, "test-checkpoints")
    for i, ts in enumerate((1_700_000_000_000, 1_800_000_000_000)):
        records = jobs.stream_dedup_log_records(spark, _landed(spark, ts), wh, f"{wh.root}/_checkpoint{i}")
        sessions = jobs.stream_user_sessions(spark, _landed(spark, ts), wh, f"{wh.root}/_sessions{i}")
    assert records.count() == 2
    assert [r.records for r in sessions.orderBy("session_no").collect()] == [1, 1]


def test_many_commits_are_one_scan_in_order(spark):
    wh = Warehouse.fresh(spark, "test-parts")
    for i in range(4):
        wh.save({"t": spark.range(i, i + 1)}, "append")
    assert sorted(r.id for r in wh.table("t").collect()) == [0, 1, 2, 3]
    assert wh.table("t")._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    wh.save({"t": spark.range(9, 10)})
    assert [r.id for r in wh.table("t").collect()] == [9]


def test_schema_listing_shows_a_wrong_column(spark):
    wh = Warehouse.fresh(spark, "test-schema")
    wh.save({"dim_time": spark.range(1).select(F.lit("x").alias("instant"))})
    listed = [tuple(r)[1:] for r in etl.schema_report_of(wh).where("table_name = 'dim_time'").collect()]
    assert listed == [("instant", "string")]
