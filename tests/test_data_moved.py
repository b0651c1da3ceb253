"""Reports and checks over many rows must not carry more of them between tasks than they need."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import Row

from tunestar.operators import merge
from tunestar.plans import compare, matching, questions
from tunestar.plans.estimates import approx_listeners_per_song
from tunestar.sources.warehouse import Warehouse
from tunestar.spec import DIM_TIME, DIM_USERS, FACT_SONGPLAYS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unequal_rows_are_found_without_shuffling_equal_ones(spark):
    # Made-up users: both sides hold user 1 twice or once, and one of them another level of user 2.
    users = [(i, "Ann", "Lee", "F", "free") for i in range(50)]
    sides = [Warehouse.fresh(spark, "moved"), Warehouse.fresh(spark, "moved")]
    for wh, extra in zip(sides, ([users[1]], [(2, "Ann", "Lee", None, "paid")]), strict=True):
        wh.save({"dim_users": spark.createDataFrame(users + extra, DIM_USERS.schema)})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send around
    try:
        found = compare.differing_rows(*sides, "dim_users")
        assert sorted((r.side, r.copies) for r in found.collect()) == [("left", 1), ("right", 1)]
        assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_listeners_per_song_need_no_sketch_for_each_song(spark, tmp_path):
    at = datetime(2024, 12, 1)
    rows = [(i, at, user, "free", song, "A", 1, None, None) for i, (song, user) in enumerate([("s", 1), ("s", 1), ("s", 2), ("t", 2)])]
    Warehouse(spark, f"{tmp_path}/wh").save({"fact_songplays": spark.createDataFrame(rows, FACT_SONGPLAYS.schema)})
    found = approx_listeners_per_song(spark, f"{tmp_path}/wh")
    assert {r.song_id: r.listeners_estimate for r in found.collect()} == {"s": 2, "t": 1}
    assert "approx_count_distinct" not in plan(found)


def test_only_plays_of_the_hour_meet_the_time_dimension(spark, tmp_path):
    for name, spec in {"fact": FACT_SONGPLAYS, "time": DIM_TIME, "users": DIM_USERS}.items():
        spark.createDataFrame([], spec.schema).write.parquet(f"{tmp_path}/{name}")
    fact, time, users = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("fact", "time", "users"))
    assert "hour(start_time" in plan(questions.heaviest_listeners_in_hour(fact, time, users))


def _keys(rows):
    keys = []
    for size in (1, 2, 3):
        keys += [
            s for s in combinations(range(4), size)
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows)
        ]
    return [tuple("abcd"[i] for i in k) for k in keys]


def test_titles_far_from_every_song_are_found_without_keeping_pairs(spark):
    songs = spark.createDataFrame([("a", "qqqqqqqqqqqq"), ("a", "zz")], "artist string, song string")
    titles = spark.createDataFrame([("a", "mmmmmmmmmmmm"), ("a", "nnnnnnnnnnnn"), ("a", "z"), ("b", "zz")], "artist string, title string")
    found = matching.nearest_titles(songs, titles)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", "qqqqqqqqqqqq", "mmmmmmmmmmmm", 12), ("a", "qqqqqqqqqqqq", "nnnnnnnnnnnn", 12), ("a", "qqqqqqqqqqqq", "z", 12), ("a", "zz", "z", 1),
    ]
    assert "collect_set" not in plan(found)


def test_new_log_records_are_told_from_stored_ones_by_a_hash(spark, tmp_path):
    # Made-up rows: repeats among the new ones, one that is stored, and NULLs in different places.
    schema = "ts int, a string, b string"
    for name, rows in {"new": [(1, "x", None), (1, None, "x"), (1, "x", None), (2, "y", "y"), (3, "z", "z")], "old": [(2, "y", "y"), (1, "x", "x")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    new, old = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("new", "old"))
    found = merge.unseen(new, old, "ts")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, [Row(ts=1, a="x", b=None), Row(ts=1, a=None, b="x"), Row(ts=3, a="z", b="z")]))
    # Rows whose hash is their own only meet the few shared hashes, which are sent to them.
    assert "BroadcastHashJoin [_hash" in plan(found)


def test_parts_are_found_by_a_hash_of_their_keys(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    schema = "a string, b string, n int"
    wh.save({"t": spark.createDataFrame([("x", None, 1)], schema)})
    wh.save({"t": spark.createDataFrame([(None, "x", 2)], schema)}, "append")
    first, second = wh.parts("t")
    assert wh.parts_holding("t", spark.createDataFrame([(None, "x")], "a string, b string")) == [second]
    assert wh.parts_holding("t", spark.createDataFrame([(1,)], "n bigint")) == [first]
    assert wh.parts_holding("t", spark.createDataFrame([("y", None)], "a string, b string")) == []
