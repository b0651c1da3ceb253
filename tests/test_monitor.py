"""Unusual hours, schema drift, keys, comparisons, as-of joins and stored sketches against plain Python readings."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tunestar.operators.sequence import as_of
from tunestar.plans import compare, estimates, etl, wide
from tunestar.plans.snapshot import staged_events, star_from_inputs
from tunestar.sources.inputs import read_input
from tunestar.sources.warehouse import Warehouse

HOUR = dt.timedelta(hours=1)


def unusual(counts):
    first, last = min(counts), max(counts)
    hours = [first + i * HOUR for i in range(int((last - first) / HOUR) + 1)]
    slots = defaultdict(list)
    for h in hours:
        slots[h.weekday(), h.hour].append(counts.get(h, 0))
    out = set()
    for h in hours:
        usual = median(slots[h.weekday(), h.hour])
        spread = median(abs(n - usual) for n in slots[h.weekday(), h.hour])
        n = counts.get(h, 0)
        if abs(n - usual) > 5 * max(spread, usual**0.5, 1):
            out.add((h, n, usual, spread, "low" if n < usual else "high"))
    return out


def hours_table(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "ts timestamp_ntz, n int")
    return rows.select("ts", F.explode(F.sequence(F.lit(1), "n")))


def kind(value):
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return names.get(type(value), "number")


def drift(lines):
    days = defaultdict(lambda: defaultdict(set))
    for path, line in lines:
        found = re.match(r"(\d{4}-\d{2}-\d{2})", path.split("/")[-1])
        repeated = []
        try:
            day = dt.date.fromisoformat(found[1])
            value = json.loads(line, object_pairs_hook=lambda p: repeated.append(len(dict(p)) < len(p)) or dict(p))
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict) and not any(repeated):
            days[day]
            for key, v in value.items():
                days[day][key].add(kind(v))
    out, order = set(), sorted(days)
    for a, b in zip(order, order[1:]):
        for key in days[a].keys() | days[b].keys():
            before, after = days[a].get(key, set()), days[b].get(key, set())
            if before != after:
                change = "appeared" if not before else "vanished" if not after else "retyped"
                out.add((b, key, change, tuple(sorted(before)), tuple(sorted(after))))
    return out


def as_sets(df):
    return {(r.file_date, r.key, r.change, tuple(r.types_before), tuple(r.types_after)) for r in df.collect()}


def test_comparison_counts_rows_that_one_side_lacks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = {r.table_name: tuple(r)[1:] for r in compare.compare_warehouses(spark, data_dir).collect()}
    log, songs = read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog")
    latest = max(re.search(r"\d{4}-\d{2}-\d{2}", r.file_name)[0] for r in log.select("file_name").distinct().collect())
    sides = Warehouse.fresh(spark, "test-left"), Warehouse.fresh(spark, "test-right")
    etl.run_etl_into(sides[0], log, songs)
    etl.run_etl_into(sides[1], log.where(~F.col("file_name").contains(latest)), songs)
    for name in etl.TABLE_NAMES:
        a, b = (Counter(tuple(r) for r in side.table(name).drop("songplay_id").collect()) for side in sides)
        assert got[name] == (a.total(), b.total(), (a - b).total(), (b - a).total())
    assert sum(row[2] for row in got.values()) > 0
    same = compare.compare_warehouses(spark, data_dir, sides[0].root, sides[0].root).collect()
    assert all(r.only_left == r.only_right == 0 for r in same)


def test_one_changed_row_is_found(spark):
    sides = Warehouse.fresh(spark, "test-one"), Warehouse.fresh(spark, "test-other")
    times = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 00:00:00' AS start_time, CAST(id AS INT) AS hour, CAST(NULL AS INT) AS day, "
                      "1 AS week, 1 AS month, 1 AS year, 1 AS weekday FROM range(5000)")
    sides[0].save({"dim_time": times})
    sides[1].save({"dim_time": times.withColumns({"day": F.when(F.col("hour") == 7, 7), "hour": F.when(F.col("hour") != 7, F.col("hour"))})})
    found = {r.side: json.loads(r.row) for r in compare.differing_rows(*sides, "dim_time").collect()}
    assert (found["left"]["hour"], found["left"]["day"], found["right"]["hour"], found["right"]["day"]) == (7, None, None, 7)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_play_has_the_period_it_was_in(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    periods = defaultdict(list)
    for p in etl.dim_users_history(spark, data_dir).collect():
        periods[p.user_id].append((p.valid_from, p.valid_to is None, p.valid_to, p.level))
    got = wide.plays_with_user_as_of(spark, data_dir).collect()
    assert len({r.songplay_id for r in got}) == len(got) == star_from_inputs(spark, data_dir).fact.count()
    for r in got:
        begun = max((p for p in periods[r.user_id] if p[0] <= r.start_time), key=lambda p: (p[0], p[1], p[2] or dt.datetime.max), default=None)
        assert (r.valid_from, r.valid_to, r.period_level) == ((begun[0], begun[2], begun[3]) if begun else (None, None, None))


def test_as_of_ties_and_gaps(spark):
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(k, at + i * 7 * HOUR, i) for k in (1, 2, None) for i in range(9)] * 2, "k int, at timestamp_ntz, v int")
    states = spark.createDataFrame([(1, at + 7 * HOUR, "a"), (1, at + 7 * HOUR, "b"), (1, at + 50 * HOUR, "c"), (None, at, "d"), (3, at, "e")], "k int, since timestamp_ntz, s string")
    got = Counter((r.k, r.v, r.state and r.state.s) for r in as_of(rows, states, "k", "at", "since", "state").collect())
    assert got == Counter((k, i, None if k != 1 or i < 1 else "b" if i < 8 else "c") for k in (1, 2, None) for i in range(9) for _ in range(2))


def test_listeners_of_date_ranges_come_from_stored_days(spark, sf001):
    plays = staged_events(spark, sf001).where("page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL").select("user_id", "ts").collect()
    wh = Warehouse.fresh(spark, "test-listeners")
    events = staged_events(spark, sf001)
    estimates.add_daily_listeners(wh, events.where("ts < TIMESTAMP_NTZ'2025-01-20 00:00:00'"))
    day = dt.date
    ranges = [(day(2024, 12, 1), day(2024, 12, 31)), (day(2024, 12, 24), day(2025, 1, 6)), (day(1999, 1, 1), day(1999, 1, 2)), (day(1, 1, 1), day(2025, 1, 19))]
    before = rows_of(estimates.listeners_in_date_range(spark, "unread", ranges, wh.root))
    for first, last, n in before:
        exact = len({r.user_id for r in plays if first <= r.ts.date() <= last})
        assert abs(n - exact) <= max(1, 0.05 * exact)
    estimates.add_daily_listeners(wh, events)
    assert rows_of(estimates.listeners_in_date_range(spark, "unread", ranges, wh.root)) == before
    months = estimates.listeners_in_date_range(spark, sf001).collect()
    assert {(r.first_date, r.last_date) for r in months} >= {(day(2024, 12, 1), day(2024, 12, 31)), (day(2025, 1, 1), day(2025, 1, 31))}
    assert estimates.listeners_between(Warehouse.fresh(spark, "test-none"), spark.createDataFrame(ranges, "first_date date, last_date date")).count() == 4
