"""Strict numbers, hours before 1970 and components of long chains."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tunestar.functions.numbers import BIGINT_RANGE, INT_RANGE, any_number, whole_number
from tunestar.functions.time import hour_start
from tunestar.operators.graph import connected_components


def test_only_plain_numbers_are_accepted(spark):
    texts = ["12", "12.0", "1.2e1", "12f", "12d", "NaN", "Infinity", "3.5f", "12.0000004", "1733011200123.0000001"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    small, big, real = whole_number(F.col("t"), INT_RANGE), whole_number(F.col("t"), BIGINT_RANGE), any_number(F.col("t"))
    rows = df.select(small[1].alias("small"), big[1].alias("big"), real[1].alias("real")).collect()
    assert [r.small for r in rows] == [r.big for r in rows] == [False] * 3 + [True] * 7
    assert [r.real for r in rows] == [False] * 3 + [True] * 5 + [False] * 2


def test_hours_before_1970_round_down(spark):
    row = spark.sql("select timestamp_ntz'1969-12-31 23:30:00' as ts").select(hour_start(F.col("ts")).cast("string")).first()
    assert row[0] == "1969-12-31 23:00:00"


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(301)], "id bigint")
    labels = dict(connected_components(nodes, edges).collect())
    assert labels == dict.fromkeys(range(300), 0) | {300: 300}
