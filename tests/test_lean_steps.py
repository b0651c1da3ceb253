"""Steps that every load or report goes through must stay cheap on large tables."""

from __future__ import annotations

import re

from tunestar.operators.keys import distinct_by
from tunestar.plans.activity import daily_plays
from tunestar.plans.models import churn_features
from tunestar.sources.inputs import staged_events_with_raw_page
from tunestar.sources.staging import stage_events
from tunestar.streaming.jobs import RAW_LOG_SCHEMA

#: Java leaves longer methods to its interpreter.
LONGEST_METHOD = 8000


def explained(capsys, df, mode="extended"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_code_of_staging_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], RAW_LOG_SCHEMA).write.parquet(f"{tmp_path}/log")
    code = explained(capsys, stage_events(spark.read.parquet(f"{tmp_path}/log")), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= LONGEST_METHOD


def test_rows_that_differ_elsewhere_stay_apart(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x"), (1, "x", None), (2, None, None)], "k int, a string, b string")
    assert sorted(r.k for r in distinct_by(rows, ["k"]).collect()) == [1, 1, 2]


def test_plays_per_day_need_no_second_copy_of_the_log(spark, sf001, capsys):
    assert "distinct_events" not in explained(capsys, daily_plays(spark, sf001), "formatted")


def test_churn_features_shuffle_no_texts_that_they_do_not_read(spark, sf001, capsys):
    tree = explained(capsys, churn_features(staged_events_with_raw_page(spark, sf001)), "simple")
    shuffled = [line for line in tree.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("user_agent" in line for line in shuffled)
