"""Physical plans of the main queries: JVM-only, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from tunestar.plans import activity, catalog, questions, sessions
from tunestar.plans.snapshot import staged_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    questions.top_songs, questions.peak_hours, questions.top_artists, questions.top_listeners_in_hour,
    questions.analytic_questions_report, activity.daily_plays, activity.sessionize_by_inactivity,
    activity.upgrade_conversion, catalog.unmatched_plays_report, sessions.next_song_transitions,
    sessions.top_songs_per_day,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_python_and_no_cartesian(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


PER_KEY = [
    questions.top_songs, activity.daily_plays, activity.sessionize_by_inactivity, activity.upgrade_conversion,
    catalog.unmatched_plays_report, sessions.next_song_transitions, sessions.top_songs_per_day,
]


@pytest.mark.parametrize("query", PER_KEY, ids=[q.__name__ for q in PER_KEY])
def test_no_single_partition_exchange(spark, sf001, query):
    # A window or sort without a partitioning would move every row into one task.
    assert "SinglePartition" not in _plan(query(spark, sf001))


def test_top_k_is_planned_without_a_full_sort(spark, sf001):
    plan = _plan(questions.top_songs(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = staged_events(spark, sf001).where("page = 'NextSong'").groupBy("level").count()
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"page", "level"} for s in schemas)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in text


def test_hour_filter_reaches_the_time_dimension(spark, sf001):
    from tunestar.plans.snapshot import star_from_inputs

    star = star_from_inputs(spark, sf001)
    df = questions.heaviest_listeners_in_hour(star.fact, star.time, star.users, 0, 5)
    assert "EqualTo(hour,0)" in df._jdf.queryExecution().executedPlan().toString()
