"""Properties of the column functions, checked against plain Python over generated text."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunestar.functions.numbers import INT_RANGE, whole_number
from tunestar.functions.text import clean_text, cut_to_bytes

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


def _longest_prefix(s: str, width: int) -> str:
    out = ""
    for ch in s:
        if len((out + ch).encode("utf-8")) > width:
            break
        out += ch
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=20), width=st.integers(min_value=1, max_value=8))
def test_cut_keeps_longest_whole_prefix(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(cut_to_bytes(df["s"], width)).collect()]
    assert got == [_longest_prefix(v, width) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.integers(min_value=-(2**31), max_value=2**31 - 1).map(lambda i: f"{i}.0"),
    st.sampled_from(["", "  ", "abc", "1.5", "1e3", "1.0E-7", " 39 ", "\t"]),
), min_size=1, max_size=20))
def test_whole_number_accepts_exactly_whole_int32(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    value, bad = whole_number(df["s"], INT_RANGE)
    got = [(r[0], r[1]) for r in df.select(value, bad).collect()]
    for text, (v, is_bad) in zip(values, got):
        stripped = text.strip(" \t")
        if stripped == "":
            assert (v, is_bad) == (None, False)
            continue
        try:
            d = Decimal(stripped)
        except InvalidOperation:
            d = None
        whole = d is not None and d == d.to_integral_value() and INT_RANGE[0] <= d <= INT_RANGE[1]
        assert is_bad == (not whole), text
        if whole:
            assert v == int(d), text


def test_blank_text_becomes_null(spark):
    # Odd values made up for the test: empty, spaces, tabs, newlines, and text with inner spaces.
    rows = ["", " ", "\t ", "\n", " a ", "a b"]
    df = spark.createDataFrame([(v,) for v in rows], "s string")
    got = [r[0] for r in df.select(clean_text(df["s"], 3)).collect()]
    assert got == [None, None, None, None, " a ", "a b"]


def test_sessions_do_not_depend_on_bucket_width(spark, sf001):
    from tests.oracle import rows_of
    from tunestar.plans.activity import distinct_records, sessions_by_gap
    from tunestar.plans.snapshot import staged_events

    records = distinct_records(staged_events(spark, sf001)).where("user_id IS NOT NULL AND ts IS NOT NULL")
    hourly = rows_of(sessions_by_gap(records, 30))
    assert rows_of(sessions_by_gap(records, 30, bucket_seconds=60)) == hourly
    assert rows_of(sessions_by_gap(records, 30, bucket_seconds=86400)) == hourly


def test_previous_rows_do_not_depend_on_bucket_width(spark, sf001):
    from tests.oracle import rows_of
    from tunestar.operators.sequence import with_previous
    from tunestar.plans.snapshot import staged_events

    ev = staged_events(spark, sf001).where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "ts", "item_in_session", "level"
    )
    wide, narrow = (
        with_previous(ev, "user_id", "ts", ["level"], ["item_in_session", "level"], bucket_seconds=n) for n in (86400, 60)
    )
    assert rows_of(wide) == rows_of(narrow)
