"""Staging loaders: raw log and catalog records to typed, cleaned staging rows.

Both loaders are a single projection over the scan: no shuffle, no Python, and
columns a caller does not use are pruned back to the Parquet reader. A value
that cannot be typed fails the job with a message naming the column, as a
warehouse bulk load without an error allowance does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.numbers import INT_RANGE, long_to_int, or_fail, whole_number
from tunestar.functions.text import blank_as_null, clean_text, cut_to_bytes, is_blank
from tunestar.functions.time import epoch_ms_to_timestamp
from tunestar.spec import LOG_KEYS, STAGING_EVENTS, STAGING_SONGS


def _int_from_long(c: Column, name: str) -> Column:
    return or_fail(long_to_int(c)[0], c.isNotNull(), f"staging: {name} does not fit in 32 bits")


def staged_event_columns(raw: DataFrame) -> list[Column]:
    """The 18 staging_events columns over a raw log DataFrame (camelCase keys) whose blank texts are NULL."""
    return [expr.alias(name) for name, expr in staged_event_exprs(raw, cut_to_bytes).items()]


def staged_event_exprs(raw: DataFrame, text_rule: Callable[[Column, int], Column] = clean_text) -> dict[str, Column]:
    """Staging column name to its (unnamed) expression over the raw log record."""
    source = {col: key for key, col in LOG_KEYS.items()}
    widths = STAGING_EVENTS.widths
    out: dict[str, Column] = {}
    for field in STAGING_EVENTS.schema.fields:
        name = field.name
        src = F.col(source[name])
        if name in widths:
            expr = text_rule(src.cast("string"), widths[name])
        elif name == "user_id":
            text = src.cast("string")
            expr = or_fail(whole_number(text, INT_RANGE)[0].cast("int"), ~is_blank(text), "staging: userId is not a 32-bit whole number")
        elif name in ("item_in_session", "session_id", "status"):
            expr = _int_from_long(src.cast("long"), name)
        elif name == "registration":
            reg = src.cast("double")
            expr = F.when(~F.isnan(reg), reg.cast("long"))
        elif name == "ts":
            ms = src.cast("long")
            expr = or_fail(epoch_ms_to_timestamp(ms), ms.isNotNull(), "staging: ts is outside the timestamp range")
        else:
            expr = src.cast(field.dataType)
        out[name] = expr
    return out


def stage_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """staging_events rows of raw log records; `keep` names raw columns carried along in front.

    Every record stays, whatever its page, and repeated records stay repeated.
    Blank text is turned into NULL in a first projection, so the width rule of
    the second one tests each value once instead of re-deriving it. The expressions are
    kept short: Java compiles the loop over the records only while its code stays small.
    """
    return _stage(raw, keep, staged_event_columns, {k: c for c, k in LOG_KEYS.items()}, STAGING_EVENTS.widths)


# Staging projections are unresolved expression trees over column names, so
# they are built once per Spark context and reused by every plan.
_PROJECTIONS: dict[tuple, tuple[list[Column], list[Column]]] = {}


def _stage(raw: DataFrame, keep: Sequence[str], columns, source: dict[str, str], widths: dict[str, int]) -> DataFrame:
    key = (columns.__name__, tuple(raw.columns), raw.sparkSession.sparkContext.applicationId)
    if key not in _PROJECTIONS:
        text_sources = {source.get(c, c) for c in widths}
        first = [
            blank_as_null(F.col(c).cast("string")).alias(c) if c in text_sources else F.col(c) for c in raw.columns
        ]
        _PROJECTIONS[key] = (first, columns(raw))
    first, second = _PROJECTIONS[key]
    return raw.select(*first).select(*[F.col(c) for c in keep], *second)


def stage_songs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """staging_songs rows of catalog records; every record stays, repeats included."""
    return _stage(raw, keep, staged_song_columns, {}, STAGING_SONGS.widths)


def staged_song_columns(raw: DataFrame) -> list[Column]:
    """The ten staging_songs columns over a catalog record whose blank texts are NULL."""
    widths = STAGING_SONGS.widths
    cols: list[Column] = []
    for field in STAGING_SONGS.schema.fields:
        name = field.name
        src = F.col(name)
        if name in widths:
            expr = cut_to_bytes(src.cast("string"), widths[name])
        elif name in ("num_songs", "year"):
            expr = _int_from_long(src.cast("long"), name)
        else:
            expr = src.cast(field.dataType)
        cols.append(expr.alias(name))
    return cols


def _sql_text(col: str, width: int) -> str:
    blank = f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"
    cut = (
        f"left({col}, list_max(list_filter(range(0, length({col}) + 1), "
        f"lambda n: strlen(left({col}, n::BIGINT)) <= {width}))::BIGINT)"
    )
    return f"CASE WHEN {blank} THEN NULL WHEN strlen({col}) <= {width} THEN {col} ELSE {cut} END"


# DuckDB SQL expression of each staging_events column over a raw log record.
STAGED_EVENT_SQL_EXPRS = {
    "artist": _sql_text("artist", 250),
    "auth": _sql_text("auth", 12),
    "first_name": _sql_text("firstName", 50),
    "gender": _sql_text("gender", 1),
    "item_in_session": "CAST(itemInSession AS INTEGER)",
    "last_name": _sql_text("lastName", 50),
    "length": "length",
    "level": _sql_text("level", 4),
    "location": _sql_text("location", 250),
    "method": _sql_text("method", 5),
    "page": _sql_text("page", 10),
    "registration": "CAST(registration AS BIGINT)",
    "session_id": "CAST(sessionId AS INTEGER)",
    "song": _sql_text("song", 250),
    "status": "CAST(status AS INTEGER)",
    "ts": "epoch_ms(ts)",
    "user_agent": _sql_text("userAgent", 500),
    "user_id": "CAST(CASE WHEN regexp_full_match(userId, '\\s*') THEN NULL ELSE userId END AS INTEGER)",
}

# DuckDB SQL of the staging rules, as common table expressions named
# staging_events and staging_songs over the raw tables play_log and song_catalog.
# Tests compare the Spark loaders with it.
STAGING_CTES_SQL = """
staging_events AS (
  SELECT
    """ + ",\n    ".join(f"{e} AS {n}" for n, e in STAGED_EVENT_SQL_EXPRS.items()) + """,
    file_name,
    CASE WHEN regexp_full_match(page, '\\s*') THEN NULL ELSE page END AS raw_page
  FROM play_log
),
""" + f"""staging_songs AS (
  SELECT
    CAST(num_songs AS INTEGER) AS num_songs,
    {_sql_text('artist_id', 20)} AS artist_id,
    artist_latitude,
    artist_longitude,
    {_sql_text('artist_location', 250)} AS artist_location,
    {_sql_text('artist_name', 250)} AS artist_name,
    {_sql_text('song_id', 20)} AS song_id,
    {_sql_text('title', 250)} AS title,
    duration,
    CAST(year AS INTEGER) AS year,
    file_name
  FROM song_catalog
)"""

# Every staged log record, in DuckDB SQL.
STAGE_EVENTS_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT * EXCLUDE (file_name, raw_page) FROM staging_events"""

# Every staged catalog record, in DuckDB SQL.
STAGE_SONGS_SQL = "WITH " + STAGING_CTES_SQL + """
SELECT * EXCLUDE (file_name) FROM staging_songs"""
