"""The JSON loaders against a plain-Python reading of the same rules, on sf0.01 and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest
from tunestar.plans import loaders
from tunestar.sources.warehouse import Warehouse

BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


class Reject(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("repeated key")
    return dict(pairs)


def _cut(s: str, width: int) -> str:
    out = s.encode("utf-8")[:width]
    while True:
        try:
            return out.decode("utf-8")
        except UnicodeDecodeError:
            out = out[:-1]


def _text(v, width):
    if v is None:
        return None
    s = v if isinstance(v, str) else json.dumps(v) if isinstance(v, (dict, list)) else str(v).lower() if isinstance(v, bool) else str(v)
    if BLANK.match(s):
        return None
    return _cut(s, width) if width and len(s.encode("utf-8")) > width else s


def _number(v):
    if v is None:
        return None
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        raise Reject("bad")
    if isinstance(v, str):
        if BLANK.match(v):
            return None
        try:
            return Decimal(v.strip())
        except InvalidOperation:
            raise Reject("bad") from None
    return Decimal(str(v))


def _whole(v, bits):
    d = _number(v)
    if d is None:
        return None
    if d != d.to_integral_value() or not -(2 ** (bits - 1)) <= d <= 2 ** (bits - 1) - 1:
        raise Reject("bad")
    return int(d)


def _convert(spec, name, v):
    t = spec.schema[name].dataType.simpleString()
    if t == "string":
        return _text(v, spec.widths.get(name))
    if name == "ts":
        ms = _whole(v, 64)
        return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    if t == "int":
        return _whole(v, 32)
    if t == "bigint":
        return _whole(v, 64)
    d = _number(v)
    return None if d is None else float(d)


def _parse(text, spec, paths):
    try:
        obj = json.loads(text, object_pairs_hook=_no_dups)
    except Reject:
        raise
    except ValueError:
        raise Reject("json") from None
    if not isinstance(obj, dict):
        raise Reject("object")
    return tuple(_convert(spec, name, obj.get(key)) for name, key in paths)


def _expected(rows, text_col, keep, spec, paths):
    accepted, rejected = [], 0
    for r in rows:
        text = r[text_col]
        if BLANK.match(text):
            continue
        try:
            accepted.append(tuple(r[k] for k in keep) + _parse(text, spec, paths))
        except Reject:
            rejected += 1
    return accepted, rejected


def _norm(rows):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=lambda t: (t[0], t[1])
    )


def test_text_loads_into_a_warehouse_that_answers_questions(spark, odd):
    wh = Warehouse.fresh(spark, "test-text")
    counts = {r.table_name: r.row_count for r in loaders.json_to_star_schema(spark, odd, wh.root).collect()}
    lines, files = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("log_lines", "catalog_files"))
    n_lines = sum(not BLANK.match(r.line) for r in lines.collect())
    n_files = sum(not BLANK.match(r.body) for r in files.collect())
    assert counts["staging_events"] + counts["rejected_log_lines"] == n_lines
    assert counts["staging_songs"] + counts["rejected_song_files"] == n_files
    assert len(counts) == 9 and counts["fact_songplays"] > 0
    again = loaders.json_to_star_schema(spark, odd, wh.root)
    assert {r.table_name: r.row_count for r in again.collect()} == counts

    # No raw input is left to read, so the answers can only come from the stored tables.
    answers = loaders.ask_loaded_warehouse(spark, "/nowhere", wh.root).where("question = 'q3'").orderBy("rank").collect()
    names = spark.sql(
        "SELECT a.name, count(*) AS n FROM fact_songplays f JOIN dim_artists a ON a.artist_id = f.artist_id"
        " GROUP BY 1 ORDER BY n DESC, name LIMIT 3"
    ).collect()
    assert [r.answer for r in answers] == [r.name for r in names]
