"""Reading JSON files below a prefix, resetting the warehouse and the schema listing."""

from __future__ import annotations

import json
import os
import tempfile

from tunestar.plans import etl, upkeep
from tunestar.sources.warehouse import Warehouse


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_reset_and_schema_listing(spark, sf001):
    wh = Warehouse.fresh(spark, "test-reset")
    upkeep.create_tables(wh)
    upkeep.create_tables(wh)
    counts = {r.table_name: r.row_count for r in wh.row_counts(etl.TABLE_NAMES).collect()}
    assert counts == {name: 0 for name in etl.TABLE_NAMES}
    listing = etl.schema_report_of(wh).collect()
    assert len(listing) == 59
    assert [r.table_name for r in listing] == sorted(r.table_name for r in listing)
    assert ("fact_songplays", "songplay_id", "bigint") in {tuple(r) for r in listing}
    assert ("dim_time", "start_time", "timestamp_ntz") in {tuple(r) for r in listing}
