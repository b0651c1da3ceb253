"""Reports on a folder that holds a loaded warehouse and no raw inputs."""

from __future__ import annotations

import pytest
from tunestar.plans import  etl, questions, upkeep
from tunestar.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(spark, data_root, request):
    """(raw folder, folder of the warehouse loaded from it)"""
    wh = Warehouse.fresh(spark, "stored")
    etl.run_etl(spark, f"{data_root}/{request.param}", wh.root)
    return f"{data_root}/{request.param}", wh.root


def test_report_sees_the_latest_commit(spark, sf001):
    wh = Warehouse.fresh(spark, "stored-changing")
    etl.run_etl(spark, sf001, wh.root)
    before = questions.top_songs_by_song_id(spark, wh.root).collect()
    upkeep.drop_tables(wh := Warehouse(spark, wh.root), ["fact_songplays"])
    upkeep.create_tables(wh, ["fact_songplays"])
    assert before and not questions.top_songs_by_song_id(spark, wh.root).collect()
    upkeep.drop_tables(wh, ["dim_users"])
    upkeep.create_tables(wh, ["dim_users"])
    refused = etl.dimension_rejects(spark, wh.root).select("table_name").distinct().collect()
    assert "dim_users" not in {r.table_name for r in refused}
