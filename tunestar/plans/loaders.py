"""Jobs that load raw JSON text into staging tables, or a whole warehouse, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.plans.questions import questions_report
from tunestar.plans.star import load_star, star_of
from tunestar.sources.inputs import read_input
from tunestar.sources.json_records import lines_below_prefix, parse_log_lines, parse_song_files
from tunestar.sources.warehouse import Warehouse
from tunestar.spec import WAREHOUSE_TABLES


def stage_events_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines parsed through the path mapping into staging_events rows.

    Accepted rows are written to staging_events and rejected lines, with file,
    line number, text and reason, to staging_events_quarantine.
    """
    parsed = parse_log_lines(read_input(spark, data_dir, "log_lines"), read_input(spark, data_dir, "log_jsonpaths"))
    wh = Warehouse.fresh(spark, "events_from_lines")
    wh.save({"staging_events": parsed.accepted, "staging_events_quarantine": parsed.rejected})
    return wh.table("staging_events")


def stage_songs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files parsed by key name into staging_songs rows, with a quarantine."""
    parsed = parse_song_files(read_input(spark, data_dir, "song_lines"))
    wh = Warehouse.fresh(spark, "songs_from_files")
    wh.save({"staging_songs": parsed.accepted, "staging_songs_quarantine": parsed.rejected})
    return wh.table("staging_songs")


def load_text_into(wh: Warehouse, log_lines: DataFrame, jsonpaths: DataFrame, song_files: DataFrame) -> None:
    """Replace all tables of a warehouse by what raw JSON log lines and catalog files hold.

    Text that cannot load is kept in `rejected_log_lines` and `rejected_song_files` with its reason.
    """
    log, songs = parse_log_lines(log_lines, jsonpaths), parse_song_files(song_files)
    wh.save({
        "staging_events": log.accepted.drop("file_path", "line_no"), "rejected_log_lines": log.rejected,
        "staging_songs": songs.accepted.drop("file_path"), "rejected_song_files": songs.rejected,
    })
    load_star(wh)


def _load_text(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    load_text_into(wh, *[read_input(spark, data_dir, name) for name in ("log_lines", "log_jsonpaths", "catalog_files")])


def json_to_star_schema(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load raw JSON text of log and catalog into staging and star tables; rows of all nine tables."""
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "from_text")
    _load_text(spark, data_dir, wh)
    return wh.row_counts([*[spec.name for spec in WAREHOUSE_TABLES], "rejected_log_lines", "rejected_song_files"])


def ask_loaded_warehouse(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Answer the analytic questions from the stored tables of a warehouse.

    A warehouse that holds no star yet is loaded from the raw JSON text first. The
    seven tables also get their names in the session's SQL.
    """
    wh = Warehouse(spark, warehouse_root) if warehouse_root else Warehouse.fresh(spark, "from_text")
    if not wh.exists("fact_songplays"):
        _load_text(spark, data_dir, wh)
    wh.register([spec.name for spec in WAREHOUSE_TABLES])
    return questions_report(star_of(wh))


def scan_json_prefix(spark: SparkSession, data_dir: str, prefix: str = "log_raw/") -> DataFrame:
    """Every raw log line of the files below `prefix`, at any depth."""
    return lines_below_prefix(read_input(spark, data_dir, "log_lines"), prefix)


# Raw log lines below the log_raw/ prefix, in DuckDB SQL.
SCAN_JSON_PREFIX_SQL = """
SELECT file_path, line_no, line FROM log_lines WHERE starts_with(file_path, 'log_raw/')"""
