"""Staged and star tables of a raw input directory, loaded once and shared by reports.

Reports read the loaded warehouse tables, as analysts query a warehouse after
its load: the raw log is parsed and cleaned once, the star is built once, and
every report plans against plain Parquet columns. A report loads only the tables
it reads, into a warehouse under spark.checkpoint.dir; later reports in the
process reuse them. An input whose files were added, removed or changed since is
loaded again.

Where the folder given to a report is a loaded warehouse, the report reads its
stored tables as they are at that moment, and nothing is staged or written.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tunestar.operators.keys import distinct_by
from tunestar.plans.star import Star, load_star, star_of
from tunestar.sources.inputs import input_version, read_input
from tunestar.sources.staging import stage_events, stage_songs
from tunestar.sources.warehouse import Warehouse, shared_dir
from tunestar.spec import STAGING_EVENTS, STAGING_SONGS


@dataclass
class _Snapshot:
    """A warehouse and, for each group of its tables, the version of the inputs behind them."""

    warehouse: Warehouse
    versions: dict[str, Hashable] = field(default_factory=dict)

    def keep_current(self, name: str, version: Hashable, load: Callable[[], None]) -> None:
        if self.versions.get(name) != version:
            load()
            self.versions[name] = version


_SNAPSHOTS: dict[tuple, _Snapshot] = {}


def _stored(spark: SparkSession, folder: str, table: str) -> Warehouse | None:
    """The warehouse in `folder` if there is one that holds `table`; None for a folder of raw inputs."""
    wh = Warehouse(spark, folder)
    return wh if wh.exists(table) else None


def _snapshot(spark: SparkSession, data_dir: str) -> _Snapshot:
    key = (spark.sparkContext.applicationId, shared_dir(spark), data_dir.rstrip("/"))
    if key not in _SNAPSHOTS:
        _SNAPSHOTS[key] = _Snapshot(Warehouse.fresh(spark, "snapshot"))
    return _SNAPSHOTS[key]


def _with_events(spark: SparkSession, data_dir: str) -> _Snapshot:
    snap = _snapshot(spark, data_dir)
    snap.keep_current(
        "staging_events", input_version(spark, data_dir, "play_log"),
        lambda: snap.warehouse.save({"staging_events": stage_events(read_input(spark, data_dir, "play_log"))}),
    )
    return snap


def _with_songs(spark: SparkSession, data_dir: str) -> _Snapshot:
    snap = _snapshot(spark, data_dir)
    snap.keep_current(
        "staging_songs", input_version(spark, data_dir, "song_catalog"),
        lambda: snap.warehouse.save({"staging_songs": stage_songs(read_input(spark, data_dir, "song_catalog"))}),
    )
    return snap


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse under `data_dir`, or one holding the staged and star tables of the raw inputs there."""
    if stored := _stored(spark, data_dir, "fact_songplays"):
        return stored
    _with_events(spark, data_dir)
    snap = _with_songs(spark, data_dir)
    version = (snap.versions["staging_events"], snap.versions["staging_songs"])
    snap.keep_current("star", version, lambda: load_star(snap.warehouse))
    return snap.warehouse


def star_from_inputs(spark: SparkSession, data_dir: str) -> Star:
    """The star schema of the warehouse, or of the raw play_log and song_catalog, under `data_dir`."""
    return star_of(loaded_warehouse(spark, data_dir))


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_events of the warehouse or raw log under `data_dir`, as loaded."""
    wh = _stored(spark, data_dir, "staging_events") or _with_events(spark, data_dir).warehouse
    return wh.table("staging_events", STAGING_EVENTS.schema)


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """staging_songs of the warehouse or raw catalog under `data_dir`, as loaded."""
    wh = _stored(spark, data_dir, "staging_songs") or _with_songs(spark, data_dir).warehouse
    return wh.table("staging_songs", STAGING_SONGS.schema)


def distinct_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """staging_events of the warehouse or raw log under `data_dir` with identical repeated records kept once.

    A report that names the few `columns` it reads gets these alone, and whole records are neither
    shuffled nor stored again for it.

    Many reports count records only once per distinct record; for a raw log the DISTINCT
    is done once at load instead of as a shuffle in every report.
    """
    if columns:
        return distinct_by(staged_events(spark, data_dir), columns)
    if stored := _stored(spark, data_dir, "staging_events"):
        return stored.table("staging_events", STAGING_EVENTS.schema).distinct()
    records = _with_events(spark, data_dir).warehouse.table("staging_events", STAGING_EVENTS.schema).distinct()
    snap = _snapshot(spark, data_dir)
    snap.keep_current(
        "distinct_events", snap.versions["staging_events"], lambda: snap.warehouse.save({"distinct_events": records})
    )
    return snap.warehouse.table("distinct_events", STAGING_EVENTS.schema)
