"""Warehouse tables as Parquet directories with an append-only commit log.

Each write goes to a new directory and becomes visible only when a row naming
it is appended to the `_commits` log. That gives three properties the load jobs
need without deleting any file:

* several tables switch to their new contents in one commit, so a failed or
  stopped run leaves every table as it was before;
* an overwrite hides earlier parts and an append adds a part, so rerunning a
  load replaces instead of doubling;
* a reader only ever sees fully written directories.

Some rows of a table are changed by writing again only the parts that hold them; the
same commit hides the old parts.

The log holds one small row per committed part, so reading it on the driver is
bounded by the number of commits, not by the data.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.operators.keys import fingerprint

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output (spark.checkpoint.dir)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make the configured spark.checkpoint.dir the RDD checkpoint directory too."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh directory under the shared folder for one job run."""
    return f"{shared_dir(spark)}/tunestar/{purpose}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write `df` once as Parquet under the shared folder and read it back.

    Later steps then start from stored rows: nothing above is computed again,
    also when an executor is lost.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Named tables under `root`; see the module notes for the commit protocol."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached_log: list[T.Row] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        return cls(spark, new_run_dir(spark, purpose))

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> list[T.Row]:
        """Committed parts, oldest first; read once and then kept up to date by this object's commits.

        A process that shares the warehouse with another writer calls `refresh` to see its commits.
        """
        if self._cached_log is None:
            try:
                log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
                self._cached_log = log.orderBy("seq").collect()
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                self._cached_log = []
        return self._cached_log

    def refresh(self) -> None:
        self._cached_log = None

    def write_part(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), max_records_per_file: int | None = None
    ) -> str:
        """Write `df` to a new, not yet visible part of table `name`; returns the part path."""
        part = f"{name}/part-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(f"{self.root}/{part}")
        return part

    def commit(
        self, parts: Mapping[str, str], mode: str | Mapping[str, str] = "overwrite", commit_id: str | None = None,
        removed: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Make the written parts visible in one step; `mode` is overwrite or append.

        A `commit_id` names the commit so that `has_commit` can tell a repeated
        attempt (a replayed stream batch) from a new one. `removed` names parts of
        tables that the same step hides.
        """
        modes = {name: mode if isinstance(mode, str) else mode[name] for name in parts}
        if any(m not in ("overwrite", "append") for m in modes.values()):
            raise ValueError(f"unknown commit mode in {modes!r}")
        commit_id = commit_id or uuid.uuid4().hex
        seq = self.next_seq()
        rows = [(name, part, "remove", commit_id, seq) for name, gone in (removed or {}).items() for part in gone]
        rows += [(name, part, modes[name], commit_id, seq) for name, part in parts.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        self._log().extend(T.Row(*_LOG_SCHEMA.names)(*row) for row in rows)

    def save(
        self, tables: Mapping[str, DataFrame], mode: str | Mapping[str, str] = "overwrite", commit_id: str | None = None
    ) -> None:
        """Write every table, then commit them together."""
        parts = {name: self.write_part(name, df) for name, df in tables.items()}
        self.commit(parts, mode, commit_id)

    def next_seq(self) -> int:
        """Number of the next commit, above all earlier ones whatever the clock says."""
        log = self._log()
        return log[-1].seq + 1 if log else 1

    def has_commit(self, commit_id: str) -> bool:
        return any(row.commit_id == commit_id for row in self._log())

    def parts(self, name: str) -> list[str]:
        """Visible part directories of table `name`, oldest first."""
        visible: list[str] = []
        for row in self._log():
            if row.table_name != name:
                continue
            if row.mode == "overwrite":
                visible = [row.part]
            elif row.mode == "remove":
                visible.remove(row.part)
            else:
                visible.append(row.part)
        return visible

    def parts_holding(self, name: str, keys: DataFrame) -> list[str]:
        """Parts of table `name` with a row whose values are among `keys`, compared by column name with NULLs equal."""
        if not self.exists(name):
            return []
        # Parts are the first two folders below the root, whatever partition folders follow.
        part = F.regexp_extract("_metadata.file_path", f"/({name}/part-[^/]+)/", 1).alias("_warehouse_part")
        rows = self.table(name)
        wanted = keys.select(*[F.col(c).cast(rows.schema[c].dataType).alias(c) for c in keys.columns])
        key = fingerprint(keys.columns).alias("_key")
        found = rows.select(part, key).join(wanted.select(key), "_key", "left_semi").select("_warehouse_part").distinct()
        held = {r[0] for r in found.collect()}
        return [p for p in self.parts(name) if p in held]

    def part_rows(self, name: str, parts: Sequence[str], schema: T.StructType) -> DataFrame:
        """Rows of some parts of table `name`."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in parts])

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current contents of table `name`; empty with `schema` when never written."""
        paths = [f"{self.root}/{p}" for p in self.parts(name)]
        if not paths:
            if schema is None:
                raise KeyError(f"table {name} has never been written under {self.root}")
            return self.spark.createDataFrame([], schema)
        # One scan over all parts, however many commits a table has.
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def register(self, names: Sequence[str]) -> None:
        """Give tables their names in the session's SQL, as they are now."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, row_count) of each table, 0 for a table never written."""
        counts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            if self.exists(n)
            else self.spark.createDataFrame([(n, 0)], "table_name string, row_count bigint")
            for n in names
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out
