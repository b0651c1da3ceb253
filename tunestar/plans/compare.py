"""Where two loaded warehouses differ, without joining their tables whole.

Rows are dealt to buckets by a hash, and each bucket gets a checksum that doesn't depend on
the order of its rows. In buckets whose checksums differ, the hashes of the rows are counted,
and only rows whose hash one side holds more often are compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.plans.catalog import file_date
from tunestar.plans.etl import TABLE_NAMES, run_etl_into
from tunestar.sources.inputs import read_input
from tunestar.sources.warehouse import Warehouse, written
from tunestar.spec import SPECS

BUCKETS = 4096
#: Up to this many differing hashes, about 150 MB in memory, go to every task instead of the rows moving to them.
MANY_HASHES = 4_000_000


def _rows(wh: Warehouse, name: str) -> tuple[DataFrame, list[str]]:
    """Rows of a table without surrogate ids, with their hash and bucket, and the columns compared."""
    table = wh.table(name, SPECS[name].schema).drop("songplay_id")
    # NULLs leave a hash as it was, so where they stand is hashed too.
    parts = [c for name in table.columns for c in (F.col(name), F.col(name).isNull())]
    return table.withColumn("_hash", F.xxhash64(*parts)).withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS))), table.columns


def _checksums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_hash").cast("decimal(20,0)")).alias("sum"),
        F.sum(F.xxhash64("_hash", F.lit(1)).cast("decimal(20,0)")).alias("other_sum"),
    )


def differing_rows(left: Warehouse, right: Warehouse, name: str) -> DataFrame:
    """(table_name, side, copies, row) for each distinct row that one side holds more often; `row` is JSON."""
    (a, columns), (b, _) = _rows(left, name), _rows(right, name)
    same = _checksums(a).join(_checksums(b), ["_bucket", "n", "sum", "other_sum"]).select("_bucket")
    both = a.withColumn("_copies", F.lit(1)).unionByName(b.withColumn("_copies", F.lit(-1)))
    uneven = both.join(F.broadcast(same), "_bucket", "left_anti").groupBy("_hash").agg(F.sum("_copies").alias("n"))
    hashes = written(uneven.where("n <> 0").select("_hash"), "differing-hashes")
    if hashes.count() <= MANY_HASHES:
        hashes = F.broadcast(hashes)
    extra = both.join(hashes, "_hash", "left_semi").groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return extra.where("_copies <> 0").select(
        F.lit(name).alias("table_name"), F.when(F.col("_copies") > 0, "left").otherwise("right").alias("side"),
        F.abs("_copies").alias("copies"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )


def compare(left: Warehouse, right: Warehouse, into: Warehouse) -> DataFrame:
    """Rows per table and side, and how many of them the other side lacks; the rows go to `differences` of `into`."""
    into.save({"differences": reduce(DataFrame.unionByName, [differing_rows(left, right, name) for name in TABLE_NAMES])})
    lacking = into.table("differences").groupBy("table_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("copies"))), F.lit(0)).alias(f"only_{side}") for side in ("left", "right")
    ])
    counts = left.row_counts(TABLE_NAMES).withColumnRenamed("row_count", "left_rows").join(
        right.row_counts(TABLE_NAMES).withColumnRenamed("row_count", "right_rows"), "table_name"
    )
    only = [F.coalesce(f"only_{side}", F.lit(0)).cast("bigint").alias(f"only_{side}") for side in ("left", "right")]
    return counts.join(lacking, "table_name", "left").select("table_name", "left_rows", "right_rows", *only)


def compare_warehouses(
    spark: SparkSession, data_dir: str, left_root: str | None = None, right_root: str | None = None
) -> DataFrame:
    """Compare two stored warehouses; a side without a folder is loaded from the inputs, the right one without the latest day."""
    log, catalog = read_input(spark, data_dir, "play_log"), read_input(spark, data_dir, "song_catalog")
    left = Warehouse(spark, left_root) if left_root else Warehouse.fresh(spark, "compare-left")
    right = Warehouse(spark, right_root) if right_root else Warehouse.fresh(spark, "compare-right")
    if not left_root:
        run_etl_into(left, log, catalog)
    if not right_root:
        latest = log.agg(F.max(file_date(F.col("file_name"))).cast("string")).first()[0]
        run_etl_into(right, log.where(file_date(F.col("file_name")) < F.lit(latest).cast("date")), catalog)
    return compare(left, right, Warehouse.fresh(spark, "compared"))
