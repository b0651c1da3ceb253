"""Keys and constraints as DataFrame operators.

Parquet tables enforce neither identity columns, primary keys nor NOT NULL, so
the load applies them here: surrogate ids, required-column checks with a
rejects side output, and an audit of repeated declared keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_surrogate_id(df: DataFrame, name: str, start_after: int | Column = 0, stored: bool = False) -> DataFrame:
    """Prepend a unique positive bigint id column, all ids above `start_after`.

    Ids are assigned inside each partition after a local sort on every column,
    so no shuffle or single-task window is needed. The rows of a partition and
    their sorted order are the same when a lost task is recomputed, so a retry
    gives the same ids. Rows read from `stored` files always come in the same order and are
    not sorted. Ids are unique but not dense; see `with_next_id` for repeated appends.
    """
    cols = df.columns
    offset = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ordered = df if stored else df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in cols])
    ids = (F.monotonically_increasing_id() + F.lit(1) + offset.cast("long")).alias(name)
    return ordered.select(ids, *cols)


def with_next_id(df: DataFrame, name: str, start_after: int = 0) -> DataFrame:
    """Prepend the ids start_after + 1, start_after + 2, ..., one per row and without gaps.

    A table that is appended to many times uses no more ids than it has rows. The rows are
    checkpointed, so that each partition's row count (one small row per partition) gives
    the first id of the next one; no row moves.
    """
    from tunestar.sources.warehouse import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()  # partition number in the upper bits, position in the lower 33
    fixed = df.checkpoint().select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_pos"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ids = (F.col("_offset") + F.col("_pos") + F.lit(start_after + 1)).alias(name)
    return fixed.join(F.broadcast(offsets), "_part").select(ids, *df.columns)


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits made of all `columns`, for telling wide rows apart without moving them.

    NULLs leave a hash as it was, so where they stand is hashed too.
    """
    parts = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def distinct_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`columns` of every distinct row of `df`: rows that differ only elsewhere all stay.

    Only `columns` and a fingerprint of the whole row are shuffled.
    """
    return df.select(*columns, fingerprint(df.columns).alias("_row")).distinct().select(*columns)


def failed_columns(required: Sequence[str]) -> Column:
    """Array of the required column names that are NULL in a row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column set, rejected rows with a `failed` array)."""
    all_set = F.lit(True)
    for c in required:
        all_set = all_set & F.col(c).isNotNull()
    valid = df.where(all_set)
    rejects = df.where(~all_set).withColumn("failed", failed_columns(required))
    return valid, rejects


def enforce_required(df: DataFrame, required: Sequence[str], on_violation: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Apply a NOT NULL rule: `reject` splits, `fail` raises on the first bad row, `keep` keeps all."""
    if on_violation == "keep":
        return df, split_required(df, required)[1]
    valid, rejects = split_required(df, required)
    if on_violation == "reject":
        return valid, rejects
    if on_violation == "fail":
        # A filter predicate is always evaluated, so the check cannot be pruned away.
        missing = F.concat_ws(",", failed_columns(required))
        check = F.when(
            F.size(failed_columns(required)) > 0,
            F.raise_error(F.concat(F.lit("required column is null: "), missing)),
        ).otherwise(F.lit(True))
        return df.where(check.cast("boolean")), rejects.limit(0)
    raise ValueError(f"unknown on_violation {on_violation!r}")


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, rows) for every non-NULL key value held by two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "rows")
    )


def with_dense_id(df: DataFrame, name: str) -> DataFrame:
    """Add ids 0..n-1, one per row, without moving rows to one task.

    The rows are checkpointed first so that partition contents are fixed; each
    partition's row count (one small row per partition) gives its offset, and
    rows are numbered inside their partition from there.
    """
    from tunestar.sources.warehouse import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    fixed = df.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(F.monotonically_increasing_id())
    numbered = fixed.withColumn("_pos", F.row_number().over(local) - 1)
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_pos")).alias(name)
    )
