"""Comparing new rows with stored ones when a batch is merged into a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_range(stored: DataFrame, new: DataFrame, column: str) -> DataFrame:
    """Rows of `stored` whose `column` lies in the range that it has in `new`, or is NULL.

    The range is pushed to the Parquet scan, so a merge reads the matching slice of
    history instead of all of it.
    """
    low, high = new.agg(F.min(column), F.max(column)).first()
    if low is None:
        return stored.where(F.col(column).isNull())
    # As text: a Python datetime would become a timestamp in the session's time zone.
    low, high = (F.lit(str(end)).cast(new.schema[column].dataType) for end in (low, high))
    return stored.where(F.col(column).isNull() | F.col(column).between(low, high))


def from_instant(stored: DataFrame, column: str, earliest: DataFrame) -> DataFrame:
    """Rows of `stored` whose `column` is not before the one value of `earliest`; none if that is NULL."""
    low = earliest.first()[0]
    # As text: a Python datetime would become a timestamp in the session's time zone.
    return stored.where(F.col(column) >= F.lit(None if low is None else str(low)).cast(earliest.schema[0].dataType))


def not_stored(new: DataFrame, stored: DataFrame, columns: Sequence[str], range_column: str | None = None) -> DataFrame:
    """Rows of `new` that `stored` lacks, compared on `columns` with NULLs being equal."""
    if range_column:
        stored = within_range(stored, new, range_column)
    same = reduce(Column.__and__, [new[c].eqNullSafe(stored[c]) for c in columns])
    return new.join(stored, same, "left_anti")


def among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose values in the columns of `keys` are a row of `keys`, NULLs being equal; with left_anti all others."""
    return rows.join(keys, reduce(Column.__and__, [rows[c].eqNullSafe(keys[c]) for c in keys.columns]), how)


def unseen(new: DataFrame, stored: DataFrame, range_column: str) -> DataFrame:
    """Each distinct row of `new` that `stored` lacks, once; both have the same columns, and NULLs are equal.

    Most rows are neither repeated nor stored, which a hash of the row shows, so only hashes are
    moved for them. Rows that share a hash with another row are compared as they are.
    """
    from tunestar.sources.warehouse import written

    stored = within_range(stored, new, range_column).select(*new.columns)
    row = F.xxhash64(*new.columns).alias("_hash")
    hashes = new.select(row).unionByName(stored.select(row))
    shared = written(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "shared-hashes")
    alone = new.select("*", row).join(shared, "_hash", "left_anti")
    again, before = (rows.select("*", row).join(shared, "_hash", "left_semi").drop("_hash") for rows in (new, stored))
    return alone.drop("_hash").unionByName(not_stored(again.distinct(), before, new.columns))
