"""Ordered scans over each key's rows (the previous row) that scale with skewed keys.

A window partitioned by the key alone puts all rows of a key into one task,
and a single heavy account can hold a large share of the log. These operators
split each key's timeline into time buckets instead:

1. inside each (key, bucket) a window computes the local result;
2. a summary with one row per (key, bucket) carries what crosses bucket
   borders (the bucket's last row); a window over that
   summary, partitioned by key, is bounded by the number of buckets of one key,
   not by its rows;
3. the summary is joined back on (key, bucket) to finish the result.

The buckets are ranges of BUCKET_SECONDS of the row's timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.time import bucket_start

_B = "_bucket"

#: Width of the buckets of every key. A key with a third of 100 TB over two months has about 4 GB in one.
BUCKET_SECONDS = 600


def with_time_bucket(df: DataFrame, ts: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add `_bucket`, the start of the row's time bucket."""
    return df.withColumn(_B, bucket_start(F.col(ts), bucket_seconds))


def _order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    values: Sequence[str],
    tiebreak: Sequence[str] = (),
    prefix: str = "prev_",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add prev_<v> for each value column: the value on the key's previous row.

    Rows are ordered by `ts` then `tiebreak`; `ts` must not be NULL. The first
    row of a key gets NULLs.
    """
    order = _order(ts, tiebreak)
    b = with_time_bucket(df, ts, bucket_seconds)
    local = Window.partitionBy(key, _B).orderBy(*order)
    pos = "_pos"
    b = b.withColumn(pos, F.row_number().over(local))
    for v in values:
        b = b.withColumn(f"_local_{v}", F.lag(v).over(local))

    # Last row of each (key, bucket), and the last row of the key's previous bucket.
    order_struct = F.struct(*[F.col(ts)] + [F.col(c) for c in tiebreak])
    last = F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), order_struct)
    summary = b.groupBy(key, _B).agg(last.alias("_last"))
    per_key = Window.partitionBy(key).orderBy(_B)
    summary = summary.select(key, _B, F.lag("_last").over(per_key).alias("_before"))

    out = b.join(summary, [key, _B], "left")
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}", F.when(F.col(pos) == 1, F.col(f"_before.{v}")).otherwise(F.col(f"_local_{v}"))
        )
    return out.drop(_B, pos, "_before", *[f"_local_{v}" for v in values])


def as_of(
    rows: DataFrame, states: DataFrame, key: str, ts: str, since: str, name: str, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Add `name`, the state of the row's key that began last at or before `ts`, as a struct; NULL before the first.

    `states` has the key and `since`; of several states that begin together the greatest
    struct of all their columns counts. No row is lost or repeated.
    """
    state = F.struct(*states.columns)
    begun = states.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(key, since).agg(F.max(state).alias("_state"))
    line = rows.select(key, F.col(ts).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        begun.select(key, F.col(since).alias("_at"), "_state"), allowMissingColumns=True
    )
    line = with_time_bucket(line, "_at", bucket_seconds)
    local = Window.partitionBy(key, _B).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("_local", F.max(F.when(F.col("_state").isNotNull(), F.struct("_at", "_state"))).over(local))
    # The last state of each bucket, carried over the buckets that follow.
    last = line.groupBy(key, _B).agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, _B, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    out = line.where(F.col("_row").isNotNull()).join(carried, [key, _B], "left")
    return out.select("_row.*", F.coalesce("_local._state", "_carried").alias(name))
