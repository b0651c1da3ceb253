"""Top-k selection, globally and per group.

A global top-k keeps `orderBy` next to `limit`, which Spark plans as
TakeOrderedAndProject: every task keeps its own k best rows and only those
reach the final merge. Per-group top-k ranks rows of already aggregated data
with a window partitioned by the group, so no task holds more than one
group's aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first `k` rows of `df` in `order`; the order must break every tie."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group by `order`; ties must be broken by `order`."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def by_count_then(count_col: str, *keys: str) -> list[Column]:
    """Highest count first, then the keys ascending (code points), NULLs last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]
