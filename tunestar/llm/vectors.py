"""Rows of embeddings as whole numbers, and their exchange with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def steps(vector: Column, scale: int = 256, largest: int = 2**53) -> Column:
    """Every entry as the number of whole steps of 1/scale in it; NULL for a vector that can't be used.

    Such a vector is NULL or empty, or has an entry that is NULL, not finite or has `largest` steps or more.
    """
    scaled = F.transform(vector, lambda entry: entry.cast("double") * scale)
    usable = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < float(largest), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(scaled, lambda entry: F.floor(entry)))


def of_one_length(rows: DataFrame, column: str = "x") -> tuple[DataFrame, int]:
    """Rows whose vector is as long as most are (of equally frequent lengths the longest), and that length.

    Rows with a NULL vector go. Without any row the length is 0.
    """
    lengths = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    first = lengths.orderBy(F.col("n").desc(), F.col("length").desc()).first()
    length = first["length"] if first else 0
    return rows.where(F.size(column) == length), length


def matrix(lists: pa.Array, length: int) -> np.ndarray:
    """A column of equally long bigint arrays as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), length)
