"""Whitening of embeddings: projections on the leading principal components, scaled to variance one.

The covariance is never built. Its leading eigenvectors come from products with it, and
each product is one distributed pass that centres the vectors and multiplies them with a
few columns. Only sums the size of those columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.eigen import leading_pairs
from tunestar.llm.vectors import matrix, of_one_length, steps
from tunestar.sources.warehouse import written

#: Entries of one stored block of vectors, which bounds the memory of a task.
BLOCK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What the fit has learnt: `count` distinct vectors with column sums `sums`, components as columns."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def _blocks(vectors: DataFrame, length: int) -> DataFrame:
    """Vectors of the column `x`, many to a row as the bytes of a matrix."""
    rows = max(1, BLOCK_ENTRIES // max(1, length))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = matrix(batch.column(0).slice(at, rows), length)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    return vectors.mapInArrow(packed, "block binary")


def _total(blocks: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all blocks of the array that `part` makes of each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cell in batch.column(0):
                made = part(np.frombuffer(cell.as_buffer(), np.int64).reshape(-1, length))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = blocks.mapInArrow(partial, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("at")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, length: int, components: int = 4) -> Whitening:
    """Learn from each distinct vector of the bigint array column `x` once."""
    blocks = written(_blocks(vectors.select("x").distinct(), length), "whitening-vectors")
    counted = _total(blocks, length, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(counted):
        return Whitening(0, np.zeros(length, np.int64), np.zeros(0), np.zeros((length, 0)), 0.0, 0.0)
    sums, count = counted[:-1], int(counted[-1])
    mean = sums / count

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _total(blocks, length, part).reshape(columns.shape) / count

    trace = float(_total(blocks, length, lambda x: np.array([np.square(x - mean).sum()]))[0]) / count
    variances, found = leading_pairs(product, length, components, trace)
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    width = len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ found / np.sqrt(variances)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    error = 0.0
    if width:
        moment = _total(blocks, length, moments).reshape(width + 1, width) / count
        error = float(np.abs(moment[:-1] - np.outer(moment[-1], moment[-1]) - np.eye(width)).max())
    return Whitening(count, sums, variances, found, trace, error)


def _deviations(x: np.ndarray, model: Whitening) -> list[Decimal]:
    """Exact sum over the entries of (count * x - sums) squared, for every row."""
    far = model.count * int(np.abs(x).max(initial=0)) + int(np.abs(model.sums).max(initial=0))
    exact = np.int64 if far * far * max(1, x.shape[1]) < 2**63 else object
    away = model.count * x.astype(exact) - model.sums.astype(exact)
    return [Decimal(int(total)) for total in (away * away).sum(axis=1)]


def whitened(
    embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per row and component.

    Entries count in whole steps of 1/scale. `whitened` is the centred vector's projection
    on the unit component over its standard deviation, `explained` the component's share of
    the variance, `deviation` the exact squared distance from the mean times n squared (NULL
    beyond 38 digits), and `identity_error` how far the covariance of the result is from the
    identity. n distinct vectors are learnt from, so repeated rows don't weigh more; they give
    equal rows.

    Rows give nothing when their vector is NULL, has an entry that is NULL, not finite or huge,
    or another length than most vectors. Components without variance are left out: equal
    vectors, a single one and an empty table give no rows. Other columns aren't read.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), steps(F.col(vector_col), scale).alias("x"))
    rows, length = of_one_length(written(rows, "whitening-rows"))
    model = fit_whitening(rows, length, components)
    width = len(model.variances)

    @F.pandas_udf("struct<white: array<double>, deviation: decimal(38,0)>")
    def projected(x: pd.Series) -> pd.DataFrame:
        table = np.stack(x.to_list()).astype(np.int64) if len(x) else np.zeros((0, length), np.int64)
        white = (table - model.sums / max(1, model.count)) @ model.components / np.sqrt(model.variances)
        far = [d if d < 10**38 else None for d in _deviations(table, model)]
        return pd.DataFrame({"white": list(white), "deviation": far})

    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    each = rows.select("id", projected("x").alias("p")).select("id", "p.deviation", F.posexplode("p.white").alias("at", "whitened"))
    return each.where(F.lit(width > 0)).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
