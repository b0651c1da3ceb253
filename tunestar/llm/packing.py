"""Packing documents into training batches with as little padding as possible.

A batch pads its rows to one length, the upper bound of a length bucket. The
bounds come from dynamic programming over the histogram of all lengths, which
finds the buckets with the least padding; batches within a token budget are
then filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.texts import words
from tunestar.sources.warehouse import written

#: Rows numbered in one task.
SHARD_ROWS = 200_000


def best_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` length buckets that pad the least over a histogram of lengths."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()])))
    # With all lengths covered up to i, the padded size is what bucket bounds decide; tokens themselves are fixed.
    best, cuts = np.append(0.0, np.full(len(lengths), np.inf)), []
    for _ in range(min(buckets, len(lengths))):
        cost = best[None, :-1] + lengths[:, None] * (rows[1:, None] - rows[None, :-1])
        cost[np.triu_indices(len(lengths), 1)] = np.inf
        cuts.append(cost.argmin(axis=1))
        best = np.append(0.0, cost.min(axis=1))
    bounds, end = [], len(lengths)
    for cut in reversed(cuts):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(cut[end - 1])
    return bounds[::-1]


def packed(
    documents: DataFrame, max_tokens: int = 2048, buckets: int = 16, budget: int = 65_536,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, piece, n_tokens, bucket_length, batch) for every training piece of every document.

    Tokens are words between white space. A document of more than `max_tokens`
    gives several pieces, numbered from 0, so no text is cut off; a NULL text or
    one without words gives one piece of 0 tokens. Pieces of a bucket are padded
    to `bucket_length`; rows with equal `bucket_length` and `batch` form a batch,
    which holds at most `budget` tokens with padding, or a single piece. Repeated
    rows are packed each. An empty table gives no rows.
    """
    n = F.size(words(F.col(text_col)))
    sized = documents.select(F.col(id_col).alias("id"), n.alias("n"))
    last = F.greatest(F.lit(0), F.ceil(F.col("n") / max_tokens).cast("int") - 1)
    pieces = written(
        sized.select("id", "n", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
            "id", "piece", F.least(F.lit(max_tokens), F.col("n") - F.col("piece") * max_tokens).alias("n_tokens")
        ),
        "packing-pieces",
    )
    # At most one row for each length up to max_tokens.
    histogram = dict(pieces.groupBy("n_tokens").count().collect())
    bounds = F.array(*[F.lit(b) for b in best_bounds(histogram, buckets)]).cast("array<int>")
    shards = sum(histogram.values()) // SHARD_ROWS + 1
    placed = pieces.withColumns({
        "bucket_length": F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens"))),
        "shard": F.pmod(F.xxhash64("id", "piece"), F.lit(shards)),
    })
    inside = Window.partitionBy("shard", "bucket_length").orderBy("id", "piece")
    before = Window.partitionBy("bucket_length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket_length").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "bucket_length", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    place = F.col("offset") + F.col("row") - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), "bucket_length")))
    return (
        placed.withColumn("row", F.row_number().over(inside))
        .join(offsets, ["shard", "bucket_length"])
        .select(F.col("id").alias(id_col), "piece", "n_tokens", "bucket_length", F.floor(place / room).alias("batch"))
    )
