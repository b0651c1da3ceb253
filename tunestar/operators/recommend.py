"""The best new items of every user under a factor model, with few rows moved between tasks.

A score is the inner product of a user's and an item's factors. A task compares one group of
users with one group of items and returns only the best items that each user has not met.
Items are tried by falling length of their factors: that length times the user's bounds every
score still to come, so a user leaves as soon as no later item can enter the list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.topk import rank_within

#: Users and items that one task compares.
USERS, ITEMS = 1 << 15, 1 << 18
#: Users and items whose scores a task holds at once.
BLOCK, CHUNK = 256, 1 << 13


def _factors(table: pa.Table) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["features"].chunks])
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _met(users: pa.Table, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(user row, place in `ids`) of the items among `ids` that users have met, by user row."""
    lists = [c for c in users["met"].chunks if len(c)]
    counts = np.concatenate([c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for c in lists])
    items = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists])
    by_id = np.argsort(ids)
    at = by_id[np.minimum(np.searchsorted(ids, items, sorter=by_id), len(ids) - 1)]
    here = ids[at] == items
    return np.repeat(np.arange(users.num_rows), counts)[here], at[here]


def _first(row: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The `k` best entries of each row, ties by smaller item, and the place of each in its row."""
    order = np.lexsort((item, -score, row))
    row, item, score = row[order], item[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    return row[kept], item[kept], score[kept], place[kept]


def _best_of_block(
    u: np.ndarray, x: np.ndarray, ids: np.ndarray, lengths: np.ndarray, met: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, ...]:
    reach, least = np.linalg.norm(u, axis=1) * (1 + 1e-6), np.full(len(u), -np.inf, np.float32)
    row, item, score = np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, np.float32)
    for start in range(0, len(x), CHUNK):
        rows = np.flatnonzero(reach * lengths[start] >= least)
        if not len(rows):
            break
        scores = (u[rows] @ x[start : start + CHUNK].T).astype(np.float32)
        line = np.full(len(u), -1)
        line[rows] = np.arange(len(rows))
        near = (met[1] >= start) & (met[1] < start + CHUNK) & (line[met[0]] >= 0)
        scores[line[met[0][near]], met[1][near] - start] = -np.inf
        floor = least[rows]
        if scores.shape[1] > k and (new := np.isneginf(floor)).any():
            floor[new] = np.partition(scores[new], -k, axis=1)[:, -k]
        r, c = np.nonzero((scores >= floor[:, None]) & ~np.isneginf(scores))
        row, item, score, place = _first(
            np.append(row, rows[r]), np.append(item, ids[start + c]), np.append(score, scores[r, c]), k
        )
        full = place == k - 1
        least[row[full]] = score[full]
    return row, item, score


def best_new_items(users: DataFrame, items: DataFrame, met: DataFrame, k: int) -> DataFrame:
    """(user_id, item, score, rank) of the `k` best items of each user that are not in `met`.

    `users` and `items` have `id` and `features`, `met` has `user_id` and `item`. Equal scores
    are ranked by smaller item. Users who have met nearly all items get what is left.
    """
    user_groups, item_groups = (max(1, math.ceil(df.count() / size)) for df, size in ((users, USERS), (items, ITEMS)))

    def group(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            x, ids = _factors(right), right["id"].to_numpy()
            lengths = np.linalg.norm(x, axis=1)
            order = np.lexsort((ids, -lengths))
            x, ids, lengths = x[order], ids[order], lengths[order]
            u, names, (met_by, met_at) = _factors(left), left["id"].to_numpy(), _met(left, ids)
            for start in range(0, len(u), BLOCK):
                a, b = np.searchsorted(met_by, (start, start + BLOCK))
                block = _best_of_block(u[start : start + BLOCK], x, ids, lengths, (met_by[a:b] - start, met_at[a:b]), k)
                found.append((names[start + block[0]], *block[1:]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float32()), strict=True)],
                        names=["user_id", "item", "score"])

    lists = met.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item").alias("met"))
    left = users.join(lists, "id", "left").select(
        "id", "features", F.coalesce("met", F.array().cast("array<int>")).alias("met"),
        group(user_groups).alias("users"), every(item_groups).alias("items"),
    )
    right = items.select("id", "features", group(item_groups).alias("items"), every(user_groups).alias("users"))
    candidates = left.groupBy("users", "items").cogroup(right.groupBy("users", "items")).applyInArrow(
        best, "user_id int, item int, score float"
    )
    return rank_within(candidates, ["user_id"], [F.col("score").desc(), F.col("item").asc()], k)
