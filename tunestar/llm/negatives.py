"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

The score of two vectors is their inner product. Before it is computed, summaries bound
it: each vector is cut into segments, of which only the mean and the deviation (the length
of what is left without the mean) are compared. The products of the means, plus or minus
the products of the deviations, enclose the score. Segments are refined in steps; a row
leaves as soon as it can't enter an anchor's list any more, and what is left is scored exactly.

Anchors go through the rows in batches of a fixed size, so neither the driver nor a task
holds more anchors than that, and rows are never sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.vectors import matrix, of_one_length, steps
from tunestar.operators.topk import rank_within
from tunestar.sources.warehouse import new_run_dir, written

#: Vector entries of one batch of anchors (8 MB).
BATCH_ENTRIES = 1 << 20
#: Anchors and rows whose scores a task holds at once.
GROUP, CHUNK = 64, 1 << 13
#: Entries of a segment in each refinement.
SEGMENTS = (16, 4)
#: Entries below this many steps have scores within a bigint, up to 2,048 of them.
LARGEST = 2**26


@dataclass
class Search:
    """Anchors of one batch with the score ranges in which each looks for `wanted` rows.

    `low` and `high` have a column for each range. `same` asks for the anchor's own label.
    """

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray
    wanted: int
    same: bool


def summary(x: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """(means, deviations) of the segments of every row, scaled so that their products bound products of rows."""
    padded = np.pad(x, ((0, 0), (0, -x.shape[1] % entries))).reshape(len(x), -1, entries)
    means = padded.mean(axis=2)
    return means * np.sqrt(entries), np.linalg.norm(padded - means[:, :, None], axis=2)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; as doubles where these hold every sum."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


class _Best:
    """The best rows so far for a group of anchors, per anchor and range."""

    def __init__(self, search: Search, group: slice):
        self.search, self.group, self.at = search, group, np.arange(len(search.ids))[group]
        self.low, self.high = search.low[group].copy(), search.high[group]
        self.found = [pd.DataFrame({"at": [], "id": [], "score": []}, dtype="int64") for _ in range(self.low.shape[1])]
        self.summaries = [summary(search.x[group], entries) for entries in SEGMENTS]
        self.reach = np.linalg.norm(search.x[group].astype(float), axis=1)

    def add(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, summaries: list, reach: np.ndarray) -> None:
        search, group = self.search, self.group
        fits = ((search.labels[group][:, None] == labels) == search.same) & (search.ids[group][:, None] != ids)
        floor, roof = self.low.min(axis=1)[:, None], self.high.max(axis=1)[:, None]
        left = np.arange(len(ids))
        for (means, deviations), (row_means, row_deviations) in zip(self.summaries, summaries, strict=True):
            stay = fits.any(axis=0)
            left, fits = left[stay], fits[:, stay]
            middle, spread = means @ row_means[left].T, deviations @ row_deviations[left].T
            spread += 1e-12 * self.reach[:, None] * reach[left] * x.shape[1]  # rounding
            fits &= (middle + spread >= floor) & (middle - spread <= roof)
        stay = fits.any(axis=0)
        left, fits = left[stay], fits[:, stay]
        if not len(left):
            return
        scores = _products(search.x[group], x[left])
        for place in range(len(self.found)):
            self._merge(place, ids[left], scores, fits)

    def _merge(self, place: int, ids: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        wanted = self.search.wanted
        fits = fits & (scores >= self.low[:, place, None]) & (scores <= self.high[:, place, None])
        if scores.shape[1] > wanted:
            least = np.partition(np.where(fits, scores, np.iinfo(np.int64).min), -wanted, axis=1)[:, -wanted]
            fits &= scores >= least[:, None]
        anchor, row = np.nonzero(fits)
        if not len(anchor):
            return
        new = pd.DataFrame({"at": self.at[anchor], "id": ids[row], "score": scores[anchor, row]})
        both = pd.concat([self.found[place], new]).sort_values(["at", "score", "id"], ascending=[True, False, True])
        best = both.groupby("at").head(wanted)
        self.found[place] = best
        full = best.groupby("at")["score"].agg(["size", "min"])
        full = full[full["size"] == wanted]
        self.low[full.index - self.at[0], place] = full["min"]


def _searched(rows: DataFrame, search: Search, length: int) -> DataFrame:
    """(at, place, id, score, rank): the first rows for each anchor and range, higher scores first, then smaller ids."""

    def search_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [_Best(search, slice(at, at + GROUP)) for at in range(0, len(search.ids), GROUP)]
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                x = matrix(part.column(2), length)
                ids, labels = (part.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                summaries = [summary(x, entries) for entries in SEGMENTS]
                reach = np.linalg.norm(x.astype(float), axis=1)
                for group in groups:
                    group.add(ids, labels, x, summaries, reach)
        for group in groups:
            for place, found in enumerate(group.found):
                yield pa.RecordBatch.from_pandas(found.assign(place=place)[["at", "place", "id", "score"]], preserve_index=False)

    found = rows.select("id", "label", "x").mapInArrow(search_rows, "at bigint, place bigint, id bigint, score bigint")
    return rank_within(found, ["at", "place"], [F.col("score").desc(), F.col("id")], search.wanted)


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
    scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchors` says of which rows to start from. The `positives` best other rows of an
    anchor's label are its positives; for each of them come the `negatives` best rows of
    other labels whose score lies within `band`, in percent of the positive's. Entries count
    in whole steps of 1/scale, and ties go to the smaller id. An anchor that is alone with
    its label, and a positive with nothing in the band, give no rows.

    Rows take no part when the id, the label or the vector is NULL, or the vector has an entry
    that is NULL, not finite or of 2**26 steps and more, or another length than most. Of rows
    with the same id the one with the smallest label and vector counts. Ids are bigint. Other
    columns aren't read, and an empty table gives no rows.
    """
    usable = embeddings.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), anchors.alias("anchor"),
        steps(F.col(vector_col), scale, LARGEST).alias("x"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull())
    single = usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    rows, length = of_one_length(written(single, "negatives-rows"))
    starts = rows.where("anchor")
    batches = starts.count() * length // BATCH_ENTRIES + 1
    path = new_run_dir(embeddings.sparkSession, "hard-negatives")
    for batch in range(batches):
        mine = starts.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch)
        _mined(rows, mine, length, positives, negatives, band).write.mode("append").parquet(path)
    return embeddings.sparkSession.read.parquet(path)


def _mined(rows: DataFrame, starts: DataFrame, length: int, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """`hard_negatives` of one batch of anchors."""
    spark = rows.sparkSession
    batch = starts.select("id", "label", "x").orderBy("label", "id").toArrow().combine_chunks()
    ids, labels = (batch.column(i).to_numpy() for i in range(2))
    x = np.array(batch.column(2).to_pylist(), np.int64).reshape(len(ids), length)
    ends = np.iinfo(np.int64)
    everything = np.full((len(ids), 1), ends.min), np.full((len(ids), 1), ends.max)
    near = _searched(rows, Search(ids, labels, x, *everything, positives, True), length).toPandas()
    low, high = np.full((len(ids), positives), 1), np.full((len(ids), positives), 0)
    place = near["at"].to_numpy(), near["rank"].to_numpy() - 1
    score = near["score"].to_numpy()
    low[place], high[place] = -(-band[0] * score // 100), band[1] * score // 100
    found = _searched(rows, Search(ids, labels, x, low, high, negatives, False), length)
    near["anchor_id"] = ids[near["at"]]
    known = spark.createDataFrame(
        near.assign(place=near["rank"] - 1)[["at", "place", "anchor_id", "id", "score"]].astype("int64"),
        "at bigint, place bigint, anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    return found.join(known, ["at", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
