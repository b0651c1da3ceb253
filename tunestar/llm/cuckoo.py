"""Exact duplicates by an index of live digests in cuckoo filters.

Digests are dealt to shards. Each shard keeps a cuckoo filter, a compact table of
short fingerprints that can also forget: a digest the filter does not know is new,
and a hit is verified against the full digests stored in its bucket. When no slot
can be freed for a new fingerprint, the filter doubles and is filled again from the
stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.texts import spaced
from tunestar.sources.warehouse import written

SLOTS = 4
KICKS = 200
#: Digests in one shard, which bounds a task's memory.
SHARD_DIGESTS = 250_000
#: Rows of one digest that can reach its shard after the first aggregation.
SALTS = 16


class DigestIndex:
    """Live digests with a value each; `buckets` is a power of two."""

    def __init__(self, buckets: int = 1024):
        self.buckets = buckets
        self.slots: list[list[int]] = [[] for _ in range(buckets)]
        self.content: list[list[list]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:10], "big") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) % self.buckets

    def get(self, digest: bytes) -> list | None:
        """The stored [digest, value] entry, or None."""
        mark, first, second = self._places(digest)
        if mark not in self.slots[first] and mark not in self.slots[second]:
            return None
        return next((entry for entry in self.content[first] if entry[0] == digest), None)

    def insert(self, digest: bytes, value: object) -> None:
        """Add a digest that the index does not hold."""
        self.content[self._places(digest)[1]].append([digest, value])
        if not self._place(digest):
            self._grow()

    def delete(self, digest: bytes) -> None:
        """Forget a digest that the index holds."""
        mark, first, second = self._places(digest)
        self.slots[first if mark in self.slots[first] else second].remove(mark)
        self.content[first] = [entry for entry in self.content[first] if entry[0] != digest]

    def entries(self) -> Iterator[list]:
        for bucket in self.content:
            yield from bucket

    def _place(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        bucket = first if len(self.slots[first]) < SLOTS else second
        for kick in range(KICKS):
            if len(self.slots[bucket]) < SLOTS:
                self.slots[bucket].append(mark)
                return True
            held = self.slots[bucket]
            held[kick % SLOTS], mark = mark, held[kick % SLOTS]
            bucket = self._other(bucket, mark)
        return False

    def _grow(self) -> None:
        stored = list(self.entries())
        while True:
            self.__init__(2 * self.buckets)
            for entry in stored:
                self.content[self._places(entry[0])[1]].append(entry)
            if all(self._place(entry[0]) for entry in stored):
                return


def _live(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The live digests of the shards in one task, from rows sorted by shard, insertions before deletions."""
    shard, index = None, DigestIndex()
    for batch in batches:
        for at, digest, copies, length, keep in batch.itertuples(index=False):
            if at != shard:
                yield _table(index)
                shard, index = at, DigestIndex()
            digest = bytes(digest)
            entry = index.get(digest)
            if entry is None:
                if copies > 0:
                    index.insert(digest, [copies, length, keep])
                continue
            value = entry[1]
            value[0] += copies
            if value[0] <= 0:
                index.delete(digest)
            elif copies < 0:
                value[2] = None if value[2] == keep else value[2]
            elif (-length, keep) < (-value[1], value[2]):
                value[1:] = length, keep
    yield _table(index)


def _table(index: DigestIndex) -> pd.DataFrame:
    rows = [(digest, *value) for digest, value in index.entries()]
    return pd.DataFrame(rows, columns=["digest", "copies", "length", "keep"])


def digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, length, digest): code points of each text, and the SHA-256 of the text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(F.replace(spaced(text), F.lit(" ")).cast("binary"), 256))
    return documents.select(F.col(id_col).alias("id"), F.length(text).alias("length"), digest.alias("digest"))


def live_digests(inserted: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """(digest, copies, length, keep) of the digests that are still live.

    `inserted` and `deleted` have the columns of `digests`; a deletion takes one
    copy away, and a digest without copies leaves the index. `keep` is the id of
    the longest text, of equal ones the smallest id; it is NULL when that row was
    deleted and others stay, until the index is built from the rows that are left.
    """
    shards = inserted.count() // SHARD_DIGESTS + 1
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS))
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("none"), "id")).alias("best")
    changes = inserted.groupBy("digest", salt.alias("salt")).agg(F.count(F.lit(1)).alias("copies"), best).select(
        "digest", "copies", (-F.col("best.shorter")).alias("length"), F.col("best.id").alias("keep")
    )
    if deleted is not None:
        changes = changes.unionByName(deleted.select("digest", F.lit(-1).cast("bigint").alias("copies"), "length", F.col("id").alias("keep")))
    kind = inserted.schema["id"].dataType.simpleString()
    return (
        changes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
        .select("shard", "digest", "copies", "length", "keep")
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("copies").desc())
        .mapInPandas(_live, f"digest binary, copies bigint, length int, keep {kind}")
    )


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when they are the same without ASCII white space; NULL counts
    as empty. The longest text of a group stays, of equally long ones the smallest
    id. Ids should be unique: of repeated rows with the id that stays, all are kept.
    """
    rows = written(digests(documents, id_col, text_col), "digests")
    index = live_digests(rows).withColumnRenamed("length", "longest")
    return rows.join(index, "digest").select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
