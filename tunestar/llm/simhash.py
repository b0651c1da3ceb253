"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint holds the majority bit of all word-shingle hashes of a text. Two
fingerprints are linked when they differ in few bits, and documents that links
connect form one component.

Linking never compares all pairs. The 64 bits are cut into blocks; fingerprints
that differ in at most `max_bits` bits agree on all but `max_bits` of them, so only
fingerprints that share such a set of blocks meet. Among those, a table with each
fingerprint's Hamming distances to many reference fingerprints (the pivots)
discards pairs: by the triangle inequality a pair within `max_bits` bits differs by
at most `max_bits` in every column. What is left is verified bit by bit.
Where very many fingerprints share the same blocks, they meet instead through the
values one bit flip away; each such value has at most one more neighbour than
there are free bits, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.graph import connected_components
from tunestar.sources.warehouse import written

BLOCKS = 5
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 32, dtype=np.uint64)
#: Groups with more fingerprints than this meet through single bit flips.
CROWD = 256
#: Shingle hashes whose bits are counted at once, which bounds memory on long texts.
CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a text; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    joined = b" ".join(words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        digests = [
            xxhash.xxh64_digest(joined[a:b], 42)
            for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK], strict=True)
        ]
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a bigint; NULL texts count as empty."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _block_masks(max_bits: int) -> list[int]:
    """Bit masks, as signed numbers, of every set of blocks that two linked fingerprints can share."""
    edges = np.linspace(0, 64, max(BLOCKS, max_bits + 1) + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _pairs_by_pivots(rows: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Linked pairs inside each group of rows sorted by (mask_no, part)."""
    held = None
    for batch in rows:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = batch.iloc[-1]
        open_group = ((batch["mask_no"] == last["mask_no"]) & (batch["part"] == last["part"])).to_numpy()
        held = batch[open_group]
        yield _linked(batch[~open_group], max_bits)
    if held is not None:
        yield _linked(held, max_bits)


def _linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], rows["part"], rows["mask_no"]))
    prints, table, ids = prints[order], table[order], rows["node"].to_numpy()[order]
    mask_no, part = rows["mask_no"].to_numpy()[order], rows["part"].to_numpy()[order]
    found, left, step = [], np.arange(len(prints)), 1
    while len(left := left[left + step < len(prints)]):
        right = left + step
        near = (mask_no[left] == mask_no[right]) & (part[left] == part[right])
        near &= table[right, 0] - table[left, 0] <= max_bits  # sorted by it: no later row comes back into reach
        left, right = left[near], right[near]
        close = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_bits
        a, b = left[close], right[close]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found.append(pd.DataFrame({"src": ids[a[same]], "dst": ids[b[same]]}))
        step += 1
    return pd.concat(found) if found else pd.DataFrame({"src": ids[:0], "dst": ids[:0]})


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst) node pairs that connect all fingerprints within `max_bits` bits of each other.

    `prints` has one row per distinct `fingerprint`, with its `node`. Every two
    fingerprints that close are connected through the result, directly or by a
    third one that is within reach of both.
    """
    if max_bits > 2:
        raise ValueError("crowded blocks are linked through single bit flips, which reach two bits at most")
    masks = F.array(*[
        F.struct(F.lit(i).alias("mask_no"), F.lit(m).cast("bigint").alias("mask")) for i, m in enumerate(_block_masks(max_bits))
    ])
    keyed = prints.select("node", "fingerprint", F.explode(masks).alias("m")).select(
        "node", "fingerprint", "m.*", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("part")
    )
    shared = keyed.groupBy("mask_no", "part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meeting = written(keyed.join(shared, ["mask_no", "part"]), "simhash-blocks")
    kind = prints.schema["node"].dataType.simpleString()
    direct = (
        meeting.where(F.col("members") <= CROWD)
        .select("mask_no", "part", "node", "fingerprint")
        .repartition("mask_no", "part")
        .sortWithinPartitions("mask_no", "part")
        .mapInPandas(lambda rows: _pairs_by_pivots(rows, max_bits), f"src {kind}, dst {kind}")
    )
    bits = F.array(F.lit(0).cast("bigint"), *[F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)])
    flips = F.filter(bits, lambda b: b.bitwiseAND(F.col("mask")) == 0)
    around = (
        meeting.where(F.col("members") > CROWD)
        .select("node", F.col("fingerprint"), "mask_no", F.explode(flips).alias("flip"))
        .select("node", "mask_no", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    )
    # With one bit allowed only a fingerprint's own value may connect it to flipped neighbours.
    centre = around.groupBy("mask_no", "value").agg(
        F.min("node").alias("low"), F.min(F.when(F.col("flip") == 0, F.col("node"))).alias("own")
    )
    hub = F.col("low") if max_bits == 2 else F.col("own") if max_bits == 1 else F.lit(None)
    bridged = around.join(centre, ["mask_no", "value"]).select(hub.cast(kind).alias("src"), F.col("node").alias("dst"))
    return direct.unionByName(bridged.where("src <> dst")).distinct()


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row of `documents`.

    component_id is the smallest id that can be reached over links, itself
    included. Empty and NULL texts have fingerprint zero and link like any other.
    Repeated rows each give a row; a NULL id gets the component of its text.
    Other columns of `documents` are not read. An empty table gives no rows.
    """
    prints = written(
        documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "simhash-fingerprints",
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "simhash-distinct")
    nodes = distinct.where(F.col("node").isNotNull())
    labels = connected_components(nodes.select(F.col("node").alias("id")), fingerprint_links(nodes, max_bits))
    components = distinct.join(labels.withColumnRenamed("id", "node"), "node", "left")
    return prints.join(components.select("fingerprint", "label"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("label").alias("component_id")
    )
