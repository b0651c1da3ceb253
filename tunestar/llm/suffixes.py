"""Removal of long passages that occur more than once, by sorted suffixes.

Sorting all suffixes of a corpus in one place is not possible, so equal strings
are first brought together. For every start of a string of `length` bytes, the
smallest hash of the short byte runs inside that string depends on the string
alone; equal strings therefore share it, wherever they stand. Consecutive starts
that owe it to the same run form one piece of text, and pieces that share it
with no other piece are done. The rest meet in one task, where a suffix array
and the common prefixes of its neighbours tell which strings occur twice.

The suffix array is built in two stages: suffixes that are smaller than their
successor are sorted directly, all others are induced from them by one scan over
the buckets of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.sources.warehouse import written

#: Bytes hashed at each position.
RUN = 16
#: Bytes of text in one suffix array, and pieces of one group that share a task.
ARRAY_BYTES = 1 << 19
BLOCK_PIECES = 1024


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number (data is padded by at least seven bytes)."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def least_hashes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a `length`-byte string in `text`: the smallest hash of the runs inside it,
    and whether the run at the start itself has that hash."""
    words = _words_at(np.frombuffer(text, np.uint8))
    hashes = words[: len(text) - RUN + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    own, window, width = hashes, length - RUN + 1, 1
    while 2 * width <= window:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = window - width
    hashes = np.minimum(hashes[: len(hashes) - rest], hashes[rest:])
    return hashes, own[: len(hashes)] == hashes


def text_pieces(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smallest hash, first start, number of starts) of each piece of a text.

    A piece also ends where the run with the smallest hash is left behind, so a text
    that repeats itself within a few bytes gives several pieces with the same hash.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    least, at_start = least_hashes(text, length)
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | at_start[:-1])))
    sizes = np.diff(np.append(first, len(least)))
    return least[first].view(np.int64), first.astype(np.int32), sizes.astype(np.int32)


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """The `wanted` starts of suffixes of `data`, in the order of their first `depth` bytes at least.

    A suffix that is not sorted directly is induced from its successor, so successors
    of wanted suffixes are ordered too, up to the next one that is sorted directly.
    """
    n, positions = len(data), np.arange(len(data))
    run_end = np.where(np.append(data[1:] != data[:-1], True), positions, n)
    run_end = np.minimum.accumulate(run_end[::-1])[::-1]
    smaller = (run_end < n - 1) & (data[np.minimum(run_end + 1, n - 1)] > data)
    last_wanted = np.maximum.accumulate(np.where(wanted, positions, -1))
    last_direct = np.maximum.accumulate(np.append(-1, np.where(smaller, positions, -1)[:-1]))
    ordered = wanted | (last_wanted > last_direct)

    raw = data.tobytes()
    direct = np.flatnonzero(smaller & ordered)
    direct = np.array(sorted(direct.tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    sizes = np.bincount(data[ordered], minlength=256)
    ends = np.cumsum(sizes)
    head = ends - sizes
    direct_first = ends - np.bincount(data[direct], minlength=256)
    order = np.empty(ends[-1], np.int64)
    order[np.concatenate([np.arange(a, b) for a, b in zip(direct_first, ends, strict=True)])] = direct

    def induce(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[ordered[before] & ~smaller[before]]
        letters = data[before]
        by_letter = np.argsort(letters, kind="stable")
        counts = np.bincount(letters, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[head[letters[by_letter]] + rank] = before[by_letter]
        head[:] += counts

    induce(np.array([n]))
    for letter in np.flatnonzero(sizes):
        at = ends[letter] - sizes[letter]
        while at < head[letter]:  # a scan of its own entries may add more to the same bucket
            at, done = head[letter], at
            induce(order[done:at])
        induce(order[direct_first[letter] : ends[letter]])
    return order[wanted[order]]


def long_common_prefix(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at `a` and `b` agree in their first `length` bytes (pairwise)."""
    words = _words_at(np.append(data, np.zeros(8, np.uint8)))
    agree = np.zeros(len(a), bool)
    left = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        left = left[words[a[left] + at] == words[b[left] + at]]
    agree[left] = True
    return agree


def repeated_starts(pieces: list[bytes], starts: list[int], length: int) -> list[np.ndarray]:
    """For each piece, which of its first `starts` positions begin a string that another position also begins."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = np.cumsum([0, *map(len, pieces)])
    counted = np.zeros(len(data), bool)
    for at, count in zip(offsets, starts, strict=False):
        counted[at : at + count] = True
    order = suffix_array(data, length, counted)
    same = long_common_prefix(data, order[:-1], order[1:], length)
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[at : at + count] for at, count in zip(offsets, starts, strict=False)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of each stretch of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


_PIECES = "k1 bigint, k2 bigint, least bigint, digest binary, start int, starts int"
_FOUND = "least bigint, digest binary, first int, last int, part int, probes binary"
#: A string of a block: its hash, and one piece and position where it starts.
PROBE = np.dtype([("hash", "<u8"), ("digest", "V16"), ("first", "<i4")])


def _pieces_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        least, digests, start, starts, row = [], [], [], [], []
        for i, text in enumerate(batch.column("text")):
            text = text.as_py() or b""
            hashes, first, sizes = text_pieces(text, length)
            least.append(hashes)
            start.append(first)
            starts.append(sizes)
            row.append(np.full(len(first), i))
            digests += [
                xxhash.xxh3_128_digest(text[a : a + n + length - 1])
                for a, n in zip(first.tolist(), sizes.tolist(), strict=True)
            ]
        if digests:
            row = pa.array(np.concatenate(row))
            yield pa.RecordBatch.from_arrays(
                [batch.column("k1").take(row), batch.column("k2").take(row), pa.array(np.concatenate(least)),
                 pa.array(digests, pa.binary()), pa.array(np.concatenate(start)), pa.array(np.concatenate(starts))],
                ["k1", "k2", "least", "digest", "start", "starts"],
            )


def _found(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    names = ["least", "digest", "first", "last", "part", "probes"]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _search(rows: list[dict], length: int) -> pa.RecordBatch:
    found, probes = [], {}
    flags = repeated_starts([r["piece"] for r in rows], [r["starts"] for r in rows], length)
    for r, again in zip(rows, flags, strict=True):
        if r["copies"] > 1:
            again = np.ones(r["starts"], bool)
        found += [(r["least"], r["digest"], int(a), int(b), None, None) for a, b in zip(*_runs(again), strict=True)]
        if r["blocks"] > 1:
            held = np.zeros(r["starts"], PROBE)
            held["hash"] = [xxhash.xxh3_64_intdigest(r["piece"][i : i + length]) for i in range(r["starts"])]
            held["digest"], held["first"] = np.void(r["digest"]), np.arange(r["starts"])
            probes.setdefault((r["least"], r["blocks"]), []).append(held)
    for (least, blocks), held in probes.items():
        held = np.concatenate(held)
        held = held[np.unique(held["hash"], return_index=True)[1]]
        parts = held["hash"] % np.uint64(blocks)
        for part in np.unique(parts).tolist():
            found.append((least, None, None, None, part, held[parts == part].tobytes()))
    return _found(found)


def _across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that several blocks of a group hold, from rows sorted by group and part."""

    def repeated(least: int, held: list[bytes]) -> list[tuple]:
        probes = np.frombuffer(b"".join(held), PROBE)
        _, place, times = np.unique(probes["hash"], return_inverse=True, return_counts=True)
        again = probes[times[place] > 1]
        return [(least, p["digest"].tobytes(), int(p["first"]), int(p["first"]) + 1, None, None) for p in again]

    key, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["least"], row["part"]) != key and held:
                yield _found(repeated(key[0], held))
                held = []
            key = row["least"], row["part"]
            held.append(row["probes"])
    if held:
        yield _found(repeated(key[0], held))


def _search_groups(batches: Iterator[pa.RecordBatch], length: int, array_bytes: int) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over whole groups of sorted rows, several small groups together."""
    held, size, group = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size >= array_bytes and (row["least"], row["block"]) != group:
                yield _search(held, length)
                held, size = [], 0
            group = (row["least"], row["block"])
            held.append(row)
            size += len(row["piece"])
    if held:
        yield _search(held, length)


def repeated_passages(
    documents: DataFrame, text_col: str = "text", length: int = 400,
    array_bytes: int = ARRAY_BYTES, block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """(k1, k2, runs) with the repeated byte runs of each distinct row key.

    k1 and k2 are hashes that together name a row by its text and its id; equal rows share them.
    `runs` holds (begin, end) byte ranges covered by strings of `length` bytes that also start elsewhere.
    """
    rows = documents.select("k1", "k2", F.col(text_col).cast("binary").alias("text"))
    pieces = written(rows.mapInArrow(lambda b: _pieces_of(b, length), _PIECES), "passage-pieces")
    shared = pieces.groupBy("least").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("least")
    shared = written(shared, "passage-shared")  # so that the join can split a hash that very many pieces share
    pieces = written(pieces.join(shared, "least"), "passage-candidates")
    distinct = pieces.groupBy("least", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("k1", "k2", "start", "starts")).alias("at")
    )
    distinct = written(distinct, "passage-distinct")
    crowd = distinct.groupBy("least").agg(
        F.ceil(F.count(F.lit(1)) / block_pieces).alias("blocks"), F.count(F.lit(1)).alias("kinds")
    )
    crowd = written(crowd, "passage-crowds")  # stored first, like `shared`
    sized = distinct.join(crowd, "least")
    wanted = sized.where("kinds > 1").select(
        "least", "digest", "copies", "blocks", "at.*", F.pmod(F.xxhash64("digest"), "blocks").alias("block")
    )
    texts = (
        rows.join(wanted, ["k1", "k2"])
        .select(
            "least", "block", "digest", "copies", "blocks", "starts",
            F.substring("text", F.col("start") + 1, F.col("starts") + F.lit(length - 1)).alias("piece"),
        )
        .repartition("least", "block")
        .sortWithinPartitions("least", "block")
    )
    found = written(texts.mapInArrow(lambda b: _search_groups(b, length, array_bytes), _FOUND), "passage-found")
    across = (
        found.where("probes is not null")
        .repartition("least", "part")
        .sortWithinPartitions("least", "part")
        .mapInArrow(_across_blocks, _FOUND)
    )
    again = found.where("probes is null").unionByName(across).select("least", "digest", "first", "last")
    # Pieces that are all equal repeat in full; there is nothing to sort.
    alike = sized.where("kinds = 1").select("least", "digest", F.lit(0).alias("first"), F.col("at.starts").alias("last"))
    again = again.unionByName(alike)
    covered = pieces.join(again, ["least", "digest"]).select(
        "k1", "k2", (F.col("start") + F.col("first")).alias("begin"),
        (F.col("start") + F.col("last") + F.lit(length - 1)).alias("end"),
    )
    return covered.groupBy("k1", "k2").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))


def cut_runs(text: bytes | None, runs) -> tuple[bytes, int, int]:
    """(what is left of a text without the byte ranges, removed bytes, number of removed runs)."""
    text = text or b""
    kept, at, removed, spans = [], 0, 0, 0
    for begin, end in sorted((r["begin"], r["end"]) for r in ([] if runs is None else runs)):
        if begin > at or not spans:
            kept.append(text[at:begin])
            spans += 1
            removed += end - begin
        else:
            removed += max(0, end - at)
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), removed, spans


def without_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, **sizes: int
) -> DataFrame:
    """`documents` with `remaining` (binary), `n_removed` and `n_spans` added, in place of columns called so.

    A byte is removed when a string of `length` bytes that covers it also starts
    anywhere else, in the same text or in another. NULL texts count as empty, and
    repeated rows remove each other's passages. An empty table gives no rows. `sizes`
    are the sizes of one suffix array, as in `repeated_passages`.
    """

    @F.pandas_udf("remaining binary, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_runs(t, r) for t, r in zip(texts, runs, strict=True)], columns=["remaining", "n_removed", "n_spans"])

    own = [c for c in documents.columns if c not in ("remaining", "n_removed", "n_spans")]
    keyed = documents.select(
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("k1"), F.xxhash64(id_col).alias("k2"),
        F.col(text_col).alias("text"), F.struct(*own).alias("own"),
    )
    joined = keyed.join(repeated_passages(keyed, "text", length, **sizes), ["k1", "k2"], "left")
    return joined.select("own", cut(F.col("text").cast("binary"), "runs").alias("cut")).select("own.*", "cut.*")
