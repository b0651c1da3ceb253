"""Language model scores by context-tree weighting over bytes.

Every byte is coded as eight binary decisions. For each of the last bytes that may
count as context, from none to DEPTH, a Krichevsky-Trofimov estimate tells how
likely a decision is; context-tree weighting mixes the estimates of all depths by
how well each has coded the training text. The counts behind them cover all
training documents and every context in them.

Sums over the contexts that are one byte longer give the weights, those that are one byte
shorter the mixed probabilities. Contexts are dealt to tasks by their last bytes, so that
each task weighs whole branches of the tree, and only its top is summed across tasks. A
decision that a context has never met is coded by the longest of its endings that has.

Texts are scored in blocks: a block gets the probabilities of the byte runs that occur
in it, so no process holds the tree.

A unigram model over words gives a score to compare with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tunestar.sources.warehouse import written

DEPTH = 5
#: Bytes of context that longer contexts must share to be weighed in one task.
SHARED = 2
#: Runs weighed at once, if they don't share their ending.
TOGETHER = 200_000
#: Words whose counts are broadcast; the counts of all others are joined.
FREQUENT_WORDS = 1 << 17
END = b"\n"
PAD = 8 * END
#: Bytes scored or counted at once.
CHUNK = 1 << 21
#: Different words counted before their counts are handed on.
WORDS = 200_000
#: Bytes of the texts that are scored with one table of probabilities.
BLOCK = 1 << 25
GRAM, WORD, TEXT = 0, 1, 2


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-case words and the end of a text."""
    return [*(text or b"").lower().split(), END]


def _code(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, it and the seven bytes before it as one number; where each text begins."""
    coded = [b" ".join(t[:-1]) + END for t in texts]
    lengths = np.array([len(c) for c in coded])
    data = np.frombuffer(PAD + PAD.join(coded), np.uint8)
    grams = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))[1:]
    keep = np.ones(len(grams), bool)
    gaps = np.cumsum(lengths + len(PAD))[:-1] - len(PAD)
    keep[(gaps[:, None] + np.arange(len(PAD))).ravel()] = False
    return grams[keep].astype(np.uint64), np.cumsum(lengths) - lengths


def _chunks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        held.append(tokens(text))
        size += len(text or b"")
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of n for each."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n, first)


def _blocks(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with their block; the byte runs of each block and the words, with their counts in training texts."""

    def rows(kind: int, key: pa.Array, n: np.ndarray | None = None, texts: pa.RecordBatch | None = None) -> pa.RecordBatch:
        own = {"kind": pa.array(np.full(len(key), kind, np.int32)), "block": pa.array(np.full(len(key), block)), "key": key}
        own |= {} if n is None else {"n": pa.array(n.astype(np.int64))}
        own |= {} if texts is None else {c: texts.column(c) for c in ("id", "held_out", "text")}
        return pa.RecordBatch.from_arrays([own.get(f.name, pa.nulls(len(key), f.type)).cast(f.type) for f in schema], schema=schema)

    def runs() -> pa.RecordBatch:
        keys, n = _summed(*map(np.concatenate, zip(*found, strict=True)))
        return rows(GRAM, pa.array(keys.view(np.int64)), n)

    def word_counts() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        return rows(WORD, pa.array(hashes.view(np.int64)), np.fromiter(words.values(), np.int64))

    block, size, found = TaskContext.get().partitionId() << 32, 0, []
    words: Counter = Counter()
    for batch in batches:
        at, training = 0, np.array(batch.column("training").to_pylist(), bool)
        for chunk in _chunks(batch.column("text").to_pylist()):
            texts, trains = batch.slice(at, len(chunk)), training[at : at + len(chunk)]
            at += len(chunk)
            yield rows(TEXT, texts.column("row"), texts=texts)
            grams, begins = _code(chunk)
            grams &= np.uint64((1 << 8 * (DEPTH + 1)) - 1)
            trained = np.repeat(trains, np.diff(begins, append=len(grams)))
            keys, n = np.unique(grams << np.uint64(1) | trained.astype(np.uint64), return_counts=True)
            found.append((keys >> np.uint64(1), np.where(keys & np.uint64(1), n, 0)))
            for i in np.flatnonzero(trains).tolist():
                words.update(chunk[i])
            if len(words) >= WORDS:
                yield word_counts()
                words.clear()
            size += len(grams)
            if size >= BLOCK:
                yield runs()
                block, size, found = block + 1, 0, []
    if found:
        yield runs()
    yield word_counts()


def corpus_blocks(documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(kind, block, key, n, id, held_out, text), with three kinds of rows.

    TEXT: every document; `key` is unique. GRAM: every run of DEPTH + 1 bytes of a block's
    texts, and how often those of them that are not `held_out` have it. WORD: words of the
    latter texts by their hash, with counts still to be summed.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), held_out.alias("held_out"),
        F.coalesce(~held_out, F.lit(False)).alias("training"), F.col(text_col).cast("binary").alias("text"),
    )
    schema = T.StructType().add("kind", T.IntegerType()).add("block", T.LongType()).add("key", T.LongType()).add("n", T.LongType())
    for name in ("id", "held_out", "text"):
        schema = schema.add(name, texts.schema[name].dataType)
    arrow = to_arrow_schema(schema)
    return written(texts.mapInArrow(lambda batches: _blocks(arrow, batches), schema), "corpus-blocks", "zstd")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 4
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class _Level:
    """The contexts of one length, each with one decision: `node` is the context followed by the decision's place."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: Part of the context's own estimate in the mix with longer ones, and the logarithm of the mixed probability.
    share: np.ndarray
    log_w: np.ndarray
    #: Place in this level of what the level before was made from.
    of: np.ndarray


def _level(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None = None) -> _Level:
    """Add up decisions or longer contexts into the contexts `node`; `longer` holds their mixed probabilities."""
    node, of = np.unique(node, return_inverse=True)
    zeros, ones = (np.bincount(of, n, len(node)) for n in (zeros, ones))
    own = log_kt(zeros, ones)
    if longer is None:
        return _Level(node, zeros, ones, np.ones(len(node)), own, of)
    longer = np.bincount(of, longer, len(node))
    return _Level(node, zeros, ones, np.exp(own - np.logaddexp(own, longer)), np.logaddexp(own, longer) - np.log(2), of)


def _shorter(level: _Level, depth: int) -> _Level:
    """The level of the contexts with `depth` bytes from the one with a byte more."""
    return _level(level.node & ((1 << 8 * (depth + 1)) - 1), level.zeros, level.ones, level.log_w)


def _mixed(level: _Level, above: np.ndarray) -> np.ndarray:
    """Rows (sum, left, p) of a level from those of the contexts one byte shorter.

    `p` is the probability of a one; `sum` and `left` are what the depths so far add to it, and the weight of all others.
    A decision that a context has never met keeps the probability of the shorter one.
    """
    total, left, p = above
    met = level.zeros + level.ones
    own = left * (level.ones + 0.5) / (met + 1)
    return np.stack([total + level.share * own, left * (1 - level.share), np.where(met > 0, total + own, p)])


def _decision(keys: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Node and outcome of the decision number `i` that codes the last byte of each run."""
    last = keys & 255
    return keys & ~255 | (last | 256) >> (8 - i), last >> (7 - i) & 1


def _levels(keys: np.ndarray, n: np.ndarray, i: int) -> list[_Level]:
    """Levels from DEPTH down to SHARED for one decision of all runs."""
    node, bit = _decision(keys, i)
    levels = [_level(node, n * (1 - bit), n * bit)]
    for depth in range(DEPTH - 1, SHARED - 1, -1):
        levels.append(_shorter(levels[-1], depth))
    return levels


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the contexts of SHARED bytes add to those that are one byte shorter."""
    for _, keys, n in _whole_endings(batches):
        keys, n = _summed(keys, n)
        for i in range(8):
            level = _levels(keys, n, i)[-1]
            node, of = np.unique(level.node & ((1 << 8 * SHARED) - 1), return_inverse=True)
            sums = [np.bincount(of, x, len(node)) for x in (level.zeros, level.ones, level.log_w)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, *sums)], ["node", "zeros", "ones", "longer"])


def _run_scores(batches: Iterator[pa.RecordBatch], top: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log10 probability of the last byte of each run after the others, beside the block that asks for it."""
    for blocks, asked, n in _whole_endings(batches):
        keys, counts = _summed(asked, n)
        log10 = np.zeros(len(keys))
        for i in range(8):
            levels = _levels(keys, counts, i)
            state = _mixed(levels[-1], top[:, levels[-1].node & ((1 << 8 * SHARED) - 1)])
            for longer, level in zip(levels[-2::-1], levels[:0:-1], strict=True):
                state = _mixed(longer, state[:, level.of])
            p, bit = state[2][levels[0].of], _decision(keys, i)[1]
            log10 += np.log10(np.where(bit == 1, p, 1 - p))
        found = log10[np.searchsorted(keys, asked)].astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(asked), pa.array(found)], ["asking", "key", "log10"])


def _whole_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(block, key, n) of rows sorted by the ending of their contexts, many endings at once but each in one piece."""
    held: list[list[np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append([batch.column(i).to_numpy() for i in range(3)])
        size += batch.num_rows
        if size >= TOGETHER:
            rows = [np.concatenate(column) for column in zip(*held, strict=True)]
            ending = rows[1] >> 8 & ((1 << 8 * SHARED) - 1)
            cut = int(np.argmax(ending == ending[-1]))  # the last ending may go on in the next batch
            if cut:
                yield tuple(column[:cut] for column in rows)
            held, size = [[column[cut:] for column in rows]], 0
    if held:
        yield tuple(np.concatenate(column) for column in zip(*held, strict=True))


def run_scores(runs: DataFrame) -> DataFrame:
    """(asking, key, log10) for every row (block, key, n) of `runs`: log probability of a run's last byte after the others.

    `key` is a run of DEPTH + 1 bytes, and its counts `n` are summed over all blocks; runs that
    are only asked for have n = 0. Rows are dealt by the last SHARED bytes of the context. All
    longer contexts then lie in one task, and only the few shorter ones are summed across tasks.
    """
    ending = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    dealt = runs.select("block", "key", "n").repartition(ending).sortWithinPartitions(ending)
    sums = dealt.mapInArrow(_endings, "node bigint, zeros double, ones double, longer double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]
    ).toPandas()  # at most one row for each context of SHARED - 1 bytes and decision
    levels = [_level(sums["node"].to_numpy(np.int64), *[sums[c].to_numpy() for c in ("zeros", "ones", "longer")])]
    for depth in range(SHARED - 2, -1, -1):
        levels.append(_shorter(levels[-1], depth))
    state = _mixed(levels[-1], np.array([[0.0], [1.0], [0.5]]))
    for longer, level in zip(levels[-2::-1], levels[:0:-1], strict=True):
        state = _mixed(longer, state[:, level.of])
    top = np.zeros((3, 1 << 8 * SHARED))
    top[:, levels[0].node] = state
    return dealt.mapInArrow(lambda batches: _run_scores(batches, top), "asking bigint, key bigint, log10 float")


class RunTable:
    """Log probabilities of the byte runs of a block."""

    def __init__(self, keys: np.ndarray, log10: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.log10 = keys[order], log10[order]

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each text, and how many bytes were coded."""
        grams, begins = _code(texts)
        at = np.searchsorted(self.keys, grams & np.uint64((1 << 8 * (DEPTH + 1)) - 1))
        return np.add.reduceat(self.log10[at], begins, dtype=np.float64), np.diff(begins, append=len(grams))


class _WordCounts(dict):
    """Count of each word, or -1 where it has to be joined."""

    def __init__(self, frequent: dict[int, int]):
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        value = self[word] = self.frequent.get(xxhash.xxh64_intdigest(word), -1)
        return value


def language_model_scores(
    documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes, bits_per_byte) for every row.

    The models learn from the rows that are not `held_out`. `score` is the log10
    probability of the lower-case text by the context tree, `base_score` by word
    frequencies. `bits_per_byte` is the code length by the context tree over the `n_bytes`
    that were coded, so texts of different lengths can be compared. NULL and empty texts
    consist of their end alone. Repeated rows get equal scores. Without training rows all
    bytes are equally likely.
    """
    blocks = corpus_blocks(documents, held_out, id_col, text_col)
    words = written(blocks.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("n").alias("n")), "corpus-words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.orderBy(F.col("n").desc(), "key").limit(FREQUENT_WORDS).toPandas()
    common = documents.sparkSession.sparkContext.broadcast((frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()))
    scale = np.log10(total + 0.5 * (distinct + 1))
    grams = blocks.where(F.col("kind") == GRAM).select("block", "key", "n")
    likely = run_scores(grams)
    texts = blocks.where(F.col("kind") == TEXT).select("block", F.col("key").alias("row"), "id", "held_out", "text")
    schema = T.StructType(texts.select("row", "id", "held_out").schema.fields)
    schema = schema.add("n_tokens", T.LongType()).add("n_known", T.LongType()).add("base", T.DoubleType())
    schema = schema.add("score", T.DoubleType()).add("n_bytes", T.LongType()).add("rare", T.ArrayType(T.LongType()))
    arrow = to_arrow_schema(schema)

    def scored(texts: pa.Table, likely: pa.Table) -> pa.Table:
        known, rows, scores = _WordCounts(dict(zip(*(c.tolist() for c in common.value), strict=True))), [], []
        table = RunTable(likely.column("key").to_numpy().view(np.uint64), likely.column("log10").to_numpy())
        for chunk in _chunks(texts.column("text").to_pylist()):
            scores.append(table.score(chunk))
            for text in chunk:
                n = np.array([known[w] for w in text])
                found = n[n >= 0]
                rare = [xxhash.xxh64_intdigest(text[i]) for i in np.flatnonzero(n < 0).tolist()]
                rows.append((len(n), len(found), (np.log10(found + 0.5) - scale).sum(), np.array(rare, np.uint64).view(np.int64)))
            if len(known) > 400_000:
                known.clear()
        n_tokens, n_known, base, rare = zip(*rows, strict=True)
        own = [texts.column(c) for c in ("row", "id", "held_out")]
        made = [pa.array(x, f.type) for x, f in zip((n_tokens, n_known, base, *map(np.concatenate, zip(*scores, strict=True)), rare), list(arrow)[3:], strict=True)]
        return pa.Table.from_arrays([*own, *made], schema=arrow)

    rows = written(texts.groupBy("block").cogroup(likely.groupBy("asking")).applyInArrow(scored, schema), "language-model-scores")
    rare = rows.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(scale))).alias("more")
    )
    return rows.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score", "n_bytes",
        (F.col("score") * float(-np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
