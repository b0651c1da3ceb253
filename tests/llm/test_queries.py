"""The text queries on whole stored tables against plain Python, column by column."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tunestar.llm import queries, rules
from tunestar.sources.warehouse import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def by_id(df, docs):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs) and found.keys() == docs.keys()
    return found


def test_quality_rules(spark, odd, texts):
    kept = 0
    for i, row in by_id(queries.quality_rules(spark, odd), texts).items():
        text = texts[i].text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = len({k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)})
        chars, symbols, repeated = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(words), chars, symbols, repeated, again)
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        good = not failed and 2 <= chars / len(words) <= 14 and symbols <= 0.1 * chars and repeated <= 0.3 * len(lines)
        assert row.base_failed == failed and row.kept == (good and len(set(words) & set(rules.STOP_WORDS)) >= 2)
        kept += row.kept
    assert 0 < kept < len(texts)


def test_repeated_passages(spark, odd, texts):
    raw = {i: (r.text or "").encode() for i, r in texts.items()}
    starts = Counter(hash(t[k : k + 400]) for t in raw.values() for k in range(len(t) - 399))
    removed = 0
    for i, row in by_id(queries.repeated_passages(spark, odd), texts).items():
        text, left, spans, end = raw[i], bytearray(), 0, 0
        covered = 0  # bytes before this place belong to a repeated string
        for k in range(len(text)):
            if k + 400 <= len(text) and starts[hash(text[k : k + 400])] > 1:
                covered = k + 400
            if k >= covered:
                left.append(text[k])
            else:
                spans, end = spans + (k != end or k == 0), k + 1
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(text) - len(left), spans)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()
        removed += row.n_removed
    assert removed > 0


def test_exact_duplicates(spark, odd, texts):
    groups = defaultdict(list)
    for i, r in texts.items():
        groups["".join(WORD.findall(r.text or ""))].append((-len(r.text or ""), i))
    found = by_id(queries.exact_duplicates(spark, odd), texts)
    for text, members in groups.items():
        digest, keep = hashlib.sha256(text.encode()).hexdigest(), min(members)[1]
        for _, i in members:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(members), i == keep, digest)


def test_near_duplicates(spark, odd, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(shingles))

    ids = sorted(texts)
    prints = np.array([fingerprint(texts[i].text) for i in ids], np.uint64)
    lowest = np.arange(len(ids))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 2) for p in prints]
    while True:
        spread = np.array([lowest[n].min() for n in near])
        if (spread == lowest).all():
            break
        lowest = spread
    found = by_id(queries.near_duplicates(spark, odd), texts)
    for i, p, low in zip(ids, prints.tolist(), lowest.tolist(), strict=True):
        assert (found[i].fingerprint, found[i].component_id) == (f"{p:016x}", ids[low])


def test_mixed_sources(spark, odd, texts):
    found = by_id(queries.mixed_sources(spark, odd), texts)
    sizes = {i: len(WORD.findall(r.text or "")) for i, r in texts.items()}
    own, taken = Counter(), Counter()
    for i, r in texts.items():
        own[r.source] += sizes[i]
        taken[r.source] += found[i].taken
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(own, key=lambda s: (s is None, s or "")))}
    target, open_ = {}, set(own)
    while open_:
        level = (sum(own.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * own[s]}
        target |= {s: 3 * own[s] if s in full else weight[s] * level for s in full or open_}
        open_ -= full or open_
    for i, r in found.items():
        source = texts[i].source
        assert (r.size, r.source_size) == (sizes[i], own[source]) and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (r.taken % r.size == 0 if r.size else r.taken == 0)
    assert all(taken[s] == pytest.approx(target[s], rel=0.1) for s in own)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "border"),
    [(queries.toxicity_scores, "toxic", 5, 0, 0.5), (queries.quality_scores, "quality", 4, 2, 0.7)],
)
def test_held_out_labels_are_never_learnt(spark, odd, texts, query, label, folds, fold, border):
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % folds == fold}
    folder = new_run_dir(spark, "test-folds")
    spark.read.parquet(f"{odd}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
    # The labels of the held-out documents are turned around for this test.
    turned = F.when(F.col("doc_id").isin(*held_out), 1 - F.col(label)).otherwise(F.col(label))
    spark.read.parquet(f"{odd}/labels.parquet").withColumn(label, turned).write.parquet(f"{folder}/labels.parquet")
    rows, again = by_id(query(spark, odd), texts), by_id(query(spark, folder), texts)
    assert {i for i, r in rows.items() if r.held_out} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= border) for r in rows.values())
    assert [again[i].score for i in texts] == pytest.approx([r.score for r in map(rows.get, texts)])
