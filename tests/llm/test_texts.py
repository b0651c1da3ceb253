"""The text operators against brute force, on small made-up texts."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import context_tree, cuckoo, licenses, mixing, packing, ranking, rules, simhash, suffixes, toxicity

ODD = [None, "", " \n\t", "one", "a " * 5000, "same text", "same  text", "é ß 漢字 🙂"]
SCHEMA = "doc_id bigint, text string, source string, score double"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, None) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    passages = [sentence(rng, n) for n in (100, 200, 75)]
    texts = [sentence(rng, 40) + rng.choice(passages) + sentence(rng, 50) for _ in range(30)] + ["a" * 900, "ab" * 300, *ODD]
    found = {r.doc_id: r for r in suffixes.without_repeated_passages(table(spark, texts), array_bytes=1, block_pieces=3).collect()}
    raw = [(t or "").encode() for t in texts]
    starts = defaultdict(list)
    for d, text in enumerate(raw):
        for i in range(len(text) - 399):
            starts[text[i : i + 400]].append((d, i))
    covered = [bytearray(len(t)) for t in raw]
    for places in starts.values():
        for d, i in places if len(places) > 1 else ():
            covered[d][i : i + 400] = b"\1" * 400
    for d, text in enumerate(raw):
        assert bytes(found[d].remaining) == bytes(b for b, c in zip(text, covered[d], strict=True) if not c)
        assert found[d].n_removed == sum(covered[d])


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = [sentence(rng, 300) for _ in range(10)]
    texts = [*ODD, *base, *(t.replace(" ", " x ", 1) for t in base), *(t + " end" for t in base)]
    rows = sorted(simhash.near_duplicates(table(spark, texts)).collect())
    prints = [simhash.text_fingerprint((t or "").encode()) for t in texts]
    assert [r.fingerprint for r in rows] == prints
    lowest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    lowest[i] = min(lowest[i], lowest[j])
    assert [r.component_id for r in rows] == lowest


def test_crowded_fingerprints_are_linked(spark):
    values = [(i, i) for i in range(700)]
    nodes = spark.createDataFrame(values, "node bigint, fingerprint bigint")
    links = simhash.fingerprint_links(nodes).collect()
    assert all((r.src ^ r.dst).bit_count() <= 4 for r in links)
    assert {r.src for r in links} | {r.dst for r in links} == set(range(700))


def test_exact_duplicates_and_deletion(spark):
    docs = table(spark, [*ODD, "same text"])
    rows = {r.doc_id: r for r in cuckoo.exact_duplicates(docs).collect()}
    assert [rows[i].keep_id for i in range(9)] == [2, 2, 2, 3, 4, 6, 6, 7, 6]
    assert sum(r.kept for r in rows.values()) == 5 and rows[0].group_size == 3
    digests = cuckoo.digests(docs)
    left = cuckoo.live_digests(digests, digests.where("id in (3, 6)")).collect()
    assert sorted(r.copies for r in left) == [1, 1, 2, 3]


def test_cuckoo_index_grows_and_forgets():
    index = cuckoo.DigestIndex(2)
    keys = [np.random.default_rng(i).bytes(32) for i in range(3000)]
    for key in keys:
        index.insert(key, key[0])
    for key in keys[::2]:
        index.delete(key)
    assert [index.get(k) is None for k in keys] == [True, False] * 1500


def test_rules_count_repeated_words(spark):
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(rng.choices("abcd", k=n)) for n in range(1, 40))]
    for row in rules.judged(table(spark, texts)).collect():
        words = (texts[row.doc_id] or "").split()
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert not row.kept


def test_mixing_reaches_targets_and_repeats(spark):
    rng = random.Random(3)
    docs = table(spark, [sentence(rng, 20) for _ in range(3000)])
    rows = mixing.with_copies(docs).select("source", "mix.*").collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies <= 3
    assert sum(target.values()) == pytest.approx(60_000)
    assert all(taken[s] == pytest.approx(target[s], rel=0.1) for s in target)
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)


def test_bucket_bounds_pad_least():
    rng = random.Random(4)
    from itertools import combinations

    histogram = {n: rng.randint(1, 9) for n in rng.sample(range(1, 60), 9)}
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in histogram.items())
    best = min(padded([*cut, max(histogram)]) for cut in combinations(sorted(histogram)[:-1], 2))
    assert padded(packing.best_bounds(histogram, 3)) == best


def test_packing_keeps_all_words(spark):
    rows = packing.packed(table(spark, ODD), max_tokens=64, budget=256).collect()
    assert sum(r.n_tokens for r in rows) == sum(len((t or "").split()) for t in ODD)
    sizes = Counter((r.bucket_length, r.batch) for r in rows)
    assert all(length * n <= 256 for (length, _), n in sizes.items())


def test_license_notice_in_running_text(spark):
    texts = [*ODD, "Some words. Licensed under CC BY-NC 4.0. More words", "licensed under other terms than these"]
    found = licenses.license_notices(table(spark, texts)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(len(ODD), "CC-BY-NC-4.0")]


def test_notices_shorter_than_a_shingle(spark):
    texts = [*ODD, "Some words. All rights reserved.", "all RIGHTS\n# reserved", "all rights are reserved", "No copying"]
    found = licenses.license_notices(table(spark, texts), {**licenses.TEMPLATES, "own": "no copying"}).collect()
    n = len(ODD)
    assert sorted(found) == [(n, "All rights reserved", 1.0), (n + 1, "All rights reserved", 1.0), (n + 3, "own", 1.0)]


def test_license_notices_in_comments(spark):
    texts, wanted = [], []
    for begin, mark, end in (("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "//", ""), ("<!--\n", "", "\n-->")):
        for name in ("MIT text", "GPL text", "BSD text"):
            lines = textwrap.wrap(licenses.TEMPLATES[name], 60)
            wanted.append((len(texts), name))
            texts.append(f"{begin}{mark}" + f"\n{mark}".join(lines) + end + "\nint main() { return 0; }")
    found = licenses.license_notices(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == wanted and {r.containment for r in found} == {1.0}


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(6)
    # Made-up marker words stand for toxic language, runs of symbols for bad quality.
    texts = [sentence(rng, 30) + (" grobble snark" if i % 4 == 0 else "") + (" ###$$$" * 20 if i % 3 == 0 else "") for i in range(600)]
    docs = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 3 != 0)) for i in range(400)], "doc_id bigint, toxic int, quality int")
    toxic = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels))
    good = ranking.quality(F.col("text"), ranking.fit_quality(docs, labels))
    rows = docs.select("doc_id", toxic.alias("toxic"), good.alias("good")).where("doc_id >= 400").collect()
    assert all(0 <= r.toxic <= 1 and 0 <= r.good <= 1 for r in rows)
    tested = [r for r in rows if r.doc_id < 600]
    assert np.mean([(r.toxic >= 0.5) == (r.doc_id % 4 == 0) for r in tested]) > 0.95
    assert np.mean([(r.good >= ranking.BORDER) == (r.doc_id % 3 != 0) for r in tested]) > 0.95


def test_language_model_prefers_text_like_its_training(spark):
    rng = random.Random(7)
    words = [sentence(rng, 1) for _ in range(50)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(200)]
    strange = ["".join(rng.sample(t, len(t))).replace("  ", " x") for t in texts[:5]]
    docs = table(spark, [*texts, *strange, *ODD])
    rows = {r.doc_id: r for r in context_tree.language_model_scores(docs, F.col("doc_id") >= 150).collect()}
    assert len(rows) == docs.count() and rows[205].n_tokens == 1
    assert max(rows[200 + i].score / len(strange[i]) for i in range(5)) < min(rows[i].score / len(texts[i]) for i in range(150, 200))
    for i in (0, 160, 201, 205):
        coded = len(" ".join([*texts, *strange, ""][i].split())) + 1
        assert rows[i].n_bytes == coded and rows[i].bits_per_byte == pytest.approx(-rows[i].score * np.log2(10) / coded)
    trained = Counter(w for t in texts[:150] for w in [*t.split(), "\n"])
    total, kinds = sum(trained.values()), len(trained)
    for i in (0, 160, 201):
        own = [*((texts + strange)[i]).split(), "\n"]
        base = sum(np.log10((trained[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(w in trained for w in own)


def plain_weighting(trained, asked):
    """Log10 probability of the asked texts by context-tree weighting, worked out node by node."""
    depth, counts, longer = context_tree.DEPTH, defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        data = b"\n" * depth + b" ".join(text.encode().lower().split()) + b"\n"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth : i], (256 | data[i]) >> (8 - k), data[i] >> (7 - k) & 1

    for text in trained:
        for context, node, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[depth - d :], node][bit] += 1
                if d:
                    longer[context[depth - d + 1 :], node].add(context[depth - d :])

    def kt(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    weights, shares = {}, {}
    for context, node in sorted(counts, key=lambda x: -len(x[0])):
        own = weights[context, node] = kt(*counts[context, node])
        shares[context, node] = 1.0
        if len(context) < depth:
            below = sum(weights[c, node] for c in longer[context, node])
            weights[context, node] = np.logaddexp(own, below) - math.log(2)
            shares[context, node] = math.exp(own - np.logaddexp(own, below))

    def probability(context, node):
        done, left, p = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            if (at := (context[depth - d :], node)) not in counts:
                break
            one = (counts[at][1] + 0.5) / (sum(counts[at]) + 1)
            p = done + left * one
            done, left = done + left * shares[at] * one, left * (1 - shares[at])
        return p

    return [sum(math.log10(p if bit else 1 - p) for c, u, bit in decisions(t) for p in [probability(c, u)]) for t in asked]


def test_language_model_learns_every_context(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 250) for _ in range(100)]
    assert len({t[i : i + 5] for t in texts[:90] for i in range(len(t))}) > 30_000
    rows = {r.doc_id: r.score for r in context_tree.language_model_scores(table(spark, texts), F.col("doc_id") >= 90).collect()}
    asked = [0, 50, 90, 95, 99]
    assert [rows[i] for i in asked] == pytest.approx(plain_weighting(texts[:90], [texts[i] for i in asked]), rel=1e-6)


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    for operator in (rules.judged, suffixes.without_repeated_passages, packing.packed, mixing.mixed, cuckoo.exact_duplicates, simhash.near_duplicates):
        assert operator(none).count() == 0
