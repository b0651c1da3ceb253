"""The corpus pipeline drops what it should and nothing else, on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tunestar.llm import context_tree, licenses, mixing, ranking, suffixes, toxicity
from tunestar.sources.warehouse import new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, row string, k1 int, mix int"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", 1, "own", 7, 8) for i, t in rows], SCHEMA)


def long_text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80))


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_copies_go_row_by_row(spark):
    # One id for two texts, one of them a copy; a row repeated in full; copies without an id.
    rows = [(1, "first text"), (2, "unique"), (2, "first  text "), (3, "repeated"), (3, "repeated"), (None, "repeated"), (None, "alone"), (4, None), (5, " ")]
    out = corpus_pipeline.without_copies(spark, docs_of(spark, rows), "")
    assert out.columns == docs_of(spark, rows).columns and out.first().row == "own"
    texts = Counter("".join((t or "").split()) for _, t in kept(out).elements())
    assert texts == Counter(["firsttext", "unique", "repeated", "alone", ""])
    assert (2, "first  text ") in kept(out) and (2, "unique") in kept(out)


def test_near_copies_go_row_by_row(spark):
    base, other = long_text(1), long_text(2)
    rows = [(1, base), (1, other), (2, base), (2, long_text(3)), (None, other), (3, "")]
    out = kept(corpus_pipeline.without_near_copies(spark, docs_of(spark, rows), ""))
    assert Counter(t for _, t in out.elements()) == Counter([base, other, long_text(3), ""])


def test_without_labels_nothing_is_toxic(spark):
    folder = new_run_dir(spark, "test-labels")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = docs_of(spark, [(i, long_text(i)) for i in range(20)] + [(99, None), (None, "")])
    assert corpus_pipeline.without_toxic(spark, docs, folder).count() == 22


def test_columns_with_names_of_the_operators_survive(spark):
    docs = docs_of(spark, [(i, long_text(i % 3)) for i in range(6)])
    assert {(r.k1, r.mix, r.row) for r in mixing.mixed(docs).collect()} == {(7, 8, "own")}
    cut = suffixes.without_repeated_passages(docs)
    assert {(r.k1, r.mix, r.row) for r in cut.collect()} == {(7, 8, "own")} and cut.count() == 6


def test_all_stages_on_stored_and_on_empty_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    folder = new_run_dir(spark, "test-empty")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_models_on_tables_without_rows(spark):
    docs, labels = docs_of(spark, [(1, "x")]), spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert context_tree.language_model_scores(docs.limit(0), F.col("doc_id") == 0).count() == 0
    assert licenses.license_notices(docs.limit(0)).count() == 0
    for fit, score in ((toxicity.fit_toxicity, toxicity.toxicity), (ranking.fit_quality, ranking.quality)):
        for given in (docs, docs.limit(0)):
            model = fit(given, labels.limit(0))
            assert given.select(score(F.col("text"), model).alias("score")).where("score BETWEEN 0 AND 1").count() == given.count()
