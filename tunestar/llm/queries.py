"""The text operators applied to the `documents` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (
    context_tree,
    cuckoo,
    licenses,
    mixing,
    packing,
    ranking,
    rules,
    simhash,
    suffixes,
    toxicity,
    urls,
    whitening,
)
from tunestar.llm.texts import in_fold


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judged(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also occur elsewhere."""
    cut = suffixes.without_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of one fifth of them."""
    docs, held_out = documents(spark, data_dir), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(docs, labels(spark, data_dir).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by two models that have not seen one fifth of them."""
    return context_tree.language_model_scores(documents(spark, data_dir), in_fold(F.col("doc_id"), 5, 1))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 1, 2, 3 in turn."""
    mix = F.col("mix")
    return mixing.with_copies(documents(spark, data_dir)).select(
        "doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        (mix["size"] * mix["copies"]).alias("taken"),
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and batch of every training piece of every document."""
    return packing.packed(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices that documents contain."""
    return licenses.license_notices(documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, for every document."""
    return cuckoo.exact_duplicates(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of one quarter of them."""
    docs, held_out = documents(spark, data_dir), in_fold(F.col("doc_id"), 4, 2)
    model = ranking.fit_quality(docs, labels(spark, data_dir).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ranking.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ranking.BORDER).cast("int"))


#: Sites whose pages are always taken or refused, whatever else their addresses say.
SITE_RULES = [
    urls.Rule("||net/", "block"), urls.Rule("||example.net/en/", "allow"), urls.Rule("||example.com/de/", "block"),
    urls.Rule("||org/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the page of every address may be used, by rules for sites and for words in addresses."""
    return urls.judged(spark.read.parquet(f"{data_dir}/pages.parquet"), [*SITE_RULES, *urls.WORD_RULES])


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to variance one."""
    white = whitening.whitened(embeddings(spark, data_dir), components=4)
    return white.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
