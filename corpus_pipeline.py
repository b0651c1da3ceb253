"""From raw documents to training batches, in five stages.

Toxic documents go first, then exact and near duplicates; what is left is mixed to
the target weights of its sources and packed into batches. Every stage is written
as Parquet before the next one reads it.

Documents are dropped row by row, so an id that several rows share never takes one of
them away with another, and of rows that are equal in full one stays. Each stage keeps
all columns, whatever their names, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import cuckoo, mixing, packing, simhash, toxicity
from tunestar.llm.texts import free_name, with_row_id
from tunestar.sources.warehouse import written


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, doesn't find more likely toxic than not.

    Without any label every document stays. NULL and empty texts are judged like a text without known words.
    """
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) <= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group whose texts are equal but for white space: a longest one. NULL counts as empty."""
    row = free_name(docs, "row")
    rows = with_row_id(docs, row)
    dropped = cuckoo.exact_duplicates(rows, id_col=row).where(~F.col("kept")).select(row)
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every near-duplicate component. Texts without words are near copies of each other."""
    row = free_name(docs, "row")
    rows = with_row_id(docs, row)
    found = simhash.near_duplicates(rows, id_col=row, shingle_words=3, max_bits=2)
    return rows.join(found.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Length bucket and batch of every training piece."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the `documents` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
