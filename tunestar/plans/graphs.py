"""The artist transition graph: how listening moves between artists inside sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.graph import connected_components, pagerank
from tunestar.plans.sessions import session_transitions
from tunestar.plans.snapshot import star_from_inputs


def artist_transitions(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes with `id`, weighted edges src -> dst with `w`) between consecutive artists of a session."""
    nodes = fact.select(F.col("artist_id").alias("id")).distinct()
    steps = session_transitions(fact, "artist_id").where(F.col("prev_artist_id") != F.col("artist_id"))
    edges = steps.groupBy(F.col("prev_artist_id").alias("src"), F.col("artist_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return nodes, edges


def artist_transition_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Stationary rank of every artist in the weighted artist transition graph."""
    nodes, edges = artist_transitions(star_from_inputs(spark, data_dir).fact)
    return pagerank(nodes, edges, damping).select(F.col("id").alias("artist_id"), "rank")


def artist_transition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists grouped into communities connected by consecutive plays, with community sizes."""
    nodes, edges = artist_transitions(star_from_inputs(spark, data_dir).fact)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist_id"), F.col("label").alias("component"), "size"
    )
