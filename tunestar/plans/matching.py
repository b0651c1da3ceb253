"""Bringing together what the log and the catalog call by different names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.graph import connected_components
from tunestar.plans.catalog import relaxed_key, unmatched_plays_report
from tunestar.plans.snapshot import staged_songs
from tunestar.sources.warehouse import Warehouse, written

#: Characters of the fragments that songs and titles must share.
FRAGMENT = 3
#: Edits allowed in each round of the search.
ROUNDS = (1, 3, 7)


def resolve_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical id for all song ids that chains of equal titles and artists connect, as a written table.

    Titles and artists are equal without regard to case and outer white space.
    """
    songs = staged_songs(spark, data_dir).where("song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL").select(
        "song_id", relaxed_key(F.col("title")).alias("title"), relaxed_key(F.col("artist_name")).alias("artist")
    ).distinct()
    first = songs.groupBy("title", "artist").agg(F.min("song_id").alias("dst"))
    links = songs.join(first, ["title", "artist"]).select(F.col("song_id").alias("src"), "dst")
    found = connected_components(songs.select(F.col("song_id").alias("id")), links)
    found = written(found.select(F.col("id").alias("song_id"), F.col("label").alias("canonical_id")), "song-components")
    sizes = found.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("group_size"))
    wh = Warehouse.fresh(spark, "canonical-songs")
    wh.save({"canonical_songs": found.join(sizes, "canonical_id").select("song_id", "canonical_id", "group_size")})
    return wh.table("canonical_songs")


def nearest_titles(songs: DataFrame, titles: DataFrame) -> DataFrame:
    """(artist, song, title, distance): for each (artist, song) the artist's titles with the fewest edits.

    Each round allows more edits. A song cut into one piece more than edits are allowed has
    a piece that stays whole in any title that near, and the piece stands at nearly the same
    place. So a round meets only titles that share such a piece's first fragment there. A
    song whose nearest title is within the round's edits is done, as nothing nearer can have
    been missed. Songs too short to be cut, or unlike every title, are left to the last
    round, which compares them with all titles of their artist.
    """
    songs = written(songs.distinct(), "songs-to-match")
    titles = titles.distinct().withColumn("size", F.length("title"))
    places = F.sequence(F.lit(1), F.greatest(F.col("size") - FRAGMENT + 1, F.lit(1)))
    fragments = written(
        titles.select("artist", "title", "size", F.explode(places).alias("place")).withColumn(
            "fragment", F.substring("title", F.col("place"), F.lit(FRAGMENT))
        ), "title-fragments",
    )
    found = [songs.join(titles, (songs["artist"] == titles["artist"]) & (songs["song"] == titles["title"])).select(
        songs["artist"], "song", "title", F.lit(0).alias("distance")
    )]
    left = written(songs.join(found[0], ["artist", "song"], "left_anti"), "songs-to-match")
    for edits in ROUNDS:
        length = F.length("song")
        starts = F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda i: F.floor(i * length / (edits + 1)).cast("int") + 1)
        pieces = left.where(length >= FRAGMENT * (edits + 1)).select("artist", "song", F.explode(starts).alias("start")).withColumn(
            "fragment", F.substring("song", F.col("start"), F.lit(FRAGMENT))
        )
        near = (F.abs(F.col("place") - F.col("start")) <= edits) & (F.abs(F.col("size") - F.length("song")) <= edits)
        pairs = pieces.join(fragments, ["artist", "fragment"]).where(near).select("artist", "song", "title").distinct()
        found.append(written(_nearest(pairs, edits), "matched-songs"))
        left = written(left.join(found[-1], ["artist", "song"], "left_anti"), "songs-to-match")
    found.append(_nearest_of_all(left, titles.select("artist", "title")))
    return reduce(DataFrame.unionByName, found)


def _nearest_of_all(songs: DataFrame, titles: DataFrame) -> DataFrame:
    """The nearest titles of each song among all titles of its artist.

    The pairs are many, so none is kept: a first pass finds only the least distance of each
    song, and a second one the titles at that distance. Comparing takes long for so few
    bytes, so the titles are dealt to all cores.
    """
    titles = titles.repartition(4 * titles.sparkSession.sparkContext.defaultParallelism)
    pairs = songs.join(titles, "artist").select("artist", "song", F.levenshtein("song", "title").alias("distance"))
    least = written(pairs.groupBy("artist", "song").agg(F.min("distance").alias("distance")), "least-distances")
    near = least.join(titles, "artist").where(F.expr("levenshtein(song, title) = distance"))
    return near.select("artist", "song", "title", "distance")


def _nearest(pairs: DataFrame, edits: int) -> DataFrame:
    """The titles with the least distance of each song, if it is within `edits`."""
    scored = pairs.withColumn("distance", F.levenshtein("song", "title", edits))
    best = scored.where("distance >= 0").groupBy("artist", "song", "distance").agg(F.collect_set("title").alias("titles"))
    least = best.groupBy("artist", "song").agg(F.min_by("titles", "distance").alias("titles"), F.min("distance").alias("distance"))
    return least.select("artist", "song", F.explode("titles").alias("title"), "distance")


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reported song that the catalog lacks, the same artist's song with the most similar title."""
    reported = written(
        unmatched_plays_report(spark, data_dir).where("artist IS NOT NULL").select(
            "song", "artist", "plays", relaxed_key(F.col("song")).alias("folded_song"), relaxed_key(F.col("artist")).alias("folded_artist")
        ), "unmatched-songs",
    )
    catalog = staged_songs(spark, data_dir).where("song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL")
    titles = catalog.groupBy(relaxed_key(F.col("artist_name")).alias("folded_artist"), relaxed_key(F.col("title")).alias("folded_title")).agg(
        F.min(F.struct("title", "song_id")).alias("first")
    )
    asked = reported.select(F.col("folded_artist").alias("artist"), F.col("folded_song").alias("song"))
    nearest = nearest_titles(asked, titles.select(F.col("folded_artist").alias("artist"), F.col("folded_title").alias("title")))
    named = nearest.select(F.col("artist").alias("folded_artist"), F.col("song").alias("folded_song"), F.col("title").alias("folded_title"), "distance")
    best = named.join(titles, ["folded_artist", "folded_title"]).groupBy("folded_artist", "folded_song").agg(
        F.min(F.struct("distance", "first")).alias("best")
    )
    return reported.join(best, ["folded_artist", "folded_song"]).select(
        "song", "artist", "plays", F.col("best.first.song_id").alias("song_id"), F.col("best.first.title").alias("title"),
        F.col("best.distance").cast("int").alias("distance"),
    )
