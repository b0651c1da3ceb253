"""Learning jobs on listening behaviour: churn scoring, song recommendations,
taste clusters and a daily plays forecast, all with Spark ML on distributed
feature tables built from the staged log and the fact table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.time import timestamp_to_epoch_ms, utc_date
from tunestar.operators.keys import distinct_by, with_dense_id
from tunestar.operators.recommend import best_new_items
from tunestar.plans.activity import is_play
from tunestar.plans.snapshot import distinct_events, staged_events, star_from_inputs
from tunestar.sources.inputs import staged_events_with_raw_page
from tunestar.sources.warehouse import written

CANCEL_PAGES = ("Cancel", "Cancel Confirmed")

# App pages whose per-user counts describe engagement and friction.
FEATURE_PAGES = (
    "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert", "Error", "Help", "Settings",
    "Upgrade", "Downgrade", "Logout", "Home",
)


def churn_features(events: DataFrame) -> DataFrame:
    """Per user: label and behaviour features from records before their first cancellation page.

    `events` are staged records with `raw_page`, the page text as logged.
    """
    ev = events.where(F.col("user_id").isNotNull())
    cancelled = F.col("raw_page").isin(*CANCEL_PAGES)
    users = written(ev.groupBy("user_id").agg(
        F.max(F.coalesce(F.col("raw_page") == "Cancel Confirmed", F.lit(False)).cast("int")).alias("churned"),
        F.max(F.coalesce(is_play(), F.lit(False)).cast("int")).alias("played"),
        F.min(F.when(cancelled, F.col("ts"))).alias("cancel_ts"),
    ), "churn-labels")
    labels, first_cancel = users.drop("cancel_ts"), users.where("cancel_ts IS NOT NULL").select("user_id", "cancel_ts")
    usable = (
        distinct_by(ev, ["user_id", "session_id", "ts", "page", "raw_page", "length", "level", "status"])
        .join(first_cancel, "user_id", "left")
        .where(~cancelled | F.col("raw_page").isNull())
        .where(F.col("cancel_ts").isNull() | (F.col("ts") < F.col("cancel_ts")))
    )
    # Added up per session and day first, so that only these sums meet the distinct counts.
    counts = {
        "records": F.lit(1), "plays": F.when(is_play(), 1), "levels": F.col("level"), "paid": F.when(F.col("level") == "paid", 1),
        "statuses": F.col("status"), "errors": F.when(F.col("status") == 404, 1),
    } | {f"page_{i}": F.when(F.col("raw_page") == p, 1) for i, p in enumerate(FEATURE_PAGES)}
    sums = usable.groupBy("user_id", "session_id", utc_date(F.col("ts")).alias("day")).agg(
        *[F.count(c).alias(name) for name, c in counts.items()],
        F.sum(F.when(is_play(), F.col("length"))).alias("seconds"), F.min("ts").alias("first"), F.max("ts").alias("last"),
    )
    span = timestamp_to_epoch_ms(F.max("last")) - timestamp_to_epoch_ms(F.min("first"))
    feats = sums.groupBy("user_id").agg(
        F.sum("records").alias("records"),
        F.sum("plays").alias("plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("day").alias("active_days"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
        F.try_divide(F.sum("paid"), F.sum("levels")).alias("paid_share"),
        (span / F.lit(86400000.0)).alias("span_days"),
        F.try_divide(F.sum("errors"), F.sum("statuses")).alias("error_share"),
        *[F.sum(f"page_{i}").alias(f"page_{i}") for i in range(len(FEATURE_PAGES))],
    )
    feats = feats.select(
        "*",
        (F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))).alias("plays_per_session"),
        (F.col("records") / F.greatest(F.col("span_days"), F.lit(1.0))).alias("records_per_day"),
        *[(F.col(f"page_{i}") / F.greatest(F.col("records"), F.lit(1))).alias(f"rate_{i}")
          for i in range(len(FEATURE_PAGES))],
    )
    return labels.join(feats, "user_id", "left").na.fill(0.0)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on users with user_id mod 10 in 0-6, score the others that played; logistic regression."""
    events = written(staged_events_with_raw_page(spark, data_dir), "events-with-page")
    # Every step of the training reads the features again, so they are stored, one row per user.
    data = written(churn_features(events), "churn-features")
    inputs = [c for c in data.columns if c not in ("user_id", "churned", "played")]
    train = data.where(F.pmod(F.col("user_id"), F.lit(10)) <= 6).where("records > 0")
    scored_users = data.where((F.pmod(F.col("user_id"), F.lit(10)) > 6) & (F.col("played") == 1))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                           weightCol="weight", maxIter=200),
    ])
    positives = train.agg(F.avg("churned")).first()[0] or 0.0
    # Cancellations are rare; weigh the classes equally so the model does not just predict "stays".
    weight = F.when(F.col("churned") == 1, F.lit(0.5 / max(positives, 1e-6))).otherwise(
        F.lit(0.5 / max(1.0 - positives, 1e-6))
    )
    train = train.withColumn("label", F.col("churned").cast("double")).withColumn("weight", weight)
    if train.where("churned = 1").isEmpty() or train.where("churned = 0").isEmpty():
        rate = F.lit(float(positives))
        return scored_users.select("user_id", F.col("churned").cast("int"), rate.alias("churn_score"))
    model = pipeline.fit(train)
    scored = model.transform(scored_users)
    return scored.select(
        "user_id", F.col("churned").cast("int"), vector_to_array("probability")[1].alias("churn_score")
    )


def song_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 16) -> DataFrame:
    """Top-k unheard songs per user from implicit play counts (ALS with implicit feedback).

    Users who have heard nearly the whole catalog get what is left of it.
    """
    fact = star_from_inputs(spark, data_dir).fact
    # Training and scoring read the counts several times.
    counts = written(fact.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")), "play-counts")
    songs = with_dense_id(counts.select("song_id").distinct(), "item")
    ratings = counts.join(songs, "song_id").select("user_id", F.col("item").cast("int").alias("item"), "plays")
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(ratings)
    ranked = best_new_items(model.userFactors, model.itemFactors, ratings.select("user_id", "item"), k)
    return ranked.join(songs, "item").select("user_id", F.col("rank").cast("int"), "song_id", "score")


def taste_features(fact: DataFrame, artist_slots: int = 256) -> DataFrame:
    """Per user, the share of plays in each hour of the day and in each group of artists.

    All artists count: each belongs to one of `artist_slots` groups by its hash.
    """
    slot = F.pmod(F.xxhash64("artist_id"), F.lit(artist_slots)).cast("int") + 24
    counted = fact.groupBy("user_id", F.hour("start_time").alias("hour"), slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    places = counted.select("user_id", "n", F.explode(F.array("hour", "slot")).alias("at")).groupBy("user_id", "at").agg(
        F.sum("n").alias("n")
    )
    # Every play stands in one hour and one slot, so the counts add up to twice the plays.
    users = places.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("counts"), (F.sum("n") / 2).alias("plays")
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23 + artist_slots)),
        lambda at: F.coalesce(F.try_element_at("counts", at) / F.col("plays"), F.lit(0.0)),
    )
    return users.select("user_id", array_to_vector(shares).alias("features"))


def user_taste_clusters(spark: SparkSession, data_dir: str, clusters: int = 8) -> DataFrame:
    """Users clustered (k-means) by their share of plays per hour of day and per group of artists."""
    # Training and scoring read the features several times, so they are stored, one row per user.
    data = written(taste_features(star_from_inputs(spark, data_dir).fact), "taste-features")
    model = KMeans(k=clusters, seed=11, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select("user_id", F.col("cluster").cast("int"))


def daily_plays_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Forecast plays per day for `horizon` days after the log ends: linear trend plus weekday effects.

    The daily series is one row per day; it is fitted with Spark ML linear
    regression and the forecast dates are generated by Spark.
    """
    ev = distinct_events(spark, data_dir, "page", "ts").where(is_play() & F.col("ts").isNotNull())
    daily = ev.groupBy(utc_date(F.col("ts")).alias("d")).agg(F.count(F.lit(1)).cast("double").alias("plays"))
    first, last = daily.agg(F.min("d"), F.max("d")).first()
    if first is None:
        return spark.createDataFrame([], "forecast_date date, plays_forecast double")

    def features(df: DataFrame) -> DataFrame:
        day_no = F.datediff(F.col("d"), F.lit(first)).cast("double")
        dows = [(F.dayofweek("d") == i).cast("double") for i in range(2, 8)]
        return df.withColumn("features", array_to_vector(F.array(day_no, *dows)))

    # The log can end within its last day, which would count as a day of few plays.
    train = features(daily.where(F.col("d") < F.lit(last)) if first < last else daily)
    model = LinearRegression(featuresCol="features", labelCol="plays", regParam=0.0).fit(train)
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("d"))
    predicted = model.transform(features(future))
    return predicted.select(
        F.col("d").alias("forecast_date"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("plays_forecast")
    )
