"""Learning jobs: held-out quality for churn, validity of recommendations, clusters and forecast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.operators import recommend
from tunestar.plans import models
from tunestar.plans.snapshot import star_from_inputs


def _auc(rows):
    pos = [r.churn_score for r in rows if r.churned == 1]
    neg = [r.churn_score for r in rows if r.churned == 0]
    return sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg)), len(pos), len(neg)


def test_churn_scores_held_out_users(spark, data_root):
    rows = models.churn_prediction(spark, f"{data_root}/sf0.1").collect()
    assert all(r.user_id % 10 >= 7 for r in rows)
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    auc, pos, neg = _auc(rows)
    if pos >= 20 and neg >= 20:
        assert auc >= 0.70


def test_recommendations_are_unheard_and_ranked(spark, sf001):
    recs = models.song_recommendations(spark, sf001, k=5)
    fact = star_from_inputs(spark, sf001).fact
    heard = fact.select("user_id", "song_id").distinct()
    assert recs.join(heard, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("song_id").alias("d"))
    assert per_user.where("n != 5 OR d != 5").count() == 0
    assert per_user.count() == fact.select("user_id").distinct().count()
    assert recs.where("rank < 1 OR rank > 5").count() == 0


@pytest.mark.parametrize("sizes", [(1 << 15, 1 << 18, 256, 1 << 13), (20, 70, 6, 16)])
def test_best_new_items_are_those_of_all_scores(spark, monkeypatch, sizes):
    for name, size in zip(("USERS", "ITEMS", "BLOCK", "CHUNK"), sizes, strict=True):
        monkeypatch.setattr(recommend, name, size)
    rng = np.random.default_rng(3)
    users, items = rng.integers(-4, 5, (50, 3)), rng.integers(-4, 5, (200, 3)) * rng.integers(1, 4, (200, 1))
    met = {(u, i) for u in range(49) for i in range(200) if (u * i) % 7 == 1 or (u == 5 and i > 3)}
    found = recommend.best_new_items(
        *[spark.createDataFrame([(i, [float(c) for c in x]) for i, x in enumerate(f)], "id int, features array<float>") for f in (users, items)],
        spark.createDataFrame(sorted(met), "user_id int, item int"), 6,
    )
    expected = {
        (u, rank, i, s) for u in range(50)
        for rank, (s, i) in enumerate(sorted(((int(users[u] @ items[i]), i) for i in range(200) if (u, i) not in met), key=lambda x: (-x[0], x[1]))[:6], 1)
    }
    assert {(r.user_id, r.rank, r.item, r.score) for r in found.collect()} == expected


def test_every_listener_gets_a_cluster(spark, sf001):
    clusters = models.user_taste_clusters(spark, sf001, clusters=4)
    listeners = star_from_inputs(spark, sf001).fact.select("user_id").distinct()
    assert clusters.count() == listeners.count() == clusters.join(listeners, "user_id").count()
    assert clusters.where("cluster < 0 OR cluster > 3").count() == 0


def test_plays_are_not_counted_again_to_score_clusters(spark, sf001):
    clusters = models.user_taste_clusters(spark, sf001, clusters=2)
    assert "Exchange" not in clusters._jdf.queryExecution().executedPlan().toString()


def test_forecast_covers_days_after_the_log(spark, sf001):
    out = models.daily_plays_forecast(spark, sf001, horizon=7).collect()
    assert len(out) == 7
    days = sorted(r.forecast_date for r in out)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r.plays_forecast >= 0 for r in out)
