"""Model questions: every user or sender scored, scores well-formed, clusters ordered by volume."""

from pyspark.sql import functions as F

from feedloom.plans import models
from feedloom.plans.users import latest_user_versions
from tests.compare import duck


def test_churn_scores_cover_every_current_user(spark, sf001):
    scores = models.subscription_churn_scores(spark, sf001)
    users = latest_user_versions(spark, sf001).select("userId").distinct()
    assert scores.count() == users.count() == scores.select("userId").distinct().count()
    bad = scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1) | F.col("churn_score").isNull())
    assert bad.count() == 0


def test_the_broadcast_account_is_a_cluster_of_its_own(spark, sf001):
    clusters = models.sender_behaviour_clusters(spark, sf001).collect()
    busiest = duck(sf001).execute(
        "SELECT senderId FROM message_records WHERE senderId IS NOT NULL GROUP BY senderId ORDER BY count(DISTINCT id) DESC LIMIT 1"
    ).fetchone()[0]
    assert {r.cluster for r in clusters} == {0, 1, 2}
    assert [r.senderId for r in clusters if r.cluster == 2] == [busiest]
