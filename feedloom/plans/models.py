"""Models over curated features: subscription churn scores and sender behaviour clusters.

Features are built with DataFrame aggregates (one row per user or sender)
and models are trained with Spark ML, so training data never leaves the
cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.text import code_points
from feedloom.functions.times import utc_date
from feedloom.plans.messages import distinct_messages
from feedloom.plans.users import attribute_table, current_subscription_rows, current_users, subscription_table
from feedloom.session import ensure_checkpoint_dir
from feedloom.sources.tables import message_records, user_records

SEED = 7


def churn_features(current: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per current user: profile and messaging features, and the churn label.

    ``label`` is 1 when the user's latest subscription rows hold no
    ``Active`` status, 0 when one does, null without a known latest status.
    """
    profile = attribute_table(current).groupBy("userId").agg(
        F.first("gender", ignorenulls=True).alias("gender"),
        F.max(F.col("isSmoking").cast("int")).alias("smoking"),
        F.avg("income").alias("income"),
    )
    latest = current_subscription_rows(subscription_table(current)).where(F.col("status").isNotNull())
    label = latest.groupBy("userId").agg(
        (F.count_if(F.col("status") == "Active") == 0).cast("double").alias("label")
    )
    sent = messages.where(F.col("senderId").isNotNull()).groupBy(F.col("senderId").alias("userId")).agg(
        F.count(F.lit(1)).alias("sent"), F.count_distinct("receiverId").alias("contacts")
    )
    received = messages.where(F.col("receiverId").isNotNull()).groupBy(F.col("receiverId").alias("userId")).agg(
        F.count(F.lit(1)).alias("received")
    )
    return (
        profile.join(label, "userId", "left")
        .join(sent, "userId", "left")
        .join(received, "userId", "left")
        .select(
            "userId",
            F.coalesce("gender", F.lit("unknown")).alias("gender"),
            F.coalesce("smoking", F.lit(0)).cast("double").alias("smoking"),
            F.log1p(F.greatest("income", F.lit(0.0))).alias("log_income"),
            F.col("income").isNull().cast("double").alias("income_missing"),
            F.log1p(F.coalesce("sent", F.lit(0))).alias("log_sent"),
            F.log1p(F.coalesce("contacts", F.lit(0))).alias("log_contacts"),
            F.log1p(F.coalesce("received", F.lit(0))).alias("log_received"),
            "label",
        )
    )


def subscription_churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each current user's latest subscription is not Active.

    A logistic regression is fitted on 80% of the labelled users; the held
    out 20% give the reported area under the ROC curve (``holdout_auc``,
    the same on every row). Every current user is scored, labelled or not.
    """
    ensure_checkpoint_dir(spark)
    features = churn_features(current_users(user_records(spark, folder)), distinct_messages(message_records(spark, folder))).checkpoint()
    labelled = features.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=SEED)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="gender", outputCol="gender_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["gender_idx"], outputCols=["gender_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["gender_vec", "smoking", "log_income", "income_missing", "log_sent", "log_contacts", "log_received"],
                outputCol="raw",
            ),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test)) if not test.isEmpty() else None
    scored = model.transform(features)
    return scored.select(
        "userId",
        "label",
        vector_to_array("probability")[1].alias("churn_score"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def sender_features(messages: DataFrame) -> DataFrame:
    """Per sender: active days, messages per active day, busiest day, reach and mean body length."""
    m = messages.where(F.col("senderId").isNotNull() & F.col("createdAt").isNotNull())
    daily = m.groupBy("senderId", utc_date("createdAt").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_day = daily.groupBy("senderId").agg(
        F.count(F.lit(1)).alias("active_days"), F.avg("n").alias("per_day"), F.max("n").alias("busiest_day")
    )
    reach = m.groupBy("senderId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("receiverId").alias("reach"),
        F.avg(F.coalesce(code_points("message"), F.lit(0))).alias("mean_length"),
    )
    return per_day.join(reach, "senderId")


def sender_behaviour_clusters(spark: SparkSession, folder: str, k: int = 3, starts: int = 8) -> DataFrame:
    """Cluster senders by activity, reach and length profiles (k-means on scaled features).

    Logarithms tell ordinary from bulk senders. A broadcast account differs
    from bulk senders by its plain volume and reach, so these count too.
    Clusters are numbered by increasing mean messages per sender, so the last
    cluster holds the broadcast accounts.
    """
    ensure_checkpoint_dir(spark)
    feats = sender_features(distinct_messages(message_records(spark, folder))).checkpoint()
    cols = ["active_days", "per_day", "busiest_day", "messages", "reach", "mean_length"]
    logged = feats.select("senderId", *cols, *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in cols])
    assembled = VectorAssembler(inputCols=[*[f"log_{c}" for c in cols], "messages", "reach"], outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(assembled).transform(assembled)
    # One start can end in a poor split that leaves the few broadcast accounts among the bulk senders; the best of several counts.
    tries = [KMeans(k=k, seed=SEED + n, featuresCol="features", predictionCol="raw_cluster").fit(scaled) for n in range(starts)]
    model = min(tries, key=lambda tried: tried.summary.trainingCost)
    clustered = model.transform(scaled)
    order = clustered.groupBy("raw_cluster").agg(F.avg("messages").alias("m"))
    ranked = order.select("raw_cluster", F.row_number().over(Window.orderBy("m")).alias("cluster"))
    return clustered.join(F.broadcast(ranked), "raw_cluster").select(
        "senderId", (F.col("cluster") - 1).cast("int").alias("cluster"), *cols
    )
