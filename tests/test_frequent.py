"""Joins on keys that hold much of a table."""

from pyspark.sql import functions as F

from feedloom.operators.frequent import label_rows


def _sample(spark):
    """10,000 rows: most have the key "hot", some a key of their own, and some none."""
    n = F.col("id") % 10
    return spark.range(10_000).select("id", F.when(n < 7, "hot").when(n < 9, F.col("id").cast("string")).alias("key"))


def test_every_row_gets_its_label_once(spark):
    rows = _sample(spark)
    labels = rows.where("key IS NOT NULL").groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("many"))
    found = {(r.id, r.key, r["last"]) for r in label_rows(rows, labels, "key", 10_000).collect()}
    assert found == {(i, "hot", 9996) if i % 10 < 7 else (i, str(i), i) for i in range(10_000) if i % 10 < 9}


def test_a_hot_key_spreads_over_the_tasks(spark):
    rows = _sample(spark)
    labels = rows.groupBy("key").agg(F.count("*").alias("many"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = label_rows(rows, labels, "key", 10_000).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in tasks) < 2_500


def test_no_rows_give_no_rows(spark):
    empty = _sample(spark).where("false")
    assert label_rows(empty, empty.groupBy("key").agg(F.count("*").alias("many")), "key", 0).count() == 0
