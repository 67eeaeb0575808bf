"""Graph questions checked against plain-Python computations on the sample tables."""

import random

import numpy as np
import pytest

from feedloom.operators.graph import suggest_contacts
from tests.compare import duck


def _messages(folder):
    return duck(folder).execute("SELECT id, senderId, receiverId FROM message_records").fetchall()


def test_pagerank_moves_only_ranks_and_shares_in_a_round(spark, monkeypatch):
    from feedloom.operators.graph import pagerank

    plans, kind = [], type(spark.range(1))
    keep = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *a, **k: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, *a, **k))
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 3.0)], "src string, dst string, weight double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pagerank(edges, tol=1e-3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Ranks to the links, shares to their targets, and ranks to their own sums; the links stay.
    assert plans[-1].split("InMemoryRelation")[0].count("Exchange hashpartitioning") <= 3


def test_two_hop_reach_does_not_depend_on_the_heavy_threshold(spark, sf001):
    from pyspark.sql import functions as F

    from feedloom.operators.graph import two_hop_reach

    m = spark.read.parquet(f"{sf001}/message_records.parquet")
    edges = m.where("senderId IS NOT NULL AND receiverId IS NOT NULL").select(
        F.col("senderId").alias("src"), F.col("receiverId").alias("dst")
    )
    many_heavy = {tuple(r) for r in two_hop_reach(edges, heavy_out_degree=5).collect()}
    all_light = {tuple(r) for r in two_hop_reach(edges, heavy_out_degree=10**9).collect()}
    assert many_heavy == all_light


def test_a_long_path_is_one_component(spark):
    from feedloom.operators.graph import connected_components

    edges = spark.createDataFrame([((i * 7) % 1009, ((i + 1) * 7) % 1009) for i in range(1000)], "src long, dst long")
    vertices = spark.range(2000).withColumnRenamed("id", "v")
    found = {r.v: r.component for r in connected_components(vertices, edges).collect()}
    path = {(i * 7) % 1009 for i in range(1001)}
    assert {found[v] for v in path} == {min(path)}
    assert all(found[v] == v for v in range(2000) if v not in path)


def test_a_star_is_one_component(spark):
    from feedloom.operators.graph import connected_components

    edges = spark.range(1, 3000).selectExpr("5000L AS src", "id AS dst")
    found = connected_components(spark.createDataFrame([(5000,), (9,), (7000,), (None,)], "v long"), edges)
    assert {tuple(r) for r in found.collect()} == {(5000, 1), (9, 1), (7000, 7000), (None, None)}


@pytest.mark.parametrize("heavy_degree", [0, 3, 12, 1000])
def test_suggestions_equal_brute_force_however_many_vertices_are_heavy(spark, heavy_degree):
    rng = random.Random(heavy_degree)
    pairs = {(rng.choice("abcdefgh") + str(rng.randint(0, 5)), rng.choice("abcdefgh") + str(rng.randint(0, 5))) for _ in range(130)}
    pairs |= {("hub", a) for a, _ in pairs}
    contacts = {}
    for a, b in pairs:
        if a != b:
            contacts.setdefault(a, set()).add(b)
            contacts.setdefault(b, set()).add(a)
    expected = set()
    for v, own in contacts.items():
        common = [(-len(own & theirs), other) for other, theirs in contacts.items() if other != v and other not in own and own & theirs]
        expected |= {(v, i, other, -n) for i, (n, other) in enumerate(sorted(common)[:4], 1)}
    found = suggest_contacts(spark.createDataFrame(list(pairs), "src string, dst string"), top=4, heavy_degree=heavy_degree)
    assert {tuple(r) for r in found.collect()} == expected


def test_suggestions_move_less_data_than_a_row_for_each_shared_contact(spark):
    """100 groups of 40 vertices with 20 middles each: 3.1 million paths of two edges, in 80,000 links."""
    from pyspark.sql import functions as F

    edges = spark.range(100 * 40 * 20).select(
        (F.col("id") / 20).cast("long").alias("src"), (10_000 + (F.col("id") / 800).cast("long") * 20 + F.col("id") % 20).alias("dst")
    )
    found = suggest_contacts(edges, top=3)
    best = {(r.position, r.other, r.common) for r in found.where("v = 45").collect()}
    assert best == {(1, 40, 20), (2, 41, 20), (3, 42, 20)}
    rows = [n.metrics().get("numOutputRows") for n in _executed(found)]
    assert max(r.get().value() for r in rows if r.isDefined()) < 1_000_000


def test_two_hop_reach_moves_less_data_than_a_row_for_each_path(spark):
    """100 rings of 60 vertices, each linked to the next 30: 5.4 million paths of two edges, in 180,000 links."""
    from pyspark.sql import functions as F

    from feedloom.operators.graph import two_hop_reach

    start, ahead = (F.col("id") / 30).cast("long"), F.col("id") % 30 + 1
    ring = (start / 60).cast("long") * 60
    found = two_hop_reach(spark.range(100 * 60 * 30).select(start.alias("src"), (ring + (start - ring + ahead) % 60).alias("dst")))
    assert {(r.reach_1, r.reach_2) for r in found.collect()} == {(30, 59)}
    rows = [n.metrics().get("numOutputRows") for n in _executed(found)]
    assert max(r.get().value() for r in rows if r.isDefined()) < 1_000_000


def _executed(frame):
    """The nodes of the plan that ran, those within finished stages included."""
    frame.collect()
    left = [frame._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        yield node
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            left.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            left.append(node.plan())
        children = node.children()
        left.extend(children.apply(i) for i in range(children.size()))
