"""Graph algorithms over edge DataFrames, as iterated joins and aggregates.

Iterative algorithms cut their lineage every round with ``checkpoint()`` or
a written table (both under ``spark.checkpoint.dir``), so a lost executor
recomputes at most one round and plans stay small. The driver only reads one or two
numbers per round to decide convergence.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.frequent import label_rows
from feedloom.operators.neighbours import equal_sets, most_shared, neighbour_lists, number_vertices, reached
from feedloom.session import ensure_checkpoint_dir, stage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct (src, dst) pairs in both directions, without self-loops."""
    both = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex (column ``v``) with the least vertex of its component.

    ``edges`` has ``src`` and ``dst``; direction is ignored. The graph is
    contracted until no edge is left: in each round every vertex merges into
    the member of its closed neighbourhood that comes first in an order drawn
    anew for the round. A fixed share of the vertices is expected to go in
    each round whatever the shape of the graph, so long paths take as few
    rounds as stars, and the tables shrink as fast. At least one vertex of
    each component goes, so the loop ends by itself. A vertex without edges
    keeps its own id. A vertex or a component with much of the graph is spread
    over many tasks.
    """
    links = stage(undirected(edges), "links")
    merges: list[DataFrame] = []
    while total := links.count():
        order = len(merges)
        nearest = links.groupBy("src").agg(F.min_by("dst", F.xxhash64("dst", F.lit(order))).alias("dst"), F.count("*").alias("many"))
        first = F.xxhash64("dst", F.lit(order)) < F.xxhash64("src", F.lit(order))
        into = F.when(first, F.col("dst")).otherwise(F.col("src")).alias("into")
        merge = stage(nearest.select(F.col("src").alias("v"), into, "many"), "merges")
        merges.append(merge.drop("many"))
        for end in ("src", "dst"):  # both ends have the same counts, since each link is there in both directions
            links = label_rows(links, merge.withColumnRenamed("v", end), end, total).drop(end).withColumnRenamed("into", end)
        links = stage(links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "links")
    if not merges:
        return vertices.select("v").distinct().withColumn("component", F.col("v"))

    # From the last round back to the first: where each round's vertices end up.
    final = merges.pop()
    while merges:
        onward = final.select(F.col("v").alias("into"), F.col("into").alias("end"))
        merge = merges.pop()
        ends = merge.groupBy("into").agg(F.count("*").alias("many")).join(onward, "into", "left")
        ends = ends.select("into", "many", F.coalesce("end", "into").alias("end"))
        final = stage(label_rows(merge, ends, "into", merge.count()).select("v", F.col("end").alias("into")), "merges")
    least = final.groupBy("into").agg(F.min("v").alias("component"), F.count("*").alias("many"))
    labels = label_rows(final, least, "into", final.count()).select("v", "component")
    return (
        vertices.select("v").distinct().join(labels, "v", "left").select("v", F.coalesce("component", "v").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of a weighted directed graph, iterated until the L1 change is below ``tol``.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``; ``vertices``
    (column ``v``) defaults to the ends of the edges and may add vertices
    without edges. Rank mass of vertices without out-edges is spread evenly
    over all vertices. Returns ``v`` and ``rank``; ranks sum to one.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    more = None if vertices is None else vertices.select(F.col("v").alias("name"))
    numbered, names = number_vertices(edges.select("src", "dst", "weight"), more)
    numbered, n = numbered.checkpoint(), names.count()
    out_weight = numbered.groupBy("src").agg(F.sum("weight").alias("out"))
    nodes = names.join(out_weight.withColumnRenamed("src", "number"), "number", "left")
    ranks = nodes.select(F.col("number").alias("v"), F.col("out").isNull().alias("ends"), F.lit(1.0 / n).alias("rank")).checkpoint()
    # The links are dealt and sorted once and stay where they are, so that the rounds only move ranks and their shares.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = numbered.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
    links = links.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    dangling = ranks.where("ends").agg(F.sum("rank")).first()[0] or 0.0
    try:
        for _ in range(max_rounds):
            incoming = (
                links.join(ranks.select(F.col("v").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("v"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
            )
            base = (1.0 - damping) / n + damping * dangling / n
            rank = F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
            new = ranks.join(incoming, "v", "left").select("v", "ends", rank.alias("rank"), F.col("rank").alias("before")).checkpoint()
            stats = new.agg(
                F.sum(F.abs(F.col("rank") - F.col("before"))).alias("delta"),
                F.sum(F.when(F.col("ends"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            ).first()
            ranks = new.drop("before")
            dangling = stats.dangling or 0.0
            if stats.delta < tol:
                break
        else:
            raise RuntimeError(f"PageRank still changes by {stats.delta:g} after {max_rounds} rounds; allow more rounds or a larger tol")
    finally:
        links.unpersist()
    return ranks.withColumnRenamed("v", "number").join(names, "number").select(F.col("name").alias("v"), "rank")


def two_hop_reach(edges: DataFrame, heavy_out_degree: int = 1000) -> DataFrame:
    """Per source: distinct direct targets (``reach_1``) and distinct vertices within two hops (``reach_2``).

    ``edges`` has ``src`` and ``dst``; repeats and self-loops are dropped.
    The count is exact without listing every path. A vertex with at most
    ``heavy_out_degree`` targets is *light*: it sends their list to each source
    that points to it, where the lists are counted. The others are *heavy*, and
    their targets are never sent. Sources that point to the same heavy vertices
    form a class, and targets of the same heavy vertices a kind. A class
    reaches a kind as a whole or not at all, so the sizes of the kinds give

        reach_2(s) = |P(s) minus H(s)| + |H(s) minus {s}|

    where P(s) holds the direct and light two-hop targets (s excluded) and
    H(s) the targets of the heavy vertices s points to.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e, names = number_vertices(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    e, vertices = e.checkpoint(), names.count()
    degree = e.groupBy("src").agg(F.count("*").alias("reach_1"))
    heavy = degree.where(F.col("reach_1") > heavy_out_degree).select(F.col("src").alias("x")).checkpoint()
    pairs = e.select(F.col("src").alias("v"), F.col("dst").alias("x"))
    targets = e.select(F.col("src").alias("x"), F.col("dst").alias("other"))

    to_heavy, from_heavy = pairs.join(heavy, "x", "left_semi"), targets.join(heavy, "x", "left_semi")
    classes = equal_sets(to_heavy, "v", "x", "class").checkpoint()
    kinds = equal_sets(from_heavy, "other", "x", "kind").checkpoint()
    class_links = to_heavy.join(classes.where(F.col("v") == F.col("class")), "v").select("class", "x")
    kind_links = from_heavy.join(kinds.where(F.col("other") == F.col("kind")), "other").select("kind", "x")
    met = class_links.join(kind_links, "x").select("class", "kind").distinct().checkpoint()

    # Every list begins with the vertex itself, so that the direct targets are counted along.
    near = targets.join(heavy, "x", "left_anti").unionByName(targets.select(F.col("other").alias("x"), "other").distinct())
    near = near.join(kinds, "other", "left").select("x", F.coalesce("kind", F.lit(0).cast("long")).alias("kind"), "other")
    lists = neighbour_lists(near, vertices).checkpoint()
    sent = pairs.join(lists.select("x", "kind"), "x").join(classes, "v", "left").join(met, ["class", "kind"], "left_anti")
    heavy_v = heavy.withColumnRenamed("x", "v")
    counted = (
        sent.join(heavy_v, "v", "left_anti").join(lists, ["x", "kind"]).select("v", "others")
        .repartition("v").sortWithinPartitions("v").mapInArrow(reached(vertices), "v long, many long")
    )
    # The lists of a heavy vertex are too many for one task.
    of_heavy = sent.join(heavy_v, "v", "left_semi").join(lists, ["x", "kind"]).select("v", F.explode("others").alias("other"))
    of_heavy = of_heavy.where(F.col("v") != F.col("other")).distinct().groupBy("v").agg(F.count("*").alias("many"))

    union_sizes = met.join(kinds.groupBy("kind").agg(F.count("*").alias("size")), "kind").groupBy("class").agg(F.sum("size").alias("size"))
    itself = classes.join(kinds.withColumnRenamed("other", "v"), "v").join(met, ["class", "kind"], "left_semi").select("v", F.lit(1).alias("itself"))
    through = classes.join(union_sizes, "class").join(itself, "v", "left").select("v", (F.col("size") - F.coalesce("itself", F.lit(0))).alias("through"))
    return (
        degree.withColumnRenamed("src", "v")
        .join(counted.unionByName(of_heavy), "v", "left").join(through, "v", "left")
        .join(names.withColumnRenamed("number", "v"), "v")
        .select(F.col("name").alias("src"), "reach_1", (F.coalesce("many", F.lit(0)) + F.coalesce("through", F.lit(0))).alias("reach_2"))
    )


def suggest_contacts(edges: DataFrame, top: int = 10, heavy_degree: int = 1000) -> DataFrame:
    """Per vertex ``v``: the ``top`` vertices that are no contacts of it but share the most contacts with it.

    ``edges`` has ``src`` and ``dst``; direction, repeats and self-loops don't
    matter. Returns ``v``, ``position`` (from 1), ``other`` and ``common``,
    the exact number of shared contacts; ties go to the lesser vertex.

    A contact with at most ``heavy_degree`` contacts of its own sends their
    list to each of them, where the lists are counted. The others, the *heavy*
    ones, would send lists by the square of their contacts, so theirs are never
    sent. Vertices with equal sets of heavy contacts form a class, and what two
    vertices share of heavy contacts depends on their classes alone. So of each
    class only the ``top`` best by the lists can be among a vertex's best.
    Each class also has one ranking of the vertices by shared heavy contacts. A
    vertex takes from it as many places as it has contacts and ``top`` more,
    since only its contacts can be in the way.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links, names = number_vertices(undirected(edges))
    links, vertices = links.checkpoint(), names.count()
    degree = links.groupBy("src").agg(F.count("*").alias("degree"))
    heavy = degree.where(F.col("degree") > heavy_degree).select(F.col("src").alias("dst")).checkpoint()
    heavy_links = links.join(heavy, "dst", "left_semi")

    classes = equal_sets(heavy_links, "src", "dst", "class").withColumnRenamed("src", "v").checkpoint()
    members = heavy_links.join(classes.where(F.col("v") == F.col("class")), heavy_links["src"] == classes["v"]).select("class", "dst")
    shared = members.join(members.withColumnRenamed("class", "other_class"), "dst").groupBy("class", "other_class")
    shared = shared.agg(F.count("*").alias("heavy_common")).checkpoint()
    others = classes.select(F.col("v").alias("other"), F.col("class").alias("other_class"))

    no_class = F.lit(0).cast("long")
    light = links.join(heavy, "dst", "left_anti").select(F.col("dst").alias("x"), F.col("src").alias("other"))
    light = light.join(others, "other", "left").select("x", "other", F.coalesce("other_class", no_class).alias("kind"))
    lists = neighbour_lists(light, vertices)
    pairs = links.select(F.col("src").alias("v"), F.col("dst").alias("x"))
    heavy_v = heavy.withColumnRenamed("dst", "v")
    # Heavy contacts have no list, but the count must know them as contacts.
    sent = pairs.join(heavy_v, "v", "left_anti").join(lists, "x", "left").select("v", "x", F.coalesce("kind", no_class).alias("kind"), "others")
    sent = sent.repartition("v").sortWithinPartitions("v", "kind")
    best = sent.mapInArrow(most_shared(vertices, top), "v long, kind long, other long, common long")
    # The lists of a heavy vertex are too many for one task.
    of_heavy = pairs.join(heavy_v, "v", "left_semi").join(lists, "x").select("v", "kind", F.explode(F.col("others").cast("array<long>")).alias("other"))
    of_heavy = of_heavy.groupBy("v", "kind", "other").agg(F.count("*").alias("common"))
    listed = (
        best.unionByName(of_heavy).withColumnRenamed("kind", "other_class")
        .join(classes, "v", "left").join(shared, ["class", "other_class"], "left")
        .select("v", "other", (F.col("common") + F.coalesce("heavy_common", F.lit(0))).alias("common"))
    )

    places = heavy_degree + top + 1
    first = others.withColumn("deal", F.pmod(F.xxhash64("other"), F.lit(64)))
    for group in (["other_class", "deal"], ["other_class"]):  # in two steps, since one class can hold nearly all vertices
        first = first.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("other"))).where(F.col("place") <= places)
    best_first = Window.partitionBy("class").orderBy(F.desc("heavy_common"), "other")
    ranking = (
        shared.join(first.select("other", "other_class"), "other_class")
        .withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= places)
        .select("class", "place", "other", F.col("heavy_common").alias("common"))
    )
    sized = classes.join(degree, classes["v"] == degree["src"]).select("v", "class", "degree")
    each_place = F.explode(F.sequence(F.lit(1), (F.col("degree") + top + 1).cast("int"))).alias("place")
    ranked = sized.where(F.col("degree") <= heavy_degree).select("v", "class", each_place).join(ranking, ["class", "place"])
    # The few heavy vertices have too many contacts for that; they look at all members of the classes.
    for_heavy = (
        sized.where(F.col("degree") > heavy_degree).join(shared, "class").join(others, "other_class")
        .select("v", "other", F.col("heavy_common").alias("common"))
    )
    candidates = listed.unionByName(ranked.select("v", "other", "common")).unionByName(for_heavy).where(F.col("v") != F.col("other"))
    strangers = candidates.join(links.select(F.col("src").alias("v"), F.col("dst").alias("other")), ["v", "other"], "left_anti")
    # A pair found both ways has its full number in the listed row, which is never the lesser one.
    counted = strangers.groupBy("v", "other").agg(F.max("common").alias("common"))
    order = Window.partitionBy("v").orderBy(F.desc("common"), "other")
    found = counted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    for end in ("v", "other"):
        found = found.withColumnRenamed(end, "number").join(names.withColumnRenamed("name", end), "number").drop("number")
    return found.select("v", "position", "other", "common")
