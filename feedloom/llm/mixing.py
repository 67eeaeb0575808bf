"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Its documents are first taken whole
as often as the target holds them all; the rest is a Pareto order sample: every
document draws a random number, documents are ranked by its odds divided by
their inclusion odds, and the first ones in that order are taken until the
target is met. The odds differ: long documents have lower ones, or a column of
weights sets them. A source's documents are never ranked in one task: sizes are
summed in narrow bands of the rank, and only the band in which the target is
met is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.frames import WORD, documents, join_groups, stage

BANDS = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Each source's target: ``sizes`` (``source``, ``source_size``) with ``target`` and ``expected`` copies.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size by them. No target exceeds ``most`` times its
    source's size; what is above is shared anew by weight. A source is full
    if the others leave it more than it can take, which is decided from the
    smallest limit per weight upwards.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / shares).withColumn("full", F.col("limit") < F.col("level") * F.col("weight"))
    # The level of the first source that is not full holds for all that follow.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target")).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )


def pareto_rank(expected: Column, draw: Column, weight: Column) -> Column:
    """A document's place in the order, from 0 to 1: q / (1 + q), where q is its random odds over its inclusion odds."""
    part = expected - F.floor(expected)
    inclusion = part * weight
    return draw * (1 - part) / (draw * (1 - part) + (1 - draw) * inclusion)


def random_draw(seed: int) -> Column:
    """A number in (0, 1) that depends on a document's id and text only, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def text_size(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def favour(weight_col: str | None) -> Column:
    """What a document's inclusion odds are multiplied by.

    Without a column of weights, long documents have lower odds (by the root
    of their size), so that a source's share holds more documents and isn't
    filled by a few very long ones.
    """
    return F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0)) if weight_col else 1 / F.sqrt(F.greatest("size", F.lit(1)))


def find_cuts(ranked: DataFrame) -> DataFrame:
    """Per source ``of``: the highest ``cut`` below which ``ranked`` documents don't exceed ``missing``, and how much is then ``short``.

    ``ranked`` has ``source``, ``missing``, ``size`` and ``rank``.
    """
    banded = ranked.withColumn("band", F.floor(F.col("rank") * BANDS))
    bands = banded.groupBy("source", "missing", "band").agg(F.sum("size").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("source").orderBy("band"))
    whole = bands.withColumn("before", upto - F.col("held"))
    deciding = whole.where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("held") >= F.col("missing"))).select(
        F.col("source").alias("of"), F.col("band").alias("at"), "before"
    )
    # Within the deciding band: end the sample in front of the document that would exceed the target.
    inside = banded.join(deciding, F.col("source").eqNullSafe(F.col("of")) & (F.col("band") == F.col("at")))
    steps = inside.groupBy("source", "missing", "at", "before", "rank").agg(F.sum("size").alias("held"))
    order = Window.partitionBy("source").orderBy("rank")
    ends = steps.select(
        "source", (F.col("missing") - F.col("before") - F.sum("held").over(order)).alias("short"),
        F.coalesce(F.lead("rank").over(order), (F.col("at") + 1) / F.lit(float(BANDS))).alias("cut"),
    )
    starts = steps.groupBy("source", "missing", "before").agg(F.min("rank").alias("cut"))
    # Sources whose documents are all too few take them all.
    all_of = bands.groupBy("source", "missing").agg(F.sum("held").alias("held")).where("held < missing")
    ends = (
        ends.unionByName(starts.select("source", (F.col("missing") - F.col("before")).alias("short"), "cut"))
        .unionByName(all_of.select("source", (F.col("missing") - F.col("held")).alias("short"), F.lit(2.0).alias("cut")))
    )
    best = F.min(F.struct("short", "cut")).alias("best")
    return ends.where("short >= 0").groupBy(F.col("source").alias("of")).agg(best).select("of", "best.cut", "best.short")


def size_mix(docs: DataFrame, weights: tuple[float, ...], most: float, seed: int, weight_col: str | None) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and draws, and a row per source with the cuts that decide which documents are sampled.

    Documents ranked below ``cut`` are sampled. The next one is larger
    than what is still missing (``short``), so the sample goes on with those that
    fit, up to ``next_cut``.
    """
    sized = docs.select("doc_id", "source", text_size().alias("size"), random_draw(seed).alias("draw"), *[weight_col] * bool(weight_col))
    sized = stage(sized.select("doc_id", "source", "size", "draw", favour(weight_col).alias("weight")), "document-sizes")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "source-targets")

    chosen = targets.withColumn("missing", F.col("target") - F.floor("expected") * F.col("source_size")).withColumnRenamed("source", "of")
    ranked = join_groups(sized, chosen, "source").select(
        "source", "missing", "size", pareto_rank(F.col("expected"), F.col("draw"), F.col("weight")).alias("rank")
    )
    cuts = stage(find_cuts(ranked), "first-cuts")
    left = join_groups(ranked.drop("missing"), cuts, "source").where((F.col("rank") >= F.col("cut")) & (F.col("size") <= F.col("short")))
    more = find_cuts(left.select("source", F.col("short").alias("missing"), "size", "rank")).select("of", F.col("cut").alias("next_cut"))
    cuts = cuts.join(more, cuts["of"].eqNullSafe(more["of"]), "left").select(cuts["of"], "cut", "short", "next_cut")
    sources = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, ["cut", "short", "next_cut"])
    return sized, stage(sources.withColumnRenamed("source", "of"), "source-cuts")


def copies(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``source``, ``size``, ``draw`` and ``weight``) and the number of ``copies`` the mix takes of each."""
    joined = join_groups(rows, sources, "source")
    rank = pareto_rank(F.col("expected"), F.col("draw"), F.col("weight"))
    sampled = (rank < F.col("cut")) | ((rank < F.col("next_cut")) & (F.col("size") <= F.col("short")))
    return joined.withColumn("copies", (F.floor("expected") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int"))


def mix_sizes(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0, seed: int = 7, weight_col: str | None = None
) -> DataFrame:
    """What a mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    A document's size is its number of words (null text: 0). Its inclusion
    odds are multiplied by ``weight_col`` (null: 1), or see :func:`favour`.
    No document is taken more than ``most`` times, rounded up. Rows alike in
    id and text share one fate. Documents without a source form a source of their own.
    """
    sized, sources = size_mix(docs, weights, most, seed, weight_col)
    return copies(sources, sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most: float = 3.0, seed: int = 7, weight_col: str | None = None
) -> DataFrame:
    """The mixed corpus itself: ``docs`` with each row as often as :func:`mix_sizes` takes it."""
    _, sources = size_mix(docs, weights, most, seed, weight_col)
    plan = [text_size("__doc.text").alias("size"), random_draw(seed).alias("draw"), *([F.col(weight_col)] if weight_col else [])]
    rows = docs.select(F.struct("*").alias("__doc"), "source", "doc_id", "text", *([weight_col] if weight_col else []))
    rows = rows.select("__doc", "source", *plan).withColumn("weight", favour(weight_col))
    taken = copies(sources, rows.select("__doc", "source", "size", "draw", "weight")).where("copies > 0")
    return taken.select("__doc", F.explode(F.sequence(F.lit(1), "copies"))).select("__doc.*")


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 5 : 2 : 1 mix of the sources takes of every document."""
    return mix_sizes(documents(spark, folder))
