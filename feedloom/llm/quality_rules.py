"""Quality rules with robust multivariate outliers, in DataFrame functions only.

Beside two fixed limits, a document is judged by how far its statistics lie
from the bulk of its language and source. The bulk is described by minimum
covariance determinant (MCD) estimates: starting from medians and quartiles,
each concentration step keeps the ``share`` of a group's documents with the
smallest Mahalanobis distances and takes mean and covariance from them, which
never raises the determinant. Outliers therefore do not widen the limits that
are to catch them. A step is a few grouped sums over one small row per
document; only a row per group goes from one step to the next.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import SPACES, documents, join_groups, stage

WINDOW = 8
FEATURES = ("length", "word", "symbols", "lines", "repeats")
# Standard deviations that a group's spread is never taken to be smaller than. Most texts have no symbols or repeats at
# all; there the floor is what one symbol, one repeated line, or the ten words of such a line come to in a text of 250 words.
FLOORS = (0.5, 0.1, 0.03, 0.06, 0.2)
SHARE = 0.75
# The kept share looks narrower than the whole; for five normal variables and three quarters, by this factor.
CONSISTENCY = 1.41
# Documents beyond this squared distance go: for five normal variables, one in 10,000.
FAR = 25.7
# So many documents' worth of its language's estimates are mixed into those of each source.
PRIOR = 200


def lagged(values: Column, lag: int, length: Column) -> Column:
    """Hash each value with the one ``lag`` places on."""
    many = F.greatest(length, F.lit(0))
    return F.zip_with(F.slice(values, 1, many), F.slice(values, lag + 1, many), lambda a, b: F.xxhash64(a, b))


def text_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``more`` and each whole text's counts.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that
    equal an earlier line); ``n_repeat_words`` (words in eight-word windows
    that occur twice or more). A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", *more, text.alias("text")).withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("words")
    counted = words.select(
        "doc_id", *more, n.cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.when(n >= WINDOW, F.transform("words", lambda w: F.xxhash64(w))).alias("hashes"),
    )
    # Hashes of two, four and then eight words in a row.
    n = F.col("n_words").cast("int")
    for lag in (1, 2, 4):
        counted = counted.withColumn("hashes", lagged(F.col("hashes"), lag, n - 2 * lag + 1))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.select(
        "doc_id", *more, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.when(repeats, placed).alias("placed"),
    )
    # Equal windows are neighbours now; those that have an equal neighbour give their places in the text.
    size = F.size("placed")
    same = F.zip_with(F.slice("placed", 1, size - 1), F.slice("placed", 2, size - 1), lambda a, b: a.h == b.h)
    marked = ordered.withColumn("same", same)
    found = F.zip_with(
        F.zip_with("placed", F.concat(F.array(F.lit(False)), "same"), lambda p, before: F.struct(p.i.alias("i"), before.alias("before"))),
        F.concat("same", F.array(F.lit(False))),
        lambda p, after: F.when(p.before | after, p.i),
    )
    places = marked.withColumn("places", F.array_sort(F.array_compact(found)))
    # Each window adds the words up to the next one's start, eight at most.
    gaps = F.zip_with(F.slice("places", 1, F.size("places") - 1), F.slice("places", 2, F.size("places") - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed", "same", "places")


def features(row: DataFrame) -> DataFrame:
    """Add the statistics in the form in which ordinary documents are about normally distributed."""
    words = F.greatest("n_words", F.lit(1))
    return row.withColumns({
        "length": F.log1p("n_words"),
        "word": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    })


PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
MOMENTS = [f"m{i}" for i in range(len(FEATURES))] + [f"c{i}{j}" for i, j in PAIRS]


def whitening(moments: DataFrame) -> DataFrame:
    """From means ``m0``... and covariances ``c00``..., add ``w00``...: the inverse of the Cholesky factor."""
    size = range(len(FEATURES))
    for j in size:
        for i in size[j:]:
            rest = F.col(f"c{j}{i}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            # Floors on the variances keep each pivot positive; the bound only guards against rounding.
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for j in size:
        moments = moments.withColumn(f"w{j}{j}", 1 / F.col(f"l{j}{j}"))
        for i in size[j + 1 :]:
            inner = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"w{i}{j}", -inner / F.col(f"l{i}{i}"))
    return moments.select("of", *(f"m{i}" for i in size), *(f"w{i}{j}" for i in size for j in range(i + 1)))


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the row's group."""
    joined = join_groups(rows, estimates, "group")
    apart = [F.col(f) - F.col(f"m{i}") for i, f in enumerate(FEATURES)]
    steps = [sum((F.col(f"w{i}{j}") * apart[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(FEATURES))]
    return joined.select(*rows.columns, sum((s * s for s in steps), F.lit(0.0)).alias("distance"))


def group_moments(rows: DataFrame, steps: int = 3) -> DataFrame:
    """MCD means ``m0``... and covariances ``c00``... per ``group`` of a stored table with the feature columns, and its size ``many``."""
    sizes = rows.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("many"))
    quartiles = rows.groupBy(F.col("group").alias("of")).agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES))
    spread = [F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(floor)) for f, floor in zip(FEATURES, FLOORS, strict=True)]
    start = quartiles.select(
        "of", *(F.col(f)[1].alias(f"m{i}") for i, f in enumerate(FEATURES)),
        *((spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS),
    )
    estimates = stage(whitening(start), "outlier-start")
    for _ in range(steps):
        measured = with_distance(rows, estimates)
        limits = measured.groupBy(F.col("group").alias("of")).agg(F.percentile_approx("distance", SHARE).alias("limit"))
        near = join_groups(measured, limits, "group").where("distance <= limit")
        sums = near.groupBy(F.col("group").alias("of")).agg(
            *(F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)),
            *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"s{i}{j}") for i, j in PAIRS),
        )
        widened = sums.withColumns({
            f"c{i}{j}": F.col(f"s{i}{j}") * CONSISTENCY + (FLOORS[i] ** 2 if i == j else 0.0) for i, j in PAIRS
        })
        moments = stage(widened.select("of", *MOMENTS), "outlier-moments")
        estimates = whitening(moments)
    return moments.join(sizes, "of")


def blended(own: DataFrame, wider: DataFrame) -> DataFrame:
    """Moments of each group of ``own`` (with its ``wider`` group) mixed with those of the wider one.

    A group of n documents counts n times, its wider group ``PRIOR`` times, so
    a group gains weight steadily as it grows. The covariance is that of the
    mixture, which includes how far the two means are apart.
    """
    around = wider.select(F.col("of").alias("wider"), *(F.col(c).alias(f"w_{c}") for c in MOMENTS))
    share = F.col("many") / (F.col("many") + PRIOR)
    means = {f"m{i}": share * F.col(f"m{i}") + (1 - share) * F.col(f"w_m{i}") for i in range(len(FEATURES))}
    gaps = [F.col(f"m{i}") - F.col(f"w_m{i}") for i in range(len(FEATURES))]
    spreads = {
        f"c{i}{j}": share * F.col(f"c{i}{j}") + (1 - share) * F.col(f"w_c{i}{j}") + share * (1 - share) * gaps[i] * gaps[j] for i, j in PAIRS
    }
    return own.join(around, "wider").select("of", *(c.alias(name) for name, c in (means | spreads).items()))


def judge_quality(docs: DataFrame) -> DataFrame:
    """A row per document with its statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    eight-word windows. Other documents are kept unless they are outliers of
    their language and source, whose estimates lean on those of the whole
    language as far as a source has few documents. A missing language or
    source is a value like any other.
    """
    counted = text_statistics(docs, "lang", "source")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    table = stage(features(counted.withColumn("base_failed", failed)), "text-statistics")

    def label(*columns: str) -> Column:
        return F.to_json(F.struct(*columns))  # leaves out nulls, so that they have a label too

    judged = table.where("not base_failed")
    languages = group_moments(judged.select(label("lang").alias("group"), *FEATURES))
    sources = group_moments(judged.select(label("lang", "source").alias("group"), *FEATURES))
    sources = sources.withColumn("wider", F.to_json(F.struct(F.get_json_object("of", "$.lang").alias("lang"))))
    estimates = stage(whitening(blended(sources, languages)), "outlier-estimates")
    far = F.coalesce(F.col("distance") > FAR, F.lit(False))
    return with_distance(table.withColumn("group", label("lang", "source")), estimates).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "distance"
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return judge_quality(documents(spark, folder))
