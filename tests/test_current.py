"""Upserting into the current-user table: stale and late versions never win."""

import datetime as dt
import pathlib

from feedloom.operators.merge import merge_current, merge_stored, read_merged

UTC = dt.timezone.utc
T = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 6)]


def test_merge_keeps_newest_and_ignores_unknown_update_times(spark):
    schema = "userId string, updatedAt timestamp, fetched_at timestamp, city string"
    stored = spark.createDataFrame([("1", T[1], T[1], "old"), ("2", T[2], T[2], "keep")], schema)
    updates = spark.createDataFrame(
        [
            ("1", T[3], T[3], "new"),  # newer version replaces
            ("2", T[0], T[4], "stale"),  # late, older version is ignored
            ("3", None, T[4], "none"),  # unknown update time never inserts
            ("4", T[2], T[2], "a"),  # a new user is inserted
            ("4", T[2], T[3], "b"),  # same version fetched later wins the tie
        ],
        schema,
    )
    merged = merge_current(stored, updates, "userId", ["updatedAt", "fetched_at"])
    got = {r.userId: r.city for r in merged.collect()}
    assert got == {"1": "new", "2": "keep", "4": "b"}
    again = merge_current(merged, updates, "userId", ["updatedAt", "fetched_at"])
    assert {r.userId: r.city for r in again.collect()} == got


def test_stored_merges_add_up_to_one_merge(spark, scratch_dir):
    order, merges = ["updatedAt", "fetched_at"], 6
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [  # user 0 is in each merge, and every third merge brings an older version
        (str(user), start + dt.timedelta(days=m - 5 * (m % 3 == 2)), start + dt.timedelta(days=m), f"merge {m}")
        for m in range(merges) for user in (0, m)
    ]
    feed = spark.createDataFrame(rows, "userId string, updatedAt timestamp, fetched_at timestamp, city string").coalesce(1).cache()
    assert read_merged(spark, f"{scratch_dir}/table", feed.schema).count() == 0
    want = sorted(merge_current(None, feed, "userId", order).collect())
    for m in [*range(merges), merges - 1, 2]:  # the last two are repeated merges
        merge_stored(feed.where(feed.city == f"merge {m}"), f"{scratch_dir}/table", "userId", order)
    assert sorted(read_merged(spark, f"{scratch_dir}/table", feed.schema).collect()) == want


def test_a_merge_replaces_only_the_partitions_of_its_keys(spark, scratch_dir):
    def files():
        return {str(f) for f in pathlib.Path(scratch_dir).rglob("*.parquet")}

    schema = "k string, n long"
    merge_stored(spark.createDataFrame([(str(i), 1) for i in range(100)], schema), scratch_dir, "k", ["n"])
    before = files()
    merge_stored(spark.createDataFrame([("7", 2)], schema), scratch_dir, "k", ["n"])
    assert len({f.split("/")[-2] for f in files() - before}) == 1 and not before - files()
    merge_stored(spark.createDataFrame([(None, None)], schema), scratch_dir, "k", ["n"])  # never inserted
    table = read_merged(spark, scratch_dir, spark.createDataFrame([], schema).schema)
    assert {r.k: r.n for r in table.collect()} == {str(i): 1 + (i == 7) for i in range(100)}


def test_merges_write_in_proportion_to_their_updates(spark, scratch_dir):
    table, written, seen = f"{scratch_dir}/table", 0, set()
    for m in range(12):
        merge_stored(spark.range(m * 10, m * 10 + 100).selectExpr("cast(id % 150 AS string) AS k", f"{m} AS n"), table, "k", ["n"])
        new = {str(f) for f in pathlib.Path(table).rglob("*.parquet")} - seen
        written += spark.read.parquet(*new).count()
        seen |= new
    assert written <= 3 * 12 * 100  # the updates, and at most twice as many rows when they are settled
    merged = read_merged(spark, table, spark.createDataFrame([], "k string, n int").schema)
    assert {int(r.k): r.n for r in merged.collect()} == {(m * 10 + i) % 150: m for m in range(12) for i in range(100)}
