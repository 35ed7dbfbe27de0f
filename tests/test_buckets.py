"""Stored tables that follow small batches, and database ranges of equal size."""

import os

from pyspark.sql import functions as F

from emporium.operators.buckets import merge_into_buckets, newest_version, read_buckets
from emporium.operators.key_counts import check_load_keys


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_small_batch_writes_only_its_buckets(spark, scratch):
    root, schema = f"{scratch}/state", "k bigint, v bigint"
    merge_into_buckets(spark.range(1000).selectExpr("id as k", "id as v"), root, 0, ["k"], largest, 16)
    batch = spark.createDataFrame([(5, 9000), (5, 8000), (6, 1), (None, 3)], schema)
    for _ in range(2):  # a merge done twice leaves the same table
        merge_into_buckets(batch, root, 1, ["k"], largest, 16)
    merge_into_buckets(spark.createDataFrame([], schema), root, 2, ["k"], largest, 16)
    expected = {k: k for k in range(1000)} | {5: 9000, None: 3}
    rows = read_buckets(spark, root, schema).collect()
    assert newest_version(spark, root) == 2 and len(rows) == 1001 and dict(map(tuple, rows)) == expected
    assert len([d for d in os.listdir(f"{root}/data/at=1") if d.startswith("_in=")]) <= 3
    assert read_buckets(spark, root, schema, 0).where("k = 5").first().v == 5


def test_empty_state(spark, scratch):
    merge_into_buckets(spark.createDataFrame([], "k bigint, v bigint"), scratch, 0, ["k"], largest)
    assert read_buckets(spark, scratch, "k bigint, v bigint").count() == 0


def test_repeats_across_loads_are_found(spark, scratch):
    def check(number, rows):
        found = check_load_keys(spark.createDataFrame(rows, "a int, b string"), scratch, number, ["a", "b"], 8)
        return {(r.a, r.b): r.occurrences for r in found.collect()}

    assert check(0, [(1, "x"), (2, "x"), (2, "x"), (None, "x")]) == {(2, "x"): 2, (None, "x"): 1}
    assert check(1, [(3, "x"), (4, "y")]) == {}
    for _ in range(2):
        assert check(2, [(1, "x"), (4, "z"), (None, "x")]) == {(1, "x"): 2, (None, "x"): 2}
