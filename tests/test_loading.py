"""Duplicate-safe loads: the stored row wins, then the earliest batch row; NULL keys never conflict."""

import datetime as dt

from pyspark.sql import functions as F

from shop_tables import frame
from emporium.operators.keys import assign_dense_ids


def users_table(spark, folder):
    # Names and addresses are made up for the test.
    frame(spark, "shop_users", [(1, "a", "b", "a@example.com", None), (4, "c", "d", None, None)]).write.parquet(folder)
    return folder


def signups(spark, rows):
    return frame(spark, "user_signups", rows)


def test_dense_ids_follow_order_without_gaps(spark):
    df = spark.range(0, 5000, 3).select((F.col("id") * 7 % 10007).alias("seq")).repartition(13)
    rows = assign_dense_ids(df, "seq", start=100, id_col="nid").collect()
    pairs = sorted((r.seq, r.nid) for r in rows)
    assert [nid for _, nid in pairs] == list(range(101, 101 + len(pairs)))
