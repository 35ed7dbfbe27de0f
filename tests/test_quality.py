"""Every check must be seen to fail on a planted violation and pass on clean rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shop_tables import frame
from emporium.operators import quality as Q


def test_primary_keys_single_and_composite(spark):
    users = frame(spark, "shop_users", [(1, "a", "b", None, None), (1, "a", "b", None, None), (2, "c", "d", None, None)])
    lines = frame(spark, "order_lines", [(1, 1, 1), (1, 1, 2), (1, 2, 1), (None, 3, 1)])
    assert [(r.id, r.occurrences) for r in Q.check_primary_key(users, ["id"]).collect()] == [(1, 2)]
    got = sorted((r.order_id, r.product_id, r.occurrences) for r in Q.check_primary_key(lines, ["order_id", "product_id"]).collect()
                 if r.order_id is not None)
    assert got == [(1, 1, 2)]
    assert Q.check_primary_key(lines, ["order_id", "product_id"]).where(F.col("order_id").isNull()).count() == 1


def test_foreign_keys_ignore_nulls_and_count_rows(spark):
    parent = frame(spark, "shop_users", [(1, "a", "b", None, None)])
    child = frame(spark, "shop_orders", [(10, 1, None, None), (11, 7, None, None), (12, 7, None, None),
                                         (13, None, None, None)])
    rows = Q.check_foreign_key(child, "user_id", parent, "id").collect()
    assert [(r.user_id, r.child_rows) for r in rows] == [(7, 2)]


def test_check_predicate_lets_null_pass(spark):
    products = frame(spark, "shop_products", [(1, "a", "x", D("0"), None), (2, "b", "x", None, None),
                                              (3, "c", "x", D("-1"), None), (4, "d", "x", D("1"), None)])
    assert sorted(r.id for r in Q.check_predicate(products, F.col("price") > 0).collect()) == [1, 3]


def test_max_length_counts_code_points(spark):
    composed = "é" * 50
    decomposed = "é" * 26
    users = frame(spark, "shop_users", [(1, composed, "x", None, None), (2, decomposed, "x", None, None)])
    rows = Q.check_max_length(users, "name", 50).collect()
    assert [r.id for r in rows] == [2]


def test_accepted_values_treats_null_and_case_as_outside(spark):
    df = spark.createDataFrame([("Winter",), ("winter",), (None,), ("Winter",)], "season string")
    rows = {r.value: r.rows for r in Q.check_accepted_values(df, "season", ["Winter"]).collect()}
    assert rows == {"winter": 1, None: 1}


def test_unique_sales_id_groups_nulls(spark):
    sales = spark.createDataFrame([("a", D("1")), ("a", D("2")), (None, D("1")), (None, D("0"))],
                                  "sales_id string, revenue decimal(29,2)")
    assert {r.sales_id: r.duplicate_count for r in Q.check_unique_sales_id(sales).collect()} == {"a": 2, None: 2}
    assert Q.check_positive_revenue(sales).count() == 1


def test_freshness_rounds_down_and_goes_negative(spark):
    orders = frame(spark, "shop_orders", [(1, 1, dt.datetime(2026, 1, 1, 0, 0, 0, 500000), None)])
    row = Q.check_freshness(orders, "order_timestamp", dt.datetime(2026, 1, 1, 0, 0, 10), 5).first()
    assert (row.age_seconds, row.stale) == (9, True)
    row = Q.check_freshness(orders, "order_timestamp", dt.datetime(2026, 1, 1), 5).first()
    assert (row.age_seconds, row.stale) == (-1, False)
