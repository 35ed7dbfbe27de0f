"""Approximate results stay within their stated bounds of the exact answer."""

import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from emporium.operators import sketches as K


def test_distinct_customers_within_ten_percent(spark):
    rng = random.Random(1)
    rows = [(f"2026-01-{d:02d}", rng.randrange(20000)) for d in range(1, 8) for _ in range(5000)]
    sales = spark.createDataFrame(rows, "d string, customer_id bigint").select(
        F.col("d").cast("date").alias("order_date"), "customer_id")
    exact = {r.order_date: r.n for r in sales.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in K.approx_daily_unique_customers(sales).collect():
        assert abs(r.est_unique_customers - exact[r.order_date]) <= 0.1 * exact[r.order_date]


def test_quantiles_within_rank_error(spark):
    rng = random.Random(2)
    values = [D(rng.randrange(1, 100000)) / 100 for _ in range(20000)] + [None] * 50
    sales = spark.createDataFrame([("c", v) for v in values] + [("empty", None)], "category string, revenue decimal(29,2)")
    got = {r.category: r for r in K.approx_revenue_quantiles(sales).collect()}
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    for q, col in ((0.5, "revenue_p50"), (0.9, "revenue_p90"), (0.99, "revenue_p99")):
        v = getattr(got["c"], col)
        first, last = ordered.index(v), n - 1 - ordered[::-1].index(v)
        assert first - 0.01 * n <= q * n <= last + 1 + 0.01 * n
    assert got["empty"].revenue_p50 is None


def test_top_products_share(spark):
    lines = spark.createDataFrame([(17, 1)] * 30 + [(i, 1) for i in range(100, 170)], "product_id bigint, quantity int")
    got = {r.product_id: r.line_share for r in K.top_products_by_line_share(lines, 0.02).collect()}
    assert set(got) == {17} and abs(got[17] - 0.3) < 1e-12
