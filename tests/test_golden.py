import hashlib
from decimal import Decimal as D

import pytest

import golden
from shop_tables import write_sources
from emporium.jobs import models as J
from emporium.jobs import reports as R
from emporium.plans import marts
from emporium.plans import reports as plan_reports


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_sources(spark, str(tmp_path_factory.mktemp("golden")), golden.TABLES)


def test_dim_users(spark, shop):
    rows = {r.user_id: r for r in J.dim_users(spark, shop, golden.AS_OF, golden.NOW).collect()}
    expected = {
        1: (17, "Under 18", 2, D("50000.00"), 50000.0, "VIP"),
        2: (50, "36-50", 1, D("999.99"), 999.99, "New"),
        3: (None, "Unknown", 1, D("0.00"), 0.0, "No purchases"),
        4: (51, "50+", 0, D("0.00"), 0.0, "No purchases"),
        5: (18, "18-25", 1, D("10001.00"), 10001.0, "Regular"),
        6: (26, "26-35", 1, D("5000.00"), 5000.0, "Occasional"),
    }
    for uid, (age, group, orders, spent, avg, segment) in expected.items():
        r = rows[uid]
        assert (r.age, r.age_group, r.total_orders, r.total_spent, r.customer_segment) == (
            age, group, orders, spent, segment)
        assert r.avg_order_value == pytest.approx(avg)
    assert rows[3].full_name == "Вера Сидорова"


def test_order_aggregates(spark, shop):
    rows = {r.order_id: r for r in J.int_order_aggregates(spark, shop, golden.NOW).collect()}
    assert set(rows) == {1, 3, 4, 5, 6}
    assert (rows[1].order_total, rows[1].unique_products_count, rows[1].total_items_count) == (D("50000.00"), 3, 7)
    assert rows[1].avg_product_price == pytest.approx(12500)
    assert (rows[3].order_total, rows[3].unique_products_count, rows[3].total_items_count) == (D("999.99"), 2, 1)
    assert rows[3].avg_product_price == pytest.approx(3000.245)
    assert rows[4].order_total is None and rows[4].avg_product_price is None
    assert rows[5].avg_product_price == pytest.approx(5000.5)


def test_fact_rows(spark, shop):
    rows = J.fct_sales(spark, shop, golden.NOW).collect()
    got = sorted((r.order_id, r.product_id, r.revenue) for r in rows)
    assert got == [(1, 2, D("10000.00")), (1, 4, D("40000.00")), (3, 1, D("999.99")), (3, 3, None),
                   (5, 3, D("10001.00")), (6, 2, D("5000.00"))]
    first = [r for r in rows if (r.order_id, r.product_id) == (1, 2)][0]
    assert first.sales_id == hashlib.md5(b"1-2").hexdigest()
    assert (first.order_day_of_week, first.season, first.price_category) == (0, "Winter", "Standard")
    bands = {r.product_id: r.price_category for r in rows}
    assert bands[3] == "Luxury" and bands[4] == "Premium" and bands[1] == "Budget"


def test_kpi_daily(spark, shop):
    rows = J.kpi_daily_sales(spark, shop, golden.NOW).collect()
    assert [str(r.order_date) for r in rows] == ["2026-02-22", "2025-11-26"]
    a, b = rows
    assert (a.total_orders, a.unique_customers, a.total_revenue, a.total_items_sold) == (2, 2, D("50999.99"), 5)
    assert a.avg_revenue_per_order == pytest.approx(16999.996667, abs=1e-6)
    assert a.avg_items_per_order == pytest.approx(1.666667, abs=1e-6)
    assert a.revenue_per_customer == pytest.approx(25499.995)
    assert (b.total_orders, b.unique_customers, b.total_revenue, b.total_items_sold) == (2, 2, D("15001.00"), 3)
    assert b.avg_revenue_per_order == pytest.approx(7500.5)


def test_kpi_category(spark, shop):
    rows = J.kpi_category_sales(spark, shop, golden.NOW).collect()
    assert [r.category for r in rows] == ["screens", "lamps", "cables"]
    cables = rows[2]
    assert (cables.total_orders, cables.total_revenue, cables.total_items_sold, cables.unique_products) == (
        2, D("11000.99"), 3, 2)
    assert cables.avg_revenue_per_order == pytest.approx(5500.495)
    assert cables.avg_price_per_item == pytest.approx(3666.996667, abs=1e-6)


def test_revenue_agrees_across_marts(spark, shop):
    m = J.models(spark, shop, golden.AS_OF, golden.NOW)
    sales = m.fct_sales(golden.NOW)
    totals = {r.measure: r.total_revenue for r in
              plan_reports.reconcile_mart_revenue(sales, marts.kpi_daily_sales(sales), marts.kpi_category_sales(sales),
                                         m.dim_users()).collect()}
    assert set(totals.values()) == {D("66000.99")}


def test_quality_report(spark, shop):
    rows = R.quality_report(spark, shop, golden.NOW).collect()
    assert len(rows) == 17
    failed = {(r.test_name, r.table_name, r.column_name): r.failures for r in rows if not r.passed}
    assert failed == {("not_null", "shop_users", "email"): 2, ("not_null", "order_lines", "quantity"): 1}


def test_positive_value_checks(spark, shop):
    rows = R.check_positive_values(spark, shop).collect()
    assert sorted((r.table_name, r.id_1, r.id_2) for r in rows) == [("order_lines", 3, 1), ("shop_products", 5, None)]


def test_preview_is_twenty_fact_rows(spark, data_dir):
    from collections import Counter
    folder = f"{data_dir}/sf0.001"
    preview = Counter(map(tuple, R.preview_sales(spark, folder).collect()))
    fact = Counter(map(tuple, J.fct_sales(spark, folder).collect()))
    assert sum(preview.values()) == 20
    assert all(fact[row] >= n for row, n in preview.items())
