"""Aggregates by nearly unique keys work on rows dealt out by key, not on whole scan tasks."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shop_tables import write_sources
from emporium.jobs import models as M
from emporium.jobs import reports as R
from emporium.operators import constraints as K
from emporium.sources import tables
from emporium.sources.tables import read_sources, scan_source


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("spread"))
    moment = dt.datetime(2026, 1, 1)
    # Names and addresses are made up for the test.
    write_sources(spark, path, {
        "shop_users": [(1, "name", "surname", "u@example.com", dt.date(1980, 1, 1))],
        "shop_products": [(p, f"product {p}", "tv", D("5.00"), None) for p in range(1, 4)],
        "shop_orders": [(o, 1, moment, "city") for o in range(1, 201)],
        "order_lines": [(o, p, 1) for o in range(1, 201) for p in range(1, 4)],
    })
    return path


def aggregates_below_exchange(df):
    """Whether rows are aggregated in the task that scans them."""
    path = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        name = line.lstrip(" :+-*()0123456789")
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [step for step in path if step[0] < depth] + [(depth, name)]
        if name.startswith("FileScan"):
            kinds = [n.split("(")[0].split(" ")[0] for _, n in path]
            above = [k for k in kinds if k == "Exchange" or k.endswith("Aggregate")]
            if above and above[-1] != "Exchange":
                return True
    return False


def test_lines_of_an_order_share_one_of_many_tasks(spark, folder):
    placed = read_sources(spark, folder).lines.select("order_id", F.spark_partition_id().alias("task")).distinct()
    assert placed.count() == 200
    assert placed.select("task").distinct().count() > 1


def test_key_checks_aggregate_after_dealing_out(spark, folder):
    assert not aggregates_below_exchange(R.check_primary_key(spark, folder))


def test_repeated_rows_are_split_off_after_dealing_out(spark, folder):
    lines = scan_source(spark, folder, "order_lines")
    accepted, rejected = K.split_by_constraints(lines.union(lines.limit(5)), ["order_id", "product_id"], K.row_fault())
    assert (accepted.count(), rejected.count()) == (600, 5)
    assert not aggregates_below_exchange(rejected.where("reason = 'repeated_key'"))


def test_tasks_grow_with_the_table(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 30)
    assert read_sources(spark, folder).lines.rdd.getNumPartitions() == 20


@pytest.fixture()
def large_tables(spark, monkeypatch):
    """Treats the tables as so large that 30 rows fill a task and the catalogue is not broadcast."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 30)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def aggregating_tasks(df, key):
    """Into how many tasks rows were dealt by ``key`` before they were last aggregated by it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"Exchange hashpartitioning\((?:\w+#\d+, )*{key}#\d+L?, (\d+)\)", plan)}


def test_order_aggregates_keep_their_tasks_with_a_large_catalogue(spark, folder, large_tables):
    assert aggregating_tasks(R.basket_size_distribution(spark, folder), "order_id") == {20}


def test_weekday_profile_keeps_its_tasks_with_a_large_catalogue(spark, folder, large_tables):
    assert aggregating_tasks(R.weekday_hour_profile(spark, folder), "order_id") == {20}


def test_season_revenue_keeps_its_tasks_with_a_large_catalogue(spark, folder, large_tables):
    assert aggregating_tasks(R.season_category_revenue(spark, folder), "order_id") == {20}


@pytest.mark.parametrize("report", [R.weekday_hour_profile, R.season_category_revenue, R.basket_size_distribution])
def test_many_lines_are_not_sorted_by_product(spark, folder, large_tables, report):
    plan = report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[product_id#\d+L?\]", plan)
    assert not re.search(r"Sort \[product_id#", plan)


def test_tasks_of_age_groups_grow_with_the_customers(spark, folder, large_tables):
    assert aggregating_tasks(R.age_group_sales(spark, folder), "customer_id") == {20}


def test_tasks_of_daily_kpis_grow_with_the_customers(spark, folder, large_tables):
    assert aggregating_tasks(M.kpi_daily_sales(spark, folder), "customer_id") == {20}


def test_stored_lines_are_dealt_out_by_order_before_marts_are_built(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 30)
    stored = [scan_source(spark, folder, name) for name in ("shop_users", "shop_products", "shop_orders", "order_lines")]
    dealt = tables.lines_by_order(tables.Sources(*stored))
    assert (dealt.line_tasks, dealt.lines.count()) == (20, 600)
    placed = dealt.lines.select("order_id", F.spark_partition_id()).distinct()
    assert placed.count() == 200
