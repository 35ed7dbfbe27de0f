"""Results stay exact when one customer holds a third of all orders and one
product a third of all lines, with repeated rows on both sides."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from compare import diff_rows, duck_with_tables
from shop_tables import add_marts, write_sources
from emporium.jobs import models as M
from emporium.jobs import reports as R
from emporium.jobs import reports_sql as RS


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(11)
    # Names and addresses are made up for the test.
    users = [(i, f"name{i}", f"surname{i}", f"u{i}@example.com", dt.date(1970 + i % 40, 1 + i % 12, 1 + i % 28))
             for i in range(1, 301)]
    products = [(p, f"product {p}", ["tv", "cables", "Cables "][p % 3], D(rng.choice(["999.99", "5000.50", "1200.00", "0"])),
                 None) for p in range(1, 41)]
    orders, lines = [], []
    for o in range(1, 3001):
        user = 1 if o % 3 == 0 else rng.randrange(2, 320)
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(60 * 24 * 90))
        orders.append((o, user, ts, rng.choice(["Казань", "казань ", None])))
        if o % 50 == 0:
            orders.append((o, user, ts, orders[-1][3]))
        for _ in range(rng.randrange(0, 5)):
            product = 17 if rng.random() < 0.33 else rng.randrange(1, 45)
            lines.append((o, product, rng.choice([1, 2, 0, None, -1])))
    lines += lines[:100]
    folder = str(tmp_path_factory.mktemp("skewed"))
    write_sources(spark, folder, {"shop_users": users, "shop_products": products, "shop_orders": orders,
                                  "order_lines": lines})
    con = duck_with_tables(folder, ("shop_users", "shop_products", "shop_orders", "order_lines"))
    return folder, add_marts(con, spark, folder, tmp_path_factory.mktemp("marts"))


CASES = {
    "revenue_by_city": (R.revenue_by_city, RS.REVENUE_BY_CITY_SQL),
    "top_products_per_category": (R.top_products_per_category, RS.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "check_foreign_keys": (R.check_foreign_keys, RS.CHECK_FOREIGN_KEYS_SQL),
    "quality_report": (R.quality_report, RS.QUALITY_REPORT_ORACLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_tables(spark, skewed, name):
    folder, con = skewed
    job, sql = CASES[name]
    problems = diff_rows(job(spark, folder).collect(), con.execute(sql).fetchall())
    assert not problems, "\n".join(problems)
