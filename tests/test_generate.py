import datetime as dt

from pyspark.sql import functions as F

from shop_tables import frame
from emporium.operators import generate as G
from emporium.operators import quality as Q


def test_orders_are_repeatable_and_valid(spark):
    users = frame(spark, "shop_users", [(i * 3, "n", "s", None, None) for i in range(1, 40)])
    as_of = dt.datetime(2026, 3, 18, 12, 0)
    a = G.generate_orders(users.repartition(1), 500, 7, as_of)
    b = G.generate_orders(users.repartition(8), 500, 7, as_of)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b and [r[0] for r in rows_a] == list(range(1, 501))
    assert Q.check_foreign_key(a, "user_id", users, "id").count() == 0
    assert a.where((F.col("order_timestamp") < as_of - dt.timedelta(days=7)) | (F.col("order_timestamp") > as_of)).count() == 0
    assert sorted(map(tuple, G.generate_orders(users, 500, 8, as_of).collect())) != rows_a


def test_order_lines_drop_repeated_pairs(spark):
    orders = frame(spark, "shop_orders", [(i, 1, None, None) for i in range(1, 6)] + [(3, 1, None, None)])
    products = frame(spark, "shop_products", [(i, f"p{i}", None, None, None) for i in range(1, 4)])
    lines = G.generate_order_lines(orders, products, 200, 1)
    rows = lines.collect()
    assert len(rows) <= 15 and len({(r.order_id, r.product_id) for r in rows}) == len(rows)
    assert {r.quantity for r in rows} <= {1, 2}
    again = G.generate_order_lines(orders.repartition(5), products.repartition(3), 200, 1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_users_are_repeatable_and_pass_the_source_checks(spark):
    as_of = dt.date(2026, 3, 18)
    a = G.generate_users(spark, 300, 5, as_of, first_id=11)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, G.generate_users(spark, 300, 5, as_of, first_id=11).repartition(7).collect()))
    assert [r[0] for r in rows] == list(range(11, 311))
    assert len({r[3] for r in rows}) == 300
    assert Q.check_unique(a, "email").count() == 0
    for r in rows:
        assert r[1] and r[2]


def test_users_are_14_to_70_years_old(spark):
    as_of = dt.date(2026, 3, 18)
    low, high = G.generate_users(spark, 200_000, 5, as_of).selectExpr("min(birthdate)", "max(birthdate)").first()
    assert (low, high) == (dt.date(1956, 3, 18), dt.date(2012, 3, 18))
