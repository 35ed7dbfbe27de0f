import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from emporium.jobs import loads
from emporium.operators import generate as G
from emporium.streaming import history
from shop_tables import frame, write_sources


def test_rows_are_rejected_for_the_first_reason_and_none_is_lost(spark, scratch):
    long = "x" * 51
    tables = {
        "shop_users": [(1, "a", "b", "e1", None), (2, "a", "b", "e1", None), (2, "a", "b", "e1", None),
                       (3, long, "b", "e3", None), (4, None, None, None, None), (5, None, None, None, None)],
        "shop_products": [(1, "p", "c", Decimal(1), None), (2, "p", "c", None, None), (3, long, "c", Decimal(0), None),
                          (4, "q", "c", Decimal(0), None)],
        "shop_orders": [(1, 1, None, "x"), (1, 1, None, "x"), (2, 2, None, "x"), (3, None, None, "x"), (4, 4, None, long)],
        "order_lines": [(1, 1, 1), (1, 1, 2), (1, 1, 0), (1, 2, 1), (2, 1, 1), (1, 1, None)],
    }
    rejected = loads.enforce_source_constraints(spark, write_sources(spark, scratch, tables), f"{scratch}/out").collect()
    assert Counter(tuple(r) for r in rejected) == Counter([
        ("shop_users", 2, None, "repeated_key"), ("shop_users", 2, None, "repeated_key"), ("shop_users", 3, None, "too_long"),
        ("shop_products", 2, None, "repeated_key"), ("shop_products", 3, None, "too_long"),
        ("shop_products", 4, None, "not_positive"),
        ("shop_orders", 1, None, "repeated_key"), ("shop_orders", 2, None, "no_parent"),
        ("shop_orders", 3, None, "no_parent"), ("shop_orders", 4, None, "too_long"),
        ("order_lines", 1, 1, "repeated_key"), ("order_lines", 1, 1, "repeated_key"), ("order_lines", 1, 1, "not_positive"),
        ("order_lines", 1, 2, "no_parent"), ("order_lines", 2, 1, "no_parent"),
    ])
    for name, rows in tables.items():
        kept = spark.read.parquet(f"{scratch}/out/accepted/{name}")
        aside = spark.read.parquet(f"{scratch}/out/quarantine/{name}").drop("reason")
        assert Counter(map(tuple, kept.unionByName(aside).collect())) == Counter(rows)


def test_products_extend_the_catalogue(spark):
    stored = frame(spark, "shop_products", [(7, "Чай №12", "x", None, None), (3, None, None, None, None)])
    rows = G.generate_products(stored, 40, 1).collect()
    assert sorted(r.id for r in rows) == list(range(8, 48))
    assert len({r.name for r in rows} | {"Чай №12"}) == 41 and len({r.category for r in rows}) == 12
    assert all(r.price > 0 and r.description and len(r.name) <= 50 for r in rows)
    assert sorted(rows) == sorted(G.generate_products(stored.repartition(5), 40, 1).collect())
    assert sorted(rows) != sorted(G.generate_products(stored, 40, 2).collect())
    empty = G.generate_products(stored.limit(0), 12, 1).collect()
    assert sorted(r.id for r in empty) == list(range(1, 13)) and len({r.category for r in empty}) == 12


def _change(lsn, op, order, city=None, table="orders"):
    image = {"id": order, "user_id": 1, "order_timestamp": 0, "delivery_city": city}
    sides = {"before": image, "after": None} if op == "d" else {"before": None, "after": image}
    return json.dumps({**sides, "op": op, "source": {"schema": "shop", "table": table, "lsn": lsn, "ts_ms": lsn * 1000}})


def test_versions_end_at_the_next_change_of_the_order(spark):
    """A made-up log: copies, a delete and re-creation, foreign records, and one order with most changes."""
    values = [_change(1, "c", 5, "a"), _change(4, "u", 5, "b"), _change(4, "u", 5, "b"), _change(9, "d", 5),
              _change(12, "c", 5, "c"), _change(2, "c", 6, "a"), _change(3, "u", 6, "z", "users"), None, "{", "7"]
    values += [_change(100 + i, "u", 7, str(i)) for i in range(500)]
    log = spark.createDataFrame([(v,) for v in reversed(values)], "msg_value string").repartition(3)
    changes = history.order_changes(log)
    rows = history.order_versions(changes).selectExpr(
        "id", "lsn", "delivery_city", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "ended_by").collect()
    hot = [(7, 100 + i, str(i), 100 + i, *((101 + i, "u") if i < 499 else (None, None))) for i in range(500)]
    assert sorted(map(tuple, rows)) == [
        (5, 1, "a", 1, 4, "u"), (5, 4, "b", 4, 9, "d"), (5, 12, "c", 12, None, None), (6, 2, "a", 2, None, None), *hot]
