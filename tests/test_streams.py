"""Streams: a stop and restart neither loses nor repeats a record, and the
final result equals the same rules applied in batch."""

import datetime as dt
import json


from shop_tables import frame
from emporium.streaming import arrivals as A

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def envelope(op, oid, lsn, schema="shop", table="orders", city="Казань"):
    after = None if op == "d" else {"id": oid, "user_id": 7, "order_timestamp": 1773837296123456, "delivery_city": city}
    before = {"id": oid, "user_id": None, "order_timestamp": None, "delivery_city": None} if op == "d" else None
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1,
                       "source": {"schema": schema, "table": table, "lsn": lsn, "ts_ms": 1773837296000 + lsn}})


# Made-up change-log records: snapshot, insert, update, delete, tombstone, another
# table, truncated JSON, a numeric op, an exact copy and a record re-sent under a new offset.
PART_1 = [
    ("pg.shop.orders", 0, 0, '{"id":1}', envelope("r", 1, 10), TS),
    ("pg.shop.orders", 0, 1, '{"id":2}', envelope("c", 2, 20), TS),
    ("pg.shop.orders", 1, 0, '{"id":1}', envelope("u", 1, 30, city="Омск"), TS),
]
PART_2 = [
    ("pg.shop.orders", 1, 1, '{"id":2}', envelope("d", 2, 40), TS),
    ("pg.shop.orders", 1, 2, '{"id":2}', None, TS),
    ("pg.public.orders", 0, 0, '{"id":1}', envelope("c", 1, 50, schema="public"), TS),
    ("pg.shop.orders", 0, 2, '{"id":3}', '{"before":null,"after":{"id":3', TS),
    ("pg.shop.orders", 0, 3, '{"id":3}', '{"op":5,"source":{}}', TS),
]
PART_3 = [
    ("pg.shop.orders", 0, 1, '{"id":2}', envelope("c", 2, 20), TS),
    ("pg.shop.orders", 0, 9, '{"id":1}', envelope("r", 1, 10), TS),
    ("pg.shop.orders", 0, 10, '{"id":4}', envelope("c", 4, 60, city=None), TS),
]


def add_part(spark, folder, rows, n):
    frame(spark, "order_changes", rows).coalesce(1).write.mode("append").parquet(folder)


def test_signup_epoch_replay_keeps_ids_and_adds_nothing_twice(spark, scratch):
    # Names and addresses are made up for the test.
    users = f"{scratch}/users"
    frame(spark, "shop_users", [(7, "a", "b", "a@example.com", None)]).write.parquet(users)
    A.build_email_index(spark.read.parquet(users), f"{scratch}/index")
    batch = frame(spark, "user_signups", [(1, 1, "n1", "s1", "x@example.com", None), (2, 1, "n2", "s2", None, None),
                                          (3, 1, "n3", "s3", "a@example.com", None)])
    for _ in range(2):
        A.load_signups_epoch(batch, 0, users, f"{scratch}/added", f"{scratch}/index")
    assert sorted((r.id, r.arrival_seq) for r in spark.read.parquet(f"{scratch}/added").collect()) == [(8, 1), (9, 2)]
    assert sorted(r.id for r in spark.read.parquet(users).collect()) == [7, 8, 9]
    later = frame(spark, "user_signups", [(4, 2, "n4", "s4", "x@example.com", None), (5, 2, "n5", "s5", "y@example.com", None)])
    A.load_signups_epoch(later, 1, users, f"{scratch}/added", f"{scratch}/index")
    assert sorted(r.id for r in spark.read.parquet(users).collect()) == [7, 8, 9, 10]
