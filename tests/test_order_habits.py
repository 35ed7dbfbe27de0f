"""Purchase sequences against a plain search, and repeat-order chances against what happened."""

import datetime as dt
import random
from itertools import product

from shop_tables import frame
from emporium.plans import order_habits as H

T0 = dt.datetime(2026, 1, 1)


def supports(history, sequence):
    """Whether the time-ordered baskets hold the products one after another."""
    at = 0
    for _, items in history:
        if at < len(sequence) and sequence[at] in items:
            at += 1
    return at == len(sequence)


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(4)
    orders = [(i, rng.randrange(12), T0 + dt.timedelta(hours=rng.randrange(40)), None) for i in range(60)]
    lines = [(rng.randrange(65), rng.randrange(4), 1) for _ in range(140)]  # some belong to no order
    found = H.frequent_purchase_sequences(
        frame(spark, "shop_orders", orders + orders[:5]), frame(spark, "order_lines", lines + lines[:5]), 0.25).collect()
    baskets = {}
    for oid, user, at, _ in orders:
        items = {p for o, p, _ in lines if o == oid}
        if items:
            baskets.setdefault(user, {}).setdefault(at, set()).update(items)
    histories = [sorted(b.items()) for b in baskets.values()]
    expected = {}
    for length in range(2, 7):
        for sequence in product(range(4), repeat=length):
            customers = sum(supports(h, sequence) for h in histories)
            if customers >= 0.25 * len(histories):
                expected[sequence] = customers
    assert expected and max(map(len, expected)) < 6
    assert {tuple(r.sequence): r.customers for r in found} == expected and len(found) == len(expected)


def test_repeat_order_chances_of_few_orders(spark):
    assert H.predict_repeat_orders(frame(spark, "shop_orders", [])).count() == 0
    one = H.predict_repeat_orders(frame(spark, "shop_orders", [(1, 7, T0, None), (2, None, T0, None)])).collect()
    assert [tuple(r) for r in one] == [(T0.date(), 7, 0.5, None)]
