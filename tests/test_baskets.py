"""Items bought together against brute force, a huge order and odd keys included."""

import random
from collections import Counter
from itertools import combinations

from builders import BASE_HOUR, at_hour, tx_rows

from tillstream.plans.baskets import BLOCK, items_bought_together


def brute_force(rows, per_thousand):
    baskets = {}
    for order, upc in rows:
        if order is not None:
            baskets.setdefault(order, set()).update({upc} - {None})
    single = Counter(upc for basket in baskets.values() for upc in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    n = len(baskets)
    return {(a, b, k, single[a], single[b], round(n * k / (single[a] * single[b]), 9))
            for (a, b), k in pairs.items() if 1000 * k >= n * per_thousand}


def test_pairs_equal_brute_force(spark):
    draw = random.Random(8)
    upcs = [*map(str, range(60)), "42", "0042", "Ä", ""]
    rows = [(f"o{draw.randint(0, 400)}", draw.choice(upcs[:draw.choice([5, 64])])) for _ in range(1500)]
    rows += [("huge", f"h{i}") for i in range(3 * BLOCK + 5)] + [("twin", f"h{i}") for i in range(0, 3 * BLOCK, 7)]
    rows += [(None, "1"), (None, "2"), ("empty", None), ("lone", "1"), ("lone", None)]
    tx = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR), "order_id": order, "upc": upc} for order, upc in rows + rows[:50]])
    for per_thousand in (1, 4, 20):
        got = items_bought_together(tx, per_thousand).collect()
        expected = brute_force(rows, per_thousand)
        assert {(*r[:5], round(r.lift, 9)) for r in got} == expected and len(got) == len(expected) > 0


def test_no_orders(spark):
    assert items_bought_together(tx_rows(spark, [{"order_time": at_hour(BASE_HOUR)}]).where("false")).collect() == []
