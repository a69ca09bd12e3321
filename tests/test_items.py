import math

from builders import BASE_HOUR, at_hour, tx_rows
from pyspark.sql import functions as F

from tillstream.operators import items
from tillstream.plans import shooting_stars as ss


def _item_takings(spark, entries):
    """entries: (store, department, upc, hour offset, amount)."""
    return tx_rows(spark, [{"store_number": s, "department": d, "upc": u,
                            "order_time": at_hour(BASE_HOUR + h, 7), "amount": a}
                           for s, d, u, h, a in entries])


def _changes(spark, entries):
    per_item = items.with_changes(items.with_shares(items.last_hours(items.item_hourly_takings(
        _item_takings(spark, entries)))))
    return {(r.department, r.upc, r.epoch_hour - BASE_HOUR): r.share_change
            for r in items.change_rows(per_item).collect()}


def test_share_change_matches_worked_example(spark):
    steady = [10, 10, 10, 10, 10, 10, 50, 0, 0, 0, 0, 50]
    uneven = [0, 0, 0, 0, 0, 3, 1, 4, 2, 0, 10, 5]
    got = _changes(spark, [("1", d, "AAA", h, a) for d, amounts in (("31", steady), ("7", uneven))
                           for h, a in enumerate(amounts) if a])
    # Shares from hour 5 on: 1/6, 1/2, 0, 0, 0, 0, 1/2 and 1, 1/4, 1/2, 1/5, 0, 1/2, 5/22.
    expected = {"31": [1 / 3, -1 / 2, 0, 0, 0, 1 / 2], "7": [-3 / 4, 1 / 4, -3 / 10, -1 / 5, 1 / 2, -3 / 11]}
    assert len(got) == 12
    for d, changes in expected.items():
        for h, change in enumerate(changes, start=6):
            assert math.isclose(got[(d, "AAA", h)], change, abs_tol=1e-9)


def test_single_sale_competes_in_hours_before_it(spark):
    got = _changes(spark, [("1", "94", "AAA", 20, "3.50")])
    assert {h: c for (_, _, h), c in got.items()} == {15: 0.0, 16: 0.0, 17: 0.0, 18: 0.0, 19: 0.0, 20: 1.0}


def test_cancelled_six_hour_sum_gives_null_share(spark):
    got = _changes(spark, [("1", "94", "AAA", 9, "5"), ("1", "94", "AAA", 10, "-5")])
    assert got[("94", "AAA", 10)] is None
    report = items.fastest_rising(items.change_rows(items.with_changes(items.with_shares(items.last_hours(
        items.item_hourly_takings(_item_takings(spark, [("1", "94", "AAA", 9, "5"), ("1", "94", "AAA", 10, "-5")])))))))
    assert BASE_HOUR + 10 not in {r.epoch_hour for r in report.collect()}


def test_gap_fill_gives_twelve_rows_per_item(spark):
    entries = [("1", "94", "AAA", h, 10) for h in (0, 3, 11)] + [("1", "94", "BBB", h, 5) for h in range(0, 14)] + \
              [(None, None, None, 2, 1)]
    filled = items.filled_hours(items.last_hours(items.item_hourly_takings(_item_takings(spark, entries))))
    counts = {(r.upc, r["count"]) for r in filled.groupBy("upc").count().collect()}
    assert counts == {("AAA", 12), ("BBB", 12), (None, 12)}
    bbb = sorted(r.epoch_hour - BASE_HOUR for r in filled.where(F.col("upc") == "BBB").collect())
    assert bbb == list(range(2, 14))


def test_winner_ties_go_to_smaller_upc_null_last(spark):
    entries = [("1", "94", u, 5, 1) for u in ("B", "A", None)]
    report = ss.shooting_stars(_item_takings(spark, entries)).where(F.col("epoch_hour") == BASE_HOUR + 5).collect()
    assert [(r.upc, r.share_change) for r in report] == [("A", 1.0)]
    only_null = ss.shooting_stars(_item_takings(spark, [("1", "94", None, 5, 1)])).collect()
    assert {r.upc for r in only_null} == {None}


def test_negative_winners_count(spark):
    entries = [("1", "94", "AAA", 0, 10), ("1", "94", "AAA", 1, 1), ("1", "94", "AAA", 2, 1)]
    report = ss.shooting_stars(_item_takings(spark, entries)).collect()
    assert any(r.share_change < 0 for r in report)


def test_json_export_round_trips(spark):
    entries = [("1", "94", "AAA", 0, 10), ("1", "94", "BBB", 1, 3), (None, "94", "AAA", 2, 1)]
    report = ss.shooting_stars(_item_takings(spark, entries))
    back = ss.read_shooting_stars_json(ss.shooting_stars_json(report))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_history_matches_report_recomputed_at_every_hour(spark):
    entries = [("1", "94", "A", 0, 10), ("1", "94", "B", 1, 3), ("1", "94", "A", 3, 4), ("1", "83", "C", 3, 2),
               ("1", "94", "B", 6, 8), ("2", "94", "A", 7, 1), ("1", "94", "A", 20, 5), ("1", "94", "B", 21, 1)]
    tx = _item_takings(spark, entries)
    history = ss.shooting_stars_history(tx).collect()
    got = {(r.as_of_hour, r.store_number, r.department, r.epoch_hour): (r.upc, round(r.share_change, 12))
           for r in history}
    expected = {}
    for h in sorted({BASE_HOUR + e[3] for e in entries}):
        upto = tx.where(F.unix_millis("order_time") < (h + 1) * 3_600_000)
        for r in ss.shooting_stars(upto).collect():
            expected[(h, r.store_number, r.department, r.epoch_hour)] = (r.upc, round(r.share_change, 12))
    assert got == expected


def test_an_item_that_sells_every_hour_competes_once_per_hour(spark):
    takings = items.item_hourly_takings(_item_takings(spark, [("1", "94", "AAA", h, 2) for h in range(24)]))
    got = {r.epoch_hour - BASE_HOUR: (r.enters - BASE_HOUR, r.leaves) for r in items.competing_changes(takings).collect()}
    assert items.competing_changes(takings).count() == 24 + 5
    assert got == {h: (max(h, 0), BASE_HOUR + h + 6 if h + 6 < 24 else items.NEVER) for h in range(-5, 24)}


def test_nested_history_round_trips_through_saved_state_queries(spark, data_root):
    from tillstream.sources import tables
    tx = tables.transactions(spark, f"{data_root}/sf0.001")
    item_hours = items.item_hourly_takings(tx)
    nested = items.nested_item_history(item_hours)
    assert sorted(map(tuple, items.item_state_hourly_takings(nested).collect()), key=str) == \
        sorted(map(tuple, item_hours.where(F.col("amount").isNotNull()).collect()), key=str)
    from_state = items.shooting_stars_from_item_hours(items.item_state_hourly_takings(nested))
    direct = ss.shooting_stars(tx)
    assert sorted(map(tuple, from_state.select(*ss.REPORT_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, direct.collect()), key=str)
