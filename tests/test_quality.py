import datetime as dt

from builders import BASE_HOUR, at_hour, tx_rows

from tillstream.plans.quality import repeated_transaction_ids


def test_versions_differ_by_a_microsecond_or_a_null(spark):
    time = at_hour(BASE_HOUR)
    rows = [{"id": "exact"}, {"id": "exact"}, {"id": "time"}, {"id": "time", "order_time": time + dt.timedelta(microseconds=1)},
            {"id": "null", "name": None, "description": "x"}, {"id": "null", "name": "x", "description": None},
            {"id": "single"}, {"id": None}, {"id": None}, {"id": "amount", "amount": 2}, {"id": "amount", "amount": 1}]
    tx = tx_rows(spark, [{"order_time": time, "order_id": "o", **row} for row in rows])
    got = {r.id: (r.copies, r.versions, [int(a) for a in r.amounts]) for r in repeated_transaction_ids(tx).collect()}
    assert got == {"exact": (2, 1, [1]), "time": (2, 2, [1]), "null": (2, 2, [1]), "amount": (2, 2, [1, 2])}
