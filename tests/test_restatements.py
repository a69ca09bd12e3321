"""Restatements against both reports recomputed from scratch at every hour."""

import random

from builders import BASE_HOUR, at_hour, tx_rows

from tillstream.plans.lagging import lagging_departments
from tillstream.plans.restatements import lagging_report_restatements


def with_hours(spark, rows):
    data = [(department, amount, BASE_HOUR + hour, BASE_HOUR + arrival) for department, amount, hour, arrival in rows]
    return spark.createDataFrame(data, "department string, amount int, epoch_hour long, arrival_hour long").selectExpr(
        "department", "cast(amount as decimal(18,4)) as amount", "epoch_hour", "arrival_hour")


def report(spark, rows):
    if not rows:
        return {}
    tx = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR + hour), "department": d, "amount": a} for d, a, hour, _ in rows])
    return {r.department: [tuple(x) for x in r.ranks] for r in lagging_departments(tx).collect()}


def test_restatements_equal_both_reports_at_every_hour(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(130):
        hour = draw.randint(0, 9)
        arrival = hour + draw.choice([0, 0, 0, 1, 4, 12, -1])
        rows.append((draw.choice(["a", "b", "c", "d", None]), draw.randint(-2, 30), hour, arrival))
    expected = {}
    for hour in {r[2] for r in rows}:
        final = report(spark, [r for r in rows if r[2] <= hour])
        published = report(spark, [r for r in rows if r[2] <= hour and r[3] <= hour])
        for department in {*final, *published}:
            if final.get(department) != published.get(department):
                expected[BASE_HOUR + hour, department] = (published.get(department), final.get(department))
    got = {(r.as_of_hour, r.department): tuple(ranks and [tuple(x) for x in ranks] for ranks in (r.published_ranks, r.final_ranks))
           for r in lagging_report_restatements(with_hours(spark, rows)).collect()}
    assert got == expected and expected


def test_no_late_messages_give_no_rows(spark):
    rows = [(d, a * h, h, h) for h in range(6) for a, d in enumerate("abcd")]
    assert lagging_report_restatements(with_hours(spark, rows)).collect() == []
    assert lagging_report_restatements(with_hours(spark, rows).where("false")).collect() == []
