from decimal import Decimal

from builders import BASE_HOUR, at_hour, tx_rows
from pyspark.sql import functions as F

from tillstream.operators import departments as dep
from tillstream.plans import lagging


def _takings(spark, entries):
    """entries: (department, hour offset, amount)."""
    return tx_rows(spark, [{"department": d, "order_time": at_hour(BASE_HOUR + h, 5), "amount": a}
                           for d, h, a in entries])


def test_sums_keep_three_latest_hours_per_department(spark):
    entries = [("31", 0, 4), ("31", 1, 2), ("31", 1, "0.5"), ("31", 2, 7), ("31", 4, 1), ("31", 4, 1),
               ("7", 0, 3), ("7", 2, 9), ("7", 2, -2)]
    recent = dep.recent_hours(dep.hourly_takings(_takings(spark, entries)))
    got = {(r.department, r.epoch_hour - BASE_HOUR): r.amount for r in recent.collect()}
    assert got == {("31", 1): Decimal("2.5"), ("31", 2): 7, ("31", 4): 2, ("7", 0): 3, ("7", 2): 7}


def test_one_department_hour_sums_across_stores(spark):
    tx = tx_rows(spark, [{"store_number": "1", "order_time": at_hour(BASE_HOUR), "amount": "2.5"},
                         {"store_number": "2", "order_time": at_hour(BASE_HOUR, 30), "amount": "-1.25"}])
    rows = dep.hourly_takings(tx).collect()
    assert [(r.department, r.epoch_hour, r.amount) for r in rows] == [("94", BASE_HOUR, Decimal("1.2500"))]


def test_ranking_numbers_departments_from_zero(spark):
    takings = _takings(spark, [("5", 0, 30), ("6", 0, 90), ("7", 0, 60), ("6", 1, 8), ("5", 1, 9), ("7", 2, 1)])
    ranked = dep.rank_within_hour(dep.hourly_takings(takings)).collect()
    got = sorted((r.epoch_hour - BASE_HOUR, r.rank, r.department) for r in ranked)
    assert got == [(0, 0, "6"), (0, 1, "7"), (0, 2, "5"), (1, 0, "5"), (1, 1, "6"), (2, 0, "7")]


def test_equal_amounts_rank_by_code_point_with_null_last(spark):
    takings = _takings(spark, [("9", 0, 5), ("10", 0, 5), (None, 0, 5), (" 94", 0, 5)])
    ranked = dep.rank_within_hour(dep.hourly_takings(takings)).orderBy("rank").collect()
    assert [r.department for r in ranked] == [" 94", "10", "9", None]


def test_worsening_filter_checks_every_pair(spark):
    lists = spark.createDataFrame(
        [("31", [(4, 1), (5, 3), (6, 4)]), ("7", [(4, 2), (5, 1), (6, 5)]),
         ("52", [(4, 5), (5, 4), (6, 0)]), ("60", [(4, 2), (5, 6), (6, 6)]),
         ("12", [(0, 1), (1, 2)]), ("13", [(0, 0), (1, 1), (2, 2), (3, 2)]),
         ("14", [(0, 0), (1, None), (2, 2)])],
        "department string, ranks array<struct<epoch_hour:bigint,rank:int>>")
    kept = lists.where(dep.strictly_worsening("ranks")).collect()
    assert [r.department for r in kept] == ["31"]


def test_trimming_happens_before_ranking_and_late_hours(spark):
    # Department 1 sells at hours 1, 5, 9 and then late at hour 0 and 3.
    base = [("1", 1, 10), ("1", 5, 10), ("1", 9, 10)]
    late_old = dep.recent_hours(dep.hourly_takings(_takings(spark, base + [("1", 0, 99)]))).collect()
    assert sorted(r.epoch_hour - BASE_HOUR for r in late_old) == [1, 5, 9]
    late_mid = dep.recent_hours(dep.hourly_takings(_takings(spark, base + [("1", 3, 99)]))).collect()
    assert sorted(r.epoch_hour - BASE_HOUR for r in late_mid) == [3, 5, 9]


def test_lagging_report_and_quiet_department_keeps_old_rank(spark):
    # "A" falls 0 -> 1 -> 2 over hours 0..2; "B" only sold at hours 0..2 long ago and is ranked among
    # the departments that still keep those hours.
    entries = [("A", 0, 100), ("B", 0, 50), ("C", 0, 10),
               ("A", 1, 50), ("B", 1, 100), ("C", 1, 10),
               ("A", 2, 10), ("B", 2, 100), ("C", 2, 50),
               ("C", 3, 1), ("C", 4, 1)]
    report = lagging.lagging_departments(_takings(spark, entries)).collect()
    got = {r.department: [(x.epoch_hour - BASE_HOUR, x.rank) for x in r.ranks] for r in report}
    assert got == {"A": [(0, 0), (1, 1), (2, 2)]}


def test_json_export_round_trips(spark):
    entries = [("A", 0, 100), ("B", 0, 50), ("A", 1, 50), ("B", 1, 100), ("A", 2, 10), ("B", 2, 100), ("C", 2, 50)]
    report = lagging.lagging_departments(_takings(spark, entries))
    values = lagging.lagging_departments_json(report)
    line = values.first().value
    assert '"hour":"%d hours"' % BASE_HOUR in line
    back = lagging.read_lagging_departments_json(values)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_null_department_is_a_department_of_its_own(spark):
    # Null ranks 0, 1, 2; "A" ranks 1, 0, 1; "B" has one hour.
    entries = [(None, 0, 5), ("A", 0, 2), (None, 1, 2), ("A", 1, 3), (None, 2, 1), ("A", 2, 2), ("B", 2, 3)]
    report = lagging.lagging_departments(_takings(spark, entries)).collect()
    assert [(r.department, [x.rank for x in r.ranks]) for r in report] == [(None, [0, 1, 2])]
    json_line = lagging.lagging_departments_json(lagging.lagging_departments(_takings(spark, entries))).first().value
    assert json_line.startswith('{"department":null')


def test_history_matches_report_recomputed_at_every_hour(spark):
    entries = [("A", 0, 100), ("B", 0, 50), ("C", 0, 70), ("A", 1, 50), ("B", 1, 100), ("A", 2, 10),
               ("B", 2, 100), ("C", 2, 60), ("C", 3, 1), ("A", 4, 5), ("B", 5, 7), ("C", 6, 90), ("A", 6, 1)]
    tx = _takings(spark, entries)
    history = lagging.lagging_departments_history(tx).collect()
    got = {(r.as_of_hour, r.department): [(x.epoch_hour, x.rank) for x in r.ranks] for r in history}
    expected = {}
    hours = sorted({BASE_HOUR + h for _, h, _ in entries})
    for h in hours:
        upto = tx.where(F.unix_millis("order_time") < (h + 1) * 3_600_000)
        for r in lagging.lagging_departments(upto).collect():
            expected[(h, r.department)] = [(x.epoch_hour, x.rank) for x in r.ranks]
    assert got == expected
    assert expected
