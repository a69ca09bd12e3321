"""Tables updated by key, and the live tables kept in them: any arrival order, restarts, small updates."""

import random
from decimal import Decimal

from builders import BASE_HOUR, at_hour, tx_rows
from compare import diff
from pyspark.sql import functions as F

from tillstream.operators import departments as dep
from tillstream.sources import tables
from tillstream.sources.keyed_table import KeyedTable
from tillstream.streaming import live_tables

ONCE = {"availableNow": True}


def replace(_present, arrived):
    return arrived


def test_keyed_table_keeps_the_newest_row_of_each_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["a", "b"], "a int, b string, v long")
    expected, draw = {}, random.Random(1)
    assert table.rows().collect() == []
    for batch in range(12):
        keys = {(draw.choice([None, 1, 2, 3]), draw.choice([None, "", "x", "y", "z"])) for _ in range(20 if batch == 0 else 3)}
        rows = [(*key, 100 * batch + i) for i, key in enumerate(keys)]
        expected |= {row[:2]: row[2] for row in rows}
        changes = spark.createDataFrame(rows, table.schema)
        table.update(batch, changes, replace)
        table.update(batch, changes.withColumn("v", F.lit(-1).cast("long")), replace)  # a replayed batch counts once
        assert {(r.a, r.b): r.v for r in table.rows().collect()} == expected
        assert table.rows().count() == len(expected)
        sizes = [layer["rows"] for layer in table.version()["layers"]]
        assert all(older > 2 * newer for older, newer in zip(sizes, sizes[1:], strict=False))


def test_small_update_rewrites_only_its_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v long")
    table.update(0, spark.range(1000).select(F.col("id").alias("k"), F.col("id").alias("v")), replace)
    first = table.version()["layers"]
    seen = []

    def add(present, arrived):
        seen.append(present.count())
        return present.join(arrived.select("k"), "k").withColumn("v", F.col("v") + 1)

    table.update(1, spark.createDataFrame([(5,), (6,), (5000,)], "k long"), add)
    assert seen == [2]  # merging sees the present rows of its own keys only
    layers = table.version()["layers"]
    assert layers[0] == first[0] and [layer["rows"] for layer in layers] == [1000, 2]
    assert table.rows().count() == 1000 and table.rows().agg(F.sum("v")).first()[0] == sum(range(1000)) + 2


def test_first_rows_are_read_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v long")
    rows = spark.createDataFrame([(1, 1), (None, 2)], table.schema)
    plans = []

    def merge(present, arrived):
        merged = present.unionByName(arrived)
        plans.append(merged._jdf.queryExecution().optimizedPlan().toString())
        return merged

    table.update(0, rows.where("k > 5"), merge)  # an update without rows leaves the table empty
    assert table.version() == {"batch": 0, "layers": []} and table.rows().collect() == []
    table.update(1, rows, merge)
    assert sorted(table.rows().collect(), key=str) == sorted(rows.collect(), key=str)
    assert [layer["rows"] for layer in table.version()["layers"]] == [2]
    assert not [plan for plan in plans if "Join" in plan or "Union" in plan or "InMemoryRelation" in plan]


def test_failed_update_leaves_the_table_as_it_was(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v long")
    table.update(0, spark.createDataFrame([(1, 1)], table.schema), replace)
    changes = spark.createDataFrame([(1, 2)], table.schema)
    table._write(changes, 1)  # as if the update had stopped before its version was written
    assert [tuple(r) for r in table.rows().collect()] == [(1, 1)]
    table.update(1, changes, replace)
    assert [tuple(r) for r in table.rows().collect()] == [(1, 2)]


def arrivals(spark, rows):
    """Transactions with the position and time of their messages."""
    places = spark.createDataFrame([(str(i), *r["at"]) for i, r in enumerate(rows)], "n string, partition int, offset long, minute int")
    tx = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR), **r, "description": str(i)} for i, r in enumerate(rows)])
    broker_time = F.timestamp_seconds(F.lit(BASE_HOUR * 3600) + F.col("minute") * 60)
    return (tx.join(places, tx.description == places.n).withColumn("broker_time", broker_time)
            .select("partition", "offset", "broker_time", *tables.TRANSACTION_FIELDS))


def run_in_parts(spark, folder, parts, start):
    """One run, and so one restart, per part."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/topic/part={i}")
        stream = (spark.readStream.schema(part.schema).option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
                  .parquet(f"{folder}/topic"))
        start(stream, f"{folder}/state", ONCE).awaitTermination()


def test_older_version_arriving_later_changes_nothing(spark, tmp_path):
    versions = [{"id": "a", "amount": 3, "at": (0, 7, 30)}, {"id": "a", "amount": 1, "at": (0, 2, 10)},
                {"id": "a", "amount": 2, "at": (1, 1, 20)}, {"id": "A", "amount": 9, "at": (0, 8, 1)},
                {"id": "", "amount": 5, "at": (0, 9, 1)}, {"id": None, "amount": 6, "at": (0, 10, 1)},
                {"id": None, "amount": 6, "at": (0, 11, 1)}, {"id": "b", "amount": 4, "at": (0, 12, 5)},
                {"id": "b", "amount": 8, "at": (1, 3, 5)}]
    expected = {("a", 3), ("A", 9), ("", 5), (None, 6), ("b", 8)}
    for order in (versions, versions[::-1]):
        folder = str(tmp_path / str(order[0]["amount"]))
        run_in_parts(spark, folder, [arrivals(spark, order[:4]), arrivals(spark, order[4:5]), arrivals(spark, order[5:])],
                     live_tables.start_latest_transactions)
        rows = live_tables.read_latest_transactions(spark, folder + "/state").collect()
        assert {(r.id, int(r.amount)) for r in rows} == expected and len(rows) == 6


def test_department_hours_stay_three_in_any_order(spark, tmp_path):
    draw = random.Random(4)
    rows = [{"order_time": at_hour(BASE_HOUR + draw.randint(-30, 30), draw.randint(0, 59)), "amount": draw.randint(-3, 9),
             "department": draw.choice(["94", " 94", None, "7"])} for _ in range(300)]
    tx = tx_rows(spark, rows)
    expected = dep.recent_hours(dep.hourly_takings(tx, toward_zero=True)).collect()
    run_in_parts(spark, str(tmp_path), [tx_rows(spark, rows[i::4]) for i in range(4)], live_tables.start_department_hours)
    state = str(tmp_path / "state")
    assert not diff(live_tables.read_department_hours(spark, state).select("department", "epoch_hour", "amount").collect(), expected)
    kept = live_tables.kept_rows(spark, state, ["department"], live_tables.DEPARTMENT_HOURS).collect()
    assert len(kept) == 4 and all(len(row.hours) == 3 for row in kept)


def test_arrived_and_present_amounts_share_one_sum(spark):
    present = spark.createDataFrame([("a", [(5, Decimal(2)), (6, Decimal(1))]), (None, [(5, Decimal(3))])], live_tables.DEPARTMENT_HOURS)
    arrived = spark.createDataFrame([("a", 5, Decimal(-2)), (None, 5, Decimal(1)), (None, 5, Decimal(1)), ("b", 7, None)],
                                    "department string, epoch_hour bigint, amount decimal(18,4)")
    merged = live_tables.adding_hours(["department"])(present, arrived)
    assert {r.department: [(h.epoch_hour, h.amount) for h in r.hours] for r in merged.collect()} == \
        {"a": [(5, 0), (6, 1)], None: [(5, 5)], "b": [(7, None)]}
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("partial_sum(") == 1, plan


def test_item_history_keeps_late_hours_and_zero_sums(spark, tmp_path):
    first = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR + h), "amount": 2, "upc": u} for h in (5, 6) for u in ("1", "2", None)])
    late = tx_rows(spark, [{"order_time": at_hour(BASE_HOUR - 900), "amount": 1, "upc": "1"},
                           {"order_time": at_hour(BASE_HOUR + 5), "amount": -2, "upc": "1"}])
    run_in_parts(spark, str(tmp_path), [first, late], live_tables.start_item_history)
    rows = {r.upc: [(h.epoch_hour - BASE_HOUR, int(h.amount)) for h in r.hours]
            for r in live_tables.read_item_history(spark, str(tmp_path / "state")).collect()}
    assert rows == {"1": [(-900, 1), (5, 0), (6, 2)], "2": [(5, 2), (6, 2)], None: [(5, 2), (6, 2)]}
