"""The replays equal the report's SQL run on the rows up to every hour (sf0.001)."""

import math
import random
from itertools import pairwise
from pathlib import Path

import duckdb

from tillstream.plans import lagging, shooting_stars
from tillstream.sources import tables

PLANS = Path(__file__).resolve().parents[1] / "tillstream" / "plans"
HOUR = "floor((epoch_us(order_time) // 1000) / 3600000)::BIGINT"


def _brute_force(warehouse: str, sql_name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE all_rows AS SELECT * FROM '{warehouse}/pos_history.parquet'")
    hours = [r[0] for r in con.execute(f"SELECT DISTINCT {HOUR} FROM all_rows ORDER BY 1").fetchall()]
    sql = (PLANS / f"{sql_name}.sql").read_text()
    for h in hours:
        con.execute(f"CREATE OR REPLACE VIEW pos_history AS SELECT * FROM all_rows WHERE {HOUR} <= {h}")
        for row in con.execute(sql).fetchall():
            yield h, row


def test_lagging_departments_history_equals_report_at_every_hour(spark, data_root):
    warehouse = f"{data_root}/sf0.001"
    got = {(r.as_of_hour, r.department): [(x.epoch_hour, x.rank) for x in r.ranks]
           for r in lagging.run_lagging_departments_history(spark, warehouse).collect()}
    expected = {(h, r[0]): [(x["epoch_hour"], x["rank"]) for x in r[1]]
                for h, r in _brute_force(warehouse, "lagging_departments")}
    assert got == expected


def test_spans_expand_to_the_history(spark, data_root):
    tx = tables.transactions(spark, f"{data_root}/sf0.001").where("store_number = '1'")
    columns = ["as_of_hour", *shooting_stars.REPORT_COLUMNS]
    history = shooting_stars.shooting_stars_history(tx).select(columns).checkpoint()
    spans = shooting_stars.shooting_stars_spans(tx).checkpoint()
    hours = history.select("as_of_hour").distinct()
    expanded = spans.join(hours, hours["as_of_hour"].between(spans["from_hour"], spans["to_hour"])).select(columns)
    assert history.count() == expanded.count()
    assert history.exceptAll(expanded).isEmpty()
    # No run is cut in two: the same winner never takes over from itself at the next as-of hour.
    following = {a: b for a, b in pairwise(sorted(r.as_of_hour for r in hours.collect()))}
    rows = spans.collect()
    starts = {(r.store_number, r.department, r.epoch_hour, r.upc, r.from_hour) for r in rows}
    assert not any((r.store_number, r.department, r.epoch_hour, r.upc, following.get(r.to_hour)) in starts for r in rows)
