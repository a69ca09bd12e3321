"""Physical plan checks for every batch report: built-in expressions only, no
single-partition stage over rows, no cartesian or nested-loop join.

A single-partition exchange is allowed only as the final step of a key-less
aggregate (a global max), which moves one partial row per task.
"""

import re

import pytest
from builders import BASE_HOUR, at_hour, tx_rows

from tillstream.__main__ import REPORTS
from tillstream.plans import shooting_stars

FORBIDDEN = ["EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_stages(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [line for prev, line in zip(lines, lines[1:])
            if "Exchange SinglePartition" in line and "HashAggregate(keys=[]" not in prev]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_stays_distributed_and_in_the_jvm(spark, data_root, name):
    plan = _plan(REPORTS[name](spark, f"{data_root}/sf0.001"))
    found = [word for word in FORBIDDEN if word in plan] + _single_partition_stages(plan)
    assert not found, f"{name}: {found}\n{plan}"


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(REPORTS["lagging_departments"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_time:timestamp,department:string,amount:decimal(18,4)>" in plan


@pytest.mark.parametrize("name", ["shooting_stars", "item_hourly_filled", "item_trailing_share", "item_share_change"])
def test_only_item_hours_are_summed_in_memory(spark, data_root, name):
    plan = _plan(REPORTS[name](spark, f"{data_root}/sf0.001"))
    assert plan.count("HashAggregate(") == 2, plan  # the partial and the final sum; later steps sort, which can spill


def test_exported_lines_need_no_totals_per_item(spark, data_root):
    report = shooting_stars.run_shooting_stars(spark, f"{data_root}/sf0.001")
    assert _plan(shooting_stars.shooting_stars_json(report)).count("HashAggregate(") == 2


def test_large_tables_are_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    warehouse = str(tmp_path)
    tx_rows(spark, [{"order_time": at_hour(BASE_HOUR + i % 9), "upc": str(i % 40), "amount": i} for i in range(400)]) \
        .write.parquet(f"{warehouse}/pos_history.parquet")
    small = shooting_stars.run_shooting_stars_json(spark, warehouse, f"{warehouse}/small").collect()
    for rows, tasks in ((40, 10), (20, 20)):
        monkeypatch.setattr(shooting_stars, "TASK_ROWS", rows, raising=False)
        plan = _plan(shooting_stars.run_shooting_stars(spark, warehouse))
        assert re.search(rf"hashpartitioning\(store_number#\d+, department#\d+, upc#\d+, {tasks}\)", plan), plan
        lines = shooting_stars.run_shooting_stars_json(spark, warehouse, f"{warehouse}/{tasks}").collect()
        assert sorted(lines) == sorted(small)
