import math

import duckdb
from compare import diff

from tillstream.plans import lagging, registers, shooting_stars


def test_gap_percentiles_fall_in_the_allowed_rank_window(spark, data_root):
    warehouse = f"{data_root}/sf0.01"
    got = {r.store_number: r for r in registers.run_store_idle_gap_percentiles(spark, warehouse).collect()}
    gaps = {}
    for r in registers.run_register_idle_gaps(spark, warehouse).collect():
        gaps.setdefault(r.store_number, []).append(r.idle_ms)
    assert set(got) == set(gaps)
    for store, values in gaps.items():
        values.sort()
        n = len(values)
        row = got[store]
        assert row.gaps == n
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(p - target) <= 0.01 * n for p in positions), (store, q)


def test_exports_round_trip_to_the_reports(spark, data_root, tmp_path):
    warehouse = f"{data_root}/sf0.01"
    lines = lagging.run_lagging_departments_json(spark, warehouse, str(tmp_path / "lagging"))
    assert not diff(lagging.read_lagging_departments_json(lines).collect(),
                    lagging.run_lagging_departments(spark, warehouse).collect())
    lines = shooting_stars.run_shooting_stars_json(spark, warehouse, str(tmp_path / "stars"))
    assert not diff(shooting_stars.read_shooting_stars_json(lines).collect(),
                    shooting_stars.run_shooting_stars(spark, warehouse).collect())
    lines = registers.run_register_status_json(spark, warehouse, str(tmp_path / "registers"))
    assert not diff(registers.read_register_status_json(lines).collect(),
                    registers.run_register_status(spark, warehouse).collect())


def test_export_lines_are_plain_json_objects(spark, data_root, tmp_path):
    warehouse = f"{data_root}/sf0.001"
    lines = [r.value for r in registers.run_register_status_json(spark, warehouse, str(tmp_path / "r")).collect()]
    con = duckdb.connect()
    kinds = {con.execute("SELECT json_type(?::JSON)", [line]).fetchone()[0] for line in lines}
    assert kinds == {"OBJECT"}
