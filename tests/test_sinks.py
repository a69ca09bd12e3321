from tillstream.sources import sinks


def test_newest_complete_snapshot_wins_and_empty_snapshots_count(spark, tmp_path):
    report = str(tmp_path / "report")
    rows = spark.createDataFrame([("a",), ("b",)], "value string")
    sinks.write_json_snapshot(rows, report, 1)
    assert sorted(r.value for r in sinks.read_latest_snapshot(spark, report).collect()) == ["a", "b"]
    sinks.write_json_snapshot(rows.where("false"), report, 2)
    assert sinks.read_latest_snapshot(spark, report).count() == 0
    sinks.write_json_snapshot(rows.limit(1), report, 3)
    assert sinks.read_latest_snapshot(spark, report).count() == 1


def test_replayed_batch_keeps_its_complete_snapshot(spark, tmp_path):
    report = str(tmp_path / "report")
    first = sinks.write_json_snapshot(spark.createDataFrame([("a",)], "value string"), report, 7)
    again = sinks.write_json_snapshot(spark.createDataFrame([("a",)], "value string"), report, 7)
    assert first == again
    assert [r.value for r in sinks.read_latest_snapshot(spark, report).collect()] == ["a"]


def test_partial_snapshot_is_set_aside(spark, tmp_path):
    report = tmp_path / "report"
    partial = report / "snapshot=000000000000009"
    partial.mkdir(parents=True)
    (partial / "part-00000.txt").write_text("half\n")
    path = sinks.write_json_snapshot(spark.createDataFrame([("whole",)], "value string"), str(report), 9)
    assert path != str(partial)
    assert [r.value for r in sinks.read_latest_snapshot(spark, str(report)).collect()] == ["whole"]
