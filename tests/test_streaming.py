"""Streams equal batch: any trigger sizes, any arrival order, stops and restarts."""

import random

import pytest
from builders import BASE_HOUR, at_hour, tx_rows
from compare import diff
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstream.plans import ingest as batch_ingest
from tillstream.plans import lagging, registers, shooting_stars
from tillstream.sources import sinks, tables
from tillstream.sources.feed import read_landed_feed
from tillstream.streaming import ingest as sing
from tillstream.streaming import reports

ONCE = {"availableNow": True}


def _split_feed(spark, warehouse, folder, parts):
    """Write the landed topic as ``parts`` files, one per offset range, named so arrival order can vary."""
    feed = tables.feed(spark, warehouse).withColumn("_part", F.ntile(parts).over(
        Window.orderBy("partition", "offset")))
    feed.repartition("_part").write.partitionBy("_part").parquet(f"{folder}/all")
    return [f"{folder}/all/_part={i}" for i in range(1, parts + 1)]


def _copy(spark, src, dst):
    spark.read.parquet(src).write.parquet(dst)


@pytest.fixture(scope="module")
def warehouse(data_root):
    return f"{data_root}/sf0.001"


def test_feed_ingest_with_restart_equals_batch(spark, warehouse, tmp_path):
    parts = _split_feed(spark, warehouse, str(tmp_path / "parts"), 6)
    random.Random(3).shuffle(parts)
    topic, landing, ckpt = str(tmp_path / "topic"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts[:3]):
        _copy(spark, part, f"{topic}/f{i}")
    sing.start_feed_ingest(read_landed_feed(spark, topic, max_files_per_trigger=1, recursive=True), landing, ckpt, ONCE) \
        .awaitTermination()
    for i, part in enumerate(parts[3:], start=3):
        _copy(spark, part, f"{topic}/f{i}")
    # A restart from the same checkpoint picks up only the new files.
    sing.start_feed_ingest(read_landed_feed(spark, topic, max_files_per_trigger=2, recursive=True), landing, ckpt, ONCE) \
        .awaitTermination()
    got = sing.read_landed_transactions(spark, landing).collect()
    expected = batch_ingest.run_ingest_feed(spark, warehouse, str(tmp_path / "batch")).collect()
    assert not diff(got, expected)
    bad = sing.read_landed_quarantine(spark, landing).collect()
    assert not diff(bad, batch_ingest.run_bad_records(spark, warehouse, str(tmp_path / "batch2")).collect())


def test_replayed_batch_is_not_landed_twice(spark, warehouse, tmp_path):
    feed = tables.feed(spark, warehouse)
    landing = str(tmp_path / "landing")
    sing.land_feed_batch(feed.where("offset % 2 = 0"), landing, 0)
    for batch_id in (1, 1, 0):  # a replay, and a new checkpoint that starts again at 0
        sing.land_feed_batch(feed, landing, batch_id)
    landed = spark.read.parquet(landing)
    assert landed.count() == feed.select("partition", "offset").distinct().count()


def test_messages_of_a_failed_attempt_are_not_landed_twice(spark, warehouse, tmp_path):
    feed, landing = tables.feed(spark, warehouse).distinct(), str(tmp_path / "landing")
    feed.where("offset % 3 = 0").write.parquet(f"{landing}/batch=0")  # landed, but stopped before the index was written
    sing.land_raw_batch(feed, landing, 0)
    assert not diff(sing.read_landed_messages(spark, landing).collect(), feed.collect())


def test_replay_opens_only_the_folders_of_its_offsets(spark, warehouse, tmp_path):
    feed, landing = tables.feed(spark, warehouse).distinct(), str(tmp_path / "landing")
    low, high = feed.where("partition = 0").agg(F.min("offset"), F.max("offset")).first()
    step = (high - low) // 4 + 1
    for batch_id in range(4):
        sing.land_raw_batch(feed.where(F.floor((F.col("offset") - low) / step) == batch_id), landing, batch_id)
    first, until = low + step + 2, low + step + 20
    replayed = sing.replay_messages(spark, landing, 0, first, until)
    assert {path.split("/batch=")[1][0] for path in replayed.inputFiles()} == {"1"}
    assert not diff(replayed.collect(), feed.where((F.col("partition") == 0) & F.col("offset").between(first, until)).collect())
    assert sing.replay_messages(spark, landing, 0, high + 1, high + 9).collect() == []


def test_live_reports_equal_batch_reports_with_late_files(spark, warehouse, tmp_path):
    landing = str(tmp_path / "landing")
    parts = _split_feed(spark, warehouse, str(tmp_path / "parts"), 4)
    topic = str(tmp_path / "topic")
    # Newest offsets first, so older rows arrive late.
    for i, part in enumerate(reversed(parts)):
        _copy(spark, part, f"{topic}/f{i}")
    sing.start_feed_ingest(read_landed_feed(spark, topic, max_files_per_trigger=1, recursive=True), landing,
                           str(tmp_path / "c_ingest"), ONCE).awaitTermination()
    tx_batch = sing.read_landed_transactions(spark, landing).drop("partition", "offset")

    def run(start, name):
        out = str(tmp_path / name)
        start(spark.readStream.schema(sing.ing.FEED_LANDING_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(landing).where(F.col("outcome") == "valid"), out, str(tmp_path / f"c_{name}")) \
            .awaitTermination()
        return sinks.read_latest_snapshot(spark, out)

    lag = run(lambda tx, out, c: reports.start_lagging_departments(tx, out, c, ONCE), "lag")
    assert not diff(lagging.read_lagging_departments_json(lag).collect(),
                    lagging.lagging_departments(tx_batch, toward_zero=True).collect())
    stars = run(lambda tx, out, c: reports.start_shooting_stars(tx, out, c, ONCE), "stars")
    assert not diff(shooting_stars.read_shooting_stars_json(stars).collect(),
                    shooting_stars.shooting_stars(tx_batch, toward_zero=True).collect())
    sessions_dir = str(tmp_path / "sessions")
    status = run(lambda tx, out, c: reports.start_register_reports(tx, out, sessions_dir, c, ONCE), "status")
    assert not diff(registers.read_register_status_json(status).collect(),
                    registers.register_status(tx_batch).collect())
    live_sessions = reports.read_sessions_json(sinks.read_latest_snapshot(spark, sessions_dir))
    batch_sessions = registers.register_sessions(tx_batch)
    assert not diff(live_sessions.collect(), batch_sessions.collect())


def test_file_drops_stream_once_across_restarts(spark, warehouse, tmp_path):
    from tillstream.sources.drops import stream_drop_folder
    lines = tables.drop_lines(spark, warehouse).collect()
    by_path = {}
    for r in lines:
        by_path.setdefault(r.path, []).append((r.line_no, r.line))
    paths = sorted(by_path)
    folder = tmp_path / "drops"

    def drop(path):
        target = folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        body = "\n".join(line for _, line in sorted(by_path[path])) + "\n"
        target.write_text(body, encoding="utf-8", newline="")

    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    half = len(paths) // 2
    for p in paths[:half]:
        drop(p)
    sing.start_file_ingest(stream_drop_folder(spark, str(folder), 1), landing, ckpt, ONCE).awaitTermination()
    for p in paths[half:]:
        drop(p)
    sing.start_file_ingest(stream_drop_folder(spark, str(folder), 2), landing, ckpt, ONCE).awaitTermination()
    got = sing.read_landed_transactions(spark, landing, keys=["path", "line_no"]).collect()
    expected = batch_ingest.run_ingest_drop_files(spark, warehouse, str(tmp_path / "batch")).collect()
    assert not diff(got, expected)


def test_fan_out_reports_equal_batch_reports(spark, warehouse):
    from tillstream.streaming.feed_reports import run_feed_reports
    snapshots = run_feed_reports(spark, warehouse)
    tx = batch_ingest.run_valid_transactions(spark, warehouse).drop("partition", "offset")

    def report(name):
        return snapshots.where(F.col("report") == name).select("value")

    assert not diff(lagging.read_lagging_departments_json(report("lagging_departments")).collect(),
                    lagging.lagging_departments(tx, toward_zero=True).collect())
    assert not diff(shooting_stars.read_shooting_stars_json(report("shooting_stars")).collect(),
                    shooting_stars.shooting_stars(tx, toward_zero=True).collect())
    assert not diff(registers.read_register_status_json(report("register_status")).collect(),
                    registers.register_status(tx).collect())
    assert report("register_sessions").count() == \
        registers.register_sessions(tx).count()


def test_live_reports_start_on_an_empty_root(spark, data_root, tmp_path):
    from tillstream.sources.feed import read_topic_table
    from tillstream.streaming import feed_reports
    queries = feed_reports.start_feed_reports(spark, read_topic_table(spark, f"{data_root}/sf0.001"), str(tmp_path / "live"),
                                              {"availableNow": True})
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None


def test_topic_table_in_part_files_and_with_old_files(spark, data_root, tmp_path):
    import os
    import time

    from tillstream.sources.feed import read_topic_table
    feed = spark.read.parquet(f"{data_root}/sf0.001/pos_feed.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "pos_feed.parquet"))
    parts = sorted((tmp_path / "pos_feed.parquet").glob("part-*"))
    old = time.time() - 40 * 86_400
    os.utime(parts[0], (old, old))
    query = (read_topic_table(spark, str(tmp_path)).writeStream.format("memory").queryName("topic_parts")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("topic_parts").count() == feed.count()


def test_live_report_resumes_and_starts_afresh(spark, tmp_path):
    folder, out = str(tmp_path / "tx"), str(tmp_path / "status")

    def scan(*minutes):
        tx_rows(spark, [{"order_time": at_hour(BASE_HOUR, m)} for m in minutes]).write.mode("append").parquet(folder)

    def gaps_after_run(checkpoint):
        tx = spark.readStream.schema(tables.TRANSACTION_SCHEMA).parquet(folder)
        reports.start_register_reports(tx, out, None, str(tmp_path / checkpoint), ONCE).awaitTermination()
        return len(registers.read_register_status_json(sinks.read_latest_snapshot(spark, out)).first().state) // 2

    scan(0, 20)
    assert gaps_after_run("first") == 1
    scan(40)
    assert gaps_after_run("first") == 2
    scan(10, 30)
    assert gaps_after_run("new") == 0
