"""Report sinks.

A report run writes a complete snapshot of its rows as JSON lines into a new
folder ``<report_dir>/snapshot=<id>``.  Snapshot ids increase with each run or
micro-batch, so the newest complete folder is the current report and earlier
snapshots are never touched (readers never see a half-replaced report).
Empty snapshots are written too: an empty report replaces the previous one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_snapshot_id() -> int:
    """A snapshot id for a batch run: milliseconds since 1970, so later runs sort later."""
    return int(time.time() * 1000)


def snapshot_path(report_dir: str, snapshot_id: int) -> str:
    return f"{report_dir.rstrip('/')}/snapshot={snapshot_id:015d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _complete(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, the greatest first, without hidden and unfinished ones."""
    fs, jpath = _fs(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(jpath))
    return sorted((name for name in names if name[0] not in "._"), reverse=True)


def newest_name(spark: SparkSession, folder: str) -> str | None:
    """The greatest name in ``folder``; null if there is none."""
    return next(iter(names_in(spark, folder)), None)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all; fails if it exists."""
    fs, jpath = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}-{uuid.uuid4().hex[:8]}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.rename(draft, jpath):
        raise FileExistsError(path)


def write_json_snapshot(values: DataFrame, report_dir: str, snapshot_id: int) -> str:
    """Write a one-column ``value`` frame as a JSON-lines snapshot; returns its folder.

    A replayed micro-batch has the same id: when its snapshot is already
    complete it is kept as is (the rows are the same), and a partial folder
    left by a failed attempt is set aside by writing a sibling folder that
    sorts after it.  Nothing is deleted.
    """
    spark = values.sparkSession
    path = snapshot_path(report_dir, snapshot_id)
    if path_exists(spark, path):
        if _complete(spark, path):
            return path
        path = f"{path}-{uuid.uuid4().hex[:8]}"
    values.select(F.col("value").cast("string")).write.text(path)
    return path


def read_latest_snapshot(spark: SparkSession, report_dir: str) -> DataFrame:
    """The newest complete snapshot of a report as a ``value`` frame."""
    names = (name for name in names_in(spark, report_dir) if name.startswith("snapshot="))
    newest = next((name for name in names if _complete(spark, f"{report_dir.rstrip('/')}/{name}")), None)
    if newest is None:
        raise FileNotFoundError(f"no complete snapshot in {report_dir}")
    return spark.read.text(f"{report_dir.rstrip('/')}/{newest}")


def print_head(df: DataFrame, rows: int = 10) -> None:
    """Console sink: show the head of a report."""
    df.show(rows, truncate=False)
