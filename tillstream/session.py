"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for epoch-hour arithmetic, ANSI semantics
# (conversions use try_* functions explicitly), and adaptive execution so that
# shuffle partitions are coalesced and skewed joins split at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillstream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write landed tables, snapshots and streaming checkpoints below it.
    On a cluster the setting is required.  A local-mode session without the
    setting gets a fresh scratch folder, which is then set as its checkpoint
    directory so that later calls agree.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="tillstream-")
    spark.sparkContext.setCheckpointDir(value)
    return _configured_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
