"""Tables written between the steps of a job, and column names that cannot clash with a caller's."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import new_run_dir

ID_BUCKETS = 1 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs a re-read and
    not the work behind the table.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_finished(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and broadcasts of finished steps, in a job of many steps.

    Its cleaner does so once the objects behind them are garbage, which may take half an hour to be noticed otherwise.
    """
    spark.sparkContext._jvm.System.gc()


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less the columns that share a name, in any case, with ``names``."""
    taken = {name.lower() for name in names}
    return df.select(*[df[f"`{name}`"] for name in df.columns if name.lower() not in taken])


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` that may have an ``id`` in ``ids``, and rows that surely have none.

    The ids are sent to all executors as hashes into ``ID_BUCKETS`` buckets, so their size is bounded.  With more ids,
    more other rows come along in the first part, which spares them no join but harms nothing.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS))
    wanted = F.broadcast(stored(ids.select(bucket.alias("bucket")).distinct(), "id_buckets"))
    return (docs.join(wanted, bucket == wanted["bucket"], "left_semi"), docs.join(wanted, bucket == wanted["bucket"], "left_anti"))
