"""File drops: JSON-lines files that stores put into a landing folder.

Each file holds one store's orders of one day.  A file is read whole (the
binary file source gives one row per file) and split into numbered lines,
because line numbers are per file and a split file would lose them.  Lines keep everything but the line feed (a trailing
carriage return stays part of the line, as does a byte-order mark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.sources.feed import ANY_AGE


def relative_path(file_path, root: str | None):
    """A file's path relative to the landing root (the whole local path when no root is given)."""
    local = F.regexp_replace(file_path, "^file:(//)?", "")
    if not root:
        return local
    prefix = root.rstrip("/").removeprefix("file://").removeprefix("file:") + "/"
    return F.when(local.startswith(prefix), F.substring(local, len(prefix) + 1, 1 << 30)).otherwise(local)


def lines_of_files(files: DataFrame) -> DataFrame:
    """(path, line_no, line) from a frame of whole files (``path``, ``value``).

    A final line feed ends the last line and does not start a new one.
    """
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")) \
            .otherwise(F.col("value"))
    return (files.select("path", F.posexplode(F.split(body, "\n", -1)).alias("_i", "line"))
                 .select("path", (F.col("_i") + 1).cast("int").alias("line_no"), "line"))


# Columns of the binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _files(reader, folder: str) -> DataFrame:
    files = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                   .option("recursiveFileLookup", "true").load(folder))
    return files.select(relative_path(F.col("path"), folder).alias("path"),
                        F.col("content").cast("string").alias("value"))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as numbered lines; paths relative to ``folder``."""
    return lines_of_files(_files(spark.read, folder))


def stream_drop_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files arriving below ``folder`` as numbered lines; each file is read once.

    Paths are relative to ``folder``.  Partition-like folder names
    (``store=S/date=D``) are not turned into columns.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return lines_of_files(_files(reader, folder))
