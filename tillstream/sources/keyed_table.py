"""A table that is updated by key: the newest row of each key counts.

The rows lie in layers.  An update writes a new layer that holds only the keys it touches; a row hides those of the same key
in older layers.  Layers are folded together so that each is more than twice as large as the next, which keeps their
number to the logarithm of the table's size and rewrites large layers rarely.  A small file names the layers of each version;
writing it makes an update count, whole or not at all.  Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.sources.sinks import make_folder, newest_name, path_exists, read_text, write_new_file

FOLD_FACTOR = 2
VERSIONS_PER_FOLDER = 1000


class KeyedTable:
    """Rows of ``schema`` (as DDL text) below the folder ``root``, at most one for each value of ``keys``.

    Null is a value like any other.  A table has one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), list(keys), schema

    def version(self) -> dict:
        """The newest version: its ``batch`` (-1 before the first) and ``layers``, oldest first, each with its number of rows."""
        versions = f"{self.root}/versions"
        folder = newest_name(self.spark, versions) if path_exists(self.spark, versions) else None
        name = folder and newest_name(self.spark, f"{versions}/{folder}")
        return json.loads(read_text(self.spark, f"{versions}/{folder}/{name}")) if name else {"batch": -1, "layers": []}

    def rows(self) -> DataFrame:
        """The table as it stands.  Rows of the largest layer are only held against the keys of the others, not sorted."""
        return self._rows(self.version()["layers"])

    def update(self, batch: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Bring in ``changes``, whose columns include the keys.

        ``merge`` takes the present rows of the keys touched and the changes, and returns the new rows of those keys, one for
        each; keys that it leaves out stay as they are.  ``batch`` numbers rise; a batch that the table already has is skipped.
        The first rows of a table meet no others, so they go straight to ``merge`` and aren't kept for a second look.
        """
        version = self.version()
        if batch <= version["batch"]:
            return
        layers = version["layers"]
        if layers:
            changes = changes.persist()
        try:
            touched = self._matching(self._rows(layers), changes, "left_semi")
            layers = [*layers, self._write(merge(touched, changes), batch)]
        finally:
            changes.unpersist()
        start, size = len(layers) - 1, layers[-1]["rows"]
        while start and layers[start - 1]["rows"] <= FOLD_FACTOR * size:
            start -= 1
            size += layers[start]["rows"]
        if start < len(layers) - 1:
            layers = [*layers[:start], self._write(self._rows(layers[start:]), batch)]
        folder = f"{self.root}/versions/{batch // VERSIONS_PER_FOLDER:012d}"
        make_folder(self.spark, folder)
        layers = [layer for layer in layers if layer["rows"]]
        write_new_file(self.spark, f"{folder}/{batch:015d}.json", json.dumps({"batch": batch, "layers": layers}))

    def _write(self, rows: DataFrame, batch: int) -> dict:
        name = f"layers/batch-{batch}-{uuid.uuid4().hex[:8]}"
        written = Observation()
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.root}/{name}")
        return {"name": name, "rows": written.get["rows"]}

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{name}")

    def _rows(self, layers: list[dict]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], self.schema).where(F.lit(False))  # lets Spark leave out joins with it
        first, *later = [self._read(layer["name"]) for layer in layers]
        if not later:
            return first
        numbered = reduce(DataFrame.unionByName, [rows.withColumn("_layer", F.lit(i)) for i, rows in enumerate(later)])
        order = Window.partitionBy(*self.keys).orderBy(F.col("_layer").desc())
        newest = numbered.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n", "_layer")
        return self._matching(first, newest, "left_anti").unionByName(newest)

    def _matching(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        same = [F.col(f"rows.`{key}`").eqNullSafe(F.col(f"others.`{key}`")) for key in self.keys]
        return rows.alias("rows").join(others.select(*self.keys).alias("others"), reduce(lambda a, b: a & b, same), how)
