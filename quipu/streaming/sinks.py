"""Exactly-once table output for ``foreachBatch`` streams.

Every micro-batch is written to ``<path>/batch_id=<id>/run=<run>`` with a
run id unique to the writing process, so a batch replayed after a restart
never overwrites or deletes anything; readers take one committed attempt
(a folder with ``_SUCCESS``) per batch.  Listing touches only folder names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batches(spark: SparkSession, path: str) -> dict[int, str]:
    """batch id -> its folder, from one listing."""
    fs, root = _fs(spark, path)
    found = fs.listStatus(root) if fs.exists(root) else []
    named = [(st.getPath().getName(), st.getPath().toString()) for st in found if st.isDirectory()]
    return {int(name.split("=", 1)[1]): folder for name, folder in named if name.startswith("batch_id=")}


def _committed(spark: SparkSession, folder: str) -> str | None:
    """One committed attempt of a batch."""
    fs, root = _fs(spark, folder)
    runs = sorted(r.getPath().toString() for r in fs.listStatus(root) if r.isDirectory())
    return next((r for r in runs if fs.exists(_fs(spark, r + "/_SUCCESS")[1])), None)


class BatchTable:
    """A table written one micro-batch at a time by ``foreachBatch``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.run = uuid.uuid4().hex[:12]

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/run={self.run}")

    def committed(self, spark: SparkSession, batch_id: int) -> str | None:
        """The folder of one batch, if that batch was written."""
        folder = f"{self.path}/batch_id={batch_id}"
        fs, root = _fs(spark, folder)
        return _committed(spark, folder) if fs.exists(root) else None

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The output of the last committed batch (for complete-mode state)."""
        batches = _batches(spark, self.path)
        # Newest first: all but the last one or two are never looked into.
        done = next(filter(None, (_committed(spark, batches[b]) for b in sorted(batches, reverse=True))), None)
        return spark.read.parquet(done) if done else None

    def all_batches(self, spark: SparkSession) -> DataFrame | None:
        """Union of one committed attempt of every batch (for append output)."""
        batches = _batches(spark, self.path)
        done = [run for b in sorted(batches) if (run := _committed(spark, batches[b]))]
        return spark.read.parquet(*done) if done else None


class IdLog:
    """Ids that earlier micro-batches have handled, kept in files instead of a stream's state.

    The ids of each batch are a table of level 0.  As soon as a level has ``FAN`` new tables,
    they merge into one of the next level.  So however long a stream runs, a lookup opens
    fewer than ``FAN`` tables per level, and each id is rewritten only once per level.
    """

    FAN = 32

    def __init__(self, path: str, column: str):
        self.path, self.column = path.rstrip("/"), column

    def _level(self, level: int) -> BatchTable:
        return BatchTable(f"{self.path}/level={level}")

    def _folders(self, spark: SparkSession, level: int, index: int) -> list[str]:
        """The table of ``FAN ** level`` batches, or its parts if a failure came before the merge."""
        done = self._level(level).committed(spark, index)
        if done or level == 0:
            return [done] if done else []
        return self._parts(spark, level, index)

    def _parts(self, spark: SparkSession, level: int, index: int) -> list[str]:
        return [f for part in range(index * self.FAN, (index + 1) * self.FAN) for f in self._folders(spark, level - 1, part)]

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """All ids of the batches before this one."""
        folders, level, n = [], 0, batch_id
        while n:
            folders += [f for index in range(n - n % self.FAN, n) for f in self._folders(spark, level, index)]
            level, n = level + 1, n // self.FAN
        return spark.read.parquet(*folders) if folders else None

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per id that no earlier batch had; no id counts as an id too."""
        once = batch.dropDuplicates([self.column])
        seen = self.before(batch.sparkSession, batch_id)
        if seen is None:
            return once
        same = F.col(self.column).eqNullSafe(F.col("_seen"))
        low, high = batch.agg(F.min(self.column), F.max(self.column)).first()
        # Tables are sorted, so Spark skips their parts outside the batch's range.
        seen = seen.select(F.col(self.column).alias("_seen")).where(F.col("_seen").between(low, high) | F.col("_seen").isNull())
        repeats = seen.join(batch.select(self.column), same, "left_semi")
        return once.join(repeats, same, "left_anti")

    def add(self, ids: DataFrame, batch_id: int) -> None:
        """Note the ids of a batch, and merge the levels that are full with it."""
        spark, level, index = ids.sparkSession, 0, batch_id
        self._level(0).write(ids.select(self.column).orderBy(self.column), batch_id)
        while (index + 1) % self.FAN == 0:
            level, index = level + 1, index // self.FAN
            merged = spark.read.parquet(*self._parts(spark, level, index))
            self._level(level).write(merged.orderBy(self.column), index)
