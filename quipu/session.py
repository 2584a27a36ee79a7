"""Session-level helpers: the shared work folder and size-checked broadcasts.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Every run writes into a fresh sub-folder, so nothing written by an
earlier run is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions with at most this many rows may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make RDD checkpointing (used by iterative MLlib fits) use the work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of the job ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/quipu/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back.

    Reading the written table back cuts the lineage, so later actions on the
    result never recompute the job, and lost executors cost no recomputation.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side proven small; otherwise leave the join to a shuffle."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def require_small(df: DataFrame, what: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side that must be small (e.g. the right side of a theta join)."""
    if not row_count_at_most(df, max_rows):
        raise ValueError(f"{what} holds more than {max_rows} rows; it must be a small dimension")
    return F.broadcast(df)
