"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table (in bytes) that a join broadcasts to every task.
BROADCAST_BYTE_LIMIT = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for work files: ``spark.checkpoint.dir`` of the session.

    Jobs that write intermediate tables, streaming checkpoints or exported
    folders without an explicit path put them under this folder, so that
    every executor can read them and they survive the loss of an executor.
    Without a checkpoint folder, the session's SQL warehouse folder holds them
    under ``sellwise-work``. A local warehouse folder serves only a local
    session: on a cluster, executors could not see each other's files, so this
    raises an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sellwise-work"
        on_cluster = not spark.sparkContext.master.startswith("local")
        if on_cluster and path.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``default`` only when the session has none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        spark.conf.set("spark.checkpoint.dir", default)
        path = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/sellwise-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared work folder and read back.

    For tables that several steps read: nothing is computed twice, no executor has to keep
    them in memory, and the loss of one costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def size_in_bytes(df: DataFrame) -> int:
    """Approximate bytes of all rows: text and binary lengths plus 16 bytes a column.

    One aggregate with partial results per partition; only its single row moves.
    """
    size = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(F.col(f"`{name}`")))), F.lit(0))
    return df.agg(F.sum(size.cast("long")).alias("size")).first()["size"] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size is within ``limit`` bytes.

    Larger inputs are returned unchanged, so Spark plans a shuffle join (and
    adaptive execution may still switch to a broadcast at run time).
    """
    return F.broadcast(df) if size_in_bytes(df) <= limit else df
