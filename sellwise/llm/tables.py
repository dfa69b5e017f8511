"""Input tables and intermediate tables of the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sellwise.config import work_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_AT_ONCE = 1000

Batches = Iterator[pa.RecordBatch]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats only its own tasks and nothing is computed twice.
    """
    path = work_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send few rows at a time to Python workers: texts are long, and both sides hold a whole batch."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(before), ROWS_AT_ONCE) if int(before) > 0 else ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def frugal(work: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``work``, followed by the return of freed memory to the operating system.

    Workers live on after a task. What NumPy and Arrow have freed would else stay with them.
    """

    def run(batches: Batches) -> Batches:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run
