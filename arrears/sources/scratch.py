"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import gc
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple, Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from arrears.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLEANUP_WAIT_SECONDS = 3
_active_scratch: ContextVar["Scratch | None"] = ContextVar("releasing", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if conf_dir and (
        current_dir is None or urlparse(conf_dir).path.strip("./") not in current_dir
    ):
        context.setCheckpointDir(conf_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="arrears-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_temporary(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` with a new temporary directory path and return the path.

    The directory is deleted when the enclosing ``releasing`` block or the application exits.
    """
    return (_active_scratch.get() or Scratch(spark)).write(write_fn)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage. Best for narrow or small results."""
    return (_active_scratch.get() or Scratch(df.sparkSession)).checkpoint(df)


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame as Parquet. Best for wide tables that later scans can prune.

    The ``partition_by`` columns become partition directories and move to the end of the schema.
    """
    return (_active_scratch.get() or Scratch(df.sparkSession)).stage(df, partition_by)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that are no longer referenced by any DataFrame.

    Spark detects these only on garbage collection, which it otherwise triggers every 30 minutes.
    Py4J releases references to dropped DataFrames only once a second, so the JVM GC waits for the
    finalizer queue to drain. The most recent query survives one GC cycle, so a second is needed.
    """
    gc.collect()
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", None
    )
    deadline = time.monotonic() + _CLEANUP_WAIT_SECONDS
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.02)
    spark._jvm.System.gc()
    time.sleep(0.2)
    spark._jvm.System.gc()


class StagedTable(NamedTuple):
    """A staged DataFrame and its directory path."""

    rows: DataFrame
    folder: str


class Scratch:
    """Context manager that tracks temporary directories and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def release(self, keep_last: int = 0) -> None:
        """Delete the tracked directories, except for the ``keep_last`` most recent."""
        while len(self._made) > keep_last:
            files.remove(self.spark, self._made.pop(0))

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a checkpoint."""
        get_shared_folder(self.spark)
        checkpointed_df = df.checkpoint()
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._made.append(path)
        files.remove_at_exit(self.spark, path)
        return checkpointed_df

    def write(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new temporary directory path and return the path."""
        path = new_scratch_path(self.spark, "temporary")
        self._made.append(path)
        write_fn(path)
        files.remove_at_exit(self.spark, path)
        return path

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize the DataFrame as Parquet."""
        return self.store(df, partition_by).rows

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StagedTable:
        """Like ``stage``, but also return the path so that tasks can read the files directly."""
        # Dictionary encoding would double the write cost of a table that is read only a few times.
        writer = df.write.option("parquet.enable.dictionary", "false")
        path = self.write(
            (writer.partitionBy(*partition_by) if partition_by else writer).parquet
        )
        return StagedTable(self.spark.read.schema(df.schema).parquet(path), path)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all data staged or checkpointed within the ``with`` block."""
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def self_cleaning[Job: Callable[..., DataFrame]](job: Job) -> Job:
    """Decorate a job to delete its staged tables on exit. Its result must not depend on them."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with releasing(spark):
            return job(spark, *args, **kwargs)

    return wrapper
