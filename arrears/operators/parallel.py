"""Helpers for partitioning and concurrent Spark job submission."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from arrears.sources.scratch import get_shared_folder

MAX_CONCURRENT_JOBS = 12


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, always: bool = False) -> DataFrame:
    """Repartition a DataFrame with few partitions so that it uses all cores.

    Set ``always`` before work that costs far more per row than the shuffle, since scan
    partitions can be skewed or empty. Avoid calling this on shuffle output: it needs no
    repartitioning, and counting its partitions would run that shuffle an extra time.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(max(num_cores, num_partitions))
        if always or 2 * num_partitions <= num_cores
        else df
    )


def map_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Apply ``func`` to the items concurrently, running its Spark jobs in the caller's job group.

    Tree learners run many short sequential jobs, so a single one leaves most executors idle.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = {
            item: pool.submit(copy_context().run, wrap_target(func), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
