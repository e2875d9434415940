"""Concurrency and partitioning helpers that improve cluster utilization for small jobs and inputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from widthwise.sources import storage

MAX_CONCURRENT_JOBS = 8
MIN_BYTES_TO_REPARTITION = 512 * 1024
# A task can sort about this many narrow rows in a few hundred megabytes of memory.
SORTED_ROWS_PER_TASK = 1_000_000

T = TypeVar("T")


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run jobs in a thread pool and return their results in order. Raise the first failure after all finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def spread(df: DataFrame, *ids: str, parts: int = 1) -> DataFrame:
    """Repartition across all cores if the input has so few splits that most cores would be idle.

    This applies to a few small or unsplittable files, where validating lines costs far more than
    shuffling them. Large and tiny inputs are returned unchanged. An input processed in ``parts``
    sequential batches needs that many times as many splits. ``df`` must not contain a shuffle or a
    join, because counting its partitions would execute it.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores * parts:
        return df
    cumulative_sizes = accumulate(
        storage.file_size(spark, uri) for uri in df.inputFiles()
    )
    return (
        df.repartition(num_cores, *ids)
        if any(size >= MIN_BYTES_TO_REPARTITION for size in cumulative_sizes)
        else df
    )


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a shuffle partition count that scales with the row count, keeping task size bounded."""
    return max(
        spark.sparkContext.defaultParallelism, -(-num_rows // SORTED_ROWS_PER_TASK)
    )
