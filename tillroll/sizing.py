"""Partition sizing that bounds the data per task as the input grows.

Spark splits scans and coalesces shuffle partitions by compressed size. A high-cardinality
aggregation needs roughly 20 times that in memory, so task counts are estimated here instead.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import folders
from tillroll.workspace import materialize, unless_configured

TASK_FILE_BYTES = 4 * 2**20
# Up to this many partitions (the bypass merge threshold), Spark writes a shuffle without buffering
# it in memory. Tasks grow to ``TASK_STRETCH`` times their target size before this is exceeded.
STREAMED_PARTITIONS = 200
TASK_STRETCH = 4
MAX_TASKS = 100_000
MAX_SAMPLED_FILES = 64
# Sample about one in this many rows to detect hot keys that could fill a task on their own.
KEY_SAMPLE_STEP = 100


def estimate_task_count(df: DataFrame, growth: int = 1) -> int:
    """Estimate the task count from input file sizes, assuming a fan-out of ``growth`` per row.

    File sizes are sampled when there are many files. Return 1 if ``df`` has no input files.
    """
    files = sorted(df.inputFiles())
    if not files:
        return 1
    sampled_files = files[:: math.ceil(len(files) / MAX_SAMPLED_FILES)]
    mean_size = sum(folders.file_sizes(df.sparkSession, sampled_files)) / len(
        sampled_files
    )
    num_tasks = math.ceil(mean_size * len(files) * growth / TASK_FILE_BYTES)
    return min(
        max(min(num_tasks, STREAMED_PARTITIONS), num_tasks // TASK_STRETCH, 1),
        MAX_TASKS,
    )


def _fits_default_parallelism(df: DataFrame, num_tasks: int) -> bool:
    """Return whether Spark's default of one task per core is enough, so no tuning is needed."""
    return num_tasks <= df.sparkSession.sparkContext.defaultParallelism


@contextmanager
def tasks_sized_for(*tables: DataFrame, growth: int = 1) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes, respecting explicit session settings."""
    spark = tables[0].sparkSession
    num_tasks = max(estimate_task_count(df, growth) for df in tables)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.maxPartitionBytes": str(TASK_STRETCH * TASK_FILE_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            TASK_STRETCH * TASK_FILE_BYTES // growth
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    with unless_configured(
        spark, {} if _fits_default_parallelism(tables[0], num_tasks) else settings
    ):
        yield


def compute_with_sized_tasks(summary: DataFrame, growth: int = 1) -> DataFrame:
    """Materialize a small ``summary`` under ``tasks_sized_for`` if its input is large."""
    if _fits_default_parallelism(summary, estimate_task_count(summary, growth)):
        return summary
    with tasks_sized_for(summary, growth=growth):
        return materialize(summary)


def aggregate_by_key(
    df: DataFrame, keys_df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn``, an aggregation whose groups are mostly single rows, to ``df``.

    ``keys_df`` holds a subset of the grouping columns, as read from the input files of ``df``.
    Large inputs are repartitioned by these first, since map-side aggregation would buffer a whole
    scan's rows for no benefit. Only hot keys are aggregated before the shuffle. They are detected
    by sampling, which affects where a row is aggregated but never the result.
    """
    num_tasks = estimate_task_count(keys_df)
    if _fits_default_parallelism(df, num_tasks):
        return agg_fn(df)
    hot_hashes = _find_hot_key_hashes(keys_df, num_tasks)
    is_hot_key = F.xxhash64(*keys_df.columns).isin(hot_hashes)
    non_skewed_df = agg_fn(
        df.where(~is_hot_key).repartition(num_tasks, *keys_df.columns)
    )
    return (
        non_skewed_df.unionByName(agg_fn(df.where(is_hot_key)))
        if hot_hashes
        else non_skewed_df
    )


def _find_hot_key_hashes(keys_df: DataFrame, num_tasks: int) -> list[int]:
    """Return the hashes of keys estimated to exceed half the average row count per task."""
    sample = keys_df.sample(1 / KEY_SAMPLE_STEP, seed=0)
    counts = sample.groupBy(F.xxhash64(*keys_df.columns).alias("hash")).count()
    threshold = max(keys_df.count() / KEY_SAMPLE_STEP / num_tasks / 2, 1)
    return sorted(
        row.hash for row in counts.where(F.col("count") > threshold).collect()
    )
