"""Helpers to store intermediate results that survive executor loss and run actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import ManagedFolder
from tillroll.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillroll-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tillroll-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new scratch directory."""
    return f"{output_dir or new_scratch_path(spark)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_if_nonempty(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is usually empty, so Spark skips downstream work when it is."""
    materialized_df = materialize(rows)
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so that Spark knows the actual size when planning joins.

    A checkpoint inherits its plan's size estimate instead, and each join multiplies those
    estimates. In a loop, twenty iterations would produce estimates with a billion digits.
    """
    return store_table(rows, new_scratch_path(rows.sparkSession))


class ScratchTable:
    """A temporary table under the shared directory, deleted by ``remove`` or on context exit."""

    def __init__(self, rows: DataFrame):
        self._folder = ManagedFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        try:
            self.rows = store_table(rows, self._folder.path)
        except BaseException:
            self.remove()
            raise

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the context as soon as it finishes.

    Useful for a sequence of steps that each materialize their result: shuffle disk usage is then
    bounded by the largest step rather than the sum of all steps.
    """
    with unless_configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as scratch tables, deleted on context exit.

    Shuffle files are cleaned up after each query. Caching would instead retain upstream shuffle
    files until the driver runs garbage collection.
    """
    with releasing_shuffles(spark), ExitStack() as stack:
        yield lambda rows: stack.enter_context(ScratchTable(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context and unpersist on exit, even after an exception."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def unless_configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Exceptions are raised only after all actions have finished, so no writes are left in progress.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
