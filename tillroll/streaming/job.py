"""Shared streaming infrastructure: a single checkpointed query and exactly-once table writes."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.joins import union_all
from tillroll.sources import folders
from tillroll.streaming.history import clustered
from tillroll.workspace import (
    cached,
    releasing_shuffles,
    run_concurrently,
    scratch_space,
    unless_configured,
)

# State is unbounded, so keep it on disk in RocksDB and upload only a changelog for each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by ``batch_id``.

    Writes are idempotent: a micro-batch replayed after a restart overwrites its own rows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.partition_by:
            writer = df.withColumn("batch_id", F.lit(batch_id))
            writer = writer.hint("rebalance", *self.partition_by).write
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path,
                mode="overwrite",
                partitionBy=[*self.partition_by, "batch_id"],
            )
        else:
            df = (
                clustered(df, self.cluster_by)
                if self.cluster_by
                else df.hint("rebalance")
            )
            df.write.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")
            folders.touch(self.spark, self._marker(batch_id))

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Read all batches, or only those with IDs strictly between ``after`` and ``before``."""
        df = self._with_batch_ids().where(F.col("batch_id") > after)
        return (df if before is None else df.where(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def latest_rows(self, *keys: str) -> DataFrame:
        """Return the latest row per key, for tables where each batch appends its changed rows."""
        df = self._with_batch_ids()
        value_columns = [name for name in df.columns if name not in (*keys, "batch_id")]
        return df.groupBy(*keys).agg(
            *(F.max_by(name, "batch_id").alias(name) for name in value_columns)
        )

    def latest_batch(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, for tables where each batch writes a full snapshot.

        If ``before`` is given, only batches with a lower ID are considered.
        """
        return self.batch(self.latest_batch_id(before))

    def batch(self, batch_id: int) -> DataFrame:
        """Read one completed batch, or return an empty DataFrame if ``batch_id`` is -1."""
        paths = [f"{self.path}/batch_id={batch_id}"] if batch_id >= 0 else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest_batch_id(self, before: int | None = None) -> int:
        """Return the latest completed batch ID (below ``before``, if given), or -1 if none."""
        batch_ids = [
            int(path.rpartition("=")[2])
            for path in folders.list_children(self.spark, self.path)
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            in_range = before is None or batch_id < before
            if in_range and folders.exists(self.spark, self._marker(batch_id)):
                return batch_id
        return -1

    def _marker(self, batch_id: int) -> str:
        """Return the path of a batch's completion marker.

        The marker is written after the data files, so it works with any output committer.
        """
        return f"{self.path}/batch_id={batch_id}/_COMPLETE"

    def _with_batch_ids(self) -> DataFrame:
        paths = [self.path] if folders.exists(self.spark, self.path) else []
        return self.spark.read.schema(f"{self.schema}, batch_id long").parquet(*paths)


Writes = dict[BatchTable, DataFrame]


class StreamJob:
    """Base class for jobs that keep their checkpoint and tables in ``folder`` on shared storage.

    Restarting with the same folder resumes from the checkpoint. Without a trigger ``interval``
    such as ``"5 minutes"``, the job processes all available data and stops. Its tables can be read
    at any time, from any session.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def _table(
        self, name: str, schema: str, *partition_by: str, cluster_by: str | None = None
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, cluster_by
        )

    def _writes(self, batch_id: int, **batches: DataFrame) -> Writes:
        """Return the rows to write per table, given each stream's new rows and earlier batches."""
        raise NotImplementedError

    def _start(self, **streams: DataFrame) -> StreamingQuery:
        """Run the streams as a single query so that they advance and commit together."""
        combined_stream = union_all(
            (df.select(F.struct("*").alias(name)) for name, df in streams.items()),
            fill_missing=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self._in_own_session(batch_df)) as df, scratch_space(
                self.spark
            ) as materialize:
                self._keep_for_batch = materialize
                # count() updates the state exactly once and gives the planner the batch size.
                df.count()
                batches = {
                    name: df.dropna(subset=name).select(f"{name}.*") for name in streams
                }
                writes = self._writes(batch_id, **batches).items()
                run_concurrently(
                    self.spark,
                    [
                        partial(table.write, output_df, batch_id)
                        for table, output_df in writes
                    ],
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with unless_configured(self.spark, STATE_SETTINGS), releasing_shuffles(
            self.spark
        ):
            return (
                combined_stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/_checkpoint")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def _in_own_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a micro-batch to the job's SparkSession.

        A stateful query's session disables adaptive query execution, so it cannot split skewed keys.
        """
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            return self.spark.table(
                f"{self.spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)
