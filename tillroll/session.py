"""SparkSession configuration for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOIN_SETTINGS = {
    # Spark compares this with compressed sizes; the 10 MB default can broadcast millions of rows.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    # Use a shuffled hash join to avoid sorting when every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

LOCAL_SETTINGS = {
    **JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "6g",
    # Prefer GC throughput to short pauses. Presize the heap, as growing it slows the first job.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:InitialRAMPercentage=25 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Scans and shuffles of only a few megabytes still benefit from parallelism.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark would otherwise allocate and zero a 64 MB page per aggregation and sort in every task.
    "spark.buffer.pageSize": "2m",
    # Cache generated code and share it with the sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with ``cores`` threads. ``settings`` override the defaults."""
    conf = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("tillroll").master(f"local[{cores}]")
    return builder.config(map=conf).getOrCreate()
