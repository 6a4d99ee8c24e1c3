"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def store_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path``, removing stale partitions, and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
