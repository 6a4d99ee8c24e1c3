"""Frequency table operations: modes, exact percentiles and expanding counts back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import OrderedGroups


def compute_mode(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's non-null mode and its ``count``. Ties resolve to the smallest value."""
    counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    mode = F.min_by(value_col, F.struct(-F.col("count"), value_col))
    return counts.groupBy(group_col).agg(
        mode.alias(value_col), F.max("count").alias("count")
    )


def compute_percentiles(
    counts: DataFrame, group_col: str, value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    ``counts`` has one row per group and value, with the value's frequency in ``count``.
    """
    ranked = (
        OrderedGroups.of(counts, [group_col], [value_col])
        .with_running_totals(rows=F.col("count"))
        .rows
    )
    scaled_rank = (F.col("rows_before") + F.col("count")) * 100
    return ranked.groupBy(group_col).agg(
        *(
            F.min(
                F.when(scaled_rank >= F.col("rows_total") * pct, F.col(value_col))
            ).alias(name)
            for name, pct in percentiles.items()
        )
    )


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, chunk_size: int = 100_000
) -> DataFrame:
    """Replicate each row ``count`` times (must be at least 1), indexed from 0 in ``index_col``.

    Large counts are split into chunks and spread across tasks to avoid skew.
    """
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
    )
    last_index = F.least(count, F.col("_first") + chunk_size) - 1
    # Without an explicit partition count, AQE would coalesce these few small rows into one task.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = chunks.repartition(num_partitions).withColumn(
        index_col, F.explode(F.sequence("_first", last_index))
    )
    return copies.drop("_first")
