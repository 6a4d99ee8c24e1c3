"""Clean typed rows according to the rules each source declares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import to_date
from tillroll.sources.schemas import ORDERS, Source


def has_required_keys(source: Source) -> Column:
    """Return a predicate that all required keys are non-null. Blank keys count as present."""
    condition = F.lit(True)
    for name in source.required:
        condition &= F.col(name).isNotNull()
    return condition


def normalised_values(source: Source) -> dict[str, Column]:
    """Return the column expressions that parse the date, lowercase codes and add flags."""
    exprs = {name: F.lower(name) for name in source.lower_case}
    if source.date_column:
        exprs[source.date_column] = to_date(source.date_column)
    if source is ORDERS:
        exprs["is_negative_amount"] = F.col("total_amount") < 0
    return exprs


def normalise(typed: DataFrame, source: Source) -> DataFrame:
    """Clean the rows without deduplicating, which avoids a shuffle."""
    return typed.where(has_required_keys(source)).withColumns(normalised_values(source))


def clean(typed: DataFrame, source: Source) -> DataFrame:
    """Drop exact duplicates and rows with null required keys, then normalise. Supports streaming.

    Deduplication runs first, so rows that differ only in date format or tier casing are both
    retained and become identical in the output.
    """
    deduplicated = typed.where(has_required_keys(source)).dropDuplicates()
    return deduplicated.withColumns(normalised_values(source))
