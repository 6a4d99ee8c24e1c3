"""Type validation and casting of raw text rows. Rows with invalid numbers are quarantined intact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_number_or_missing, to_number
from tillroll.operators.frequencies import replicate_rows
from tillroll.sources.schemas import Source


def has_valid_types(source: Source) -> Column:
    """Return a predicate that every numeric column of a raw row is a valid number or missing."""
    condition = F.lit(True)
    for name, dtype in source.numbers.items():
        condition &= is_number_or_missing(name, dtype)
    return condition


def cast_numeric_columns(source: Source) -> dict[str, Column]:
    """Return cast expressions for the numeric columns of rows that pass type validation."""
    return {name: to_number(name, dtype) for name, dtype in source.numbers.items()}


def cast_valid_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Return valid rows cast to their declared types, retaining duplicates and null keys."""
    return raw.where(has_valid_types(source)).withColumns(cast_numeric_columns(source))


def rejected_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Return rows that fail type validation, in the quarantine schema shared by all sources.

    ``raw_values`` holds the original strings and ``failed_columns`` lists the invalid columns.
    Columns outside the source schema, such as a file name, are passed through.
    """
    failed_columns = [
        F.when(~is_number_or_missing(name, dtype), name)
        for name, dtype in source.numbers.items()
    ]
    return raw.where(~has_valid_types(source)).select(
        F.lit(source.table).alias("source_table"),
        F.col(source.key).alias("record_id"),
        F.array(*source.columns).alias("raw_values"),
        F.concat_ws(",", *failed_columns).alias("failed_columns"),
        *(name for name in raw.columns if name not in source.columns),
    )


def raw_columns(source: Source) -> list[Column]:
    """Unpack ``raw_values`` into the source's original string columns."""
    return [
        F.col("raw_values")[index].alias(name)
        for index, name in enumerate(source.columns)
    ]


def validate_rows(raw: DataFrame, source: Source) -> DataFrame:
    """Flag each row's validity, so a single scan feeds both the typed table and the quarantine.

    ``accepted`` rows are cast to their declared types. The rest keep their text in ``raw_values``.
    """
    accepted = F.col("accepted")
    casts = {
        name: F.when(accepted, expr)
        for name, expr in cast_numeric_columns(source).items()
    }
    return (
        raw.withColumn("accepted", has_valid_types(source))
        .withColumn("raw_values", F.when(~accepted, F.array(*source.columns)))
        .withColumns(casts)
    )


def select_accepted(validated: DataFrame, source: Source) -> DataFrame:
    return validated.where("accepted").select(*source.columns)


def select_rejected(validated: DataFrame, source: Source) -> DataFrame:
    """Return the rejected rows of a validated DataFrame in the quarantine schema."""
    return rejected_rows(
        validated.where(~F.col("accepted")).select(*raw_columns(source)), source
    )


def validate_and_deduplicate(raw: DataFrame, source: Source) -> DataFrame:
    """Validate and deduplicate rows, recording each row's occurrence count in ``copies``.

    This lets the deduplication shuffle also feed the quarantine and the row counts.
    """
    validated = validate_rows(raw, source)
    return validated.groupBy(*validated.columns).agg(F.count("*").alias("copies"))


def all_rejected(deduplicated: DataFrame, source: Source) -> DataFrame:
    """Return rejected rows in the quarantine schema, restoring duplicates from ``copies``."""
    replicated = replicate_rows(
        deduplicated.where(~F.col("accepted")), F.col("copies"), "copy"
    )
    return select_rejected(replicated, source)
