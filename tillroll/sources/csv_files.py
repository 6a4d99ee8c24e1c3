"""Read and write CSV: comma-separated UTF-8 with a header, double quotes and backslash escapes."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.schemas import Source

# Fields map by position regardless of the header. Short rows are padded and long rows truncated.
EXPORT_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "recursiveFileLookup": "true"}

# Spark reads `""` as null unless nullValue is overridden. This sentinel never occurs in the data.
_NULL_SENTINEL = "\x00null\x00"


def read_export(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a CSV export from a file or directory as string columns, one row per record.

    Records never span lines, so large files can be split across tasks. Unlike
    ``parse_export_records``, this uses Spark's built-in CSV reader, which treats lines containing
    only tabs or other control characters as blank.
    """
    return spark.read.schema(source.text_schema).options(**EXPORT_OPTIONS).csv(path)


def file_name() -> Column:
    """Return the base name of each row's input file.

    Spark skips files whose names start with ``_`` or ``.`` and fails on names containing ``:``.
    As a workaround, any file can be placed in a ``file_name=<name>`` directory, with the name
    escaped as a partition value. That name then takes precedence.
    """

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/", 1)
    base_name = percent_decode(F.col("_metadata.file_name"))
    return (
        F.when(partition_value != "", percent_decode(percent_decode(partition_value)))
        .otherwise(base_name)
        .alias("file_name")
    )


def scan_export_files(spark: SparkSession, input_dir: str, source: Source) -> DataFrame:
    """Recursively parse all CSV files under ``input_dir``, tolerating malformed rows."""
    return parse_export_records(
        spark.read.text(input_dir, recursiveFileLookup=True), source
    )


def parse_export_records(lines: DataFrame, source: Source) -> DataFrame:
    """Parse CSV records from a batch or streaming text scan, prepending a ``file_name`` column.

    Empty and space-only lines are skipped, then each file's first remaining line is dropped as its
    header. All other lines become records. Large files can still be split across tasks.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop headers using line order within a task, which streaming expressions cannot do."""
        previous_hash = pa.array([0], pa.int64())
        for batch in filter(len, batches):
            file_hashes = batch["opened_file"]
            same_file = pc.equal(
                file_hashes,
                pa.concat_arrays([previous_hash, file_hashes[:-1].fill_null(0)]),
            )
            yield batch.filter(same_file.fill_null(True))
            previous_hash = file_hashes[-1:].fill_null(0)

    is_first_split = F.col("_metadata.file_block_start") == 0
    file_hash = F.when(is_first_split, F.xxhash64("_metadata.file_path")).alias(
        "opened_file"
    )
    non_blank_lines = lines.where(F.trim("value") != "").select(
        file_name(), "value", file_hash
    )
    fields = F.from_csv("value", source.text_schema.toDDL(), {"mode": "PERMISSIVE"})
    records = non_blank_lines.mapInArrow(drop_headers, non_blank_lines.schema)
    return records.select("file_name", fields.alias("fields")).select(
        "file_name", "fields.*"
    )


def store_csv(
    rows: DataFrame, path: str, trim: bool = False, compression: str | None = None
) -> DataFrame:
    """Overwrite the CSV directory at ``path`` with ``rows`` and read it back.

    Nulls are written as empty fields and dates as ``yyyy-MM-dd``. Whitespace is preserved by
    default, because padded and unpadded keys are distinct groups in a summary. With ``trim``,
    strings are trimmed and empty results become null. ``compression`` is the codec name.
    """
    if trim:
        rows = rows.withColumns(
            {
                name: _trim_to_null(name)
                for name, data_type in rows.dtypes
                if data_type == "string"
            }
        )
    rows.write.csv(
        path,
        mode="overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        compression=compression,
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV directory written by ``store_csv``."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
    )


def _trim_to_null(column_name: str) -> Column:
    return F.nullif(F.btrim(column_name, F.lit(" \t\n\v\f\r")), F.lit(""))
