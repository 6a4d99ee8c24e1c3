"""Tests for CSV files and partitioned datasets, using synthetic malformed files."""

from datetime import date
from math import inf, nan
from pathlib import Path

import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.sources.csv_files import scan_export_files, store_csv
from tillroll.sources.schemas import RETURNS

PARTITIONED_SCHEMA = "name string, year int, month int"
EXISTING_ROWS = [
    ("a", 2024, 1),
    ("b", 2024, 2),
    ("c", 2025, 1),
    ("undated", None, None),
]


def test_malformed_csv_yields_one_record_per_line(spark, tmp_path):
    records_by_line = {
        "r1,o1,day,why,5": ("r1", "o1", "day", "why", "5"),
        "r2, o2 ": ("r2", " o2 ", None, None, None),
        'r3,,"",x,5,extra,more': ("r3", None, None, "x", "5"),
        r'r4,"a, b","say \"hi\" \\",6" nails,5': (
            "r4",
            "a, b",
            'say "hi" \\',
            '6" nails',
            "5",
        ),
        'r5,"torn, in': ("r5", "torn, in", None, None, None),
        "# a remark": ("# a remark", None, None, None, None),
        "id,order": ("id", "order", None, None, None),
    }
    text = "\n".join(["", "  ", "id,order", *records_by_line, "", "   "])
    (tmp_path / "north 1+2%.csv").write_text(text, encoding="utf-8")
    (tmp_path / "header only.csv").write_text("\ufeffid,order\r\n", encoding="utf-8")
    assert_rows_equal(
        scan_export_files(spark, str(tmp_path), RETURNS),
        [("north 1+2%.csv", *record) for record in records_by_line.values()],
    )


def test_tab_only_line_is_parsed_as_header_or_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(" \n\t\nr1,o1\n\t\n")
    result_df = scan_export_files(spark, str(tmp_path), RETURNS).select(
        "return_id", "order_id"
    )
    assert_rows_equal(result_df, [("r1", "o1"), ("\t", None)])


def test_file_split_across_tasks_skips_only_the_header(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    row_counts = {"large.csv": 400, "small.csv": 9, "tiny.csv": 1}
    for name, count in row_counts.items():
        (tmp_path / name).write_text("\n".join(["0", *map(str, range(count))]))
    result_df = scan_export_files(spark, str(tmp_path), RETURNS).select(
        "file_name", "return_id"
    )
    assert_rows_equal(
        result_df,
        [(name, str(n)) for name, count in row_counts.items() for n in range(count)],
    )


def test_special_file_names_round_trip_as_partition_values(spark, tmp_path):
    names = ["_late.csv", ".x.csv", "orders 10:30.csv", "a=1+2%41.csv"]
    files_df = create_df(
        spark, "file_name string, value string", [(name, "id\nr1") for name in names]
    )
    files_df.write.partitionBy("file_name").text(f"{tmp_path}/files")
    result_df = scan_export_files(spark, f"{tmp_path}/files", RETURNS).select(
        "file_name", "return_id"
    )
    assert_rows_equal(result_df, [(name, "r1") for name in names])


def test_store_csv_round_trips_and_overwrites_existing_data(spark, tmp_path):
    schema = "text string, day date, amount double, flag boolean"
    texts = [
        " padded ",
        "",
        None,
        'a, "b" \\ c\\',
        "two\nlines\r\n",
        "#é😀",
        "x" * 100_000,
    ]
    rows = [(text, date(2024, 2, 29), 0.1 + 0.2, True) for text in texts]
    rows += [("odd", None, amount, None) for amount in (nan, inf, -inf, 1e-300, None)]
    rows += [(None, None, None, None)]
    store_csv(create_df(spark, schema, [("stale", None, None, None)]), str(tmp_path))
    assert_rows_equal(store_csv(create_df(spark, schema, rows), str(tmp_path)), rows)


def test_trimmed_export_writes_nulls_as_empty_fields(spark, tmp_path):
    df = create_df(
        spark, "a string, b string, day date", [("\t x y ", "  ", date(2024, 1, 5))]
    )
    stored_df = store_csv(df.coalesce(1), str(tmp_path), trim=True)
    assert_rows_equal(stored_df, [("x y", None, date(2024, 1, 5))])
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "a,b,day\nx y,,2024-01-05\n"
    ]
