"""Synthetic test data: accounts, email addresses and deliberately malformed values."""

import csv
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SOURCES, TABLE_SCHEMAS, Source

EDGE_CASE_AMOUNTS = (
    None,
    "",
    "  ",
    " 7 ",
    "+5.00",
    "1250e-2",
    "5.00d",
    "-20",
    "0",
    "-0.0",
)
INVALID_AMOUNTS = ("n/a", "$12.00", "12,50", "1,250.00", "10%", "１２", "5\u00a0")
EDGE_CASE_DATES = (
    None,
    "",
    " ",
    "junk",
    "31/02/2024",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 10:00",
)
COUNTRIES = ("Arvel", "arvel ", "Ost, Nieder", "Ýmir", None)
TIERS = ("plus", "PLUS", "Élite", "élite ", None)
CATEGORIES = ("tea", "Tea", " tea", "café", "cafe\u0301", "toys", None)
REMARKS = (
    "damaged",
    " DAMAGED ",
    "",
    " ",
    None,
    'said "too big", sent back \\ 😀',
    "#1",
)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers in each test."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def raw(spark: SparkSession, source: Source, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, source.text_schema, rows)


def write_parquet(path: Path, table: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table], rows), path)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def write_csv(path: Path, source: Source, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file, doublequote=False, escapechar="\\", quoting=csv.QUOTE_ALL
        )
        writer.writerows([source.columns, *rows])


def write_csv_exports(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the four raw tables as CSV exports and return the directory."""
    for source in SOURCES:
        write_csv(output_dir / source.file_name, source, tables.get(source.table, []))
    return str(output_dir)


def empty_strings_to_null(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Replace empty strings with null, as a CSV round trip would."""
    return {
        name: [tuple(None if value == "" else value for value in row) for row in rows]
        for name, rows in tables.items()
    }


class _DirtyDataGenerator(random.Random):
    """Generate random field values. A third of each foreign key's values reference one hot key."""

    def usually(self, default, edge_cases: tuple, edge_case_rate: float = 0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def identifier(self, prefix: str, number: int) -> str | None:
        key = f"{prefix}-{number:03}"
        return self.usually(key, (None, None, key.lower(), f"{key} ", ""), 0.06)

    def foreign_key(self, prefix: str, num_keys: int) -> str | None:
        return self.identifier(
            prefix, 0 if self.random() < 1 / 3 else self.randrange(num_keys)
        )

    def day(self) -> str | None:
        day = date(2024, 11, 20) + timedelta(int(self.random() ** 2 * 220))
        return self.usually(
            day.strftime(self.choice(("%Y-%m-%d", "%d/%m/%Y"))), EDGE_CASE_DATES
        )

    def amount(self) -> str | None:
        valid_amount = self.choice(
            ("10.00", "10", "19.99", f"{self.uniform(1, 300):.2f}")
        )
        raw_amount = self.usually(
            valid_amount, EDGE_CASE_AMOUNTS + INVALID_AMOUNTS, 0.2
        )
        return self.usually(raw_amount, ("NaN", "Infinity", "-inf"), 0.008)

    def moment(self) -> datetime:
        return datetime(2024, 11, 20) + timedelta(hours=12 * self.randrange(60))

    def customer(self, customer_id: str | None) -> tuple:
        valid_email = f"User{self.randrange(70)}@example.com"
        email = self.usually(valid_email, (None, "none", " A@B ", "a@b"))
        return (
            customer_id,
            self.day(),
            self.choice(COUNTRIES),
            self.choice(TIERS),
            email,
        )

    def order(self, order_id: str | None) -> tuple:
        discount = self.usually(
            self.choice(("0", "12.5")), (None, " ", "10%", "100", "120", "-5")
        )
        customer_id = self.foreign_key("CU", 45)
        status = self.choice(REMARKS)
        return order_id, customer_id, self.day(), status, self.amount(), discount

    def line(self, item_id: str | None) -> tuple:
        edge_cases = (
            None,
            " ",
            " 2",
            "02",
            "0",
            "-1",
            "two",
            "2.5",
            "1e2",
            "99999999999",
        )
        quantity = self.usually(str(self.randint(1, 3)), edge_cases)
        order_id = self.foreign_key("SO", 130)
        product_id = self.foreign_key("P", 12)
        return (
            item_id,
            order_id,
            product_id,
            quantity,
            self.amount(),
            self.choice(CATEGORIES),
        )

    def refund(self, return_id: str | None) -> tuple:
        order_id = self.foreign_key("SO", 130)
        return return_id, order_id, self.day(), self.choice(REMARKS), self.amount()

    def order_update(self, update_id: int) -> tuple:
        changed_at = self.moment()
        order_id = self.foreign_key("SO", 160)
        delay = timedelta(seconds=self.choice((-5, 30, 30, 86_400, 86_401)))
        is_deleted = self.random() < 0.2
        fields = (order_id, *[None] * 5) if is_deleted else self.order(order_id)
        return update_id, changed_at, changed_at + delay, is_deleted, *fields

    def records(self, row_factory, prefix: str, count: int) -> list[tuple]:
        """Generate one row per ID, then add reused IDs and both reformatted and exact duplicates."""
        id_numbers = [*range(count), *self.choices(range(count), k=count // 8)]
        rows = [row_factory(self.identifier(prefix, number)) for number in id_numbers]
        return self.with_copies(
            rows + [_reformat_row(row) for row in self.sample(rows, count // 8)]
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _reformat_row(row: tuple) -> tuple:
    """Return an equivalent row with ISO dates as dd/MM/yyyy and 10.00 in scientific notation."""

    def reformat_value(text):
        if text and len(text) == 10 and text.count("-") == 2:
            return "/".join(reversed(text.split("-")))
        return "1e1" if text == "10.00" else text

    return tuple(map(reformat_value, row))


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicate rows and keys, key skew and invalid values."""
    generator = _DirtyDataGenerator(seed)
    customer_updates = [
        (n, generator.moment(), *generator.customer(generator.foreign_key("CU", 50)))
        for n in range(120)
    ]
    return {
        "raw_customers": generator.records(generator.customer, "CU", 40),
        "raw_orders": generator.records(generator.order, "SO", 120),
        "raw_order_items": generator.records(generator.line, "IT", 700),
        "raw_returns": generator.records(generator.refund, "RE", 90),
        "order_updates": generator.with_copies(
            [generator.order_update(n) for n in range(90)]
        ),
        "customer_updates": generator.with_copies(customer_updates),
    }
