"""Explicit schemas for all inputs. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Source:
    """Schema and cleaning configuration for one of the shop's source exports.

    Dates are declared as strings and parsed during cleaning, so an invalid date never drops a row.
    """

    name: str
    schema: StructType
    date_column: str | None = None
    required: tuple[str, ...] = ()
    lower_case: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The name of the raw table, which stores every column as a string."""
        return f"raw_{self.name}"

    @property
    def file_name(self) -> str:
        """The name of the export's CSV file, or directory of files, within a delivery."""
        return f"{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        """The primary key column. The source exports do not enforce this constraint."""
        return self.columns[0]

    @property
    def numbers(self) -> dict[str, DataType]:
        """The numeric columns with their types, in column order."""
        return {
            field.name: field.dataType
            for field in self.schema
            if field.dataType != TEXT
        }

    @property
    def text_schema(self) -> StructType:
        return build_schema(**dict.fromkeys(self.columns, TEXT))


# The four source exports, with columns in file order and their post-ingestion types.
CUSTOMERS = Source(
    "customers",
    build_schema(
        customer_id=TEXT, signup_date=TEXT, country=TEXT, customer_tier=TEXT, email=TEXT
    ),
    date_column="signup_date",
    lower_case=("customer_tier",),
)
ORDERS = Source(
    "orders",
    build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TEXT,
        status=TEXT,
        total_amount=DoubleType(),
        discount_pct=DoubleType(),
    ),
    date_column="order_date",
    required=("order_id", "customer_id"),
)
ORDER_ITEMS = Source(
    "order_items",
    build_schema(
        item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=IntegerType(),
        unit_price=DoubleType(),
        category=TEXT,
    ),
)
RETURNS = Source(
    "returns",
    build_schema(
        return_id=TEXT,
        order_id=TEXT,
        return_date=TEXT,
        reason=TEXT,
        refund_amount=DoubleType(),
    ),
    date_column="return_date",
)
SOURCES = (CUSTOMERS, ORDERS, ORDER_ITEMS, RETURNS)

# The change data capture (CDC) feeds contain the full record after each change, as strings.
ORDER_UPDATES_SCHEMA = build_schema(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    is_deleted=BooleanType(),
    **dict.fromkeys(ORDERS.columns, TEXT),
)
CUSTOMER_UPDATES_SCHEMA = build_schema(
    update_id=LongType(),
    changed_at=TimestampNTZType(),
    **dict.fromkeys(CUSTOMERS.columns, TEXT),
)

TABLE_SCHEMAS = {
    **{source.table: source.text_schema for source in SOURCES},
    "order_updates": ORDER_UPDATES_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
}
