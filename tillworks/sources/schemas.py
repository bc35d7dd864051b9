"""Schemas, defaults and constraints for the shop's tables, feeds and monitoring logs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Order statuses. Only a completed order counts as a sale.
PENDING = "pending"
COMPLETED = "completed"
CANCELLED = "cancelled"

MONEY_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Sentinel for columns that default to the insert timestamp.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points, and ``unique`` allows multiple nulls."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: object = None

    def default_at(self, now: Column) -> Column:
        """Return the column's default value for a row inserted at ``now``."""
        return (now if self.default is NOW else lit(self.default)).cast(self.type)


@dataclass(frozen=True)
class Table:
    """A table definition. Data is stored as ``<stored_as>.parquet`` in a data directory; the first column is the key."""

    name: str
    stored_as: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.stored_as}.parquet"

    def strict_only_on(self, *columns: str) -> "Table":
        """Return a copy that keeps length and uniqueness constraints only on ``columns``."""
        fields = (
            f if f.name in columns else replace(f, unique=False, max_length=None)
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))


ROW_TIMESTAMP_FIELDS = (
    Field("created_at", TIMESTAMP_TYPE, default=NOW),
    Field("updated_at", TIMESTAMP_TYPE, default=NOW),
)

CUSTOMERS = Table(
    "customers",
    "shop_customers",
    (
        Field("customer_id", "bigint", required=True, unique=True),
        Field("customer_name", required=True, max_length=255),
        Field("email", required=True, unique=True, max_length=255),
        Field("phone", max_length=50),
        Field("address"),
        Field("city", max_length=100),
        Field("state", max_length=50),
        Field("zip_code", max_length=20),
        Field("country", max_length=100, default="USA"),
        *ROW_TIMESTAMP_FIELDS,
    ),
)

PRODUCTS = Table(
    "products",
    "shop_products",
    (
        Field("product_id", "bigint", required=True, unique=True),
        Field("product_name", required=True, max_length=255),
        Field("category", max_length=100),
        Field("price", MONEY_TYPE, required=True),
        Field("stock_quantity", "int", default=0),
        Field("description"),
        Field("sku", unique=True, max_length=50),
        *ROW_TIMESTAMP_FIELDS,
    ),
)

ORDERS = Table(
    "orders",
    "shop_orders",
    (
        Field("order_id", "bigint", required=True, unique=True),
        Field("customer_id", "bigint", required=True),
        Field("order_date", TIMESTAMP_TYPE, default=NOW),
        Field("status", max_length=50, default=PENDING),
        Field("total_amount", MONEY_TYPE),
        Field("shipping_address"),
        Field("billing_address"),
        Field("payment_method", max_length=50),
        Field("shipping_method", max_length=50),
        Field("notes"),
        *ROW_TIMESTAMP_FIELDS,
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    "shop_order_items",
    (
        Field("order_item_id", "bigint", required=True, unique=True),
        Field("order_id", "bigint", required=True),
        Field("product_id", "bigint", required=True),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY_TYPE, required=True),
        Field("discount", "decimal(5,2)", default=0),
    ),
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

AUDIT_LOG = Table(
    "audit_log",
    "audit_log",
    (
        Field("audit_id", "bigint", required=True, unique=True),
        Field("table_name", max_length=100),
        Field("operation", max_length=50),
        Field("user_name", max_length=100),
        Field("logged_at", TIMESTAMP_TYPE, default=NOW),
        Field("old_data"),
        Field("new_data"),
    ),
)

# The next five tables have at-least-once delivery: rows with the same key (first column) are duplicates.

CUSTOMER_INTAKE = Table(
    "customer_intake",
    "customer_intake",
    (
        Field("intake_id", "bigint", required=True),
        Field("received_at", TIMESTAMP_TYPE, required=True),
        Field("customer_name"),
        Field("email"),
        Field("phone"),
        Field("address"),
        Field("city"),
        Field("state"),
        Field("zip_code"),
    ),
)

INSERT_FEED = Table(
    "insert_feed",
    "insert_feed",
    (
        Field("feed_id", "bigint", required=True),
        Field("received_at", TIMESTAMP_TYPE, required=True),
        Field("target_table"),
        Field("payload"),
    ),
)

ROW_CHANGES = Table(
    "row_changes",
    "row_changes",
    (
        Field("seq", "bigint", required=True),
        Field("changed_at", TIMESTAMP_TYPE, required=True),
        Field("schemaname", required=True),
        Field("tablename", required=True),
        Field("row_key", "bigint"),
        Field("operation"),
    ),
)

QUERY_LOG = Table(
    "query_log",
    "query_log",
    (
        Field("exec_id", "bigint", required=True),
        Field("started_at", TIMESTAMP_TYPE, required=True),
        Field("user_name"),
        Field("query_text"),
        Field("exec_ms", "decimal(18,3)"),
        Field("rows_returned", "bigint"),
        Field("blocks_read", "bigint"),
        Field("blocked_by", "bigint"),
    ),
)

INDEX_ACCESS = Table(
    "index_access",
    "index_access",
    (
        Field("scan_id", "bigint", required=True),
        Field("scanned_at", TIMESTAMP_TYPE, required=True),
        Field("schemaname", required=True),
        Field("indexname"),
        Field("exec_id", "bigint"),
    ),
)

INDEX_CATALOG = Table(
    "index_catalog",
    "index_catalog",
    (
        Field("index_id", "bigint", required=True, unique=True),
        Field("schemaname", required=True),
        Field("tablename", required=True),
        Field("indexname", required=True),
        Field("size_bytes", "bigint"),
    ),
)

STORAGE_FILES = Table(
    "storage_files",
    "storage_files",
    (
        Field("file_path", required=True, unique=True),
        Field("schemaname"),
        Field("tablename"),
        Field("size_bytes", "bigint"),
    ),
)

# Audit log and change log operations that modify a row.
WRITE_OPERATIONS = ("INSERT", "UPDATE", "DELETE")
