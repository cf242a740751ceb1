"""Declarations of the five shop entities.

Each entity is declared once: its typed columns in landed order, its key, its version
column, its validation rules and the landed table it arrives in. Every generic operator
takes its keys and columns from here, so the five bronze/silver jobs share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lineage columns added to every bronze row.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
LINEAGE = (INGESTED_AT, SOURCE_FILE)

# Columns of a landed table besides the entity columns.
LANDED_FILE = "source_file"
LANDED_AT = "landed_at"

# Sentinels: the end of an open version, and "before all data".
OPEN_END = "9999-12-31 00:00:00"
BEFORE_ALL = "1900-01-01 00:00:00"

TS = "timestamp_ntz"


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    version: str
    # Columns whose null value is a rule failure; by default every entity column.
    required: tuple[str, ...] | None = None
    # Range rules after the null rules: (reason, failure condition on a non-null value).
    range_rules: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def bronze_columns(self) -> list[str]:
        return self.column_names + list(LINEAGE)

    @property
    def landed_table(self) -> str:
        return f"landed_{self.name}"

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def rules(self) -> list[tuple[str, Column]]:
        """Ordered (reason, failure condition) pairs for `validate`."""
        required = self.required if self.required is not None else tuple(self.column_names)
        rules = [(f"{c} is null", F.col(c).isNull()) for c in required]
        for reason, cond in self.range_rules:
            rules.append((reason, F.expr(cond)))
        return rules


CUSTOMERS = Entity(
    name="customers",
    columns=(
        ("customer_id", "bigint"),
        ("customer_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("city", "string"),
        ("state", "string"),
        ("country", "string"),
        ("signup_date", "date"),
        ("updated_at", TS),
    ),
    key=("customer_id",),
    version="updated_at",
)

PRODUCTS = Entity(
    name="products",
    columns=(
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("price", "decimal(12,2)"),
        ("currency", "string"),
        ("launch_date", "date"),
        ("updated_at", TS),
    ),
    key=("product_id",),
    version="updated_at",
    range_rules=(("price is negative", "price IS NOT NULL AND price < 0"),),
)

ORDERS = Entity(
    name="orders",
    columns=(
        ("order_id", "string"),
        ("customer_id", "bigint"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("order_date", TS),
        ("updated_at", TS),
        ("order_status", "string"),
    ),
    key=("order_id",),
    version="updated_at",
    range_rules=(("quantity is not positive", "quantity IS NOT NULL AND quantity <= 0"),),
)

PAYMENTS = Entity(
    name="payments",
    columns=(
        ("payment_id", "string"),
        ("order_id", "string"),
        ("amount", "decimal(12,2)"),
        ("payment_mode", "string"),
        ("payment_ts", TS),
        ("payment_status", "string"),
    ),
    key=("payment_id",),
    version="payment_ts",
    range_rules=(("amount is not positive", "amount IS NOT NULL AND amount <= 0"),),
)

SHIPMENTS = Entity(
    name="shipments",
    columns=(
        ("shipment_event_id", "string"),
        ("order_id", "string"),
        ("event_ts", TS),
        ("status", "string"),
        ("carrier", "string"),
    ),
    key=("shipment_event_id",),
    version="event_ts",
    required=("shipment_event_id", "order_id", "event_ts", "status"),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, SHIPMENTS)
}

# Attributes whose change opens a new customer version.
CUSTOMER_TRACKED = (
    "customer_name",
    "email",
    "phone",
    "city",
    "state",
    "country",
    "signup_date",
)

# Columns of the type 2 customer dimension.
CUSTOMER_DIM_COLUMNS = [c for c in CUSTOMERS.column_names if c != "updated_at"] + [
    "effective_from",
    "effective_to",
    "is_current",
]

# Address pattern of a well-formed e-mail. `\z` is the very end; `$` would let a final newline pass.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Columns of the order-level sales fact, in served order.
FACT_COLUMNS: list[tuple[str, str]] = [
    ("order_id", "string"),
    ("order_date", TS),
    ("order_status", "string"),
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("unit_price", "decimal(12,2)"),
    ("quantity", "int"),
    ("gross_revenue", "decimal(24,2)"),
    ("total_paid", "decimal(22,2)"),
    ("latest_payment_ts", TS),
    ("shipment_status", "string"),
    ("shipment_carrier", "string"),
    ("latest_shipment_ts", TS),
    ("updated_at", TS),
    ("_ingested_at", TS),
]
FACT_COLUMN_NAMES = [c for c, _ in FACT_COLUMNS]


def fact_schema_ddl() -> str:
    return ", ".join(f"{c} {t}" for c, t in FACT_COLUMNS)


# Processing-state seeds: source, the column its mark follows.
PROCESS_SEEDS = (
    ("customers", "effective_from"),
    ("products", "updated_at"),
    ("orders", "updated_at"),
    ("payments", "payment_ts"),
    ("shipments", "event_ts"),
)
