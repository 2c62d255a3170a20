"""The three curated tables and their constraints.

Cleaning, the quality checks, the loads and the DDL are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MONEY = "decimal(12,2)"

# Allowed order statuses.
ORDER_STATUSES = ("placed", "shipped", "cancelled", "refunded")


@dataclass(frozen=True)
class Field:
    """A column definition. Identifiers are cast on read; other columns are strings until cleaned."""

    name: str
    type: str
    identifier: bool = False
    required: bool = True
    default: str | None = None
    width: int | None = None

    @property
    def feed_type(self) -> str:
        return self.type if self.identifier else "string"

    @property
    def parsed(self) -> bool:
        """Whether cleaning has to parse the raw string into another type."""
        return self.feed_type != self.type


@dataclass(frozen=True)
class Rule:
    """A SQL condition, with `{value}` for a column's typed value. As with CHECK, null passes."""

    name: str
    column: str
    template: str

    def holds(self, value: str | None = None) -> str:
        """Render the condition for the given SQL expression, defaulting to the rule's column."""
        return self.template.format(value=value or self.column)


_STATUS_RULE = Rule("status_allowed", "status", f"{{value}} IN {ORDER_STATUSES}")
STATUS_ALLOWED = _STATUS_RULE.holds()


@dataclass(frozen=True)
class Table:
    """A curated table. Foreign key columns have the same names as the `parent` table's key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    rules: tuple[Rule, ...]
    unique: str | None = None
    parent: Table | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def traced_schema(self) -> str:
        """The table schema plus `batch_date`, which identifies each row's source delivery."""
        return f"{self.schema}, batch_date date"

    @property
    def feed_schema(self) -> str:
        """The raw feed schema; `batch_date` identifies each row's source delivery."""
        columns = ", ".join(f"{field.name} {field.feed_type}" for field in self.fields)
        return f"{columns}, batch_date date"

    @property
    def row_key(self) -> str:
        """SQL that formats the key for reports: slash-separated, with nulls as empty strings."""
        parts = ", ".join(
            f"coalesce(CAST({column} AS string), '')" for column in self.key
        )
        return f"concat_ws('/', {parts})"

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = Table(
    name="customers",
    fields=(
        Field("customer_id", "bigint", identifier=True),
        Field("email", "string"),
        Field("full_name", "string"),
        Field("signup_date", "date"),
        Field("country_code", "string", required=False, width=2),
        Field("is_active", "boolean", default="true"),
    ),
    key=("customer_id",),
    rules=(Rule("email_lowercase", "email", "{value} = lower({value})"),),
    unique="email",
)

ORDERS = Table(
    name="orders",
    fields=(
        Field("order_id", "bigint", identifier=True),
        Field("customer_id", "bigint", identifier=True),
        Field("order_ts", "timestamp"),
        Field("status", "string"),
        Field("total_amount", MONEY),
        Field("currency", "string", width=3),
    ),
    key=("order_id",),
    rules=(_STATUS_RULE,),
    parent=CUSTOMERS,
)

ORDER_ITEMS = Table(
    name="order_items",
    fields=(
        Field("order_id", "bigint", identifier=True),
        Field("line_no", "int", identifier=True),
        Field("sku", "string"),
        Field("quantity", "int"),
        Field("unit_price", MONEY),
        Field("category", "string"),
    ),
    key=("order_id", "line_no"),
    rules=(
        Rule("quantity_positive", "quantity", "{value} > 0"),
        Rule("price_positive", "unit_price", "{value} > 0"),
    ),
    parent=ORDERS,
)

# In dependency order: parent tables come before their children.
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)

# DataFrames for some or all tables at one pipeline stage, in the order of `TABLES`.
Feeds = dict[Table, DataFrame]
