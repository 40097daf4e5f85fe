"""Table schemas and constraints.

Parquet enforces no keys, lengths or defaults, so they are declared once here. Reads,
validation, loads and deletes are all driven by these declarations.
"""

from dataclasses import dataclass
from enum import Enum

ID = "bigint"
TEXT = "string"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"

# Sentinel for columns that default to the row's insertion time.
NOW = object()


class OnDelete(Enum):
    """The referential action applied to child rows when their parent is deleted."""

    CASCADE = "CASCADE"
    RESTRICT = "RESTRICT"
    SET_NULL = "SET NULL"


@dataclass(frozen=True)
class Field:
    """A column definition. `length` is in code points; `check` is a SQL CHECK (null passes)."""

    name: str
    type: str
    length: int | None = None
    required: bool = True
    unique: bool = False
    default: object = None
    check: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the parent table's primary key column of the same name."""

    column: str
    parent: str
    on_delete: OnDelete


@dataclass(frozen=True)
class Table:
    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def columns_of(self, data_type: str) -> list[str]:
        return [field.name for field in self.fields if field.type == data_type]


STORES = Table(
    "stores",
    key=("store_id",),
    fields=(
        Field("store_id", ID),
        Field("address", TEXT, 255),
        Field("city", TEXT, 100),
        Field("phone_number", TEXT, 20, unique=True),
        Field("opened_at", TIME, required=False, default=NOW),
    ),
)

CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", ID),
        Field("first_name", TEXT, 100),
        Field("last_name", TEXT, 100),
        Field("email", TEXT, 255, unique=True),
        Field("phone_number", TEXT, 20, unique=True),
        Field("created_at", TIME, required=False, default=NOW),
    ),
)

INGREDIENTS = Table(
    "ingredients",
    key=("ingredient_id",),
    fields=(
        Field("ingredient_id", ID),
        Field("name", TEXT, 100, unique=True),
        Field("stock_quantity", MONEY, default=0),
        Field("unit", TEXT, 20),
    ),
)

MENU_ITEMS = Table(
    "menu_items",
    key=("item_id",),
    fields=(
        Field("item_id", ID),
        Field("name", TEXT, 150),
        Field("category", TEXT, 50),
        Field("size", TEXT, 20, required=False),
        Field("price", MONEY),
    ),
)

ITEM_INGREDIENTS = Table(
    "item_ingredients",
    key=("item_id", "ingredient_id"),
    fields=(
        Field("item_id", ID),
        Field("ingredient_id", ID),
        Field("quantity_required", MONEY),
    ),
    foreign_keys=(
        ForeignKey("item_id", "menu_items", OnDelete.CASCADE),
        ForeignKey("ingredient_id", "ingredients", OnDelete.RESTRICT),
    ),
)

STORE_ORDERS = Table(
    "store_orders",
    key=("order_id",),
    fields=(
        Field("order_id", ID),
        Field("customer_id", ID, required=False),
        Field("store_id", ID),
        Field("order_timestamp", TIME, default=NOW),
        Field("total_amount", MONEY),
        Field("status", TEXT, 50, default="Pending"),
    ),
    foreign_keys=(
        ForeignKey("customer_id", "customers", OnDelete.SET_NULL),
        ForeignKey("store_id", "stores", OnDelete.RESTRICT),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    key=("order_item_id",),
    fields=(
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("item_id", ID),
        Field("quantity", "int", check="quantity > 0"),
        Field("price_at_time_of_order", MONEY),
    ),
    foreign_keys=(
        ForeignKey("order_id", "store_orders", OnDelete.CASCADE),
        ForeignKey("item_id", "menu_items", OnDelete.RESTRICT),
    ),
)


def _define_message_table(name: str, **payload: str) -> Table:
    """Define a table of unvalidated messages. Rows sharing a `message_id` are exact duplicates."""
    envelope = (Field("message_id", ID), Field("received_at", TIME))
    body = tuple(
        Field(column, data_type, required=False)
        for column, data_type in payload.items()
    )
    return Table(name, key=("message_id",), fields=envelope + body)


NEW_CUSTOMERS = _define_message_table(
    "new_customers",
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone_number=TEXT,
    created_at=TEXT,
)
NEW_ORDERS = _define_message_table(
    "new_orders",
    order_id=ID,
    customer_id=ID,
    store_id=ID,
    order_timestamp=TIME,
    total_amount="double",
    status=TEXT,
    omitted="array<string>",
)
NEW_ORDER_ITEMS = _define_message_table(
    "new_order_items",
    order_id=ID,
    item_id=ID,
    quantity="int",
    price_at_time_of_order="double",
)
ORDER_UPDATES = _define_message_table(
    "order_updates", order_id=ID, changed_at=TIME, status=TEXT, total_amount=MONEY
)
DELETE_REQUESTS = _define_message_table(
    "delete_requests",
    order_id=ID,
    customer_id=ID,
    store_id=ID,
    ingredient_id=ID,
    item_id=ID,
)

# Customer data retained from earlier loads, with one row per message.
SIGNUP_RECEIPTS = _define_message_table(
    "signup_receipts", customer_id=ID, email_mask=TEXT, phone_mask=TEXT
)
QUARANTINED_ORDERS = _define_message_table(
    "quarantined_orders",
    reason=TEXT,
    order_id=ID,
    customer_id=ID,
    store_id=ID,
    order_timestamp=TIME,
    total_amount="double",
    status=TEXT,
)

# Every table's parents are in an earlier tier, so tables within a tier can load concurrently.
DEPENDENCY_TIERS = (
    (STORES, CUSTOMERS, INGREDIENTS, MENU_ITEMS),
    (ITEM_INGREDIENTS, STORE_ORDERS),
    (ORDER_ITEMS,),
)

STORED_TABLES = {table.name: table for tier in DEPENDENCY_TIERS for table in tier}
INCOMING_TABLES = {
    table.name: table
    for table in (
        NEW_CUSTOMERS,
        NEW_ORDERS,
        NEW_ORDER_ITEMS,
        ORDER_UPDATES,
        DELETE_REQUESTS,
    )
}
AUXILIARY_TABLES = {
    table.name: table for table in (SIGNUP_RECEIPTS, QUARANTINED_ORDERS)
}

# Maps each incoming table of new rows to its target table.
TARGET_TABLES = {
    "new_customers": CUSTOMERS,
    "new_orders": STORE_ORDERS,
    "new_order_items": ORDER_ITEMS,
}
