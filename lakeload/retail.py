"""Retail configuration: the raw tables, their documented schemas and their rules.

Everything table-specific lives here; the operators stay table-agnostic and take
these declarations as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# The four operational tables, parents before children (the load order).
OPERATIONAL = ("customers", "retail_orders", "order_items", "payments")

# Reference files, supplied as all-text extracts.
REFERENCE_FILES = ("products", "stores", "promotions", "suppliers")

# All twelve raw tables.
RAW_TABLES = (
    "customers",
    "retail_orders",
    "order_items",
    "payments",
    "order_updates",
    "stream_events",
    "weather_responses",
    "weather_fallback",
    "stores",
    "products",
    "suppliers",
    "promotions",
)

# Source group of each raw dataset, used as the export folder.
SOURCE_GROUPS = {
    "customers": "postgres_seed",
    "retail_orders": "postgres_seed",
    "order_items": "postgres_seed",
    "payments": "postgres_seed",
    "order_updates": "postgres_seed",
    "products": "flat_files",
    "stores": "flat_files",
    "promotions": "flat_files",
    "suppliers": "flat_files",
    "weather_responses": "weather",
    "weather_fallback": "weather",
    "stream_events": "streaming",
}

_ORDER_COLUMNS = [
    ("order_id", "string"),
    ("customer_id", "string"),
    ("store_id", "string"),
    ("order_ts", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
    ("status", "string"),
    ("channel", "string"),
    ("promo_id", "string"),
    ("subtotal", "decimal(14,2)"),
    ("discount_amount", "decimal(14,2)"),
    ("tax_amount", "decimal(14,2)"),
    ("total_amount", "decimal(14,2)"),
    ("currency_code", "string"),
]


def _text(*names: str) -> list[tuple[str, str]]:
    return [(n, "string") for n in names]


# Documented column names, order and Spark types of every raw table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "string"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("city", "string"),
        ("loyalty_tier", "string"),
        ("join_date", "date"),
        ("active_flag", "boolean"),
    ],
    "retail_orders": list(_ORDER_COLUMNS),
    "order_items": [
        ("order_item_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("unit_price", "decimal(14,2)"),
        ("line_total", "decimal(14,2)"),
        ("currency_code", "string"),
    ],
    "payments": [
        ("payment_id", "string"),
        ("order_id", "string"),
        ("payment_ts", "timestamp_ntz"),
        ("payment_method", "string"),
        ("payment_status", "string"),
        ("amount", "decimal(14,2)"),
        ("currency_code", "string"),
    ],
    "order_updates": [_ORDER_COLUMNS[0], ("change_lsn", "bigint")] + _ORDER_COLUMNS[1:],
    "stream_events": [
        ("event_id", "string"),
        ("stream_offset", "bigint"),
        ("event_type", "string"),
        ("event_ts", "timestamp"),
        ("arrival_ts", "timestamp"),
        ("order_id", "string"),
        ("customer_id", "string"),
        ("store_id", "string"),
        ("product_id", "string"),
        ("quantity", "int"),
        ("unit_price", "decimal(14,2)"),
        ("currency_code", "string"),
    ],
    "weather_responses": [
        ("run_id", "string"),
        ("store_id", "string"),
        ("requested_at", "timestamp"),
        ("start_date", "string"),
        ("end_date", "string"),
        ("http_status", "int"),
        ("body", "string"),
        ("error", "string"),
    ],
    "weather_fallback": _text(
        "store_id",
        "observed_date",
        "temperature_c",
        "rainfall_mm",
        "humidity_pct",
        "wind_speed_kmh",
        "weather_code",
        "source",
    ),
    "stores": _text(
        "store_id",
        "store_name",
        "city",
        "region",
        "latitude",
        "longitude",
        "opened_date",
        "manager_name",
    ),
    "products": _text(
        "product_id",
        "product_name",
        "category",
        "supplier_id",
        "cost_price",
        "list_price",
        "currency_code",
        "active_flag",
    ),
    "suppliers": _text(
        "supplier_id",
        "supplier_name",
        "contact_name",
        "email",
        "phone",
        "city",
        "lead_time_days",
        "active_flag",
    ),
    "promotions": _text(
        "promo_id",
        "promo_name",
        "promo_type",
        "discount_value",
        "category",
        "start_date",
        "end_date",
        "active_flag",
    ),
}


def ddl(table: str) -> str:
    """The documented schema of a raw table as a Spark DDL string."""
    return ", ".join(f"`{n}` {t}" for n, t in SCHEMAS[table])


def columns(table: str) -> list[str]:
    """The documented column names of a raw table, in order."""
    return [n for n, _ in SCHEMAS[table]]


# Columns that must hold a value; every other operational column is optional.
OPTIONAL = {
    "customers": ("phone", "city"),
    "retail_orders": ("promo_id",),
    "order_items": (),
    "payments": (),
}

MANDATORY = {t: [c for c in columns(t) if c not in OPTIONAL[t]] for t in OPERATIONAL}

# Allowed code sets: table, column, values (exact, case-sensitive).
ALLOWED_VALUES = [
    ("customers", "loyalty_tier", ("Bronze", "Silver", "Gold")),
    ("retail_orders", "status", ("completed", "cancelled", "returned")),
    ("retail_orders", "channel", ("store", "online")),
    ("payments", "payment_method", ("cash", "card", "wallet", "bank_transfer")),
    ("payments", "payment_status", ("paid", "refunded", "cancelled")),
]

# Lower bounds: table, column, comparison, bound.
LOWER_BOUNDS = [
    ("retail_orders", "subtotal", ">=", 0),
    ("retail_orders", "discount_amount", ">=", 0),
    ("retail_orders", "tax_amount", ">=", 0),
    ("retail_orders", "total_amount", ">=", 0),
    ("order_items", "quantity", ">", 0),
    ("order_items", "unit_price", ">=", 0),
    ("order_items", "line_total", ">=", 0),
    ("payments", "amount", ">=", 0),
]

# Tables whose currency_code must be the home currency.
CURRENCY_TABLES = ("retail_orders", "order_items", "payments")
HOME_CURRENCY = "PKR"

# Declared text widths, in characters after dropping trailing spaces.
WIDTHS = {
    "customers": [
        ("customer_id", 20),
        ("first_name", 100),
        ("last_name", 100),
        ("email", 255),
        ("phone", 50),
        ("city", 100),
        ("loyalty_tier", 20),
    ],
    "retail_orders": [
        ("order_id", 20),
        ("customer_id", 20),
        ("store_id", 20),
        ("status", 20),
        ("channel", 20),
        ("promo_id", 20),
        ("currency_code", 3),
    ],
    "order_items": [
        ("order_item_id", 30),
        ("order_id", 20),
        ("product_id", 20),
        ("currency_code", 3),
    ],
    "payments": [
        ("payment_id", 30),
        ("order_id", 20),
        ("payment_method", 30),
        ("payment_status", 20),
        ("currency_code", 3),
    ],
}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "retail_orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
}

# Column pairs where the first must not be earlier than the second.
COLUMN_ORDER = {"retail_orders": [("updated_at", "order_ts")]}

# Tables whose email column must have its first @ at position 2 or later.
EMAIL_COLUMNS = {"customers": "email"}


@dataclass(frozen=True)
class Reference:
    """A declared reference from a child column to a parent key."""

    relation: str
    child: str
    child_column: str
    parent: str
    parent_column: str
    orphan_name: str


# The three references the operational database declares.
REFERENCES = [
    Reference("orders_customer", "retail_orders", "customer_id", "customers", "customer_id", "orders_without_customer"),
    Reference("items_order", "order_items", "order_id", "retail_orders", "order_id", "items_without_order"),
    Reference("payments_order", "payments", "order_id", "retail_orders", "order_id", "payments_without_order"),
]

# References between operational tables, reference files and weather that
# nothing enforced at load time.
CROSS_SOURCE_REFERENCES = [
    Reference("orders_unknown_store", "retail_orders", "store_id", "stores", "store_id", ""),
    Reference("orders_unknown_promo", "retail_orders", "promo_id", "promotions", "promo_id", ""),
    Reference("items_unknown_product", "order_items", "product_id", "products", "product_id", ""),
    Reference("products_unknown_supplier", "products", "supplier_id", "suppliers", "supplier_id", ""),
    Reference("weather_unknown_store", "weather_fallback", "store_id", "stores", "store_id", ""),
]

# Declared grains of raw datasets.
GRAINS = [
    ("weather_fallback", ("store_id", "observed_date")),
    ("weather_responses", ("run_id", "store_id")),
    ("order_updates", ("change_lsn",)),
    ("stream_events", ("event_id",)),
]

# Weather landing.
WEATHER_API_URL = "https://archive-api.open-meteo.com/v1/archive"
WEATHER_TIMEZONE = "Asia/Karachi"
WEATHER_START = "2026-06-01"
WEATHER_END = "2026-08-31"
# Daily API fields requested, in request order.
DAILY_FIELDS = (
    "temperature_2m_mean",
    "precipitation_sum",
    "relative_humidity_2m_mean",
    "wind_speed_10m_max",
    "weather_code",
)
# Landing measure name for each daily API field.
MEASURE_NAMES = {
    "temperature_2m_mean": "temperature_c",
    "precipitation_sum": "rainfall_mm",
    "relative_humidity_2m_mean": "humidity_pct",
    "wind_speed_10m_max": "wind_speed_kmh",
    "weather_code": "weather_code",
}
API_SOURCE = "open_meteo"
FALLBACK_SOURCE = "dummy_fallback"

# Lineage values stamped on raw snapshots.
SYSTEM_DATABASE = "postgresql"
SYSTEM_FLAT_FILE = "flat_file"
SYSTEM_WEATHER_LANDING = "open_meteo_landing"
FLAT_FILE_OBJECT = "data/source/flat_files/{name}.csv"
WEATHER_LANDING_OBJECT = "data/landing/weather/weather.jsonl"
STREAM_SYSTEM = "order_event_stream"
STREAM_OBJECT = "stream_events"

# Incremental extract default high-water mark.
DEFAULT_ORDER_MARK = "2026-09-03 00:00:00"
