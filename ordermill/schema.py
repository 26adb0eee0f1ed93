"""Field definitions for the export format and their storage types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Export format fields, grouped by how they are processed.
MONEY_FIELDS = (
    "total_price",
    "subtotal_price",
    "total_tax",
    "total_discounts",
    "total_line_items_price",
)
TIME_FIELDS = ("processed_at", "created_at", "updated_at", "closed_at", "cancelled_at")
PROFILE_FIELDS = {
    "customer_locale": "string",
    "buyer_accepts_marketing": "boolean",
    "contact_email": "string",
    "phone": "string",
}
PLAIN_FIELDS = {
    "user_id": "bigint",
    "email": "string",
    "number": "bigint",
    "order_number": "bigint",
    "checkout_id": "bigint",
    "confirmed": "boolean",
    "financial_status": "string",
    "fulfillment_status": "string",
    "referring_site": "string",
}
LINE_FIELDS = {
    "id": "bigint",
    "variant_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
}

# Raw order schema, excluding line items. Amounts and timestamps are still strings.
RAW_ORDER_FIELDS = {
    "id": "bigint",
    **PLAIN_FIELDS,
    **dict.fromkeys(MONEY_FIELDS + TIME_FIELDS, "string"),
    **PROFILE_FIELDS,
    "note": "string",
}
REQUIRED_FIELDS = ("id", "processed_at", "total_price")


def quote_name(name: str) -> str:
    """Quote a column or view name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names. Matching is case-insensitive, as in Spark."""
    unique_names: dict[str, str] = {}
    for original_name in names:
        name, suffix = original_name, 1
        while name.lower() in unique_names:
            suffix += 1
            name = f"{original_name}_{suffix}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quote_name(name)} {sql_type}" for name, sql_type in columns.items()
    )
