"""Fixed input schemas. Schema inference is not used, so dirty values cannot change a type."""

from __future__ import annotations

from collections.abc import Sequence

SALES_FIELDS = (
    "date",
    "sku",
    "channel",
    "city",
    "payment_method",
    "return_flag",
    "event_flag",
    "delivery_charges",
)
CATALOG_FIELDS = ("sku", "sku_name", "sku_price")


def text_schema(fields: Sequence[str]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{name} string" for name in fields)


_AUDIT_SCHEMA = "_loaded_at timestamp_ntz, _source_file string"

INPUT_SCHEMAS = {
    "sales_raw": f"_row_id bigint, {text_schema(SALES_FIELDS)}, {_AUDIT_SCHEMA}",
    "sku_details_raw": f"_row_id bigint, {text_schema(CATALOG_FIELDS)}, {_AUDIT_SCHEMA}",
    "sales_updates": f"update_id bigint, _row_id bigint, {text_schema(SALES_FIELDS)}, {_AUDIT_SCHEMA}",
    "sku_revisions": f"revision_id bigint, {text_schema(CATALOG_FIELDS)}, {_AUDIT_SCHEMA}",
}
