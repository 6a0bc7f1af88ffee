"""Data model migration: parse packed fields, normalize wide tables and reconcile the results."""

from martkit.plans.migration.addresses import (
    build_address_dimension,
    build_shipping_fact,
)
from martkit.plans.migration.order_lines import reconcile_order_lines
from martkit.plans.migration.packed_fields import (
    split_promo_codes,
    unpack_shipping_fields,
)
from martkit.plans.migration.rates import rate_corrections
from martkit.plans.migration.shipping_model import migrate_model, migration_catch_up
from martkit.plans.migration.status_history import (
    latest_order_status,
    reconcile_order_status,
)

__all__ = [
    "build_address_dimension",
    "build_shipping_fact",
    "latest_order_status",
    "migrate_model",
    "migration_catch_up",
    "rate_corrections",
    "reconcile_order_lines",
    "reconcile_order_status",
    "split_promo_codes",
    "unpack_shipping_fields",
]
