"""Customer dimension jobs: contact cleaning, CDC, change history and account deduplication."""

from martkit.plans.customers.changes import (
    customer_history_dimension,
    late_dimension_members,
    merge_customer_changes,
    orders_as_of_history,
)
from martkit.plans.customers.contacts import clean_contacts, flag_contacts
from martkit.plans.customers.duplicates import (
    duplicate_customer_groups,
    golden_customer_records,
    rekey_merged_orders,
    resolve_merged_accounts,
    similar_customer_pairs,
)

__all__ = [
    "clean_contacts",
    "customer_history_dimension",
    "duplicate_customer_groups",
    "flag_contacts",
    "golden_customer_records",
    "late_dimension_members",
    "merge_customer_changes",
    "orders_as_of_history",
    "rekey_merged_orders",
    "resolve_merged_accounts",
    "similar_customer_pairs",
]
