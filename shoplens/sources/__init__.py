"""Readers of the raw exports, table sinks and synthetic data generators."""

from shoplens.sources.raw import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS_SCHEMA,
    PURCHASES_SCHEMA,
    read_customer_updates,
    read_customers,
    read_purchases,
)

__all__ = [
    "CUSTOMERS_SCHEMA",
    "CUSTOMER_UPDATES_SCHEMA",
    "PURCHASES_SCHEMA",
    "read_customers",
    "read_customer_updates",
    "read_purchases",
]
