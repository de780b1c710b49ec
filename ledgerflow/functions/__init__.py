"""Column expressions shared by the operators. All are built-in Spark expressions."""

from ledgerflow.functions.columns import (
    blank_to_null,
    card_amount,
    decimal_text,
    flow_direction,
    prior_month_end,
    signed_amount,
    trim_ws,
    utc_instant,
)

__all__ = [
    "blank_to_null",
    "card_amount",
    "decimal_text",
    "flow_direction",
    "prior_month_end",
    "signed_amount",
    "trim_ws",
    "utc_instant",
]
