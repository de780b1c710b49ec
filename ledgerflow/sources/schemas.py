"""Declared schemas of the raw sources and the column lists of the stage outputs.

Money is ``decimal(18,2)``; sums of money are ``decimal(28,2)``. Instants are UTC
``timestamp``; validity bounds of account records are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
D = T.DateType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_DEPOSIT = _struct(
    ("transaction_id", S),
    ("transaction_datetime", TS),
    ("transaction_amount", MONEY),
    ("transfer_puid", S),
    ("payment_puid", S),
    ("bpay_puid", S),
    ("transaction_type", S),
    ("transaction_status", S),
    ("account_number", S),
    ("account_bsb", S),
    ("product_code", S),
    ("sub_product_code", S),
    ("marketing_code", S),
    ("transfer_destination_account_number", S),
    ("payment_other_entity_account_number", S),
    ("transfer_destination_account_bsb", S),
    ("payment_other_entity_account_bsb", S),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "deposits_classic": _DEPOSIT,
    "deposits_plus": _DEPOSIT,
    "term_deposit_postings": _struct(
        ("post_date", L),
        ("tran_type", S),
        ("account_number", L),
        ("bsb", S),
        ("product_code", S),
        ("sub_product_code", S),
        ("amount_sign", S),
        ("amount", MONEY),
        ("record_to", TS),
    ),
    "card_postings": _struct(
        ("shard", S),
        ("record_from", TS),
        ("kind", S),
        ("account", S),
        ("org", L),
        ("logo", L),
        ("amount_cents", L),
        ("input_source", S),
        ("posting_flag", L),
    ),
    "account_history": _struct(
        ("account_key", L),
        ("ledger", S),
        ("product_code", S),
        ("sub_product_code", S),
        ("bsb", L),
        ("cost_centre", L),
        ("valid_from", NTZ),
        ("valid_to", NTZ),
    ),
    "deposit_accounts": _struct(
        ("account_number", S),
        ("product_code", S),
        ("sub_product_code", S),
        ("marketing_code", S),
    ),
    "account_view": _struct(("account_number", S), ("marketing_code", S)),
    "account_links": _struct(
        ("account_number", S),
        ("product_code", S),
        ("sub_product_code", S),
        ("ocv_id", S),
        ("legal_owner_indicator", S),
    ),
    "customer_monthly": _struct(("ocv_id", S), ("summary_date", D), ("all_retail_mfi_flag", L)),
    "bsb_directory": _struct(("bsb_number", S), ("fi_name", S)),
    "taxonomy_seed": _struct(
        ("division_name", S),
        ("fum", S),
        ("bu", S),
        ("retail_mapping", S),
        ("commercial_mapping", S),
        ("psgl_product_code", S),
        ("deal_type", S),
        ("deal_subtype", S),
        ("profit_centre", L),
    ),
    "posting_revisions": _struct(
        ("key_hash", S),
        ("transaction_date", D),
        ("last_updated_date", D),
        ("account_number", S),
        ("transaction_amount", MONEY),
        ("transaction_status", S),
        ("description", S),
        ("channel", S),
    ),
}

# The 23 columns of one ledger row, in order: the leg's own side (src_) and its
# counterparty (dst_), which is not the direction of the money.
SIDE_FIELDS = [
    "account_number",
    "bsb_number",
    "portfolio",
    "product_group",
    "product_code",
    "sub_product_code",
    "marketing_code",
    "term",
]
LEDGER_COLUMNS = (
    [
        "transaction_datetime",
        "transaction_id",
        "transaction_puid",
        "transaction_src",
        "transaction_type",
        "transaction_status",
    ]
    + [f"src_{f}" for f in SIDE_FIELDS]
    + [f"dst_{f}" for f in SIDE_FIELDS]
    + ["transaction_amount"]
)
LEDGER_TYPES = {c: S for c in LEDGER_COLUMNS} | {"transaction_datetime": TS, "transaction_amount": MONEY}
LEDGER_SCHEMA = T.StructType([T.StructField(c, LEDGER_TYPES[c], True) for c in LEDGER_COLUMNS])

# Legs before pairing: the ledger's src_ side plus the raw counterparty.
LEG_COLUMNS = LEDGER_COLUMNS[:14] + ["dst_account_number", "dst_bsb_number", "transaction_amount"]

# Side dimensions of the daily flow rollups, in output order.
SNAPSHOT_SIDE = [
    "fi",
    "portfolio",
    "product_group",
    "product_code",
    "sub_product_code",
    "marketing_code",
    "interest_rate",
    "term",
]
LONG_SIDE = [f for f in SNAPSHOT_SIDE if f not in ("portfolio", "product_group")]

# Transaction types of the wide rollup, each with its own count and amount column.
WIDE_TYPES = [
    "DIRECT_DEBIT",
    "BPAY",
    "SALARY",
    "TRANSFER",
    "PAYMENT",
    "BSB_ACC_NUM",
    "CARD",
    "FEE",
    "PAYID",
    "INTEREST",
    "PAYTO",
    "DEPOSIT_WITHDRAWAL",
]
