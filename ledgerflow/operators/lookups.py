"""Lookups that enrich the ledger: marketing codes, cost centres, owner flags, institutions.

Each returns a lazy ``DataFrame`` keyed as documented. None of them promises a unique
key: duplicates are kept on purpose and multiply amounts when joined, which
``lookup_key_uniqueness`` reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import prior_month_end

# Ledger, product code and the account type each ledger's records stand for.
LEDGER_TYPES = [("dda", "DDA", "DDA"), ("cda", "CDA", "CDA"), ("loan", "ILS", "HL")]

# The plus platform's BSB and the institution name shown for it.
PLUS_BSB_OVERRIDE = {"016111": "Meridian Bank (Plus)"}

COST_CENTRE_KEY = ["account_number", "bsb", "acc_type", "sub_product_code", "cost_centre"]


def marketing_codes(account_view: DataFrame) -> DataFrame:
    """Distinct (account_number, marketing_code) pairs, values unchanged."""
    return account_view.select("account_number", "marketing_code").distinct()


def cost_centre_map(account_history: DataFrame) -> DataFrame:
    """Effective-dated cost centre per account, BSB, account type and sub-product.

    Records of demand (``DDA``), term (``CDA``) and loan (``ILS``, typed ``HL``) ledgers
    are kept; loan keys are cut to their last nine characters. Each key's validity is
    collapsed to one envelope from its earliest start to its latest non-NULL end, so
    gaps between versions are bridged. The aggregation combines map-side, so repeated
    records cost nothing extra in the shuffle.
    """
    keep = None
    acc_type = None
    for ledger, product, kind in LEDGER_TYPES:
        cond = (F.col("ledger") == ledger) & (F.col("product_code") == product)
        keep = cond if keep is None else keep | cond
        acc_type = F.when(cond, F.lit(kind)) if acc_type is None else acc_type.when(cond, F.lit(kind))
    key_text = F.col("account_key").cast("string")
    account = F.when(F.col("ledger") == "loan", F.right(key_text, F.lit(9))).otherwise(key_text)
    return (
        account_history.where(keep)
        .select(
            account.alias("account_number"),
            "bsb",
            acc_type.alias("acc_type"),
            "sub_product_code",
            "cost_centre",
            "valid_from",
            "valid_to",
        )
        .groupBy(*COST_CENTRE_KEY)
        .agg(
            F.min("valid_from").alias("effective_from_datetime"),
            F.max("valid_to").alias("effective_to_datetime"),
        )
    )


def _owned(deposit_accounts: DataFrame, account_links: DataFrame) -> DataFrame:
    """Deposit account rows joined to their legal owners (indicator exactly ``Y``)."""
    owners = account_links.where(F.col("legal_owner_indicator") == "Y").select(
        "account_number", "product_code", "sub_product_code", "ocv_id"
    )
    return deposit_accounts.select("account_number", "product_code", "sub_product_code", "marketing_code").join(
        owners, ["account_number", "product_code", "sub_product_code"], "inner"
    )


def _flag(total: F.Column) -> F.Column:
    return F.when(total > 0, F.lit("Y")).otherwise(F.lit("N"))


FLAG_KEY = ["account_number", "product_code", "sub_product_code", "marketing_code"]


def account_flags(
    deposit_accounts: DataFrame,
    account_links: DataFrame,
    customer_monthly: DataFrame,
    as_of: str | dt.date,
) -> DataFrame:
    """Whether any legal owner of each deposit account had the bank as main institution.

    The month-end summary used is the one dated the last day of the month before
    ``as_of``'s month. Only links whose owner indicator is exactly ``Y`` count, so
    accounts without a legal owner are absent; an owner without a summary, or with NULL
    flags, gives ``N``. The summary table is cut to one date at the scan before joining.
    """
    monthly = customer_monthly.where(F.col("summary_date") == F.lit(prior_month_end(as_of))).select(
        "ocv_id", "all_retail_mfi_flag"
    )
    return (
        _owned(deposit_accounts, account_links)
        .join(monthly, "ocv_id", "left")
        .groupBy(*FLAG_KEY)
        .agg(F.sum("all_retail_mfi_flag").alias("total_flag"))
        .select(*FLAG_KEY, _flag(F.col("total_flag")).alias("all_retail_mfi_flag"))
    )


def account_flags_of_runs(
    deposit_accounts: DataFrame, account_links: DataFrame, customer_monthly: DataFrame, dates: Sequence
) -> DataFrame:
    """``account_flags`` for several run dates at once: ``flags`` holds the flag for each of them, in their order."""
    ends = [prior_month_end(d) for d in dates]
    in_month = [F.sum(F.when(F.col("summary_date") == F.lit(end), F.col("all_retail_mfi_flag"))).alias(f"flag{i}") for i, end in enumerate(ends)]
    monthly = customer_monthly.where(F.col("summary_date").isin(ends)).groupBy("ocv_id").agg(*in_month)
    totals = [F.sum(f"flag{i}").alias(f"flag{i}") for i in range(len(ends))]
    owned = _owned(deposit_accounts, account_links).join(monthly, "ocv_id", "left").groupBy(*FLAG_KEY).agg(*totals)
    return owned.select(*FLAG_KEY, F.array(*(_flag(F.col(f"flag{i}")) for i in range(len(ends)))).alias("flags"))


def owned_account_keys(deposit_accounts: DataFrame, account_links: DataFrame) -> DataFrame:
    """The rows ``account_flags`` has for any date: distinct owned account keys."""
    return _owned(deposit_accounts, account_links).select(*FLAG_KEY).distinct()


def monthly_flag_totals(
    deposit_accounts: DataFrame, account_links: DataFrame, customer_monthly: DataFrame
) -> DataFrame:
    """Summed owner flags per owned account key and month-end summary date.

    Together with ``owned_account_keys`` this gives ``account_flags`` for every
    summary date at once: a key without a total for a date has the flag ``N`` there.
    """
    monthly = customer_monthly.select("ocv_id", "summary_date", "all_retail_mfi_flag")
    return (
        _owned(deposit_accounts, account_links)
        .join(monthly, "ocv_id", "inner")
        .groupBy(*FLAG_KEY, "summary_date")
        .agg(F.sum("all_retail_mfi_flag").alias("total_flag"))
    )


def institution_directory(bsb_directory: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Distinct BSB and institution name, with overridden names and a NULL interest rate."""
    names = F.col("fi_name")
    for bsb, name in (PLUS_BSB_OVERRIDE if overrides is None else overrides).items():
        names = F.when(F.col("bsb_number") == bsb, F.lit(name)).otherwise(names)
    return (
        bsb_directory.select("bsb_number", names.alias("fi_name"))
        .distinct()
        .withColumn("interest_rate", F.lit(None).cast("string"))
    )


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def lookup_key_uniqueness(
    account_view: DataFrame, bsb_directory: DataFrame, deposit_accounts: DataFrame, account_history: DataFrame
) -> DataFrame:
    """Lookup keys that match two or more distinct lookup rows.

    One row per lookup and key value; ``key_text`` joins the key fields with ``|`` and
    writes NULL as ''. Each lookup is reduced to distinct rows first, so exact repeats
    are not reported. Every count is a map-side-combined aggregation.
    """
    checks = [
        ("marketing_code", marketing_codes(account_view), ["account_number"]),
        ("institution", bsb_directory.select("bsb_number", "fi_name").distinct(), ["bsb_number"]),
        ("account_flag", deposit_accounts.distinct(), ["account_number", "product_code", "sub_product_code"]),
        ("cost_centre", cost_centre_map(account_history), ["account_number", "bsb", "acc_type", "sub_product_code"]),
    ]
    parts = [
        rows.groupBy(_key_text(key).alias("key_text"))
        .agg(F.count(F.lit(1)).alias("match_count"))
        .where(F.col("match_count") >= 2)
        .select(F.lit(name).alias("lookup"), "key_text", "match_count")
        for name, rows, key in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cost_centre_overlaps(cost_centres: DataFrame) -> DataFrame:
    """Pairs of envelopes of one key with different cost centres whose intervals meet.

    Intervals are closed, so touching ends overlap; rows with a NULL bound are ignored.
    The self-join is an equi-join on the four key columns, so only envelopes of one
    account key meet, and each unordered pair is emitted once (smaller centre first).
    """
    key = ["account_number", "bsb", "acc_type", "sub_product_code"]
    bounded = cost_centres.where(
        F.col("effective_from_datetime").isNotNull() & F.col("effective_to_datetime").isNotNull()
    )
    a = bounded.alias("a")
    b = bounded.alias("b")
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key] + [
        F.col("a.cost_centre") < F.col("b.cost_centre"),
        F.col("a.effective_from_datetime") <= F.col("b.effective_to_datetime"),
        F.col("b.effective_from_datetime") <= F.col("a.effective_to_datetime"),
    ]
    return a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in key],
        F.col("a.cost_centre").alias("cost_centre_a"),
        F.col("b.cost_centre").alias("cost_centre_b"),
        F.greatest("a.effective_from_datetime", "b.effective_from_datetime").alias("overlap_from"),
        F.least("a.effective_to_datetime", "b.effective_to_datetime").alias("overlap_to"),
    )
