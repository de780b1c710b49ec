"""What customers do with their money, and whether the bank is their main institution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_date, bare_account, other_bank
from ledgerflow.plans.ledger import DEFAULT_AS_OF, closed_legs
from ledgerflow.sources.tables import Sources

KINDS = ["own", "bank", "outside"]


def account_owners(links: DataFrame) -> DataFrame:
    """The legal owners of each account as one row with an array, so that joins repeat no row."""
    legal = links.where((F.col("legal_owner_indicator") == "Y") & F.col("ocv_id").isNotNull())
    return legal.groupBy(bare_account("account_number").alias("account")).agg(F.collect_set("ocv_id").alias("owners"))


def customer_monthly_flows(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer and month, money in and out of their accounts: between own accounts, to and from other
    customers of the bank, and to and from outside.

    A joint account's rows count in full for each owner. Legs are added up by account and counterparty before
    any join, and each side then meets one row with all its owners: whether both belong to one customer is a
    look into an array, not a join of owners with owners.
    """
    src = Sources(spark, base)
    amount = F.col("transaction_amount")
    zero = F.lit(0).cast("decimal(28,2)")
    inside = F.when(~other_bank("dst_bsb_number"), bare_account("dst_account_number"))
    sums = closed_legs(src, as_of).groupBy(
        bare_account("src_account_number").alias("account"),
        inside.alias("other"),
        F.trunc(F.to_date("transaction_datetime"), "month").alias("month"),
    ).agg(
        F.sum(F.when(amount >= 0, amount)).alias("in"),
        F.sum(F.when(amount < 0, amount)).alias("out"),
        F.count(F.lit(1)).alias("transactions"),
    )
    owners = account_owners(src.account_links)
    owned = sums.join(owners, "account")
    # Rows without a counterparty get a key of their own that no account has, which spreads them over the tasks.
    owned = owned.withColumn("other", F.coalesce("other", F.concat(F.lit("no counterparty of "), "account")))
    both = owned.join(owners.toDF("other", "other_owners"), "other", "left")
    rows = both.select("month", "other_owners", "in", "out", "transactions", F.explode("owners").alias("ocv_id"))
    kind = (
        F.when(F.col("other_owners").isNull(), F.lit("outside"))
        .when(F.array_contains("other_owners", F.col("ocv_id")), F.lit("own"))
        .otherwise(F.lit("bank"))
    )
    return rows.withColumn("kind", kind).groupBy("ocv_id", "month").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == kind_name, F.col(way))), zero).cast("decimal(28,2)").alias(f"{kind_name}_{way}")
            for kind_name in KINDS
            for way in ("in", "out")
        ],
        F.sum("transactions").alias("transactions"),
    )


def _month_flags(monthly: DataFrame) -> DataFrame:
    """Per customer and month with a month-end row: ``main``, 1 or 0, or NULL if the flag is."""
    at_end = monthly.where(F.col("summary_date") == F.last_day("summary_date"))
    return at_end.groupBy("ocv_id", F.trunc("summary_date", "month").alias("month")).agg(
        F.max((F.col("all_retail_mfi_flag") > 0).cast("long")).alias("main")
    )


def main_institution_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per month, customers who gained, lost or kept the bank as main institution, and their outside money.

    A month is compared with the calendar month before it; a customer without a row for that one is ``first``.
    """
    by_month = Window.partitionBy("ocv_id").orderBy("month")
    main = F.coalesce("main", F.lit(0)) > 0
    flags = _month_flags(Sources(spark, base).customer_monthly).select("ocv_id", "month", main.alias("main"))
    earlier = F.lag(F.struct("month", "main")).over(by_month)
    flags = flags.withColumn("earlier", earlier)
    follows = F.col("earlier.month") == F.add_months("month", -1)
    was = F.col("earlier.main")
    change = (
        F.when(follows.isNull() | ~follows, F.lit("first"))
        .when(F.col("main") & was, F.lit("kept"))
        .when(F.col("main"), F.lit("gained"))
        .when(was, F.lit("lost"))
        .otherwise(F.lit("none"))
    )
    flows = customer_monthly_flows(spark, base).select("ocv_id", "month", "outside_in", "outside_out", F.lit(True).alias("active"))
    zero = F.lit(0).cast("decimal(28,2)")
    joined = flags.select("ocv_id", "month", change.alias("change")).join(flows, ["ocv_id", "month"], "left")
    return joined.groupBy("month", "change").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("active").alias("active"),
        F.coalesce(F.sum("outside_in"), zero).cast("decimal(28,2)").alias("outside_in"),
        F.coalesce(F.sum("outside_out"), zero).cast("decimal(28,2)").alias("outside_out"),
    )


#: How many customers the share of main months weighs as much as, where few were seen in the same state.
PRIOR = 5


def main_institution_forecast(spark: SparkSession, base: str, month="2024-06-01") -> DataFrame:
    """Per customer, the chance that the bank is their main institution in ``month``.

    A customer's state is the latest flag and the share of known months in which the bank was main, in tenths.
    The chance is how often customers in that state had the bank as main institution in their next known month,
    over all earlier months. Nothing from ``month`` on is used.
    """
    start = F.lit(as_date(month))
    flags = _month_flags(Sources(spark, base).customer_monthly).where("main is not null")
    before = Window.partitionBy("ocv_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def state(rows: DataFrame) -> DataFrame:
        # One main month and one other are added, so that a short history is no certainty.
        share = (F.col("mains") + 1) / (F.col("months") + 2)
        return rows.withColumns({"share": share, "tenth": F.round(share * 10).cast("int")})

    earlier = flags.where(F.col("month") < start)
    seen = earlier.select(
        "main",
        F.last("main").over(before).alias("previous"), F.sum("main").over(before).alias("mains"), F.count("main").over(before).alias("months"),
    )
    rates = state(seen.where("months > 0")).groupBy("previous", "tenth").agg(F.sum("main").alias("hits"), F.count("main").alias("cases"))
    now = earlier.groupBy("ocv_id").agg(
        F.max_by("main", "month").alias("previous"), F.sum("main").alias("mains"), F.count("main").alias("months")
    )
    actual = flags.where(F.col("month") == start).select("ocv_id", F.col("main").alias("actual"))
    known = state(now).join(rates, ["previous", "tenth"], "left").join(actual, "ocv_id", "left")
    hits, cases = F.coalesce("hits", F.lit(0)), F.coalesce("cases", F.lit(0))
    return known.select("ocv_id", "previous", ((hits + PRIOR * F.col("share")) / (cases + PRIOR)).alias("probability"), "actual")
