"""Accounts that money only passes through, and where it went: screens for moving stolen funds.

Both read the deposit feeds as delivered; a transaction that a feed delivers twice counts once, and accounts
are the same with and without leading zeros. No step keeps a busy account in one task, as its rows are
dealt by time too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import bare_account, other_bank
from ledgerflow.operators.periods import over_period
from ledgerflow.plans.ledger import DEFAULT_AS_OF, closed_legs
from ledgerflow.session import fresh_store
from ledgerflow.sources.storage import stage
from ledgerflow.sources.tables import Sources

HOUR = 3_600_000_000


def deposit_moves(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Each transaction of the deposit feeds once, with its account, time in microseconds and amount."""
    legs = closed_legs(Sources(spark, base), as_of)
    return legs.dropDuplicates(["transaction_src", "transaction_id"]).select(
        "transaction_src",
        "transaction_id",
        bare_account("src_account_number").alias("account"),
        F.unix_micros("transaction_datetime").alias("at"),
        F.col("transaction_amount").alias("amount"),
        bare_account("dst_account_number").alias("receiver"),
        F.col("dst_bsb_number").alias("receiver_bsb"),
        F.col("src_sub_product_code").alias("sub_product_code"),
    )


def _passed_through(moves: DataFrame, minimum, share) -> DataFrame:
    """The incoming rows of at least ``minimum``, with ``passed``: whether about as much left within a day."""
    incoming = moves.where(F.col("amount") >= F.lit(Decimal(str(minimum)))).select(
        "account", "at", "amount", "transaction_src", "transaction_id"
    )
    outgoing = moves.where("amount < 0").select("account", "at", (-F.col("amount")).alias("left"))
    rows = over_period(incoming, outgoing, "account", 24 * HOUR, "left")
    passed = (F.col("left") >= F.col("amount") * F.lit(Decimal(str(share)))) & (F.col("left") <= F.col("amount"))
    return rows.withColumn("passed", F.coalesce(passed, F.lit(False)))


def pass_through_accounts(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, minimum="100.00", share="0.9"
) -> DataFrame:
    """Accounts with money that left within 24 hours of arriving, nearly all of it and no more.

    ``minimum`` is the least amount looked at, ``share`` the least part of it that must leave.
    """
    rows = _passed_through(deposit_moves(spark, base, as_of), minimum, share)
    passed, at = F.col("passed"), F.timestamp_micros("at")
    totals = rows.groupBy(F.col("account").alias("account_number")).agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count(F.when(passed, 1)).alias("passes"),
        F.sum(F.when(passed, F.col("amount"))).cast("decimal(28,2)").alias("passed_amount"),
        F.min(F.when(passed, at)).alias("first_pass"),
        F.max(F.when(passed, at)).alias("last_pass"),
    )
    return totals.where("passes > 0")


def suspect_money_trace(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, minimum="100.00", share="0.9", hours: int = 168
) -> DataFrame:
    """Every account and other bank that money passed through may have reached, payment by payment.

    A payment is suspect if its account received suspect money of at least its size in the ``hours`` before.
    Each step looks at the payments not suspect yet, of accounts that the step before reached, and asks for the
    largest suspect arrival of the period; it ends when no payment is added. What a step finds is stored.
    """
    store = fresh_store(spark, "suspect_money_trace")
    moves = stage(deposit_moves(spark, base, as_of), f"{store}/moves")
    first = _passed_through(moves, minimum, share).where("passed")
    arrivals = stage(first.select("account", "at", F.col("amount").alias("size")), f"{store}/arrivals")
    payments = moves.where("amount < 0 and receiver is not null").select(
        "transaction_src", "transaction_id", "account", "at", (-F.col("amount")).alias("paid"), "receiver",
        F.when(other_bank("receiver_bsb"), F.col("receiver_bsb")).alias("outside"),
    )
    number = 0

    def traced() -> DataFrame:
        return spark.read.schema(found.schema).parquet(*(f"{store}/step-{i + 1}" for i in range(number)))

    while True:
        reached = arrivals.select("account").distinct()
        left = payments.join(reached, "account", "left_semi")
        if number:
            left = left.join(traced().select("transaction_src", "transaction_id"), ["transaction_src", "transaction_id"], "left_anti")
        # The period before a payment is the one after its start.
        asked = left.withColumn("at", F.col("at") - hours * HOUR)
        suspect = over_period(asked, arrivals, "account", hours * HOUR, "size", F.max).where("size >= paid")
        number += 1
        suspect = suspect.withColumn("at", F.col("at") + hours * HOUR).withColumn("step", F.lit(number).cast("long"))
        found = stage(suspect, f"{store}/step-{number}")
        arrivals = found.where("outside is null").select(F.col("receiver").alias("account"), "at", F.col("paid").alias("size"))
        if found.isEmpty():
            break
    return traced().groupBy(F.col("receiver").alias("account_number"), F.col("outside").alias("bsb")).agg(
        F.min("step").alias("steps"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("paid").cast("decimal(28,2)").alias("amount"),
        F.timestamp_micros(F.min("at")).alias("first_time"),
        F.timestamp_micros(F.max("at")).alias("last_time"),
    )
