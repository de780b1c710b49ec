"""How long money stays in deposit accounts, first in, first out.

Arrivals and departures of an account are laid end to end: the n-th unit to leave is the n-th that arrived,
apart from what left beyond the balance that is known, which came from earlier. So how much of an arrival had
left by some moment follows from running totals at that moment, without matching arrivals to departures.

Running totals are made per account and day first, then carried over from day to day, so a busy account is
as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.ledger import DEFAULT_AS_OF
from ledgerflow.plans.suspects import HOUR, deposit_moves
from ledgerflow.session import fresh_store
from ledgerflow.sources.storage import stage

DAY = 24 * HOUR
PERIODS = (7, 30, 90)
MONEY = "decimal(28,2)"


def money_dwell_times(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per month of arrival and product: money that arrived, left within 7, 30 and 90 days, and is still held."""
    return dwell_times(stage(deposit_moves(spark, base, as_of), fresh_store(spark, "deposit_moves")))


def dwell_times(moves: DataFrame) -> DataFrame:
    """``money_dwell_times`` of the given moves."""
    zero = F.lit(0).cast(MONEY)
    arrivals = moves.where("amount > 0")
    #: Kinds in the order in which they count at equal times: arrivals, departures, questions about an arrival.
    rows = moves.where("amount != 0").select(
        "account", "at", F.when(F.col("amount") > 0, 0).otherwise(1).alias("kind"), "transaction_id", "transaction_src",
        F.greatest("amount", zero).cast(MONEY).alias("came"), F.greatest(-F.col("amount"), zero).cast(MONEY).alias("went"),
        F.col("at").alias("since"), "sub_product_code", F.lit(0).alias("days"),
    )
    for days in PERIODS:
        rows = rows.unionByName(
            arrivals.select(
                "account", (F.col("at") + days * DAY).alias("at"), F.lit(2).alias("kind"), "transaction_id", "transaction_src",
                zero.alias("came"), zero.alias("went"), F.col("at").alias("since"), "sub_product_code", F.lit(days).alias("days"),
            )
        )
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))
    in_day = Window.partitionBy("account", "day").orderBy("at", "kind", "transaction_id", "transaction_src", "days")
    in_day = in_day.rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str, window: Window) -> Column:
        return F.sum(column).over(window).cast(MONEY)

    rows = rows.withColumns({"in_day": total("came", in_day), "out_day": total("went", in_day)})
    rows = rows.withColumn("beyond_day", F.max(F.col("out_day") - F.col("in_day")).over(in_day).cast(MONEY))
    by_day = rows.groupBy("account", "day").agg(*(F.max(c).alias(c) for c in ("in_day", "out_day", "beyond_day")))
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.withColumns({f"{way}_before": F.coalesce(total(f"{way}_day", earlier), zero) for way in ("in", "out")})
    # The most by which departures have exceeded arrivals so far is what came from an earlier balance.
    beyond = F.col("out_before") - F.col("in_before") + F.col("beyond_day")
    by_day = by_day.withColumn("beyond", beyond.cast(MONEY))
    whole = Window.partitionBy("account")
    by_day = by_day.select(
        "account", "day", "in_before", "out_before",
        F.greatest(F.coalesce(F.max("beyond").over(earlier), zero), zero).alias("beyond_before"),
        (total("out_day", whole) - F.greatest(F.max("beyond").over(whole), zero)).alias("left_in_all"),
    )
    placed = rows.join(by_day, ["account", "day"])
    excess = F.greatest(F.col("beyond_before"), F.col("out_before") - F.col("in_before") + F.col("beyond_day"))
    placed = placed.where("kind != 1").select(
        "account", "since", "transaction_id", "transaction_src", "sub_product_code", "days", "came", "left_in_all",
        # Where the arrival stands in the line of all arrivals, and how much of the line had left.
        (F.col("in_before") + F.col("in_day") - F.col("came")).alias("start"),
        (F.col("out_before") + F.col("out_day") - excess).alias("left"),
    )
    arrival = placed.groupBy("account", "since", "transaction_id", "transaction_src", "sub_product_code").agg(
        F.sum("came").alias("amount"),
        *(F.max(F.when(F.col("days") == 0, F.col(c))).alias(c) for c in ("start", "left_in_all")),
        *(F.max(F.when(F.col("days") == days, F.col("left"))).alias(f"by_{days}") for days in PERIODS),
    )

    def gone(left: str) -> Column:
        return F.greatest(F.least(F.col(left) - F.col("start"), F.col("amount")), zero)

    month = F.trunc(F.to_date(F.timestamp_micros("since")), "month")
    return arrival.groupBy(month.alias("month"), "sub_product_code").agg(
        F.sum("amount").cast(MONEY).alias("arrived"),
        *(F.sum(gone(f"by_{days}")).cast(MONEY).alias(f"left_{days}") for days in PERIODS),
        F.sum(F.col("amount") - gone("left_in_all")).cast(MONEY).alias("held"),
    )
