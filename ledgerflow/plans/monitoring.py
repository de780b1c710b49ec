"""Watching deliveries and outflows day by day, on calendars in which days without rows count as zero."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_date
from ledgerflow.operators.conform import union_all
from ledgerflow.plans.ledger import DEFAULT_AS_OF
from ledgerflow.plans.reports import daily_net_flow_by_institution
from ledgerflow.session import fresh_store
from ledgerflow.sources.storage import stage
from ledgerflow.sources.tables import Sources

SHARDS = [f"{family}{i}" for family in "gp" for i in range(1, 7)]
SOURCES = ["deposits_classic", "deposits_plus", "term_deposit_postings", *(f"card_postings/{shard}" for shard in SHARDS)]


def missing_deliveries(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days on which a feed or card shard delivered no rows, or fewer than half of its median day.

    Days on which no source delivered anything are no delivery days. Rows are counted per source and day first;
    the calendar is made from these counts.
    """
    src = Sources(spark, base)
    days = {
        "deposits_classic": F.to_date("transaction_datetime"),
        "deposits_plus": F.to_date("transaction_datetime"),
        "term_deposit_postings": F.to_date(F.expr("try_to_timestamp(cast(post_date AS STRING), 'yyyyMMdd')")),
    }
    feeds = [src.table(name).select(F.lit(name).alias("source"), day.alias("day")) for name, day in days.items()]
    cards = src.card_postings.where(F.col("shard").isin(SHARDS))
    feeds.append(cards.select(F.concat(F.lit("card_postings/"), "shard").alias("source"), F.to_date("record_from").alias("day")))
    counts = union_all(feeds).where(F.col("day") < F.lit(as_date(as_of))).groupBy("source", "day").agg(F.count(F.lit(1)).alias("rows"))
    counts = stage(counts, fresh_store(spark, "delivery_counts"))
    calendar = counts.select("day").distinct().select(F.explode(F.array(*map(F.lit, SOURCES))).alias("source"), "day")
    full = calendar.join(counts, ["source", "day"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    usual = full.groupBy("source").agg(F.median("rows").alias("usual"))
    short = (F.col("rows") == 0) | (2 * F.col("rows") < F.col("usual"))
    return full.join(usual, "source").where(short).select("source", "day", "rows", "usual")


def _daily_outflow(spark: SparkSession, base: str) -> DataFrame:
    """Money that left for each institution on each day with a row."""
    flows = daily_net_flow_by_institution(spark, base).where("transaction_date is not null and dst_fi is not null")
    return flows.select("dst_fi", "transaction_date", (-F.col("outflow")).cast("decimal(28,2)").alias("amount_out"))


BASELINE_DAYS = 28


def outflow_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which more money left for an institution than the mean of the 28 days before plus three deviations.

    Days without rows count as 0, so sums over the rows there are, divided by 28, are the mean of all days. Whether
    a day is above the threshold is decided in whole cents: with S the sum and Q the sum of squares of the days
    before, 28 x - S must be positive and its square greater than 9 (28 Q - S squared).
    """
    return alerts(_daily_outflow(spark, base))


def alerts(outflow: DataFrame, days: int = BASELINE_DAYS, deviations: int = 3) -> DataFrame:
    """The days of ``outflow`` that are above their threshold."""
    day = F.unix_date("transaction_date")
    by_day = Window.partitionBy("dst_fi").orderBy(day)
    before = by_day.rangeBetween(-days, -1)
    cents = (F.col("amount_out") * 100).cast("decimal(18,0)")
    rows = outflow.withColumn("cents", cents).select(
        "dst_fi", "transaction_date", "amount_out", "cents",
        (day - F.min(day).over(Window.partitionBy("dst_fi"))).alias("age"),
        F.coalesce(F.sum("cents").over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(F.col("cents") * F.col("cents")).over(before), F.lit(0)).cast("decimal(36,0)").alias("squares"),
    )
    spread = days * F.col("squares") - F.col("total") * F.col("total")
    above = days * F.col("cents") - F.col("total")
    threshold = (F.col("total").cast("double") + deviations * F.sqrt(spread.cast("double"))) / (100 * days)
    found = rows.where((F.col("age") >= days) & (above > 0) & (above * above > deviations**2 * spread))
    return found.select("dst_fi", "transaction_date", "amount_out", threshold.alias("threshold"))


HORIZON_WEEKS = 4
#: Numbers of past weeks whose median is tried as the forecast of a weekday.
SPANS = (4, 8, 12, 26)


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def outflow_forecast(spark: SparkSession, base: str, start="2024-06-03") -> DataFrame:
    """Money expected to leave for each institution on each of the 28 days from ``start``, beside what did leave."""
    return forecasts(stage(_daily_outflow(spark, base), fresh_store(spark, "daily_outflow")), start)


def forecasts(outflow: DataFrame, start) -> DataFrame:
    """Forecasts from the days of ``outflow`` before ``start``.

    A weekday's forecast is its median over the last weeks. Over how many is chosen for each institution: the span
    that would have done best for the last four weeks, had it been applied four weeks earlier. Medians stay put when
    one large payment falls into the past weeks.
    """
    start = as_date(start)
    first = F.lit(start)
    horizon = 7 * HORIZON_WEEKS
    weeks = HORIZON_WEEKS + max(SPANS)
    past = outflow.where(F.col("transaction_date") < first)
    ago = F.date_diff(first, "transaction_date") - 1
    # Position in the week that begins with the start day, and full weeks back from it.
    recent = past.where(ago < 7 * weeks).select(
        "dst_fi", (6 - ago % 7).alias("weekday"), F.floor(ago / 7).cast("int").alias("week"), F.col("amount_out").cast("double").alias("amount")
    )
    known = recent.groupBy("dst_fi", "weekday").agg(F.map_from_entries(F.collect_list(F.struct("week", "amount"))).alias("known"))
    every = past.select("dst_fi").distinct().select("dst_fi", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    by_week = F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.coalesce(F.try_element_at("known", week), F.lit(0.0))
    )
    history = every.join(known, ["dst_fi", "weekday"], "left").select("dst_fi", "weekday", by_week.alias("amounts"))

    def missed(span: int) -> Column:
        """How far the span's forecast of four weeks ago was off since then."""
        guess = _median(F.slice("amounts", HORIZON_WEEKS + 1, span))
        return F.aggregate(F.slice("amounts", 1, HORIZON_WEEKS), F.lit(0.0), lambda total, x: total + F.abs(x - guess))

    best = F.array_min(F.array(*(F.struct(F.sum(missed(span)).alias("missed"), F.lit(span).alias("span")) for span in SPANS)))
    chosen = history.groupBy("dst_fi").agg(best["span"].alias("span"))
    expected = history.join(chosen, "dst_fi").select(
        "dst_fi", _median(F.slice("amounts", F.lit(1), F.col("span"))).alias("forecast"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1)), lambda week: F.date_add(first, F.col("weekday") + 7 * week))).alias("transaction_date"),
    )
    last = F.lit(start + dt.timedelta(days=horizon - 1))
    happened = outflow.where(F.col("transaction_date").between(first, last))
    joined = expected.join(happened, ["dst_fi", "transaction_date"], "left")
    return joined.select("dst_fi", "transaction_date", "forecast", F.coalesce("amount_out", F.lit(0)).cast("decimal(28,2)").alias("actual"))
