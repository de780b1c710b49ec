"""Reports over the ledger and the daily flow snapshot.

All are aggregations planned with map-side combining; the only per-group limit is the
top-five report, whose limit is the report itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import flow_direction, trim_ws, utc_instant
from ledgerflow.operators.conform import union_all
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.lookups import account_flags, institution_directory
from ledgerflow.operators.pairing import pair_legs, transfer_leg_counts as _leg_counts
from ledgerflow.plans import flows as fl
from ledgerflow.plans import ledger as lg
from ledgerflow.session import fresh_store
from ledgerflow.sources.schemas import SOURCE_SCHEMAS, WIDE_TYPES
from ledgerflow.sources.storage import stage
from ledgerflow.sources.tables import FrameSources, Sources, source_path

AS_OF = lg.DEFAULT_AS_OF


def _zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def institution(c: str | Column) -> Column:
    """Institution name for grouping: trimmed, upper-cased, blank as NULL."""
    v = F.upper(trim_ws(F.col(c) if isinstance(c, str) else c))
    return F.nullif(v, F.lit(""))


def month_of(c: str) -> Column:
    return F.trunc(F.col(c), "month")


def _snapshot(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return fl.daily_flows_snapshot(fl.FlowInputs(Sources(spark, base), as_of))


def institution_flow_matrix(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Money moved per month between institution pairs, by direction."""
    s = _snapshot(spark, base, as_of)
    return s.groupBy(
        month_of("transaction_date").alias("month"),
        institution("src_fi").alias("src_fi"),
        institution("dst_fi").alias("dst_fi"),
        "flow_direction",
    ).agg(
        F.coalesce(F.sum("transaction_amount"), _zero()).alias("amount"),
        F.sum("transaction_count").cast("bigint").alias("flows"),
    )


def daily_net_flow_by_institution(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per day and counterparty institution: money in, money out and the net."""
    s = _snapshot(spark, base, as_of)
    amount = F.col("transaction_amount")
    is_in = F.col("flow_direction") == "IN"
    out = s.groupBy("transaction_date", institution("dst_fi").alias("dst_fi")).agg(
        F.coalesce(F.sum(F.when(is_in, amount)), _zero()).alias("inflow"),
        F.coalesce(F.sum(F.when(~is_in, amount)), _zero()).alias("outflow"),
        F.sum("transaction_count").cast("bigint").alias("flows"),
    )
    return out.select(
        "transaction_date",
        "dst_fi",
        "inflow",
        "outflow",
        (F.col("inflow") + F.col("outflow")).cast("decimal(28,2)").alias("net"),
        "flows",
    )


def product_switching_flows(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Money moving out of one own product group into another, per month."""
    s = _snapshot(spark, base, as_of).where(
        (F.col("flow_direction") == "OUT")
        & F.col("src_product_group").isNotNull()
        & F.col("dst_product_group").isNotNull()
    )
    return s.groupBy(
        month_of("transaction_date").alias("month"),
        "src_portfolio",
        "src_product_group",
        "dst_portfolio",
        "dst_product_group",
    ).agg(
        (-F.sum("transaction_amount")).cast("decimal(28,2)").alias("moved"),
        F.sum("transaction_count").cast("bigint").alias("transfers"),
    )


def top_counterparty_institutions(spark: SparkSession, base: str, as_of=AS_OF, top: int = 5) -> DataFrame:
    """Each month's ``top`` counterparty institutions receiving the most outflow."""
    s = _snapshot(spark, base, as_of).where((F.col("flow_direction") == "OUT") & F.col("dst_fi").isNotNull())
    per = s.groupBy(month_of("transaction_date").alias("month"), institution("dst_fi").alias("dst_fi")).agg(
        (-F.sum("transaction_amount")).cast("decimal(28,2)").alias("outflow")
    )
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("outflow"), F.asc_nulls_first("dst_fi"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "dst_fi", "outflow")
    )


def account_monthly_activity(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per feed, account and month: money in and out, transactions, counterparties."""
    ledger = lg.unified_ledger(Sources(spark, base), as_of).where(F.col("transaction_datetime").isNotNull())
    amount = F.col("transaction_amount")
    return ledger.groupBy(
        "transaction_src",
        "src_account_number",
        F.trunc(F.to_date("transaction_datetime"), "month").alias("month"),
    ).agg(
        F.coalesce(F.sum(F.when(amount >= 0, amount)), _zero()).alias("money_in"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), _zero()).alias("money_out"),
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("dst_account_number").alias("counterparties"),
    )


def mfi_flow_share(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per day, flow of accounts whose owners hold the bank as main institution."""
    s = _snapshot(spark, base, as_of)
    flag = F.col("all_retail_mfi_flag")
    groups = {"flagged": flag == "Y", "unflagged": flag == "N", "unknown": flag.isNull()}
    aggs = []
    for name, cond in groups.items():
        aggs.append(F.sum(F.when(cond, F.col("transaction_amount"))).alias(f"{name}_amount"))
        aggs.append(F.sum(F.when(cond, F.col("transaction_count"))).cast("bigint").alias(f"{name}_count"))
    out = s.groupBy("transaction_date").agg(*aggs)
    total = sum(F.coalesce(F.col(f"{n}_count"), F.lit(0)) for n in groups)
    return out.withColumn("share", (F.col("flagged_count") / total).cast("double"))


def unmatched_lookup_report(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per feed, ledger rows that found no taxonomy, owner flag or institution."""
    src = Sources(spark, base)
    inputs = fl.FlowInputs(src, as_of)
    flag_keys = (
        account_flags(src.deposit_accounts, src.account_links, src.customer_monthly, as_of)
        .select(
            F.col("account_number").alias("_f_account"),
            F.col("product_code").alias("_f_product"),
            F.col("sub_product_code").alias("_f_sub"),
        )
        .distinct()
        .withColumn("_flag", F.lit(True))
    )
    bsbs = institution_directory(src.bsb_directory).select("bsb_number").distinct()
    rows = inputs.ledger.join(
        flag_keys,
        (F.col("src_account_number") == F.col("_f_account"))
        & (F.col("src_product_code") == F.col("_f_product"))
        & (F.col("src_sub_product_code") == F.col("_f_sub")),
        "left",
    )
    for side in ("src", "dst"):
        b = bsbs.select(F.col("bsb_number").alias(f"_{side}_bsb"), F.lit(True).alias(f"_{side}_known"))
        rows = rows.join(b, F.col(f"{side}_bsb_number") == F.col(f"_{side}_bsb"), "left")
    return rows.groupBy("transaction_src").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("src_product_group").isNull(), 1)).alias("no_product_group"),
        F.count(F.when(F.col("_flag").isNull(), 1)).alias("no_flag"),
        F.count(F.when(F.col("src_bsb_number").isNotNull() & F.col("_src_known").isNull(), 1)).alias("no_src_fi"),
        F.count(F.when(F.col("dst_bsb_number").isNotNull() & F.col("_dst_known").isNull(), 1)).alias("no_dst_fi"),
    )


def deposit_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per deposit feed: rows, distinct rows, repeated ids and ids shared with the other feed.

    Each measure comes from its own aggregation as partial rows tagged with the feed;
    one final grouping by feed adds them up.
    """
    src = Sources(spark, base)
    feeds = {"classic": src.deposits_classic, "plus": src.deposits_plus}
    ids = {k: v.select("transaction_id").distinct() for k, v in feeds.items()}
    measures = ["rows", "distinct_rows", "repeated_ids", "shared_ids"]

    def tagged(df: DataFrame, name: str, **values: Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("feed"),
            *[(values[m] if m in values else F.lit(0)).cast("bigint").alias(m) for m in measures],
        )

    parts = []
    for name, feed in feeds.items():
        other = ids["plus" if name == "classic" else "classic"]
        copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = feed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(tagged(copies, name, rows=F.col("_n"), distinct_rows=F.lit(1)))
        parts.append(tagged(per_id.where(F.col("_n") > 1), name, repeated_ids=F.lit(1)))
        parts.append(tagged(ids[name].join(other, "transaction_id", "left_semi"), name, shared_ids=F.lit(1)))
        parts.append(tagged(spark.range(1), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def raw_legs(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Closed-day legs of both deposit feeds, before any lookup (repeats kept)."""
    return lg.closed_legs(Sources(spark, base), as_of)


def transfer_leg_counts(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per payment id: legs, counterparty legs, accounts, feeds and whether it pairs."""
    return _leg_counts(raw_legs(spark, base, as_of))


def transfer_balance_check(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Pairable transfers whose two counterparty-naming legs do not net to zero."""
    legs = raw_legs(spark, base, as_of)
    pairable = _leg_counts(legs).where(F.col("pairable")).select("transaction_puid")
    named = legs.where(F.col("dst_account_number").isNotNull()).join(pairable, "transaction_puid", "left_semi")
    totals = named.groupBy("transaction_puid").agg(
        F.when(F.count(F.when(F.col("transaction_amount").isNull(), 1)) > 0, F.lit(None))
        .otherwise(F.sum("transaction_amount"))
        .cast("decimal(28,2)")
        .alias("leg_total"),
        F.min("transaction_datetime").alias("first_leg_time"),
        F.max("transaction_datetime").alias("last_leg_time"),
    )
    return totals.where(F.col("leg_total").isNull() | (F.col("leg_total") != 0))


FEED_TIME = {"deposits_classic": "transaction_datetime", "deposits_plus": "transaction_datetime",
             "term_deposit_postings": "post_date", "card_postings": "record_from"}
FEED_AMOUNT = {"deposits_classic": "transaction_amount", "deposits_plus": "transaction_amount",
               "term_deposit_postings": "amount", "card_postings": "amount_cents"}


def _feed_checks(feed: str, as_of) -> list[tuple[str, Column]]:
    checks = [
        ("null_time", F.col(FEED_TIME[feed]).isNull()),
        ("null_amount", F.col(FEED_AMOUNT[feed]).isNull()),
    ]
    if feed.startswith("deposits"):
        checks.append(("open_day", F.col("transaction_datetime") >= utc_instant(as_of)))
        t = F.col("transaction_type")
        checks.append(("unknown_type", t.isNull() | ~t.isin(WIDE_TYPES)))
    elif feed == "term_deposit_postings":
        checks.append(("unknown_type", F.col("tran_type").isNull() | ~F.col("tran_type").isin("C", "D")))
    else:
        checks.append(("unknown_type", F.col("kind").isNull() | ~F.col("kind").isin("D", "C")))
    checks.append(("repeat", F.col("occurrences") > 1))
    return checks


def _checked(src: Sources, feed: str, as_of) -> DataFrame:
    df = src.table(feed)
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _feed_checks(feed, as_of)])
    return grouped.withColumn("_failed", F.filter(failed, lambda x: x.isNotNull()))


def feed_validation(spark: SparkSession, base: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """The quarantine table: one row per distinct failing raw row and failed check.

    It is stored below ``store``, beside the checked rows of each feed, from which
    ``clean_sources`` passes the clean ones on to the ledger.
    """
    store = store or fresh_store(spark, "feed_validation")
    src = Sources(spark, base)
    failing = []
    for feed in FEED_TIME:
        checked = stage(_checked(src, feed, as_of), source_path(f"{store}/checked", feed))
        ref = F.col("transaction_id") if feed.startswith("deposits") else F.lit(None).cast("string")
        failing.append(
            checked.select(F.lit(feed).alias("feed"), ref.alias("row_ref"), F.explode("_failed").alias("check"), "occurrences")
        )
    return stage(union_all(failing), f"{store}/quarantine")


def clean_sources(spark: SparkSession, base: str, store: str) -> Sources:
    """The tables below ``base``, the four feeds cut to the rows that passed every check
    of the ``feed_validation`` stored below ``store``."""
    clean = {}
    for feed in FEED_TIME:
        checked = spark.read.parquet(source_path(f"{store}/checked", feed))
        clean[feed] = checked.where(F.size("_failed") == 0).select(*SOURCE_SCHEMAS[feed].fieldNames())
    return FrameSources(spark, base, clean)


def approx_distinct_accounts_daily(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per day and feed, the number of distinct transacting accounts, counted exactly."""
    ledger = lg.unified_ledger(Sources(spark, base), as_of).where(F.col("transaction_datetime").isNotNull())
    return ledger.groupBy(F.to_date("transaction_datetime").alias("transaction_date"), "transaction_src").agg(
        F.count_distinct("src_account_number").alias("accounts")
    )


def approx_amount_quantiles(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per feed and direction, approximate median, 90th and 99th percentile of |amount|."""
    ledger = lg.unified_ledger(Sources(spark, base), as_of).where(F.col("transaction_amount").isNotNull())
    q = F.percentile_approx(F.abs(F.col("transaction_amount")), [0.5, 0.9, 0.99], 10000)
    out = ledger.groupBy("transaction_src", flow_direction("transaction_amount").alias("flow_direction")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select(
        "transaction_src",
        "flow_direction",
        "rows",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_counterparties(spark: SparkSession, base: str, as_of=AS_OF, share: float = 0.005) -> DataFrame:
    """Counterparty accounts receiving at least ``share`` of the counterparty legs.

    Counts per counterparty are combined map-side, so even a counterparty named by a
    third of all legs costs one partial count per task; the exact counts meet the
    tolerance of an approximate answer.
    """
    legs = raw_legs(spark, base, as_of).where(F.col("dst_account_number").isNotNull())
    counts = legs.groupBy("dst_account_number").agg(F.count(F.lit(1)).alias("legs"))
    n = counts.agg(F.sum("legs")).first()[0] or 0
    return counts.where(F.col("legs") >= F.lit(share * n))


def transfer_account_components(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Clusters of accounts connected by paired internal transfers, chains of any length."""
    paired = pair_legs(lg.Lookups(Sources(spark, base)).deposit_legs(as_of), paired_only=True)
    edges = paired.select(F.col("src_account_number").alias("src"), F.col("dst_account_number").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("account_number"), "component", "size")

