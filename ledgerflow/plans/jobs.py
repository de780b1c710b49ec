"""Named jobs over a data folder: each takes ``(spark, base)`` plus optional parameters
and returns a lazy ``DataFrame``.

Jobs that keep tables across runs (change log, merged rollups) write them below
``store``; when no store is given, a fresh folder below the session's shared checkpoint
folder is used, so every call starts from empty storage.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import lookups as lk
from ledgerflow.operators.taxonomy import product_taxonomy as _taxonomy, sort_taxonomy
from ledgerflow.plans import flows as fl
from ledgerflow.plans import history as hi
from ledgerflow.plans import ledger as lg
from ledgerflow.plans import marts as mt
from ledgerflow.session import fresh_store
from ledgerflow.sources.storage import stage
from ledgerflow.sources.tables import Sources, card_shard_union as _card_shard_union, source_path

AS_OF = lg.DEFAULT_AS_OF


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or fresh_store(spark, name)


# Stage lookups -----------------------------------------------------------------------


def marketing_code_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct account to marketing code pairs used to complete plus transactions."""
    return lk.marketing_codes(Sources(spark, base).account_view)


def cost_centre_map(spark: SparkSession, base: str) -> DataFrame:
    """Effective-dated cost centre envelopes across demand, term and loan ledgers."""
    return lk.cost_centre_map(Sources(spark, base).account_history)


def account_mfi_flags(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per deposit account, whether any legal owner had the bank as main institution."""
    src = Sources(spark, base)
    return lk.account_flags(src.deposit_accounts, src.account_links, src.customer_monthly, as_of)


def institution_directory(spark: SparkSession, base: str) -> DataFrame:
    """Distinct BSB to institution name, the plus BSB's name overridden."""
    return lk.institution_directory(Sources(spark, base).bsb_directory)


def product_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    """Category, portfolio and product group per product, sub-product and cost centre, in display order."""
    return sort_taxonomy(_taxonomy(Sources(spark, base).taxonomy_seed))


def lookup_key_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Lookup keys matching two or more lookup rows (they multiply amounts)."""
    src = Sources(spark, base)
    return lk.lookup_key_uniqueness(src.account_view, src.bsb_directory, src.deposit_accounts, src.account_history)


def cost_centre_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of one account key with different cost centres that overlap in time."""
    return lk.cost_centre_overlaps(cost_centre_map(spark, base))


# Feeds and ledger --------------------------------------------------------------------


def enriched_deposit_legs(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Both deposit feeds as legs with portfolio and product group, before pairing."""
    return lg.enriched_deposit_legs(Sources(spark, base), as_of)


def deposit_transactions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Deposit legs in the ledger shape, transfer legs carrying their other leg."""
    return lg.deposit_transactions(Sources(spark, base), as_of)


def strict_leg_pairing(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Deposit pairing that joins only the two counterparty-naming legs."""
    return lg.deposit_transactions(Sources(spark, base), as_of, strict=True)


def term_deposit_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Current term-deposit postings in the ledger shape."""
    return lg.term_deposit_transactions(Sources(spark, base))


def card_transactions(spark: SparkSession, base: str, card_group: str = lg.DEFAULT_CARD_GROUP) -> DataFrame:
    """Posted card debits and credits in the ledger shape."""
    return lg.card_transactions(Sources(spark, base), card_group)


def card_transactions_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Card transactions labelled with the seed's card product group ('Consumer Cards')."""
    return card_transactions(spark, base, "Consumer Cards").select(
        "transaction_datetime",
        "transaction_src",
        "transaction_type",
        "src_account_number",
        "src_portfolio",
        "src_product_group",
        "src_product_code",
        "src_sub_product_code",
        "transaction_amount",
    )


def card_shard_union(spark: SparkSession, base: str) -> DataFrame:
    """Card posting shards stacked after a schema check of every shard."""
    return _card_shard_union(spark, [source_path(base, "card_postings")])


def unified_ledger(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One 23-column ledger of deposit, term-deposit and card transactions."""
    return lg.unified_ledger(Sources(spark, base), as_of)


# Rollups -----------------------------------------------------------------------------


def daily_flows_snapshot(spark: SparkSession, base: str, as_of=AS_OF, store: str | None = None) -> DataFrame:
    """Fingerprinted daily flows by institution, product, type and owner flag, stored by business day."""
    path = f"{_store(spark, store, 'daily_flows_snapshot')}/daily_flows_snapshot"
    return fl.stored_snapshot(fl.FlowInputs(Sources(spark, base), as_of), path)


def row_fingerprint(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Key and value texts of each daily flow group with their SHA-256 hashes."""
    return fl.row_fingerprint(fl.daily_flows_snapshot(fl.FlowInputs(Sources(spark, base), as_of)))


def flows_by_transaction_month_flag(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Daily flows whose owner flag follows each transaction's own prior month."""
    return fl.flows_by_transaction_month_flag(fl.FlowInputs(Sources(spark, base), as_of))


def snapshot_ledger_reconciliation(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per day and feed, ledger totals against totals after the snapshot's lookups."""
    inputs = fl.FlowInputs(Sources(spark, base), as_of)
    inputs.store_ledger(fresh_store(spark, "reconciled_ledger"))
    key = [F.to_date("transaction_datetime").alias("transaction_date"), "transaction_src"]
    ledger = inputs.ledger.groupBy(*key).agg(
        F.count(F.lit(1)).alias("ledger_count"), F.sum("transaction_amount").alias("ledger_amount")
    )
    joined = fl.snapshot_rows(inputs).groupBy(*key).agg(
        F.count(F.lit(1)).alias("snapshot_count"), F.sum("transaction_amount").alias("snapshot_amount")
    )
    j = ledger.alias("l").join(
        joined.alias("s"),
        F.col("l.transaction_date").eqNullSafe(F.col("s.transaction_date"))
        & (F.col("l.transaction_src") == F.col("s.transaction_src")),
        "left",
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return j.select(
        F.col("l.transaction_date").alias("transaction_date"),
        F.col("l.transaction_src").alias("transaction_src"),
        "ledger_count",
        F.coalesce("ledger_amount", zero).alias("ledger_amount"),
        F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
        F.coalesce("snapshot_amount", zero).alias("snapshot_amount"),
        (F.coalesce("snapshot_count", F.lit(0)) - F.col("ledger_count")).cast("bigint").alias("count_gap"),
        (F.coalesce("snapshot_amount", zero) - F.coalesce("ledger_amount", zero)).cast("decimal(28,2)").alias("amount_gap"),
    )


# Change log and its marts ------------------------------------------------------------


def _change_log(spark: SparkSession, base: str, store: str | None, name: str, window=None) -> DataFrame:
    path = f"{_store(spark, store, name)}/flow_change_log"
    return hi.build_change_log(spark, base, path, hi.RUN_DATES, last_window=window)


def flow_change_log(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Append-only log of daily flow versions over the three monthly runs."""
    return _change_log(spark, base, store, "flow_change_log")


def change_log_date_window(
    spark: SparkSession, base: str, store: str | None = None, window=("2024-06-01", "2024-06-30")
) -> DataFrame:
    """The change log with its last run limited to a window of business days."""
    return _change_log(spark, base, store, "change_log_date_window", window)


def change_log_compaction(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The change log over the three monthly runs, compacted, summed up by business day."""
    path = f"{_store(spark, store, 'change_log_compaction')}/flow_change_log"
    hi.build_change_log(spark, base, path, hi.RUN_DATES)
    hi.compact_log(spark, path)
    return hi.log_by_day(spark, path)


def current_flows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Live version of every daily flow group."""
    return mt.current_flows(_change_log(spark, base, store, "current_flows"))


def initial_flows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Each group as first reported, leaving out groups ever withdrawn."""
    return mt.initial_flows(_change_log(spark, base, store, "initial_flows"))


def initial_flows_after_last_delete(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Each group's first value since its last withdrawal."""
    return mt.initial_flows_after_last_delete(_change_log(spark, base, store, "initial_flows_after_last_delete"))


def flow_history(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Type-2 history of every daily flow version."""
    return mt.flow_history(_change_log(spark, base, store, "flow_history"))


def flows_known_at(
    spark: SparkSession, base: str, store: str | None = None, known_at="2024-06-15T00:00:00+00:00"
) -> DataFrame:
    """The daily flows as reported at ``known_at``."""
    return mt.flows_known_at(_change_log(spark, base, store, "flows_known_at"), known_at)


def last_delete_times(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Latest withdrawal time of every daily flow key ever deleted."""
    from ledgerflow.operators.versioning import last_delete_times as _last

    return _last(_change_log(spark, base, store, "last_delete_times"))


def restatement_report(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """First-reported against current figure per daily flow key."""
    return mt.restatement_report(_change_log(spark, base, store, "restatement_report"))


def restatement_by_day(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Per business day, keys restated, withdrawn or reported late."""
    return mt.restatement_by_day(restatement_report(spark, base, store))


def snapshot_diff(spark: SparkSession, base: str, old_as_of="2024-06-01", new_as_of=AS_OF) -> DataFrame:
    """Classify each daily flow key between two successive snapshots."""
    return mt.diff_of_runs(fl.daily_flows_snapshots(Sources(spark, base), [old_as_of, new_as_of]))


def restatement_causes(spark: SparkSession, base: str, old_as_of="2024-06-01", new_as_of=AS_OF) -> DataFrame:
    """Why daily flows differ between two snapshots: transactions, counterparties or owner flags."""
    return mt.causes_of_runs(fl.daily_flows_snapshots(Sources(spark, base), [old_as_of, new_as_of]))


# Merged rollups and their marts ------------------------------------------------------


def _merged(spark: SparkSession, base: str, store: str | None, name: str, generation: str, keep_first: bool = False) -> DataFrame:
    path = f"{_store(spark, store, name)}/flows_{generation}"
    return hi.build_merged(spark, base, path, generation, hi.RUN_DATES, keep_first)


def daily_flows_long(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Long daily rollup merged over the three monthly runs (second generation)."""
    return _merged(spark, base, store, "daily_flows_long", "long")


def daily_flows_wide(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Wide daily rollup merged over the three monthly runs (first generation)."""
    return _merged(spark, base, store, "daily_flows_wide", "wide")


def flows_long_first_seen(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Long rollup merged so that matched rows keep their first insert time."""
    return _merged(spark, base, store, "flows_long_first_seen", "long", keep_first=True)


def current_flows_long(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Most recently written second-generation row per key."""
    return mt.current_flows_long(daily_flows_long(spark, base, store))


def initial_flows_long(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Earliest-stamped second-generation row per key."""
    return mt.initial_flows_long(daily_flows_long(spark, base, store))


def current_flows_wide(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Most recently written first-generation row per key."""
    return mt.current_flows_wide(daily_flows_wide(spark, base, store))


def initial_flows_wide(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Earliest-stamped first-generation row per key."""
    return mt.initial_flows_wide(daily_flows_wide(spark, base, store))


def long_snapshot_reconciliation(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Second- against third-generation current view per day and direction."""
    root = _store(spark, store, "long_snapshot_reconciliation")

    @cache
    def sums() -> DataFrame:
        return stage(fl.sums_of_runs(Sources(spark, base), hi.RUN_DATES), fresh_store(spark, "sums_of_runs"))

    long_table = hi.build_merged(spark, base, f"{root}/flows_long", "long", hi.RUN_DATES, sums=sums)
    log = hi.build_change_log(spark, base, f"{root}/flow_change_log", hi.RUN_DATES, sums=sums)
    return mt.long_snapshot_reconciliation(mt.current_flows_long(long_table), mt.current_flows(log))
