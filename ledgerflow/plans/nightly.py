"""One nightly run: ledger, snapshot, change log, both merged rollups and all marts.

The ledger is built once per run and staged, so the three rollups read it from storage
rather than recomputing the feeds, lookups and pairing three times. Every run-dependent
value comes from ``as_of`` and ``run_time``; nothing reads the clock.

The first nights of an empty store are worked out together: one ledger tells the runs that
have each row, and its sums fill every table as the nights one by one would leave it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_date
from ledgerflow.operators import lookups as lk
from ledgerflow.operators.pairing import RUNS
from ledgerflow.operators.taxonomy import product_taxonomy
from ledgerflow.plans import flows as fl
from ledgerflow.plans import history as hi
from ledgerflow.plans import ledger as lg
from ledgerflow.plans import marts as mt
from ledgerflow.session import fresh_store
from ledgerflow.sources import storage
from ledgerflow.sources.schemas import LEDGER_SCHEMA
from ledgerflow.sources.tables import Sources


def run_nightly(spark: SparkSession, base: str, store: str, as_of, run_time=None) -> DataFrame:
    """Run one night at ``as_of`` against the stored tables below ``store``.

    Replaces the snapshot table, extends the change log, upserts the long and wide
    tables, publishes stage lookups and marts as temporary views and returns the current
    flows. Repeating a run with the same ``run_time`` changes nothing.
    """
    run_time = run_time or hi.run_time_for(as_of)
    inputs = fl.FlowInputs(Sources(spark, base), as_of)
    _publish_lookups(inputs)
    mt.publish_view(inputs.store_ledger(f"{store}/unified_ledger"), "unified_ledger")
    snapshot = fl.stored_snapshot(inputs, f"{store}/daily_flows_snapshot")
    hi.change_log_run(spark, snapshot, f"{store}/flow_change_log", run_time)
    long_table = hi.merge_run(spark, fl.daily_flows_long_run(inputs), f"{store}/flows_long", run_time)
    wide_table = hi.merge_run(spark, fl.daily_flows_wide_run(inputs), f"{store}/flows_wide", run_time)
    return _publish_marts(snapshot, hi.read_log(spark, f"{store}/flow_change_log"), long_table, wide_table)


def run_first_nights(spark: SparkSession, base: str, store: str, dates: Sequence) -> DataFrame:
    """Fill the empty ``store`` as ``run_nightly`` at each of the ascending ``dates`` would, in one pass over the feeds.

    The log comes last: if a run stops before its end, the nights can be repeated one by one.
    """
    src = Sources(spark, base)
    _publish_lookups(fl.FlowInputs(src, dates[-1]))
    last = len(dates) - 1
    ledgers = storage.stage(lg.ledger_of_runs(src, dates), fresh_store(spark, "ledger_of_runs"))
    newest = ledgers.where(F.col(RUNS).bitwiseAND(F.lit(2**last)) > 0).select(*LEDGER_SCHEMA.fieldNames())
    mt.publish_view(storage.stage(newest, f"{store}/unified_ledger"), "unified_ledger")
    sums = storage.stage(fl.all_sums_of_runs(src, dates, ledgers), fresh_store(spark, "sums_of_runs"))
    rows = fl.snapshot_of_run(sums, last)
    storage.write_snapshot(rows, f"{store}/daily_flows_snapshot", dealt=True)
    snapshot = storage.read_table(spark, f"{store}/daily_flows_snapshot", rows.schema)
    long_table = hi.start_merged(sums, f"{store}/flows_long", dates)
    wide_table = hi.start_merged_wide(sums, f"{store}/flows_wide", dates)
    hi.start_log(sums, f"{store}/flow_change_log", dates)
    return _publish_marts(snapshot, hi.read_log(spark, f"{store}/flow_change_log"), long_table, wide_table)


def _publish_lookups(inputs: fl.FlowInputs) -> None:
    src = inputs.src
    mt.publish_view(lk.marketing_codes(src.account_view), "marketing_code_lookup")
    mt.publish_view(inputs.lookups.cost_centres, "cost_centre_map")
    mt.publish_view(product_taxonomy(src.taxonomy_seed), "product_taxonomy")
    mt.publish_view(inputs.flags(), "account_mfi_flags")
    mt.publish_view(inputs.directory, "institution_directory")


def _publish_marts(snapshot: DataFrame, log: DataFrame, long_table: DataFrame, wide_table: DataFrame) -> DataFrame:
    """Publish the snapshot and all marts as views; returns the current flows."""
    mt.publish_view(snapshot, "daily_flows_snapshot")
    mt.publish_view(mt.initial_flows(log), "initial_flows")
    mt.publish_view(mt.flow_history(log), "flow_history")
    mt.publish_view(mt.current_flows_long(long_table), "current_flows_long")
    mt.publish_view(mt.initial_flows_long(long_table), "initial_flows_long")
    mt.publish_view(mt.current_flows_wide(wide_table), "current_flows_wide")
    mt.publish_view(mt.initial_flows_wide(wide_table), "initial_flows_wide")
    return mt.publish_view(mt.current_flows(log), "current_flows")


def nightly_refresh(spark: SparkSession, base: str, store: str | None = None, dates=hi.RUN_DATES) -> DataFrame:
    """Nightly runs at each date from empty storage; returns the last run's current flows."""
    store = store or fresh_store(spark, "nightly_refresh")
    days = [as_date(d) for d in dates]
    stored = any(storage.exists(spark, f"{store}/{name}") for name in ("flow_change_log_runs", "flows_long", "flows_wide"))
    if days and days == sorted(set(days)) and not stored:
        return run_first_nights(spark, base, store, dates)
    out = None
    for as_of in dates:
        out = run_nightly(spark, base, store, as_of)
    return out
