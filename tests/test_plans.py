"""Plan checks: built-in expressions only, no product joins, filters and columns pruned at the scan."""

from collections import Counter

import pytest

from ledgerflow.plans import flows, jobs
from ledgerflow.sources.tables import Sources

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["row_fingerprint", "deposit_transactions", "strict_leg_pairing", "unified_ledger", "account_monthly_activity"],
)
def test_no_python_or_product_joins(spark, small, name):
    from ledgerflow.plans import reports

    module = jobs if hasattr(jobs, name) else reports
    plan = physical(getattr(module, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_account_monthly_activity_plan(spark, small):
    from ledgerflow.plans import reports

    plan = physical(reports.account_monthly_activity(spark, small))
    for op in FORBIDDEN:
        assert op not in plan


def test_current_term_deposits_filter_reaches_scan(spark, small):
    plan = physical(jobs.term_deposit_transactions(spark, small))
    scan = [line for line in plan.splitlines() if "term_deposit_postings" in line][0]
    assert "PushedFilters: [IsNotNull(record_to), EqualTo(record_to" in scan


def test_lookup_scans_read_only_needed_columns(spark, small):
    plan = physical(jobs.institution_directory(spark, small))
    scan = [line for line in plan.splitlines() if "bsb_directory" in line][0]
    assert "ReadSchema: struct<bsb_number:string,fi_name:string>" in scan
    plan = physical(flows.daily_flows_snapshot(flows.FlowInputs(Sources(spark, small))))
    monthly = [line for line in plan.splitlines() if "customer_monthly" in line][0]
    assert "summary_date" in monthly and "EqualTo(summary_date" in monthly


def test_each_deposit_feed_is_enriched_once(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched = physical(jobs.enriched_deposit_legs(spark, small))
        paired = physical(jobs.deposit_transactions(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for feed in ("deposits_classic", "deposits_plus"):
        scans = [line for line in enriched.splitlines() if "FileScan" in line and f"{feed}.parquet" in line]
        assert len(scans) == 1 and feed not in paired
    # Legs without a payment id are a branch of their own, without a join.
    assert "isnull(transaction_puid" in paired


def test_change_log_windows_partition_by_day_and_key(spark):
    import datetime as dt

    from ledgerflow.operators.versioning import live_version

    log = spark.createDataFrame(
        [("k", "h", 0, None, dt.date(2024, 1, 1))],
        "row_key string, hash_diff string, _deleted_flg bigint, _insert_time timestamp, transaction_date date",
    )
    plan = physical(live_version(log))
    assert "hashpartitioning(transaction_date" in plan
    # Top-1 per key runs partially before the shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["snapshot_diff", "restatement_causes"])
def test_two_snapshots_share_one_pass_over_the_ledger(spark, small, name):
    plan = physical(getattr(jobs, name)(spark, small))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "customer_monthly.parquet" in line]) == 1


def test_snapshots_of_several_runs_equal_each_alone(spark, small):
    dates = ["2024-07-01", "2024-05-01", "2024-06-01"]
    together = [tuple(row) for row in flows.daily_flows_snapshots(Sources(spark, small), dates).collect()]
    for i, as_of in enumerate(dates):
        alone = flows.daily_flows_snapshot(flows.FlowInputs(Sources(spark, small), as_of)).collect()
        assert Counter(row[1:] for row in together if row[0] == i) == Counter(map(tuple, alone))


def test_marts_move_hashes_in_half_their_room(spark):
    from ledgerflow.plans import history, marts

    log = spark.createDataFrame([], history.log_schema())
    for mart in (marts.current_flows, marts.initial_flows, marts.initial_flows_after_last_delete, marts.flow_history, marts.flows_known_at):
        plan = physical(mart(log))
        assert "unhex(row_key" in plan and plan.count("Exchange hashpartitioning") == 1
