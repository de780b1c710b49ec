import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.versioning import change_set, change_sets, last_delete_times, live_version, merged_versions, run_versions, with_live
from ledgerflow.plans import flows, jobs
from ledgerflow.plans import history as hi
from ledgerflow.plans import marts as mt
from ledgerflow.plans.flows import SNAPSHOT_DIMS, WIDE_DIMS, WIDE_MEASURES
from ledgerflow.sources import storage

DAY = dt.date(2024, 1, 5)
RUNS = [dt.datetime(2024, 2, d, 6, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 4, 5)]
# Amount of each key in the snapshots of runs t1..t5; None means absent.
SCENARIO = {
    "steady": [10, 10, 10, 10, 10],
    "restated": [10, 20, 20, 20, 20],
    "reverted": [10, 20, 10, 10, 10],
    "deleted": [10, 10, None, None, None],
    "recreated": [10, None, None, 30, 30],
    "late": [None, None, None, 40, 40],
}
SCHEMA = T.StructType(
    [T.StructField("row_key", T.StringType()), T.StructField("hash_diff", T.StringType())]
    + [T.StructField(c, T.DateType() if c == "transaction_date" else T.StringType()) for c in SNAPSHOT_DIMS]
    + [T.StructField("transaction_amount", T.DecimalType(28, 2)), T.StructField("transaction_count", T.LongType())]
)


def snapshot(spark, run):
    rows = []
    for key, amounts in SCENARIO.items():
        a = amounts[run]
        if a is None:
            continue
        dims = {c: None for c in SNAPSHOT_DIMS} | {"transaction_date": DAY, "flow_direction": "IN", "src_fi": key}
        rows.append((key, f"h{a}", *[dims[c] for c in SNAPSHOT_DIMS], Decimal(a), 1))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def log_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("log") / "flow_change_log")
    for run, at in enumerate(RUNS):
        hi.change_log_run(spark, snapshot(spark, run), path, at)
        if run == 3:
            after_t4 = hi.read_log(spark, path).count()
    assert hi.read_log(spark, path).count() == after_t4
    return path


def amounts(df, key_col="src_fi"):
    return {r[key_col]: int(r.transaction_amount) for r in df.collect()}


def test_log_has_twelve_rows_and_tombstones(spark, log_path):
    log = hi.read_log(spark, log_path)
    assert log.count() == 12
    dead = {(r.row_key, r._insert_time.day) for r in log.where(F.col("_deleted_flg") == 1).collect()}
    assert dead == {("deleted", 3), ("recreated", 2)}


def test_current_and_initial_views(spark, log_path):
    log = hi.read_log(spark, log_path)
    assert amounts(mt.current_flows(log)) == {"steady": 10, "restated": 20, "reverted": 10, "recreated": 30, "late": 40}
    assert amounts(mt.initial_flows(log)) == {"steady": 10, "restated": 10, "reverted": 10, "late": 40}
    assert amounts(mt.initial_flows_after_last_delete(log)) == {
        "steady": 10, "restated": 10, "reverted": 10, "recreated": 30, "late": 40}


def test_history_intervals_chain_without_gaps(spark, log_path):
    h = mt.flow_history(hi.read_log(spark, log_path)).where(F.col("_id") == "restated").orderBy("_eff_from").collect()
    assert [int(r.transaction_amount) for r in h] == [10, 20]
    assert h[0]._eff_to == h[1]._eff_from - dt.timedelta(microseconds=1)
    assert h[1]._eff_to is None


def test_known_at_and_restatements(spark, log_path):
    log = hi.read_log(spark, log_path)
    at_t2 = mt.flows_known_at(log, "2024-02-02T12:00:00+00:00")
    assert {r._id: int(r.transaction_amount) for r in at_t2.collect()} == {
        "steady": 10, "restated": 20, "reverted": 20, "deleted": 10}
    status = {r.row_key: r.status for r in mt.restatement_report(log).collect()}
    assert status == {"steady": "unchanged", "restated": "restated", "reverted": "unchanged",
                      "deleted": "withdrawn", "recreated": "restated", "late": "late"}


def test_rerun_with_same_time_is_idempotent(spark, log_path, tmp_path):
    path = str(tmp_path / "log")
    for run, at in enumerate(RUNS[:3]):
        hi.change_log_run(spark, snapshot(spark, run), path, at)
    before = sorted(map(tuple, hi.read_log(spark, path).collect()), key=repr)
    hi.change_log_run(spark, snapshot(spark, 2), path, RUNS[2])
    assert sorted(map(tuple, hi.read_log(spark, path).collect()), key=repr) == before
    with pytest.raises(hi.RunOrderError):
        hi.change_log_run(spark, snapshot(spark, 1), path, RUNS[1])


def test_half_written_run_stays_unseen_and_files_stay_as_they_are(spark, tmp_path):
    path = tmp_path / "log"
    for run, at in enumerate(RUNS[:2]):
        hi.change_log_run(spark, snapshot(spark, run), str(path), at)
    before = sorted(map(tuple, hi.read_log(spark, str(path)).collect()), key=repr)
    files = {f: f.stat().st_mtime_ns for f in path.rglob("*.parquet")}
    # A run that stopped before it was entered left some of its rows.
    rows = change_set(None, snapshot(spark, 2)).withColumn("_insert_time", F.lit(RUNS[2]))
    hi.append_attempt(rows.limit(2), str(path))
    assert sorted(map(tuple, hi.read_log(spark, str(path)).collect()), key=repr) == before
    hi.change_log_run(spark, snapshot(spark, 2), str(path), RUNS[2])
    hi.change_log_run(spark, snapshot(spark, 2), str(path), RUNS[2])
    third = [r for r in hi.read_log(spark, str(path)).collect() if r._insert_time.day == 3]
    assert {(r.row_key, r._deleted_flg) for r in third} == {("reverted", 0), ("deleted", 1)} and len(third) == 2
    assert all(f.stat().st_mtime_ns == t for f, t in files.items())


def test_merge_keeps_vanished_keys_and_restamps(spark, tmp_path):
    path = str(tmp_path / "long")
    for run, at in enumerate(RUNS):
        hi.merge_run(spark, snapshot(spark, run), path, at)
    table = storage.read_table(spark, path)
    assert amounts(mt.current_flows_long(table.withColumn("src_fi", F.col("row_key")))) == {
        "steady": 10, "restated": 20, "reverted": 10, "deleted": 10, "recreated": 30, "late": 40}
    assert amounts(mt.initial_flows_long(table.withColumn("src_fi", F.col("row_key")))) == {
        "steady": 10, "restated": 10, "reverted": 20, "deleted": 10, "recreated": 10, "late": 40}


def test_null_keys_of_an_unchanged_snapshot_append_nothing(spark):
    schema = "transaction_date date, row_key string, hash_diff string"
    rows = spark.createDataFrame([(None, None, "h"), (dt.date(2024, 1, 1), "k", "h")], schema)
    assert change_set(rows, rows).count() == 0
    gone = change_set(rows, rows.where("row_key is not null")).collect()
    assert [(r.row_key, r._deleted_flg) for r in gone] == [(None, 1)]


def test_restatements_take_their_first_cause(spark):
    schema = ", ".join(f"{c} {'date' if c == 'transaction_date' else 'string'}" for c in SNAPSHOT_DIMS)
    schema += ", transaction_amount decimal(28,2), transaction_count bigint"

    def snapshot(*rows):
        """Rows of source, destination, owner flag, amount and count, all on one day."""
        known = [
            {"transaction_date": dt.date(2024, 4, 10), "flow_direction": "OUT", "src_fi": src, "dst_fi": dst, "all_retail_mfi_flag": flag,
             "transaction_amount": None if amount is None else Decimal(amount), "transaction_count": count}
            for src, dst, flag, amount, count in rows
        ]
        return spark.createDataFrame([tuple(row.get(c) for c in [*SNAPSHOT_DIMS, "transaction_amount", "transaction_count"]) for row in known], schema)

    old = snapshot(
        ("same", "x", "Y", 5, 1), ("more", "x", "Y", 5, 1), ("gone", "x", "Y", 7, 1), ("moved", None, "Y", 2, 1), ("moved", "x", "Y", 3, 1),
        ("flag", "x", "Y", 4, 2), ("flag", "y", "N", 1, 1), ("unpriced", "x", "Y", None, 1), (None, "x", "Y", 1, 1), ("both", None, "Y", 1, 1),
    )
    new = snapshot(
        ("same", "x", "Y", 5, 1), ("more", "x", "Y", 5, 1), ("more", "x", "N", 0, 1), ("new", "x", "Y", 9, 1), ("moved", "x", "Y", 5, 2),
        ("flag", "x", "N", 4, 2), ("flag", "y", "N", 1, 1), ("unpriced", "x", "Y", 0, 1), (None, "x", "Y", 1, 1), ("both", "x", "N", 1, 1),
    )
    got = {r.cause: (r.flows, r.old_amount, r.new_amount) for r in mt.restatement_causes(old, new).collect()}
    assert got == {
        "transactions": (4, Decimal("12.00"), Decimal("14.00")), "counterparty": (2, Decimal("6.00"), Decimal("6.00")),
        "owner_flag": (1, Decimal("5.00"), Decimal("5.00")),
    }
    assert mt.restatement_causes(old, old).count() == 0


def log_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_compaction_changes_no_figure_and_no_later_run(spark, log_path, tmp_path):
    plain, compacted = str(tmp_path / "plain"), str(tmp_path / "compacted")
    for path in (plain, compacted):
        for run, at in enumerate(RUNS[:3]):
            hi.change_log_run(spark, snapshot(spark, run), path, at)
    log, live = log_rows(hi.read_log(spark, plain)), log_rows(hi.read_live(spark, plain))
    assert live == log_rows(live_version(hi.read_log(spark, plain)))
    # A compaction that stopped before its end is entered nowhere.
    hi.storage.append_rows(hi.read_log(spark, compacted).withColumn("attempt", F.lit(hi.COMPACTED)), f"{compacted}_compacted-x", within=["attempt"])
    for _ in range(2):
        hi.compact_log(spark, compacted)
        assert (log_rows(hi.read_log(spark, compacted)), log_rows(hi.read_live(spark, compacted))) == (log, live)
    files = hi.read_log(spark, compacted).inputFiles()
    assert len(files) == 1 and "_compacted-" in files[0]
    assert all("_live/" in f for f in hi.read_live(spark, compacted).inputFiles())
    # The third run repeated, then two more runs.
    for run in (2, 3, 4):
        for path in (plain, compacted):
            hi.change_log_run(spark, snapshot(spark, run), path, RUNS[run])
        assert log_rows(hi.read_log(spark, compacted)) == log_rows(hi.read_log(spark, plain))
        assert log_rows(hi.read_live(spark, compacted)) == log_rows(live_version(hi.read_log(spark, plain)))
    assert log_rows(hi.read_log(spark, compacted)) == log_rows(hi.read_log(spark, log_path))
    assert [tuple(r) for r in hi.log_by_day(spark, compacted).collect()] == [(DAY, 12, 2, 5, Decimal("110.00"))]


def test_runs_compare_with_stored_live_rows_not_with_the_log(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    hi.change_log_run(spark, snapshot(spark, 0), path, RUNS[0])
    monkeypatch.setattr(hi, "_attempts", None)
    hi.change_log_run(spark, snapshot(spark, 1), path, RUNS[1])
    monkeypatch.undo()
    assert hi.read_log(spark, path).count() == 8


def test_merges_read_the_days_of_the_new_rows_only(spark, tmp_path):
    path = str(tmp_path / "merged")
    rows = snapshot(spark, 0)
    other = rows.withColumn("transaction_date", F.lit(DAY + dt.timedelta(days=1))).withColumn("row_key", F.concat("row_key", F.lit("2")))
    hi.merge_run(spark, rows.unionByName(other), path, RUNS[0])
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "merged").rglob("*.parquet")}
    merged = hi.merge_run(spark, snapshot(spark, 1), path, RUNS[1])
    assert merged.columns == [*SCHEMA.fieldNames(), "_insert_time", "_update_time"]
    kept = [f for f, at in before.items() if f.exists() and f.stat().st_mtime_ns == at]
    assert kept and all("2024-01-06" in str(f) for f in kept)
    assert merged.count() == 5 + 7


def test_marts_over_empty_feeds_are_empty(spark, tmp_path):
    from helpers import write_sources

    from ledgerflow.plans import jobs

    base = write_sources(spark, str(tmp_path / "tables"), {})
    for job in (jobs.current_flows, jobs.initial_flows, jobs.flow_history, jobs.change_log_compaction, jobs.current_flows_wide, jobs.initial_flows_long):
        assert job(spark, base).count() == 0


def test_withdrawals_by_key(spark, log_path):
    rows = last_delete_times(hi.read_log(spark, log_path)).selectExpr("row_key", "unix_seconds(last_deleted_time)", "deletions")
    assert {tuple(r) for r in rows.collect()} == {("deleted", int(RUNS[2].timestamp()), 1), ("recreated", int(RUNS[1].timestamp()), 1)}


def test_wide_marts_show_the_newest_and_the_first_row_of_a_key(spark):
    def row(key, value, hour, total, src):
        known = {"row_key": key, "hash_diff": value, "transaction_date": DAY, "flow_direction": "IN", "src_fi": src, "total_amount": total}
        return known | {"_insert_time": RUNS[0] + dt.timedelta(hours=hour)}

    columns = {c: "string" for c in ["row_key", "hash_diff", *WIDE_DIMS]} | {c: "int" for c in WIDE_MEASURES}
    columns |= {"transaction_date": "date", "_insert_time": "timestamp"}
    # Two values of one key at one time: the greater hash is newest, the smaller one first.
    rows = [row("a", "h1", 0, 1, "x"), row("a", "h3", 2, 3, "x"), row("a", "h2", 2, 2, "x"), row("b", "h1", 1, 7, None), row("b", "h0", 1, 8, None)]
    table = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} {t}" for c, t in columns.items()))
    for mart, want in ((mt.current_flows_wide, {("x", 3), ("N/A", 7)}), (mt.initial_flows_wide, {("x", 1), ("N/A", 8)})):
        view = mt.publish_view(mart(table), "wide_mart")
        assert view.columns == [*WIDE_DIMS, *WIDE_MEASURES]
        assert {(r.src_fi, r.total_amount) for r in spark.table("wide_mart").collect()} == want


# What three runs report of each row: keys shared by several rows, a key and hashes that are NULL, rows that go and return.
REPORTS = [
    ("steady", "a", ["h1", "h1", "h1"]), ("shared", "a", ["h1", "h1", "h3"]), ("shared", "b", ["h2", "h2", None]), ("gone", "a", ["h1", None, None]),
    ("back", "a", ["h1", None, "h1"]), ("late", "a", [None, None, "h1"]), ("reverted", "a", ["h1", "h2", "h1"]), ("moved", "a", ["h1", None, None]),
    ("moved", "b", [None, "h1", "h2"]), (None, "a", ["h1", "h1", None]), (None, "b", ["h2", "h3", "h3"]), ("unpriced", "a", ["null", "null", "h1"]),
]


def reported_by_runs(spark):
    """The rows of all runs as ``change_sets`` takes them, and each run's own."""
    value = "struct<hash_diff: string, n: int>"
    known = [(1, DAY, key, dim, [h and (None if h == "null" else h, i) for i, h in enumerate(hashes)]) for key, dim, hashes in REPORTS]
    together = spark.createDataFrame(known, f"part int, transaction_date date, row_key string, dim string, reported array<{value}>")
    schema = "transaction_date date, row_key string, dim string, hash_diff string, n int"
    return together, [spark.createDataFrame([(*r[1:4], *r[4][i]) for r in known if r[4][i]], schema) for i in range(3)]


@pytest.mark.parametrize("windowed", [False, True])
def test_runs_worked_out_together_append_what_each_would(spark, windowed):
    together, runs = reported_by_runs(spark)
    outside = F.lit(False) if windowed else None
    want, log = [], None
    for i, run in enumerate(runs[: 2 if windowed else 3]):
        changes = change_set(None if log is None else live_version(log), run).withColumn("_insert_time", F.lit(RUNS[i]))
        want += [(i, r.row_key, r.dim, r.hash_diff, r.n, r._deleted_flg) for r in changes.collect()]
        log = changes if log is None else log.unionByName(changes)
    got = change_sets(together, 3, [None, None, outside]).select("run", "row_key", "dim", "hash_diff", "n", "_deleted_flg")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("windowed", [False, True])
def test_a_run_finds_its_changes_and_the_live_rows_in_one_pass(spark, windowed):
    log = None
    for i, run in enumerate(reported_by_runs(spark)[1]):
        outside = F.lit(False) if windowed and i == 2 else None
        rows = run_versions(log, run, F.lit(RUNS[i]), outside)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "unhex(row_key" in plan
        changes = change_set(None if log is None else live_version(log), run).withColumn("_insert_time", F.lit(RUNS[i]))
        changes = changes.where(F.lit(outside is None)).localCheckpoint()
        log = changes if log is None else log.unionByName(changes).localCheckpoint()
        assert log_rows(rows.where("changed").select(*changes.columns)) == log_rows(changes)
        assert log_rows(rows.where("live").select(*changes.columns)) == log_rows(live_version(log))


def test_long_table_and_log_share_one_pass_over_the_ledger(spark, small, monkeypatch):
    passes = []
    of_runs = flows.rows_of_runs
    monkeypatch.setattr(flows, "rows_of_runs", lambda *args: passes.append(1) or of_runs(*args))
    got = log_rows(jobs.long_snapshot_reconciliation(spark, small))
    assert len(passes) == 1
    apart = mt.long_snapshot_reconciliation(jobs.current_flows_long(spark, small), jobs.current_flows(spark, small))
    assert got and got == log_rows(apart)


def test_compaction_moves_the_log_once(spark, log_path):
    plan = with_live(hi.read_log(spark, log_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "unhex(row_key" in plan


def test_merging_runs_together_keeps_the_last_row_of_each_value(spark):
    rows = merged_versions(reported_by_runs(spark)[0]).where("row_key in ('shared', 'reverted', 'unpriced')")
    got = {(r.row_key, r.dim, r.hash_diff, r.n, r.first_run, r.last_run) for r in rows.collect()}
    assert got == {
        ("shared", "a", "h1", 1, 0, 1), ("shared", "a", "h3", 2, 2, 2), ("shared", "b", "h2", 1, 0, 1),
        ("reverted", "a", "h1", 2, 0, 2), ("reverted", "a", "h2", 1, 1, 1), ("unpriced", "a", None, 1, 0, 1), ("unpriced", "a", "h1", 2, 2, 2),
    }


def test_a_new_log_and_a_new_long_table_take_one_pass(spark, small, tmp_path, monkeypatch):
    for run in ("change_log_run", "merge_run"):
        monkeypatch.setattr(hi, run, None)
    log = hi.build_change_log(spark, small, str(tmp_path / "log"))
    assert {r[0] for r in log.select(F.date_format("_insert_time", "yyyy-MM-dd")).distinct().collect()} == set(hi.RUN_DATES)
    monkeypatch.undo()
    # The last run once more, against live rows that are found in the log.
    before = log_rows(log)
    inputs = hi.FlowInputs(hi.Sources(spark, small), hi.RUN_DATES[-1])
    hi.change_log_run(spark, hi.daily_flows_snapshot(inputs), str(tmp_path / "log"), hi.run_time_for(hi.RUN_DATES[-1]))
    assert log_rows(hi.read_log(spark, str(tmp_path / "log"))) == before
    monkeypatch.setattr(hi, "merge_run", None)
    assert hi.build_merged(spark, small, str(tmp_path / "long"), "long").count() > 0
