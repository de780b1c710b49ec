import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import incremental as inc
from ledgerflow.plans import revisions as rv
from ledgerflow.sources import storage
from tests.helpers import source_frame

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def rev(key, day, updated, amount="1.00", status="POSTED"):
    return {"key_hash": key, "transaction_date": day, "last_updated_date": updated, "account_number": "A",
            "transaction_amount": Decimal(amount), "transaction_status": status}


def test_overwrite_days_keeps_untouched_days(spark, tmp_path):
    path = str(tmp_path / "t")
    storage.write_snapshot(source_frame(spark, "posting_revisions", [rev("a", D1, D1), rev("b", D2, D2)]), path)
    storage.overwrite_days(source_frame(spark, "posting_revisions", [rev("c", D2, D3)]), path)
    got = sorted((r.key_hash, r.transaction_date) for r in storage.read_table(spark, path).collect())
    assert got == [("a", D1), ("c", D2)]


def test_merge_upsert_moves_keys_between_days(spark, tmp_path):
    path = str(tmp_path / "m")
    storage.write_snapshot(source_frame(spark, "posting_revisions", [rev("a", D1, D1), rev("b", D2, D2), rev("c", D3, D3)]), path)
    storage.merge_upsert(spark, source_frame(spark, "posting_revisions", [rev("a", D2, D3, "5.00"), rev("d", D2, D3)]), path, ["key_hash"])
    got = sorted((r.key_hash, r.transaction_date, str(r.transaction_amount)) for r in storage.read_table(spark, path).collect())
    assert got == [("a", D2, "5.00"), ("b", D2, "1.00"), ("c", D3, "1.00"), ("d", D2, "1.00")]


def test_merge_upsert_clears_the_rows_without_a_day(spark, tmp_path):
    """The only row without a day gets one: it must not stay behind as well."""
    path = str(tmp_path / "n")
    storage.write_snapshot(source_frame(spark, "posting_revisions", [rev("a", None, D1), rev("b", D2, D2)]), path)
    storage.merge_upsert(spark, source_frame(spark, "posting_revisions", [rev("a", D1, D3)]), path, ["key_hash"])
    got = sorted((r.key_hash, r.transaction_date) for r in storage.read_table(spark, path).collect())
    assert got == [("a", D1), ("b", D2)]


def test_schema_sync_adds_drops_and_widens(spark, tmp_path):
    path = str(tmp_path / "s")
    old = source_frame(spark, "posting_revisions", [rev("a", D1, D1, "12.34")]).drop("channel").withColumn(
        "transaction_amount", F.col("transaction_amount").cast("decimal(12,2)")).withColumn("legacy", F.lit("x"))
    storage.write_snapshot(old, path)
    new = source_frame(spark, "posting_revisions", [rev("b", D2, D2) | {"channel": "web"}])
    out = rv.load_with_schema_sync(spark, new, path)
    assert out.columns == new.columns
    assert dict(out.dtypes)["transaction_amount"] == "decimal(18,2)"
    got = sorted((r.key_hash, str(r.transaction_amount), r.channel) for r in out.collect())
    assert got == [("a", "12.34", None), ("b", "1.00", "web")]


def test_incremental_load_reloads_touched_days_and_restarts(spark, tmp_path):
    first = [rev("a", D1, D1), rev("b", D2, D2), rev("c", D3, D2)]
    later = first + [rev("a", D1, D3, "2.00"), rev("c", D1, D3, "3.00"), rev("b", D2, D2, "9.00")]
    target = str(tmp_path / "target")
    rv.incremental_load(spark, source_frame(spark, "posting_revisions", first), target, "2024-01-02 02:00:00")
    src = source_frame(spark, "posting_revisions", later)
    mark, days = rv.plan_run(spark, src, target, "2024-01-04 02:00:00")
    assert mark == D2 and days == [D1, D2, D3]
    content = rv.stage_run(spark, src, target, "2024-01-04 02:00:00", days)
    storage.overwrite_days(content.where(F.col("transaction_date") == D1), target)
    out = rv.incremental_load(spark, src, target, "2024-01-04 02:00:00")
    got = sorted((r.key_hash, r.transaction_date, str(r.transaction_amount)) for r in out.collect())
    # c moved to D1; its old row on D3 is rewritten away because D3 is reloaded too.
    # b ties on its update date: the source row wins, so either source copy is right.
    assert [g for g in got if g[0] != "b"] == [("a", D1, "2.00"), ("c", D1, "3.00")]
    assert [g[0] for g in got].count("b") == 1


def test_revision_reports(spark):
    rows = source_frame(spark, "posting_revisions", [rev("a", D1, D1), rev("a", D1, D1), rev("a", D2, D3), rev("b", D1, dt.date(2024, 3, 1))])
    moves = inc.revision_key_moves(rows).collect()
    assert [(r.key_hash, r.day_count, r.revisions) for r in moves] == [("a", 2, 2)]
    assert [(r.key_hash, r.copies) for r in inc.revision_repeat_report(rows).collect()] == [("a", 2)]
    late = {r.transaction_date: (r.rows, r.same_day, r.within_week, r.later, r.max_lag_days)
            for r in inc.late_revision_report(rows).collect()}
    assert late == {D1: (3, 2, 0, 1, 60), D2: (1, 0, 1, 0, 1)}


def test_incremental_load_redoes_a_half_written_staging(spark, tmp_path):
    first, stamp = [rev("a", D1, D1), rev("b", D2, D2)], "2024-01-04 02:00:00"
    src = source_frame(spark, "posting_revisions", first + [rev("a", D1, D3, "2.00"), rev("d", D2, D3)])
    results = []
    for name in ("clean", "stopped"):
        target = str(tmp_path / name)
        rv.incremental_load(spark, source_frame(spark, "posting_revisions", first), target, "2024-01-02 02:00:00")
        if name == "stopped":
            # What a stop while staging leaves: the folder, without content or marker.
            _, days = rv.plan_run(spark, src, target, stamp)
            rv.stage_run(spark, src, target, stamp, days)
            for path in (tmp_path / "stopped_runs").rglob("content/*"):
                path.unlink()
        out = rv.incremental_load(spark, src, target, stamp)
        results.append(sorted((r.key_hash, str(r.transaction_amount)) for r in out.collect()))
    assert results[0] == results[1] == [("a", "2.00"), ("b", "1.00"), ("d", "1.00")]


def test_merged_rows_keep_one_row_per_source_row(spark):
    target = spark.createDataFrame([("k", 1), ("k", 2)], "key string, seen int")
    source = spark.createDataFrame([("k", 9), ("k", 9), (None, 9)], "key string, seen int")
    assert sorted((r.key or "", r.seen) for r in storage.merged_rows(target, source, ["key"], ["seen"]).collect()) == [("", 9), ("k", 1), ("k", 1)]
