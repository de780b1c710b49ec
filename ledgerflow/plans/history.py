"""Runs over stored tables: the change log (third generation) and the merged long and
wide rollups (second and first generations).

A run is identified by its ``run_time``. Each attempt at a change-log run appends its rows
to partitions of its own below their business day, stores the rows that are live after it
as a table of their own, and is entered in a small table of runs beside the log once both are
written. Readers see the newest entered attempt of each run, so a run shows in full or not at
all, a repeated run takes the place of the earlier attempt, and no stored file is ever
rewritten. A run compares its snapshot with the live rows that the run before it stored, so a
night doesn't read the log.

Compaction copies the log into a folder of its own with few files a day. It is entered like an
attempt, after which readers and later runs use the new folder and nothing reads the old one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import as_date, as_instant, utc_instant
from ledgerflow.operators.versioning import CHANGED, DELETED, LIVE, TIME, change_sets, live_version, merged_runs, merged_versions, run_versions, with_live
from ledgerflow.plans.flows import (
    LONG_DIMS,
    LONG_KEY,
    LONG_MEASURES,
    SNAPSHOT_DIMS,
    SNAPSHOT_KEY,
    WIDE_DIMS,
    WIDE_MEASURES,
    FlowInputs,
    daily_flows_long_run,
    daily_flows_snapshot,
    daily_flows_wide_run,
    flows_of_runs,
    sums_of_runs,
    wide_flows_of_runs,
)
from ledgerflow.sources import storage
from ledgerflow.sources.schemas import LONG_SIDE
from ledgerflow.sources.tables import Sources

RUN_DATES = ["2024-05-01", "2024-06-01", "2024-07-01"]
RUN_HOUR = 6
ATTEMPT = "attempt"
#: The attempt under which a compacted log holds the rows of all runs up to its own.
COMPACTED = "compacted"
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("log", T.StringType()),
        T.StructField("live", T.StringType()),
    ]
)


def log_schema() -> T.StructType:
    """Columns of the change log: those of the snapshot, the tombstone flag and the run's time."""
    types = {"transaction_date": T.DateType(), "transaction_amount": T.DecimalType(28, 2), "transaction_count": T.LongType()}
    columns = ["row_key", "hash_diff", *SNAPSHOT_DIMS, *LONG_MEASURES]
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in columns]
    return T.StructType([*fields, T.StructField(DELETED, T.LongType()), T.StructField(TIME, T.TimestampType())])


def run_time_for(as_of) -> dt.datetime:
    """The conventional run time of a nightly run: 06:00 UTC on the run day."""
    d = as_date(as_of)
    return dt.datetime(d.year, d.month, d.day, RUN_HOUR, tzinfo=dt.timezone.utc)


class RunOrderError(ValueError):
    """A run's time does not follow the newest run already stored."""


def _entered_runs(spark: SparkSession, log_path: str) -> list:
    """The entered attempts of all runs in order, one small row for each (so bounded by the nights)."""
    runs = storage.read_table(spark, f"{log_path}_runs", RUN_SCHEMA)
    return [] if runs is None else sorted(runs.collect(), key=lambda r: r.number)


def _log_folder(log_path: str, runs: Sequence) -> str:
    """Where the log lies: in the folder that the newest entry names, or at ``log_path``."""
    return f"{log_path}_{runs[-1].log}" if runs and runs[-1].log else log_path


def _attempts(spark: SparkSession, log_path: str, runs: Sequence, without: str | None = None) -> DataFrame | None:
    """The log's rows of the newest attempt of each of these runs, but for the run ``without``."""
    if not any(r.run != without for r in runs):
        return None
    since = max((i for i, r in enumerate(runs) if r.attempt == COMPACTED), default=-1)
    newest = {r.run: r.attempt for r in runs[since + 1 :]}
    # A run repeated after the compaction takes the place of its rows there.
    replaced = [utc_instant(run) for run in {*newest, without} - {None}]
    newest.pop(without, None)
    log = spark.read.schema(T.StructType([*log_schema(), T.StructField(ATTEMPT, T.StringType())])).parquet(_log_folder(log_path, runs))
    wanted = F.col(ATTEMPT).isin(list(newest.values()))
    if since >= 0:
        wanted = wanted | ((F.col(ATTEMPT) == COMPACTED) & ~F.col(TIME).isin(replaced))
    return log.where(wanted).select(*log_schema().fieldNames())


def read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The change log as its completed runs left it; ``None`` before the first one."""
    return _attempts(spark, log_path, _entered_runs(spark, log_path))


def read_live(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The live rows as the newest run left them; ``None`` before the first one."""
    runs = _entered_runs(spark, log_path)
    known = _known_after(spark, log_path, runs)
    return live_version(known) if runs and runs[-1].live is None else known


def _known_after(spark: SparkSession, log_path: str, runs: Sequence, without: str | None = None) -> DataFrame | None:
    """The live rows stored by the newest of these runs, but for the run ``without``; the log's rows if it stored none."""
    stored = [r.live for r in runs if r.run != without]
    if not stored:
        return None
    if stored[-1] is None:
        return _attempts(spark, log_path, runs, without)
    rows = spark.read.schema(log_schema().add(LIVE, T.BooleanType())).parquet(f"{log_path}_live/{stored[-1]}")
    # Tables that hold live rows only may lack the mark.
    return rows.where(F.coalesce(LIVE, F.lit(True))).drop(LIVE)


def append_attempt(changes: DataFrame, log_path: str) -> str:
    """Append one attempt's rows, unseen by readers until the attempt is entered."""
    attempt = _new_attempt()
    folder = _log_folder(log_path, _entered_runs(changes.sparkSession, log_path))
    storage.append_rows(changes.withColumn(ATTEMPT, F.lit(attempt)), folder, within=[ATTEMPT])
    return attempt


def _new_attempt() -> str:
    return f"attempt-{uuid.uuid4().hex[:12]}"


def _enter(spark: SparkSession, log_path: str, *entries: tuple) -> None:
    spark.createDataFrame(entries, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{log_path}_runs")


def change_log_run(
    spark: SparkSession,
    snapshot: DataFrame,
    log_path: str,
    run_time,
    window: tuple | None = None,
) -> None:
    """Extend the change log at ``log_path`` with one run's snapshot.

    The first run appends every snapshot row with ``_deleted_flg`` 0. Later runs append
    new and restated groups (flag 0) and tombstones for live groups that vanished (flag
    1). With ``window = (first_day, last_day)`` only those days of the snapshot and of the
    live rows are compared, so groups outside the window are never withdrawn.

    A run repeated with the same ``run_time`` is compared with the runs before it only.
    """
    when = as_instant(run_time)
    run = when.isoformat()
    entered = _entered_runs(spark, log_path)
    newest = max((dt.datetime.fromisoformat(r.run) for r in entered if r.run != run), default=None)
    if newest is not None and newest >= when:
        raise RunOrderError(f"run_time {run} does not follow the stored run {newest.isoformat()}")
    in_window = None if window is None else F.col("transaction_date").between(*(F.lit(as_date(d)) for d in window))
    known = _known_after(spark, log_path, entered, without=run)
    live = _new_attempt()
    # Stored once, the rows serve as the table of live rows and give those that the log gets.
    rows = storage.stage(run_versions(known, snapshot, utc_instant(run_time), in_window), f"{log_path}_live/{live}")
    attempt = append_attempt(rows.where(CHANGED).select(*log_schema().fieldNames()), log_path)
    _enter(spark, log_path, (run, len(entered), attempt, entered[-1].log if entered else None, live))


def start_log(sums: DataFrame, log_path: str, dates: Sequence, last_window: tuple | None = None) -> None:
    """Fill an empty change log with the runs at ``dates``, given their flows as ``sums_of_runs`` has them.

    The log holds what a ``change_log_run`` for each date would have appended. All runs are entered at
    once, without tables of live rows: the next run finds the live rows in the log, and stores its own.
    """
    flows = flows_of_runs(sums, len(dates), SNAPSHOT_DIMS, SNAPSHOT_KEY)
    compared = [None] * len(dates)
    if last_window is not None:
        compared[-1] = F.col("transaction_date").between(*(F.lit(as_date(d)) for d in last_window))
    attempts = [_new_attempt() for _ in dates]
    times = F.array(*(utc_instant(run_time_for(d)) for d in dates))
    changes = change_sets(flows, len(dates), compared).withColumns(
        {TIME: F.get(times, F.col("run")), ATTEMPT: F.get(F.array(*map(F.lit, attempts)), F.col("run"))}
    )
    storage.append_rows(changes.select(*log_schema().fieldNames(), ATTEMPT), log_path, within=[ATTEMPT], dealt=True)
    runs = [run_time_for(d).isoformat() for d in dates]
    _enter(sums.sparkSession, log_path, *((run, i, attempt, None, None) for i, (run, attempt) in enumerate(zip(runs, attempts, strict=True))))


def start_merged(sums: DataFrame, path: str, dates: Sequence, keep_first_insert: bool = False) -> DataFrame:
    """Write the long table that a ``merge_run`` for each date would leave, given the runs' flows as ``sums_of_runs`` has them."""
    merged = merged_versions(flows_of_runs(sums, len(dates), LONG_DIMS, LONG_KEY))
    return _write_merged(merged, path, dates, [*LONG_DIMS, *LONG_MEASURES], keep_first_insert)


def start_merged_wide(sums: DataFrame, path: str, dates: Sequence) -> DataFrame:
    """Write the wide table that a ``merge_run`` for each date would leave, given the runs' flows as ``all_sums_of_runs`` has them."""
    return _write_merged(merged_runs(wide_flows_of_runs(sums, len(dates))), path, dates, [*WIDE_DIMS, *WIDE_MEASURES])


def _write_merged(merged: DataFrame, path: str, dates: Sequence, columns: Sequence[str], keep_first_insert: bool = False) -> DataFrame:
    times = F.array(*(utc_instant(run_time_for(d)) for d in dates))
    stamps = {"_insert_time": F.get(times, F.col("first_run" if keep_first_insert else "last_run")), "_update_time": F.get(times, F.col("last_run"))}
    stamped = merged.withColumns(stamps).select("row_key", "hash_diff", *columns, *stamps)
    storage.write_snapshot(stamped, path, dealt=True)
    return storage.read_table(merged.sparkSession, path, stamped.schema)


def compact_log(spark: SparkSession, log_path: str) -> None:
    """Rewrite the change log into few files a day, and its live rows into a table of their own.

    The old folder is left as it is: nothing reads it any more once the compaction is entered, and
    whoever keeps the storage may drop it. A compaction that stops before that changes nothing.
    """
    entered = _entered_runs(spark, log_path)
    log = _attempts(spark, log_path, entered)
    if log is None:
        return
    name = f"compacted-{uuid.uuid4().hex[:12]}"
    folder = f"{log_path}_{name}"
    rows = with_live(log).withColumn(ATTEMPT, F.lit(COMPACTED))
    storage.append_rows(rows, folder, within=[ATTEMPT], dealt=True)
    storage.stage(spark.read.schema(rows.schema).parquet(folder).where(LIVE).select(*log.columns), f"{log_path}_live/{name}")
    _enter(spark, log_path, (entered[-1].run, len(entered), COMPACTED, name, name))


def log_by_day(spark: SparkSession, log_path: str) -> DataFrame:
    """Per business day, the log's versions and withdrawals, and the rows and amount that are live."""
    log, live = read_log(spark, log_path), read_live(spark, log_path)
    nothing = F.lit(0)
    tables = {
        "log": log.select("transaction_date", F.lit(1).alias("versions"), DELETED, nothing.alias("live"), F.lit(None).cast("decimal(28,2)").alias("amount")),
        "live": live.select("transaction_date", nothing.alias("versions"), nothing.alias(DELETED), F.lit(1).alias("live"), F.col("transaction_amount").alias("amount")),
    }
    return tables["log"].unionByName(tables["live"]).groupBy("transaction_date").agg(
        F.sum("versions").alias("versions"),
        F.sum(DELETED).alias("withdrawals"),
        F.sum("live").alias("live"),
        F.coalesce(F.sum("amount"), nothing).cast("decimal(28,2)").alias("live_amount"),
    )


def stamp_rows(rows: DataFrame, run_time) -> DataFrame:
    """Add ``_insert_time`` and ``_update_time``, both the run's time."""
    stamp = utc_instant(run_time)
    return rows.withColumns({"_insert_time": stamp, "_update_time": stamp})


def merge_run(spark: SparkSession, rows: DataFrame, path: str, run_time, keep_first_insert: bool = False) -> DataFrame:
    """Upsert one run's fingerprinted rollup on ``(row_key, hash_diff)``, null-safely, and return the table.

    A stored row matching a new row is replaced in every column (its stamps become the
    run's), unless ``keep_first_insert`` keeps its ``_insert_time``; unmatched new rows
    are inserted and other stored rows stay. The key hashes the business day, so only the days of
    the new rows are read and rewritten.
    """
    keep = ["_insert_time"] if keep_first_insert else []
    stamped = stamp_rows(rows, run_time)
    storage.merge_upsert(spark, stamped, path, ["row_key", "hash_diff"], keep_from_target=keep, same_day=True)
    return storage.read_table(spark, path, stamped.schema)


def build_change_log(
    spark: SparkSession,
    base: str,
    log_path: str,
    dates: Sequence = RUN_DATES,
    last_window: tuple | None = None,
    sums: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Run the change log at each date (run time 06:00 UTC) and return the stored log.

    Runs into an empty log are worked out together; a log that has runs is extended one by one.
    ``sums`` gives the dates' ``sums_of_runs`` if the caller shares them among tables.
    """
    days = [as_date(d) for d in dates]
    if not _entered_runs(spark, log_path) and days == sorted(set(days)):
        start_log(sums_of_runs(Sources(spark, base), dates) if sums is None else sums(), log_path, dates, last_window)
        return read_log(spark, log_path)
    first = FlowInputs(Sources(spark, base), dates[0], latest=max(map(as_date, dates)))
    for i, as_of in enumerate(dates):
        inputs = first.for_run(as_of)
        window = last_window if i == len(dates) - 1 else None
        change_log_run(spark, daily_flows_snapshot(inputs), log_path, run_time_for(as_of), window)
    return read_log(spark, log_path)


def build_merged(
    spark: SparkSession,
    base: str,
    path: str,
    generation: str,
    dates: Sequence = RUN_DATES,
    keep_first_insert: bool = False,
    sums: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Merge the long or wide rollup of each run date into the table at ``path``.

    Long runs into an empty table are worked out together, all others one by one; ``sums`` as in ``build_change_log``.
    """
    if generation == "long" and storage.read_table(spark, path) is None:
        flows = sums_of_runs(Sources(spark, base), dates, LONG_SIDE, LONG_DIMS) if sums is None else sums()
        return start_merged(flows, path, dates, keep_first_insert)
    build = {"long": daily_flows_long_run, "wide": daily_flows_wide_run}[generation]
    first = FlowInputs(Sources(spark, base), dates[0], latest=max(map(as_date, dates)))
    for as_of in dates:
        inputs = first.for_run(as_of)
        merged = merge_run(spark, build(inputs), path, run_time_for(as_of), keep_first_insert)
    return merged
