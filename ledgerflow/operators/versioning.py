"""Versions of keyed rows across runs: top-1 per key, change sets, validity intervals.

Every window here is partitioned by ``(transaction_date, row_key)``. The key hashes the
date, so this groups exactly as ``row_key`` alone would, but it lets day filters on a
mart prune partitions through the window and lets the change-log join reuse the
window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import packed_hash, unpacked_hash

KEY = ["transaction_date", "row_key"]
TIME = "_insert_time"
DELETED = "_deleted_flg"
#: What each of several runs reports of a keyed row: an array of versions, NULL for runs without it.
REPORTED = "reported"
#: By which, beside the day, rows that share a key lie together.
PART = "part"
#: Into how many parts the rows of a day are dealt out, so that a large day is no single task's work.
PARTS_OF_A_DAY = 4
#: Whether a run appended the row to the log.
CHANGED = "changed"
#: Whether the row is its key's live one.
LIVE = "live"


def _window(key: Sequence[str] = KEY) -> Window:
    return Window.partitionBy(*key)


def top_per_key(df: DataFrame, order: Sequence[Column], key: Sequence[str] = KEY) -> DataFrame:
    """The first row per key under ``order`` (``row_number() == 1``, planned as a
    per-partition group limit before the shuffle)."""
    rank = F.row_number().over(_window(key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def latest_version(df: DataFrame, key: Sequence[str] = KEY, time: str = TIME) -> DataFrame:
    """Newest row per key; ties go to the greatest ``hash_diff`` (NULL lowest)."""
    return top_per_key(df, [F.desc(time), F.desc_nulls_last("hash_diff")], key)


def first_version(df: DataFrame, key: Sequence[str] = KEY, time: str = TIME) -> DataFrame:
    """Oldest row per key; ties go to the smallest ``hash_diff`` (NULL lowest)."""
    return top_per_key(df, [F.asc(time), F.asc_nulls_first("hash_diff")], key)


def live_version(log: DataFrame) -> DataFrame:
    """Newest row per key of a change log, dropped when it is a tombstone."""
    return latest_version(log).where(F.col(DELETED) == 0)


def last_delete_times(log: DataFrame) -> DataFrame:
    """Latest tombstone time and number of tombstones per ``row_key``."""
    return (
        log.where(F.col(DELETED) == 1)
        .groupBy("row_key")
        .agg(F.max(TIME).alias("last_deleted_time"), F.count(F.lit(1)).alias("deletions"))
    )


def _with_last_delete(log: DataFrame) -> DataFrame:
    last = F.max(F.when(F.col(DELETED) == 1, F.col(TIME))).over(_window())
    return log.withColumn("_last_deleted", last)


def first_live_version(log: DataFrame) -> DataFrame:
    """Oldest row per key, kept only when it is live and later than the key's last
    tombstone. Ranking happens before the filter, so a key deleted once never returns."""
    floor = F.coalesce(F.col("_last_deleted"), F.lit("1900-01-01 00:00:00").cast("timestamp"))
    ranked = first_version(_with_last_delete(log))
    return ranked.where((F.col(DELETED) == 0) & (F.col(TIME) > floor)).drop("_last_deleted")


def first_version_since_delete(log: DataFrame) -> DataFrame:
    """Oldest row per key among rows later than its last tombstone (all rows if none).

    A re-created key shows its first value since re-creation; a key whose last row is a
    tombstone yields nothing.
    """
    since = _with_last_delete(log)
    kept = since.where(F.col("_last_deleted").isNull() | (F.col(TIME) > F.col("_last_deleted")))
    return first_version(kept.drop("_last_deleted"))


def validity_intervals(log: DataFrame) -> DataFrame:
    """Type-2 history: ``_eff_from`` is the row's time, ``_eff_to`` the next strictly
    later time of the key minus one microsecond, NULL for the last."""
    micros = F.unix_micros(F.col(TIME))
    following = _window().orderBy(micros).rangeBetween(1, Window.unboundedFollowing)
    next_time = F.min(F.col(TIME)).over(following)
    return log.withColumns(
        {"_eff_from": F.col(TIME), "_eff_to": next_time - F.expr("INTERVAL 1 MICROSECOND")}
    )


def change_set(live: DataFrame | None, snapshot: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Rows to append to a change log for a new snapshot, with ``_deleted_flg``.

    New keys and keys whose ``hash_diff`` changed (compared null-safely) come from the
    snapshot with flag 0; live keys missing from the snapshot are copied from the log
    with flag 1. One full outer join on the key replaces three existence tests; a NULL key
    meets the live row with a NULL key, so unchanged groups append nothing.
    """
    cols = snapshot.columns
    if live is None:
        return snapshot.withColumn(DELETED, F.lit(0).cast("bigint"))
    s = snapshot.withColumn("_s", F.lit(True)).alias("s")
    l = live.select(*cols).withColumn("_l", F.lit(True)).alias("l")
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(f"s.{k}").eqNullSafe(F.col(f"l.{k}"))
    j = s.join(l, cond, "full_outer")
    in_s = F.col("s._s").isNotNull()
    in_l = F.col("l._l").isNotNull()
    changed = in_s & (~in_l | ~F.col("s.hash_diff").eqNullSafe(F.col("l.hash_diff")))
    deleted = in_l & ~in_s
    return j.where(changed | deleted).select(
        *[F.when(deleted, F.col(f"l.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols],
        F.when(deleted, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(DELETED),
    )


def run_versions(known: DataFrame | None, snapshot: DataFrame, run_time: Column, compared: Column | None = None) -> DataFrame:
    """What one run appends to a change log, and what is live after it, in one pass over the keys.

    ``known`` holds versions of earlier runs, all live ones among them. Rows come back with ``CHANGED``, set for
    those of the ``change_set`` between live rows and snapshot, and ``LIVE``, set for each key's live row after
    the run; others are left out. ``compared`` may limit the run to some rows, as a window of days does.
    """
    limit = F.lit(True) if compared is None else F.coalesce(compared, F.lit(False))
    new = snapshot.where(limit).withColumns({DELETED: F.lit(0).cast("bigint"), TIME: run_time, "_known": F.lit(False)})
    rows = packed(new if known is None else new.unionByName(known.select(*new.columns[:-1]).withColumn("_known", F.lit(True))))
    same_key = _window()
    newest_first = same_key.orderBy(F.desc("_known"), F.desc(TIME), F.desc_nulls_last("hash_diff"))
    rows = rows.withColumn("_number", F.row_number().over(newest_first))
    was_live = F.col("_known") & (F.col("_number") == 1) & (F.col(DELETED) == 0)
    before = F.max(F.when(was_live, F.struct("hash_diff"))).over(same_key)
    rows = rows.withColumns({"_was_live": was_live, "_before": before, "_reported": F.max(~F.col("_known")).over(same_key)})
    appended = ~F.col("_known") & (F.col("_before").isNull() | ~F.col("_before.hash_diff").eqNullSafe(F.col("hash_diff")))
    withdrawn = F.col("_was_live") & ~F.col("_reported") & limit
    rows = rows.withColumns({"_appended": appended, "_withdrawn": withdrawn})
    # Of several rows appended for a key, the one with the greatest hash (NULL lowest) is live.
    newest = F.max(F.when(F.col("_appended"), F.struct("hash_diff", "_number"))).over(same_key)
    rows = rows.withColumn("_newest", newest)
    stays = F.col("_was_live") & ~F.col("_withdrawn")
    live = F.when(F.col("_newest").isNull(), stays).otherwise(F.col("_appended") & (F.col("_newest._number") == F.col("_number")))
    out = rows.withColumns({CHANGED: F.col("_appended") | F.col("_withdrawn"), LIVE: live}).where(F.col(CHANGED) | F.col(LIVE))
    gone = F.col("_withdrawn")
    return unpacked(out).select(
        *snapshot.columns,
        F.when(gone, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(DELETED),
        F.when(gone, run_time).otherwise(F.col(TIME)).alias(TIME),
        CHANGED,
        LIVE,
    )


def with_live(log: DataFrame) -> DataFrame:
    """The log with ``LIVE`` set for the rows that ``live_version`` keeps; each day's rows lie in few tasks."""
    dealt = packed(log).withColumn(PART, F.pmod(F.xxhash64("row_key"), F.lit(PARTS_OF_A_DAY))).repartition("transaction_date", PART)
    newest_first = Window.partitionBy(PART, *KEY).orderBy(F.desc(TIME), F.desc_nulls_last("hash_diff"))
    ranked = dealt.withColumn(LIVE, (F.row_number().over(newest_first) == 1) & (F.col(DELETED) == 0))
    return unpacked(ranked).select(*log.columns, LIVE)


def change_sets(reported: DataFrame, runs: int, compared: Sequence[Column | None] = ()) -> DataFrame:
    """The ``change_set`` of each of several runs into an empty log, in one pass; ``run`` is the run's number.

    ``reported`` has a row per key and distinct dimensions with what every run reports of it. A run is
    compared with the row that the runs before it left live, which is found key by key: no run's rows are
    stored or moved for the next one. ``compared`` may limit runs to some rows, as a window of days does.
    """
    same_key = Window.partitionBy(PART, *KEY)
    number = F.row_number().over(same_key.orderBy("row_key"))
    # ``_live`` is the run whose version of the row is the key's live one, NULL for all other rows.
    rows = reported.withColumns({"_number": number, "_live": F.lit(None).cast("int")})

    def version(run: Column) -> Column:
        return F.get(REPORTED, run)

    changes = []
    for i in range(runs):
        limit = F.lit(True) if i >= len(compared) or compared[i] is None else F.coalesce(compared[i], F.lit(False))
        here = version(F.lit(i)).isNotNull()
        live = F.struct(version(F.col("_live"))["hash_diff"].alias("hash_diff"))
        rows = rows.withColumns(
            {"_before": F.max(F.when(F.col("_live").isNotNull(), live)).over(same_key), "_reported": F.max(here).over(same_key)}
        )
        value = version(F.lit(i))["hash_diff"]
        appended = limit & here & (F.col("_before").isNull() | ~F.col("_before.hash_diff").eqNullSafe(value))
        withdrawn = limit & F.col("_live").isNotNull() & ~F.col("_reported")
        rows = rows.withColumn(
            f"_change{i}",
            F.when(appended, F.struct(F.lit(i).alias("run"), F.lit(0).cast("bigint").alias(DELETED), version(F.lit(i)).alias("version"))).when(
                withdrawn, F.struct(F.lit(i).alias("run"), F.lit(1).cast("bigint").alias(DELETED), version(F.col("_live")).alias("version"))
            ),
        )
        changes.append(f"_change{i}")
        # Of several rows appended for a key, the one with the greatest hash (NULL lowest) is live.
        rows = rows.withColumn("_newest", F.max(F.when(appended, F.struct(value.alias("value"), "_number"))).over(same_key))
        stays = F.when(~withdrawn, F.col("_live"))
        rows = rows.withColumn(
            "_live", F.when(F.col("_newest").isNull(), stays).when(appended & (F.col("_newest._number") == F.col("_number")), F.lit(i))
        )
    dims = [c for c in reported.columns if c not in (REPORTED, PART)]
    each = rows.select(PART, *dims, F.explode(F.array_compact(F.array(*changes))).alias("_change"))
    return each.select(PART, *dims, "_change.version.*", f"_change.{DELETED}", "_change.run")


def merged_versions(reported: DataFrame) -> DataFrame:
    """What merging several runs on key and ``hash_diff`` leaves: the rows of the last run that reports a value.

    ``reported`` is as for ``change_sets``; ``first_run`` and ``last_run`` number the runs that report the value.
    """
    dims = [c for c in reported.columns if c not in (REPORTED, PART)]
    versions = reported.select(PART, *dims, F.posexplode(REPORTED).alias("run", "_version")).where("_version is not null")
    return merged_runs(versions.select(*dims, PART, "run", "_version.*"))


def merged_runs(rows: DataFrame) -> DataFrame:
    """``merged_versions`` of rows that each belong to one ``run``; a day's rows with equal keys share their ``PART``."""
    same_value = Window.partitionBy(PART, *KEY, "hash_diff")
    runs = {"first_run": F.min("run").over(same_value), "last_run": F.max("run").over(same_value)}
    return rows.withColumns(runs).where("run = last_run").drop("run", PART)


def packed(rows: DataFrame) -> DataFrame:
    """Rows whose ``row_key`` and ``hash_diff`` take half the room on their way through a window; order and equality stay."""
    return rows.withColumns({c: packed_hash(c) for c in ("row_key", "hash_diff")})


def unpacked(rows: DataFrame) -> DataFrame:
    """The rows that ``packed`` packed, with their hashes as text again."""
    return rows.withColumns({c: unpacked_hash(c) for c in ("row_key", "hash_diff")})
