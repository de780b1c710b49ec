"""Reporting marts over the stored tables: current, first-reported and historical views.

NULL string dimensions are shown as ``N/A``. Each mart is a lazy ``DataFrame`` that can
be published as a temporary view with ``publish_view``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import packed_hash, unpacked_hash, utc_instant
from ledgerflow.operators.conform import fill_unknown
from ledgerflow.operators.joins import null_safe_join
from ledgerflow.operators.versioning import (
    DELETED,
    KEY,
    TIME,
    first_live_version,
    first_version,
    first_version_since_delete,
    latest_version,
    live_version,
    packed,
    validity_intervals,
)
from ledgerflow.plans.flows import LONG_DIMS, SNAPSHOT_DIMS, WIDE_DIMS, WIDE_MEASURES

MEASURES = ["transaction_amount", "transaction_count"]
SNAPSHOT_TEXT = [c for c in SNAPSHOT_DIMS if c not in ("transaction_date", "flow_direction")]
LONG_TEXT = [c for c in LONG_DIMS if c not in ("transaction_date", "flow_direction")]
WIDE_TEXT = [c for c in WIDE_DIMS if c not in ("transaction_date", "flow_direction")]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL users as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def _snapshot_mart(rows: DataFrame) -> DataFrame:
    return fill_unknown(rows.select(*SNAPSHOT_DIMS, *MEASURES), SNAPSHOT_TEXT)


def current_flows(log: DataFrame) -> DataFrame:
    """The live version of every daily flow group."""
    return _snapshot_mart(live_version(packed(log)))


def initial_flows(log: DataFrame) -> DataFrame:
    """Each group as first reported; groups ever withdrawn are left out."""
    return _snapshot_mart(first_live_version(packed(log)))


def initial_flows_after_last_delete(log: DataFrame) -> DataFrame:
    """Each group's first value since its last withdrawal."""
    return _snapshot_mart(first_version_since_delete(packed(log)))


HISTORY_TEXT = LONG_TEXT


def flow_history(log: DataFrame) -> DataFrame:
    """Every version with its validity interval, tombstones included."""
    return _versions(validity_intervals(packed(log)))


def _versions(rows: DataFrame) -> DataFrame:
    """Versions in the history's columns, from rows with packed keys."""
    h = rows.select(
        unpacked_hash("row_key").alias("_id"), "_eff_from", "_eff_to", DELETED, *LONG_DIMS, *MEASURES
    )
    return fill_unknown(h, HISTORY_TEXT)


def flows_known_at(log: DataFrame, known_at="2024-06-15T00:00:00+00:00") -> DataFrame:
    """The daily flows as they were reported at ``known_at``, one row per ``_id``."""
    at = utc_instant(known_at)
    valid = (F.col("_eff_from") <= at) & (F.col("_eff_to").isNull() | (at <= F.col("_eff_to")))
    live = live_version(validity_intervals(packed(log)).where(valid))
    return _versions(live).select("_id", *LONG_DIMS, *MEASURES)


def _long_mart(rows: DataFrame) -> DataFrame:
    return fill_unknown(rows.select(*LONG_DIMS, *MEASURES), LONG_TEXT)


def current_flows_long(table: DataFrame) -> DataFrame:
    """Most recently written second-generation row per key."""
    return _long_mart(latest_version(packed(table)))


def initial_flows_long(table: DataFrame) -> DataFrame:
    """Earliest-stamped second-generation row per key."""
    return _long_mart(first_version(packed(table)))


def _wide_mart(rows: DataFrame) -> DataFrame:
    return fill_unknown(rows.select(*WIDE_DIMS, *WIDE_MEASURES), WIDE_TEXT)


def current_flows_wide(table: DataFrame) -> DataFrame:
    """Most recently written first-generation row per key."""
    return _wide_mart(latest_version(table))


def initial_flows_wide(table: DataFrame) -> DataFrame:
    """Earliest-stamped first-generation row per key."""
    return _wide_mart(first_version(table))


def restatement_report(log: DataFrame) -> DataFrame:
    """First-reported against current figure per ``row_key``, with a status.

    ``withdrawn``: no live row; ``restated``: amount or count differ from the first
    (null-safe); ``late``: first reported after the log's first run; else ``unchanged``.
    """
    first_run = log.agg(F.unix_micros(F.min(TIME))).first()[0]
    # Both versions of a key come out of one grouping, by time and hash as ``first_version`` and ``latest_version`` rank.
    version = F.struct(TIME, "hash_diff", DELETED, *MEASURES)
    keys = packed(log).groupBy(*KEY).agg(F.min(version).alias("_first"), F.max(version).alias("_newest"))
    live = F.col(f"_newest.{DELETED}") == 0
    j = keys.select(
        unpacked_hash("row_key").alias("row_key"),
        "transaction_date",
        F.col("_first.transaction_amount").alias("first_amount"),
        F.col("_first.transaction_count").alias("first_count"),
        F.col(f"_first.{TIME}").alias("first_reported"),
        F.when(live, F.col("_newest.transaction_amount")).alias("current_amount"),
        F.when(live, F.col("_newest.transaction_count")).alias("current_count"),
        live.alias("_live"),
        F.timestamp_micros(F.lit(first_run)).alias("_first_run"),
    )
    status = (
        F.when(~F.col("_live"), F.lit("withdrawn"))
        .when(
            ~F.col("current_amount").eqNullSafe(F.col("first_amount"))
            | ~F.col("current_count").eqNullSafe(F.col("first_count")),
            F.lit("restated"),
        )
        .when(F.col("first_reported") > F.col("_first_run"), F.lit("late"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "row_key",
        "transaction_date",
        "first_amount",
        "first_count",
        "current_amount",
        "current_count",
        status.alias("status"),
        "first_reported",
    )


def restatement_by_day(report: DataFrame) -> DataFrame:
    """Per business day: keys by status and the summed restatement."""
    s = F.col("status")
    delta = F.when(
        (s == "restated") & F.col("current_amount").isNotNull() & F.col("first_amount").isNotNull(),
        F.col("current_amount") - F.col("first_amount"),
    )
    return report.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(s == "restated", 1)).alias("restated"),
        F.count(F.when(s == "withdrawn", 1)).alias("withdrawn"),
        F.count(F.when(s == "late", 1)).alias("late"),
        F.count(F.when(s == "unchanged", 1)).alias("unchanged"),
        F.coalesce(F.sum(delta), F.lit(0)).cast("decimal(28,2)").alias("restated_delta"),
    )


def stacked(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two snapshots as one table, the old one as ``run`` 0 and the new one as ``run`` 1."""
    return old.withColumn("run", F.lit(0)).unionByName(new.withColumn("run", F.lit(1)))


def _by_run(measures: dict[str, str]) -> list[F.Column]:
    """Sums of measures over the old and over the new rows of stacked snapshots, by the names given."""
    return [
        F.sum(F.when(F.col("run") == run, F.col(m))).alias(f"{tag}_{name}")
        for run, tag in enumerate(("old", "new"))
        for m, name in measures.items()
    ]


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each ``(transaction_date, row_key)`` between two snapshots."""
    return diff_of_runs(stacked(old, new))


def diff_of_runs(snapshots: DataFrame) -> DataFrame:
    """Classify each ``(transaction_date, row_key)`` between two ``stacked`` snapshots.

    Per key and side: summed amount and count and the set of ``hash_diff`` values (NULL
    kept as a value; the set only exceeds one element when groups share a key). Both sides
    meet in one grouping by the key, and hashes are packed on their way there.
    """
    value = packed_hash(F.coalesce(F.col("hash_diff"), F.lit("")))
    hashes = [F.array_sort(F.collect_set(F.when(F.col("run") == run, value))).alias(f"_{tag}") for run, tag in enumerate(("old", "new"))]
    sums = _by_run({"transaction_amount": "amount", "transaction_count": "count"})
    keys = snapshots.groupBy("transaction_date", packed_hash("row_key").alias("_key")).agg(*sums, *hashes)
    change = (
        F.when(F.size("_old") == 0, F.lit("new"))
        .when(F.size("_new") == 0, F.lit("deleted"))
        .when(F.col("_old") != F.col("_new"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return keys.select(
        "transaction_date", unpacked_hash("_key").alias("row_key"), change.alias("change"), "old_amount", "old_count", "new_amount", "new_count"
    )


FLOW = ["transaction_date", "flow_direction", "transaction_type"] + [c for c in SNAPSHOT_DIMS if c.startswith("src_")]
COUNTERPARTY = [c for c in SNAPSHOT_DIMS if c.startswith("dst_")]


def restatement_causes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Why two snapshots report flows differently, as ``causes_of_runs`` tells."""
    return causes_of_runs(stacked(old, new))


def causes_of_runs(snapshots: DataFrame) -> DataFrame:
    """Per day and cause, how many flows two ``stacked`` snapshots report differently, and their amounts in each.

    A flow is what one side of a transaction knows: day, direction, type and source. Its cause is the first
    level on which the snapshots differ: ``transactions`` if the flow's own totals do, ``counterparty`` if only
    their split by destination does, ``owner_flag`` if only the split by destination and owner flag does.

    Both snapshots are dealt out by flow once; each level then adds up the one below it where it lies.
    """

    def equal() -> F.Column:
        return F.col("old_transaction_amount").eqNullSafe(F.col("new_transaction_amount")) & F.col(
            "old_transaction_count"
        ).eqNullSafe(F.col("new_transaction_count"))

    first = _by_run({m: m for m in MEASURES})
    sums = [F.sum(f"{tag}_{m}").alias(f"{tag}_{m}") for tag in ("old", "new") for m in MEASURES]
    rows = snapshots.select("run", *FLOW, *COUNTERPARTY, "all_retail_mfi_flag", *MEASURES).repartition(*FLOW)
    by_flag = rows.groupBy(*FLOW, *COUNTERPARTY, "all_retail_mfi_flag").agg(*first).withColumn("same_flags", equal())
    by_counterparty = by_flag.groupBy(*FLOW, *COUNTERPARTY).agg(*sums, F.every("same_flags").alias("same_flags"))
    by_counterparty = by_counterparty.withColumn("same_counterparties", equal())
    flows = by_counterparty.groupBy(*FLOW).agg(*sums, *(F.every(c).alias(c) for c in ("same_flags", "same_counterparties")))
    cause = (
        F.when(~equal(), F.lit("transactions"))
        .when(~F.col("same_counterparties"), F.lit("counterparty"))
        .when(~F.col("same_flags"), F.lit("owner_flag"))
    )
    amounts = [
        F.coalesce(F.sum(f"{tag}_transaction_amount"), F.lit(0)).cast("decimal(28,2)").alias(f"{tag}_amount") for tag in ("old", "new")
    ]
    changed = flows.withColumn("cause", cause).where("cause is not null")
    return changed.groupBy("transaction_date", "cause").agg(F.count(F.lit(1)).alias("flows"), *amounts)


def long_snapshot_reconciliation(current_long: DataFrame, current: DataFrame) -> DataFrame:
    """Second- against third-generation current view per day and direction."""
    key = ["transaction_date", "flow_direction"]

    def totals(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*key).agg(
            F.sum("transaction_amount").alias(f"{tag}_amount"),
            F.sum("transaction_count").cast("bigint").alias(f"{tag}_count"),
        )

    j = null_safe_join(totals(current_long, "long"), totals(current, "snapshot"), key, "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    out = j.select(
        *key,
        F.coalesce("long_amount", zero).cast("decimal(28,2)").alias("long_amount"),
        F.coalesce("long_count", F.lit(0)).cast("bigint").alias("long_count"),
        F.coalesce("snapshot_amount", zero).cast("decimal(28,2)").alias("snapshot_amount"),
        F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
    )
    return out.withColumn(
        "equal",
        (F.col("long_amount") == F.col("snapshot_amount")) & (F.col("long_count") == F.col("snapshot_count")),
    )
