"""Daily flows between institutions and products: the three rollup generations.

- snapshot (third generation): ledger rows left-joined to owner flags and to the
  institution directory for both BSBs, grouped by 20 dimensions and fingerprinted.
- long (second generation): the same without portfolio and product group.
- wide (first generation): inner joins, one count and amount column per type.

The directory and the owner flags are joined without a hint: adaptive execution broadcasts
them when small and splits skewed accounts otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import flow_direction, sha256_hex
from ledgerflow.operators.lookups import (
    FLAG_KEY,
    account_flags,
    account_flags_of_runs,
    institution_directory,
    monthly_flag_totals,
    owned_account_keys,
)
from ledgerflow.operators.pairing import RUNS
from ledgerflow.operators.rollup import fingerprint, key_text, rollup_long, rollup_wide, side_key_fields, value_text
from ledgerflow.operators.versioning import PART, PARTS_OF_A_DAY, REPORTED
from ledgerflow.plans.ledger import DEFAULT_AS_OF, Lookups, ledger_of_runs, unified_ledger
from ledgerflow.sources.schemas import LONG_SIDE, SNAPSHOT_SIDE, WIDE_TYPES
from ledgerflow.sources.storage import stage, write_snapshot
from ledgerflow.sources.tables import Sources

SNAPSHOT_DIMS = (
    ["transaction_date", "flow_direction"]
    + [f"src_{f}" for f in SNAPSHOT_SIDE]
    + [f"dst_{f}" for f in SNAPSHOT_SIDE]
    + ["transaction_type", "all_retail_mfi_flag"]
)
LONG_DIMS = (
    ["transaction_date", "flow_direction"]
    + [f"src_{f}" for f in LONG_SIDE]
    + [f"dst_{f}" for f in LONG_SIDE]
    + ["transaction_type", "all_retail_mfi_flag"]
)
WIDE_DIMS = LONG_DIMS[:-2]
#: Rows of ``snapshot_changes``.
CHANGE_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "transaction_date" else T.StringType()) for c in SNAPSHOT_DIMS]
    + [T.StructField("transaction_amount", T.DecimalType(28, 2))]
    + [T.StructField(c, T.LongType()) for c in ("transaction_count", "amounts")]
)
SNAPSHOT_KEY = side_key_fields(SNAPSHOT_SIDE) + [("all_retail_mfi_flag", False), ("transaction_type", False)]
LONG_KEY = side_key_fields(LONG_SIDE) + [("all_retail_mfi_flag", False), ("transaction_type", False)]
WIDE_KEY = side_key_fields(LONG_SIDE)
LONG_MEASURES = ["transaction_amount", "transaction_count"]
#: Whether the institution directory lists both sides of a row.
LISTED = "listed"


def wide_buckets() -> list[tuple[str, F.Column]]:
    """The wide rollup's buckets: owner flag, the 12 listed types, and no type."""
    t = F.col("transaction_type")
    return (
        [("mfi", F.col("all_retail_mfi_flag") == "Y")]
        + [(name.lower(), t == name) for name in WIDE_TYPES]
        + [("unidentified", t.isNull())]
    )


WIDE_MEASURES = ["total_amount"] + [f"{b}_transaction_{m}" for b in
                                     ["mfi"] + [n.lower() for n in WIDE_TYPES] + ["unidentified"]
                                     for m in ("count", "amount")]
# The wide fingerprint hashes the interest count twice and leaves out the interest amount.
WIDE_HASHED = [("interest_transaction_count" if m == "interest_transaction_amount" else m) for m in WIDE_MEASURES]


class FlowInputs:
    """Ledger and lookups of one run (``as_of``), shared by the rollups built from it.

    ``latest`` names the last run date when inputs of further runs follow (``for_run``).
    """

    def __init__(self, src: Sources, as_of=DEFAULT_AS_OF, shared: "FlowInputs | None" = None, latest=None):
        self.src = src
        self.as_of = as_of
        self.lookups = shared.lookups if shared is not None else Lookups(src, latest)
        self._ledger = None
        self._directory = shared._directory if shared is not None else None

    def for_run(self, as_of) -> "FlowInputs":
        """Inputs of another run date sharing the run-independent lookups."""
        return FlowInputs(self.src, as_of, shared=self)

    @property
    def ledger(self) -> DataFrame:
        if self._ledger is None:
            self._ledger = unified_ledger(self.src, self.as_of, self.lookups)
        return self._ledger

    def store_ledger(self, path: str) -> DataFrame:
        """Write the ledger to ``path`` once; everything built from these inputs reads it there."""
        self._ledger = stage(self.ledger, path)
        return self._ledger

    @property
    def directory(self) -> DataFrame:
        if self._directory is None:
            self._directory = institution_directory(self.src.bsb_directory)
        return self._directory

    def flags(self) -> DataFrame:
        return account_flags(self.src.deposit_accounts, self.src.account_links, self.src.customer_monthly, self.as_of)


def _join_lookups(
    ledger: DataFrame, flags: DataFrame, directory: DataFrame, how: str, flag: str = "all_retail_mfi_flag"
) -> DataFrame:
    f = flags.select(
        F.col("account_number").alias("_f_account"),
        F.col("product_code").alias("_f_product"),
        F.col("sub_product_code").alias("_f_sub"),
        flag,
    )
    j = ledger.join(
        f,
        (F.col("src_account_number") == F.col("_f_account"))
        & (F.col("src_product_code") == F.col("_f_product"))
        & (F.col("src_sub_product_code") == F.col("_f_sub")),
        how,
    )
    return _join_directory(j, directory, how)


def _join_directory(rows: DataFrame, directory: DataFrame, how: str) -> DataFrame:
    for side in ("src", "dst"):
        d = directory.select(
            F.col("bsb_number").alias(f"_{side}_bsb"),
            F.col("fi_name").alias(f"{side}_fi"),
            F.col("interest_rate").alias(f"{side}_interest_rate"),
        )
        rows = rows.join(d, F.col(f"{side}_bsb_number") == F.col(f"_{side}_bsb"), how)
    return rows


def _flow_rows(joined: DataFrame, side_fields, *more: str) -> DataFrame:
    """Date, direction and ''-as-NULL side dimensions of joined ledger rows, and the columns named by ``more``."""
    sides = {
        f"{side}_{f}": F.nullif(F.col(f"{side}_{f}"), F.lit(""))
        for side in ("src", "dst")
        for f in side_fields
    }
    return joined.select(
        F.to_date("transaction_datetime").alias("transaction_date"),
        flow_direction("transaction_amount").alias("flow_direction"),
        *[v.alias(k) for k, v in sides.items()],
        "transaction_type",
        "all_retail_mfi_flag",
        "transaction_amount",
        *more,
    )


def snapshot_rows(inputs: FlowInputs) -> DataFrame:
    """Ledger rows after the snapshot's lookup joins, before grouping."""
    return _join_lookups(inputs.ledger, inputs.flags(), inputs.directory, "left")


def daily_flows_snapshot(inputs: FlowInputs) -> DataFrame:
    """Daily flows by 20 dimensions with ``row_key`` and ``hash_diff`` (third generation)."""
    rows = _flow_rows(snapshot_rows(inputs), SNAPSHOT_SIDE)
    return fingerprint(rollup_long(rows, SNAPSHOT_DIMS), SNAPSHOT_KEY, LONG_MEASURES).select(
        "row_key", "hash_diff", *SNAPSHOT_DIMS, *LONG_MEASURES
    )


def daily_flows_snapshots(src: Sources, dates: Sequence) -> DataFrame:
    """``daily_flows_snapshot`` of several run dates as one table; ``run`` is a date's number in ``dates``.

    Ledger, pairing and lookups are worked out once for all dates; only the grouping tells the runs apart.
    """
    flags = account_flags_of_runs(src.deposit_accounts, src.account_links, src.customer_monthly, dates)
    joined = _join_lookups(ledger_of_runs(src, dates), flags, institution_directory(src.bsb_directory), "left", "flags")
    each = F.array_compact(F.array(*(F.when(F.col(RUNS).bitwiseAND(F.lit(2**i)) > 0, F.lit(i)) for i in range(len(dates)))))
    by_run = joined.withColumn("run", F.explode(each)).withColumn("all_retail_mfi_flag", F.get("flags", F.col("run")))
    rows = _flow_rows(by_run, SNAPSHOT_SIDE, "run")
    return fingerprint(rollup_long(rows, ["run", *SNAPSHOT_DIMS]), SNAPSHOT_KEY, LONG_MEASURES).select(
        "run", "row_key", "hash_diff", *SNAPSHOT_DIMS, *LONG_MEASURES
    )


def rows_of_runs(src: Sources, dates: Sequence, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows of several run dates after the lookup joins, once for each owner flag that they have in any run.

    ``runs`` tells the runs in which a row has its flag, as in ``ledger_of_runs``, which ``ledger`` holds if it is stored.
    """
    account = account_flags_of_runs(src.deposit_accounts, src.account_links, src.customer_monthly, dates)
    if ledger is None:
        ledger = ledger_of_runs(src, dates, unused=["transaction_id", "transaction_status"])
    joined = _join_lookups(ledger, account, institution_directory(src.bsb_directory), "left", "flags")

    def having(flag: str | None) -> F.Column:
        runs = sum((F.when(F.get("flags", F.lit(i)).eqNullSafe(F.lit(flag)), F.lit(2**i)).otherwise(F.lit(0)) for i in range(len(dates))), F.lit(0))
        return F.struct(F.lit(flag).cast("string").alias("flag"), F.col(RUNS).bitwiseAND(runs).alias(RUNS))

    each = F.filter(F.array(having("Y"), having("N"), having(None)), lambda x: x[RUNS] > 0)
    by_flag = joined.withColumn("_each", F.explode(each))
    listed = F.col("_src_bsb").isNotNull() & F.col("_dst_bsb").isNotNull()
    return by_flag.withColumns({"all_retail_mfi_flag": F.col("_each.flag"), RUNS: F.col(f"_each.{RUNS}"), LISTED: listed})


def sums_of_runs(src: Sources, dates: Sequence, side_fields: Sequence[str] = SNAPSHOT_SIDE, dims: Sequence[str] = SNAPSHOT_DIMS) -> DataFrame:
    """Amount and count of each flow and the ``runs`` that have its rows, from ``rows_of_runs``.

    Those of the snapshot's flows also give the long rollup's, which tell less apart.
    """
    return _flow_rows(rows_of_runs(src, dates), side_fields, RUNS).groupBy(*dims, RUNS).agg(
        F.sum("transaction_amount").alias("transaction_amount"), F.count(F.lit(1)).alias("transaction_count")
    )


def all_sums_of_runs(src: Sources, dates: Sequence, ledger: DataFrame) -> DataFrame:
    """``sums_of_runs`` for all three rollups, from the stored ``ledger_of_runs``: flows that are ``listed`` are told apart."""
    rows = _flow_rows(rows_of_runs(src, dates, ledger), SNAPSHOT_SIDE, RUNS, LISTED)
    return rows.groupBy(*SNAPSHOT_DIMS, RUNS, LISTED).agg(
        F.sum("transaction_amount").alias("transaction_amount"), F.count(F.lit(1)).alias("transaction_count")
    )


def flows_of_runs(sums: DataFrame, runs: int, dims: Sequence[str], key_fields: Sequence) -> DataFrame:
    """The flows that any run reports, once each, from ``sums_of_runs``.

    ``reported`` holds what each run says of the flow (``hash_diff``, amount and count), NULL where a run
    doesn't have it. Flows are dealt out by day and ``PART``, a number that equal keys share, before their
    fingerprints are worked out: all that follows by day and key stays where it is, up to the stored files.
    """
    part = F.pmod(F.xxhash64(key_text(key_fields)), F.lit(PARTS_OF_A_DAY)).cast("int")
    dealt = sums.withColumn(PART, part).repartition("transaction_date", PART)
    measures = []
    for i in range(runs):
        known = F.col(RUNS).bitwiseAND(F.lit(2**i)) > 0
        measures.append(F.sum(F.when(known, F.col("transaction_amount"))).cast("decimal(28,2)").alias(f"amount{i}"))
        measures.append(F.sum(F.when(known, F.col("transaction_count"))).alias(f"count{i}"))
    reported = [
        F.when(
            F.col(f"count{i}").isNotNull(),
            F.struct(
                sha256_hex(value_text([f"amount{i}", f"count{i}"])).alias("hash_diff"),
                F.col(f"amount{i}").alias("transaction_amount"),
                F.col(f"count{i}").alias("transaction_count"),
            ),
        )
        for i in range(runs)
    ]
    return dealt.groupBy(PART, *dims).agg(*measures).select(
        PART, sha256_hex(key_text(key_fields)).alias("row_key"), *dims, F.array(*reported).alias(REPORTED)
    )


def snapshot_of_run(sums: DataFrame, run: int) -> DataFrame:
    """``daily_flows_snapshot`` of the run with this number, from ``sums_of_runs``; each day's rows lie in few tasks."""
    known = sums.where(F.col(RUNS).bitwiseAND(F.lit(2**run)) > 0)
    flows = flows_of_runs(known, run + 1, SNAPSHOT_DIMS, SNAPSHOT_KEY).withColumn("_version", F.get(REPORTED, F.lit(run)))
    return flows.select("row_key", "_version.hash_diff", *SNAPSHOT_DIMS, *(f"_version.{m}" for m in LONG_MEASURES))


def wide_flows_of_runs(sums: DataFrame, runs: int) -> DataFrame:
    """``daily_flows_wide_run`` of several runs, from ``all_sums_of_runs``; ``run`` is the run's number.

    Flows are dealt out by day and ``PART`` as in ``flows_of_runs``.
    """
    matched = sums.where(F.col(LISTED) & F.col("all_retail_mfi_flag").isNotNull())
    part = F.pmod(F.xxhash64(key_text(WIDE_KEY)), F.lit(PARTS_OF_A_DAY)).cast("int")
    dealt = matched.select(*LONG_DIMS, *LONG_MEASURES, RUNS, part.alias(PART)).repartition("transaction_date", PART)
    each = F.array_compact(F.array(*(F.when(F.col(RUNS).bitwiseAND(F.lit(2**i)) > 0, F.lit(i)) for i in range(runs))))
    wide = rollup_wide(dealt.withColumn("run", F.explode(each)), [PART, "run", *WIDE_DIMS], wide_buckets(), count="transaction_count")
    amounts = {m: F.col(m).cast("decimal(28,2)") for m in WIDE_MEASURES if m.endswith("_amount")}
    return _wide_fingerprint(wide.withColumns(amounts), PART, "run")


def snapshot_changes(inputs: FlowInputs, changes: DataFrame) -> DataFrame:
    """What added (``change`` 1) and retracted (-1) ledger rows add to each flow of the snapshot.

    ``amounts`` counts the rows that have an amount: a flow without any has a NULL sum."""
    rows = _flow_rows(_join_lookups(changes, inputs.flags(), inputs.directory, "left"), SNAPSHOT_SIDE, "change")
    amount, change = F.col("transaction_amount"), F.col("change")
    return rows.groupBy(*SNAPSHOT_DIMS).agg(
        F.sum(F.when(change < 0, -amount).otherwise(amount)).alias("transaction_amount"),
        F.sum(change).alias("transaction_count"),
        F.sum(F.when(amount.isNotNull(), change).otherwise(0)).alias("amounts"),
    )


def snapshot_of_changes(changes: DataFrame) -> DataFrame:
    """The snapshot that all ``snapshot_changes`` add up to."""
    total = changes.groupBy(*SNAPSHOT_DIMS).agg(*(F.sum(c).alias(c) for c in [*LONG_MEASURES, "amounts"])).where("transaction_count > 0")
    amount = F.when(F.col("amounts") > 0, F.col("transaction_amount")).cast("decimal(28,2)")
    return fingerprint(total.withColumn("transaction_amount", amount), SNAPSHOT_KEY, LONG_MEASURES).select(
        "row_key", "hash_diff", *SNAPSHOT_DIMS, *LONG_MEASURES
    )


def stored_snapshot(inputs: FlowInputs, path: str) -> DataFrame:
    """The snapshot as the table at ``path``, partitioned by business day and replaced in
    full: days absent from the new snapshot go."""
    snapshot = daily_flows_snapshot(inputs)
    write_snapshot(snapshot, path)
    return inputs.src.spark.read.schema(snapshot.schema).parquet(path).select(*snapshot.columns)


def row_fingerprint(snapshot: DataFrame) -> DataFrame:
    """The exact key and value texts of each snapshot row, with their hashes."""
    return snapshot.select(
        "transaction_date",
        key_text(SNAPSHOT_KEY).alias("key_text"),
        "row_key",
        value_text(LONG_MEASURES).alias("value_text"),
        "hash_diff",
    )


def daily_flows_long_run(inputs: FlowInputs) -> DataFrame:
    """One run's long rollup (16 dimensions) with its fingerprints."""
    rows = _flow_rows(_join_lookups(inputs.ledger, inputs.flags(), inputs.directory, "left"), LONG_SIDE)
    return fingerprint(rollup_long(rows, LONG_DIMS), LONG_KEY, LONG_MEASURES).select(
        "row_key", "hash_diff", *LONG_DIMS, *LONG_MEASURES
    )


def daily_flows_wide_run(inputs: FlowInputs) -> DataFrame:
    """One run's wide rollup: fully matched transactions only, per-type measures."""
    rows = _flow_rows(_join_lookups(inputs.ledger, inputs.flags(), inputs.directory, "inner"), LONG_SIDE)
    return _wide_fingerprint(rollup_wide(rows, WIDE_DIMS, wide_buckets()))


def _wide_fingerprint(wide: DataFrame, *more: str) -> DataFrame:
    return wide.select(
        sha256_hex(key_text(WIDE_KEY)).alias("row_key"),
        sha256_hex(value_text(WIDE_HASHED)).alias("hash_diff"),
        *WIDE_DIMS,
        *WIDE_MEASURES,
        *more,
    )


def flows_by_transaction_month_flag(inputs: FlowInputs) -> DataFrame:
    """Snapshot whose owner flag follows each transaction's own prior month.

    A transaction on day d takes the flag of the summary dated the last day of the
    month before d's month, so history is not restated when the run date's month turns.
    Owned account keys give the rows (as the single-date lookup does); the summed flags
    per key and summary date decide ``Y`` or ``N``.
    """
    src = inputs.src
    keys = owned_account_keys(src.deposit_accounts, src.account_links).select(
        F.col("account_number").alias("_f_account"),
        F.col("product_code").alias("_f_product"),
        F.col("sub_product_code").alias("_f_sub"),
        F.col("marketing_code").alias("_f_code"),
    )
    totals = monthly_flag_totals(src.deposit_accounts, src.account_links, src.customer_monthly).select(
        *[F.col(c).alias(f"_t_{c}") for c in FLAG_KEY], F.col("summary_date").alias("_t_date"), "total_flag"
    )
    ledger = inputs.ledger.withColumn(
        "_prior_month_end", F.date_sub(F.trunc(F.to_date("transaction_datetime"), "month"), 1)
    )
    j = ledger.join(
        keys,
        (F.col("src_account_number") == F.col("_f_account"))
        & (F.col("src_product_code") == F.col("_f_product"))
        & (F.col("src_sub_product_code") == F.col("_f_sub")),
        "left",
    )
    j = j.join(
        totals,
        (F.col("_f_account") == F.col("_t_account_number"))
        & (F.col("_f_product") == F.col("_t_product_code"))
        & (F.col("_f_sub") == F.col("_t_sub_product_code"))
        & F.col("_f_code").eqNullSafe(F.col("_t_marketing_code"))
        & (F.col("_prior_month_end") == F.col("_t_date")),
        "left",
    )
    j = j.withColumn(
        "all_retail_mfi_flag",
        F.when(F.col("_f_account").isNull(), F.lit(None).cast("string"))
        .when(F.col("total_flag") > 0, F.lit("Y"))
        .otherwise(F.lit("N")),
    )
    rows = _flow_rows(_join_directory(j, inputs.directory, "left"), SNAPSHOT_SIDE)
    return fingerprint(rollup_long(rows, SNAPSHOT_DIMS), SNAPSHOT_KEY, LONG_MEASURES).select(
        "row_key", "hash_diff", *SNAPSHOT_DIMS, *LONG_MEASURES
    )
