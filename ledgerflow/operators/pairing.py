"""Pairing the two legs of internal transfers.

A transfer's legs share a payment id (puid). A puid is pairable when exactly two of its
legs name a counterparty account; each leg of such a puid then takes the fields of every
other leg of the puid on a different account as its counterparty (``dst_``), and every
leg that takes part in no pair keeps its raw counterparty account and BSB.

Plan shape: legs without a puid can never pair and skip the joins. For the others,
per-puid statistics are combined map-side, so a puid holding a large share of the legs
costs one row per task, and only the legs of pairable puids form the other side of the
join: a hot puid that can't pair meets nothing, and adaptive skew handling can split it.
All shuffles are on the puid. The legs are read more than once, so pass stored rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import LEDGER_COLUMNS, SIDE_FIELDS

PUID = "transaction_puid"
ACCOUNT = "src_account_number"
COUNTERPARTY = "dst_account_number"
RAW_COUNTERPARTY = (COUNTERPARTY, "dst_bsb_number")
#: The runs that have a row, as a sum of powers of two: 1 for the first run, 2 for the second, and so on.
RUNS = "runs"


def _ledger_shape(paired: Column, other: Callable[[str], Column]) -> list[Column]:
    """The ledger's columns: a paired leg takes its counterparty fields from the other
    leg, any other leg keeps its raw account and BSB and has no further ones."""
    cols = []
    for c in LEDGER_COLUMNS:
        if c.startswith("dst_"):
            raw = F.col(c) if c in RAW_COUNTERPARTY else F.lit(None).cast("string")
            cols.append(F.when(paired, other(c.removeprefix("dst_"))).otherwise(raw).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def pair_legs(legs: DataFrame, strict: bool = False, paired_only: bool = False) -> DataFrame:
    """Pair transfer legs; returns the 23-column ledger shape.

    ``strict=False`` follows the classic rule: every leg of a pairable puid pairs with
    every leg of the puid on another account, so a third leg multiplies rows.
    ``strict=True`` pairs only the two counterparty-naming legs with each other; every
    other leg appears once, unpaired. ``paired_only`` returns just the paired rows.
    """
    with_puid = legs.where(F.col(PUID).isNotNull())
    out = _paired_strictly(with_puid) if strict else _paired(with_puid)
    if paired_only:
        return out.where("_paired").drop("_paired")
    return out.drop("_paired").unionByName(unpaired_rows(legs.where(F.col(PUID).isNull())))


def unpaired_rows(legs: DataFrame) -> DataFrame:
    """Legs in the ledger shape, each with its raw counterparty."""
    return legs.select(*_ledger_shape(F.lit(False), lambda f: F.lit(None).cast("string")))


def _paired(legs: DataFrame) -> DataFrame:
    """Legs with a puid, once per leg of the puid on another account if the puid pairs."""
    pairable = (
        legs.groupBy(F.col(PUID).alias("_puid"))
        .agg(F.count(COUNTERPARTY).alias("named"), F.min(ACCOUNT).alias("low"), F.max(ACCOUNT).alias("high"))
        .where((F.col("named") == 2) & (F.col("low") != F.col("high")))
    )
    others = legs.select(F.col(PUID).alias("_puid"), *[F.col(f"src_{f}").alias(f"_other_{f}") for f in SIDE_FIELDS]).join(
        pairable, "_puid", "left_semi"
    )
    joined = legs.join(
        others, (F.col(PUID) == F.col("_puid")) & (F.col(ACCOUNT) != F.col("_other_account_number")), "left"
    )
    paired = F.col("_puid").isNotNull()
    return joined.select(*_ledger_shape(paired, lambda f: F.col(f"_other_{f}")), paired.alias("_paired"))


def pair_legs_of_runs(legs: DataFrame, closed: Sequence[Column]) -> DataFrame:
    """``pair_legs`` for several runs in one pass; ``runs`` tells which of them have a row.

    A run knows the legs before its instant in ``closed``. A payment id may pair in one run and not in
    another, so a leg can have a row without its counterparty for some runs and rows with it for others.
    """

    def runs(condition: Callable[[int, Column], Column]) -> Column:
        return sum((F.when(condition(i, end), F.lit(2**i)).otherwise(F.lit(0)) for i, end in enumerate(closed)), F.lit(0))

    at = F.col("transaction_datetime")
    known = runs(lambda i, end: at < end)
    with_puid = legs.where(F.col(PUID).isNotNull())
    stats = [
        column
        for i, end in enumerate(closed)
        for column in (
            F.count(F.when(at < end, F.col(COUNTERPARTY))).alias(f"named{i}"),
            F.min(F.when(at < end, F.col(ACCOUNT))).alias(f"low{i}"),
            F.max(F.when(at < end, F.col(ACCOUNT))).alias(f"high{i}"),
        )
    ]
    pairable = (
        with_puid.groupBy(F.col(PUID).alias("_puid"))
        .agg(*stats)
        .select("_puid", runs(lambda i, end: (F.col(f"named{i}") == 2) & (F.col(f"low{i}") != F.col(f"high{i}"))).alias("_pairs"))
        .where("_pairs > 0")
    )
    others = with_puid.select(
        F.col(PUID).alias("_puid"), at.alias("_other_at"), *[F.col(f"src_{f}").alias(f"_other_{f}") for f in SIDE_FIELDS]
    ).join(pairable, "_puid")
    # Beside its other legs, a leg meets its payment id once more, for the runs in which it has no counterparty.
    others = others.withColumn("_alone", F.lit(False)).unionByName(pairable.withColumn("_alone", F.lit(True)), allowMissingColumns=True)
    joined = with_puid.join(
        others, (F.col(PUID) == F.col("_puid")) & (F.col("_alone") | (F.col(ACCOUNT) != F.col("_other_account_number"))), "left"
    )
    paired = F.coalesce(~F.col("_alone"), F.lit(False))
    # A payment id pairs in a run if two accounts are known there, so each leg with an account then has another one.
    in_pairs = F.when(F.col(ACCOUNT).isNull(), F.lit(0)).otherwise(F.coalesce("_pairs", F.lit(0)))
    both_known = runs(lambda i, end: F.greatest(at, "_other_at") < end)
    of_row = F.when(paired, both_known.bitwiseAND(F.col("_pairs"))).otherwise(known.bitwiseAND(F.bitwise_not(in_pairs)))
    out = joined.select(*_ledger_shape(paired, lambda f: F.col(f"_other_{f}")), of_row.alias(RUNS)).where(F.col(RUNS) > 0)
    unpaired = legs.where(F.col(PUID).isNull()).select(
        *_ledger_shape(F.lit(False), lambda f: F.lit(None).cast("string")), known.alias(RUNS)
    )
    return out.unionByName(unpaired.where(F.col(RUNS) > 0))


def _paired_strictly(legs: DataFrame) -> DataFrame:
    """Legs with a puid, once each; the two that name a counterparty take each other's fields."""
    named = F.col(COUNTERPARTY).isNotNull()
    side = F.struct(*[F.col(f"src_{f}").alias(f) for f in SIDE_FIELDS])
    partners = (
        legs.where(named)
        .groupBy(F.col(PUID).alias("_puid"))
        .agg(F.min(side).alias("_low"), F.max(side).alias("_high"), F.count(F.lit(1)).alias("_named"))
        .where((F.col("_named") == 2) & (F.col("_low.account_number") != F.col("_high.account_number")))
    )
    paired = named & F.col("_puid").isNotNull()
    is_low = F.col(ACCOUNT) == F.col("_low.account_number")
    return legs.join(partners, F.col(PUID) == F.col("_puid"), "left").select(
        *_ledger_shape(paired, lambda f: F.when(is_low, F.col(f"_high.{f}")).otherwise(F.col(f"_low.{f}"))),
        paired.alias("_paired"),
    )


def transfer_leg_counts(legs: DataFrame) -> DataFrame:
    """Per non-NULL puid: leg counts, distinct accounts and feeds, and whether it pairs."""
    return (
        legs.where(F.col(PUID).isNotNull())
        .groupBy(PUID)
        .agg(
            F.count(F.lit(1)).alias("leg_count"),
            F.count(F.when(F.col(COUNTERPARTY).isNotNull(), F.lit(1))).alias("counterparty_legs"),
            F.countDistinct(ACCOUNT).alias("account_count"),
            F.countDistinct("transaction_src").alias("feed_count"),
        )
        .withColumn("pairable", (F.col("counterparty_legs") == 2) & (F.col("account_count") >= 2))
    )
