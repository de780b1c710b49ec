"""Daily rollups and their fingerprints.

Aggregations are plain ``groupBy().agg()`` so Spark combines map-side before the single
shuffle on the grouping keys; fingerprints are computed after aggregation, on the much
smaller grouped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import decimal_text, sha256_hex, trim_ws

UPPER_FIELDS = ("fi", "portfolio", "product_group")


def side_key_fields(side_fields: Sequence[str]) -> list[tuple[str, bool]]:
    """(column, upper-cased?) for the src_ then dst_ dimensions of a rollup."""
    return [(f"{side}_{f}", f in UPPER_FIELDS) for side in ("src", "dst") for f in side_fields]


def key_text(fields: Sequence[tuple[str, bool]], date_col: str = "transaction_date", direction_col: str = "flow_direction") -> Column:
    """The text hashed into ``row_key``.

    ISO date, direction, then each field with NULL as '' and surrounding white space
    removed, optionally upper-cased, all joined by ``|``. A NULL date or direction makes
    the whole text NULL.
    """
    parts: list[Column] = [F.col(date_col).cast("string"), F.col(direction_col)]
    for name, upper in fields:
        v = trim_ws(F.coalesce(F.col(name), F.lit("")))
        parts.append(F.upper(v) if upper else v)
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("|"), p)
    return out


def value_text(measures: Sequence[str]) -> Column:
    """The text hashed into ``hash_diff``: each measure as plain decimal text, by ``|``.

    A NULL measure makes the text, and so the hash, NULL.
    """
    parts = [decimal_text(F.col(m)) for m in measures]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("|"), p)
    return out


def fingerprint(df: DataFrame, key_fields: Sequence[tuple[str, bool]], measures: Sequence[str]) -> DataFrame:
    """Prepend ``row_key`` and ``hash_diff`` (SHA-256 hex of key and value texts)."""
    return df.select(
        sha256_hex(key_text(key_fields)).alias("row_key"),
        sha256_hex(value_text(measures)).alias("hash_diff"),
        *df.columns,
    )


def rollup_long(rows: DataFrame, dims: Sequence[str], amount: str = "transaction_amount") -> DataFrame:
    """Sum of amounts (NULL when all are NULL) and row count per distinct dimension tuple."""
    return rows.groupBy(*dims).agg(
        F.sum(amount).alias("transaction_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def rollup_wide(
    rows: DataFrame,
    dims: Sequence[str],
    buckets: Sequence[tuple[str, Column]],
    amount: str = "transaction_amount",
    count: str | None = None,
) -> DataFrame:
    """Conditional aggregation: a total, then a count and an amount per bucket.

    Buckets may overlap. A row outside every bucket adds only to the total; a bucket with
    no rows shows 0. One aggregation pass, no pivot. ``count`` names how many transactions a
    row stands for, if they have been summed up before.
    """
    a = F.col(amount)
    n = F.lit(1) if count is None else F.col(count)
    measures = [F.sum(a).alias("total_amount")]
    for name, cond in buckets:
        measures.append(F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint").alias(f"{name}_transaction_count"))
        measures.append(F.sum(F.when(cond, a).otherwise(F.lit(0))).alias(f"{name}_transaction_amount"))
    return rows.groupBy(*dims).agg(*measures)
