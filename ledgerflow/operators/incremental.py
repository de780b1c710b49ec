"""Incremental loads of a restating feed: high-water mark, changed days, newest revision.

The feed restates rows: a key may be revised several times, revisions can arrive months
late and can move a key to another business day. A load rereads every day holding a row
updated on or after the mark (the greatest update date already loaded) and keeps the
newest revision per key among those days' source and stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "key_hash"
UPDATED = "last_updated_date"
DAY = "transaction_date"


def high_water_mark(target: DataFrame | None, col: str = UPDATED):
    """Greatest ``col`` of the stored rows (one value to the driver), or ``None``."""
    if target is None:
        return None
    return target.agg(F.max(col)).first()[0]


def changed_day_rows(source: DataFrame, mark) -> DataFrame:
    """Distinct business days holding a source row updated on or after ``mark``."""
    return source.where(F.col(UPDATED) >= F.lit(mark)).select(DAY).distinct()


def newest_revision(rows: DataFrame, order: Sequence[Column] = (), key: str = KEY) -> DataFrame:
    """One row per key: the greatest update date, ties broken by ``order`` and then by
    every other column, so reruns pick the same row."""
    tie = [F.asc_nulls_first(c) for c in rows.columns if c not in (key, UPDATED)]
    w = Window.partitionBy(key).orderBy(F.desc(UPDATED), *order, *tie)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def late_revision_report(revisions: DataFrame) -> DataFrame:
    """Per business day, rows by how late they were updated (lag in days, negative as 0)."""
    lag = F.greatest(F.datediff(F.col(UPDATED), F.col(DAY)), F.lit(0))
    return (
        revisions.withColumn("_lag", lag)
        .groupBy(DAY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") == 0, 1)).alias("same_day"),
            F.count(F.when(F.col("_lag").between(1, 7), 1)).alias("within_week"),
            F.count(F.when(F.col("_lag").between(8, 31), 1)).alias("within_month"),
            F.count(F.when(F.col("_lag") > 31, 1)).alias("later"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def revision_key_moves(revisions: DataFrame) -> DataFrame:
    """Keys whose revisions fall on two or more business days."""
    return (
        revisions.distinct()
        .groupBy(KEY)
        .agg(
            F.countDistinct(DAY).alias("day_count"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count(F.lit(1)).alias("revisions"),
        )
        .where(F.col("day_count") >= 2)
    )


def revision_repeat_report(revisions: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once, with their number of copies."""
    return (
        revisions.groupBy(*revisions.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(KEY, DAY, UPDATED, "transaction_amount", "copies")
    )
