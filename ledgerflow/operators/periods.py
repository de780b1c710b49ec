"""Aggregates over the period that follows each row, in time that grows with the rows.

A sliding frame of a window function adds up its rows anew for every row, and keeps a busy key
in one task. Here the time line of each key is cut into slices as long as the period, so that a
period is the end of one slice and the start of the next. Running aggregates from the end and from
the start of each slice give both parts, and a busy key is as many groups as it has slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def over_period(
    asked: DataFrame, events: DataFrame, key: str, micros: int, value: str, how: Callable[[Column], Column] = F.sum
) -> DataFrame:
    """``asked`` with ``value``: ``how`` over the events of the same ``key`` from ``at`` to ``at`` plus
    ``micros``, both included, or NULL if there are none.

    ``at`` counts microseconds in both tables. ``how`` is an aggregate whose results for parts can be
    aggregated again, such as a sum or a maximum. Equal rows of ``asked`` become one.
    """
    at, slice_start = F.col("at"), F.col("at") - F.pmod(F.col("at"), F.lit(micros))
    columns = [c for c in asked.columns if c not in (key, "at")]
    row = F.struct("at", *columns)
    nothing = F.lit(None).cast(events.schema[value].dataType)
    rows = events.select(key, slice_start.alias("_slice"), at.alias("_at"), F.lit(0).alias("_part"), F.col(value).alias("_value"))
    rows = rows.withColumn("_row", F.lit(None).cast(asked.select(row.alias("r")).schema["r"].dataType))
    for part, moved in ((1, 0), (2, micros)):
        rows = rows.unionByName(
            asked.select(
                key, (slice_start + moved).alias("_slice"), (at + moved).alias("_at"), F.lit(part).alias("_part"),
                nothing.alias("_value"), row.alias("_row"),
            )
        )
    # At equal times events come before the rows that ask for them.
    in_slice = Window.partitionBy(key, "_slice").rowsBetween(Window.unboundedPreceding, 0)
    to_end = how(F.col("_value")).over(in_slice.orderBy(F.desc("_at"), "_part"))
    from_start = how(F.col("_value")).over(in_slice.orderBy("_at", "_part"))
    found = rows.select(key, "_part", "_row", to_end.alias("_to_end"), from_start.alias("_from_start")).where("_part > 0")
    part = F.when(F.col("_part") == 1, F.col("_to_end")).otherwise(F.col("_from_start"))
    return found.groupBy(key, "_row").agg(how(part).alias(value)).select(key, "_row.*", value)
