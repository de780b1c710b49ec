"""Joins whose keys may be NULL on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition comparing each key with ``<=>`` (NULL equals NULL)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """A join with one column per key, in which NULL keys meet each other."""
    l, r = left.alias("l"), right.alias("r")
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    rest = [F.col(f"{side}.{c}") for side, df in (("l", left), ("r", right)) for c in df.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.coalesce(f"l.{k}", f"r.{k}").alias(k) for k in keys], *rest)
