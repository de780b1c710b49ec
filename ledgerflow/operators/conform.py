"""Conforming feeds to a declared shape: renames, literal tags and typed NULL padding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, values: Mapping[str, Column | str], schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: each column from ``values`` (a column or a name),
    cast to its declared type; columns not given become typed NULLs."""
    cols = []
    for f in schema.fields:
        v = values.get(f.name)
        if v is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            c = F.col(v) if isinstance(v, str) else v
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``SELECT * EXCEPT(...)``."""
    return df.drop(*cols)


def blank_to_null_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn ``''`` into NULL in the given columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def fill_unknown(df: DataFrame, cols: Iterable[str], label: str = "N/A") -> DataFrame:
    """Show NULL values of the given string columns as ``label``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in cols})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union matched by column name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
