"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.schemas import SOURCE_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def source_frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of a source table in its declared schema; missing columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_sources(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet``; tables not given are empty."""
    for name in SOURCE_SCHEMAS:
        source_frame(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
