"""Tables that the operators of this package read, and those they store between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import configure, fresh_store
from ledgerflow.sources.tables import source_path


def read(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table below ``base``, or all of them."""
    table = configure(spark).read.parquet(source_path(base, name))
    return table.select(*columns) if columns else table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder below the cluster's shared one and read back,
    so that later steps neither recompute it nor depend on the executors that made it."""
    path = fresh_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
