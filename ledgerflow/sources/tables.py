"""Reading the raw sources with their declared schemas.

Every table is read with an explicit ``StructType`` so that column pruning and filter
pushdown reach the Parquet scan and no schema inference runs over the data. A table
is addressed as ``<base>/<name>.parquet``; the base folder is always an argument.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import configure
from ledgerflow.sources.schemas import SOURCE_SCHEMAS


def source_path(base: str, name: str) -> str:
    """Location of one source table below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a named source table with its declared schema."""
    configure(spark)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(base, name))


class Sources:
    """The raw tables of one data folder, read on first use and cached per name.

    Caching here only memoises the lazy ``DataFrame`` objects (no data is persisted),
    so that one job referring to a table several times builds one scan node for it and
    Spark can reuse exchanges over it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.base, name)
        return self._frames[name]


class FrameSources(Sources):
    """Sources where some tables are given as DataFrames (for example one streamed
    micro-batch, or stored rows restricted to a few days); the rest are read from
    ``base`` as usual."""

    def __init__(self, spark: SparkSession, base: str, frames: dict[str, DataFrame]):
        super().__init__(spark, base)
        self._frames.update(frames)


def found_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema stored in the Parquet footers of ``path`` (no rows are read)."""
    return spark.read.parquet(path).schema


def schema_differences(table: str, declared: T.StructType, found: T.StructType) -> list[tuple]:
    """Missing, extra and retyped columns of one table, compared case-sensitively."""
    found_types = {f.name: f.dataType for f in found.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    rows = []
    for name, dtype in declared_types.items():
        if name not in found_types:
            rows.append((table, name, "missing", dtype.simpleString(), None))
        elif found_types[name] != dtype:
            rows.append((table, name, "type", dtype.simpleString(), found_types[name].simpleString()))
    for name, dtype in found_types.items():
        if name not in declared_types:
            rows.append((table, name, "extra", None, dtype.simpleString()))
    return rows


SCHEMA_PROBLEM = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
    ]
)


def source_schema_check(spark: SparkSession, base: str, names: Iterable[str] | None = None) -> DataFrame:
    """Report columns of each raw source that are missing, undeclared or of another type.

    Only file footers are read, one per table, so the check costs the same at any scale.
    The report is at most one row per declared or stored column.
    """
    configure(spark)
    rows: list[tuple] = []
    for name in names or SOURCE_SCHEMAS:
        rows += schema_differences(name, SOURCE_SCHEMAS[name], found_schema(spark, source_path(base, name)))
    return spark.createDataFrame(rows, SCHEMA_PROBLEM)


class SchemaMismatch(ValueError):
    """A source's stored columns differ from its declared schema."""


def require_schema(spark: SparkSession, path: str, declared: T.StructType, label: str) -> None:
    """Fail before any row is read when the stored schema of ``path`` differs."""
    problems = schema_differences(label, declared, found_schema(spark, path))
    if problems:
        raise SchemaMismatch(f"{label}: {problems}")


def card_shard_union(spark: SparkSession, shard_paths: Iterable[str]) -> DataFrame:
    """Stack card posting shards after checking each one's columns and types.

    Every shard is checked against the declared card schema from its footers before
    any rows are read; the shards are then scanned as one multi-path relation, which
    Spark splits into tasks by file size rather than by shard. ``family`` is the
    shard's letter and ``shard_number`` its number.
    """
    configure(spark)
    declared = SOURCE_SCHEMAS["card_postings"]
    paths = list(shard_paths)
    for path in paths:
        require_schema(spark, path, declared, path)
    cards = spark.read.schema(declared).parquet(*paths)
    return cards.withColumns(
        {
            "family": F.substring("shard", 1, 1),
            "shard_number": F.expr("try_cast(substring(shard, 2) AS INT)"),
        }
    )
