"""Stored tables on Parquet, partitioned by business day.

Writes are the only side effects in the package. Each helper states which day
partitions it replaces:

- ``write_snapshot``   replaces the whole table (days absent from the new rows vanish).
- ``overwrite_days``   replaces exactly the days present in the new rows.
- ``append_rows``      adds files, touching nothing stored.
- ``merge_upsert``     keyed upsert that rewrites only the days it touches.
- ``sync_columns``     aligns stored rows to a new schema (added, dropped, retyped).

Rows are rebalanced by day before writing so that each day is written as few files
rather than one file per task, while a large day is still split across tasks;
``MAX_RECORDS_PER_FILE`` bounds file size. Files are compressed with ``CODEC``, which makes half
of the hashes' text, where the default leaves it as it is.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerflow.functions.columns import packed_hash, unpacked_hash
from ledgerflow.operators.joins import null_safe_on

DAY = "transaction_date"
MAX_RECORDS_PER_FILE = 5_000_000
CODEC = "zstd"


def _clustered(df: DataFrame, partition: str) -> DataFrame:
    """Cluster rows by day for writing with a rebalance by the day column.

    Adaptive execution then merges small days into shared tasks (few files per day) and
    splits a large day across several tasks, so no day is funnelled through one task,
    without a sampling pass over the input. Hashes are packed on their way there.
    """
    hashes = [c for c in ("row_key", "hash_diff") if c in df.columns]
    rows = df.withColumns({c: packed_hash(c) for c in hashes}).hint("rebalance", partition)
    return rows.withColumns({c: unpacked_hash(c) for c in hashes})


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is present at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the write at ``path`` ran to its end; an interrupted one leaves no marker."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a stored table, or ``None`` when nothing is stored at ``path`` yet."""
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException:
        return None
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table stored at ``path``, or no rows when nothing is stored there yet."""
    stored = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def write_snapshot(df: DataFrame, path: str, partition: str = DAY, dealt: bool = False) -> None:
    """Replace the whole day-partitioned table with ``df``; ``dealt`` as in ``append_rows``."""
    (
        (df if dealt else _clustered(df, partition))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", CODEC)
        .partitionBy(partition)
        .parquet(path)
    )


def overwrite_days(df: DataFrame, path: str, partition: str = DAY) -> None:
    """Replace only the day partitions present in ``df``; other days stay as stored."""
    (
        _clustered(df, partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", CODEC)
        .partitionBy(partition)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str, partition: str = DAY, within: Sequence[str] = (), dealt: bool = False) -> None:
    """Append ``df`` to the day-partitioned table (created when absent); ``within`` names
    further partition columns below the day. ``dealt`` says that each day's rows already lie in few tasks."""
    (
        (df if dealt else _clustered(df, partition))
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", CODEC)
        .partitionBy(partition, *within)
        .parquet(path)
    )


def stage(df: DataFrame, staging_path: str) -> DataFrame:
    """Materialise ``df`` once at ``staging_path`` and return a scan of it.

    This cuts the lineage before a table is rewritten from rows that were read from it,
    so that a lost executor recomputes from the staged files, never from a table that is
    being replaced.
    """
    df.write.mode("overwrite").option("compression", CODEC).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written to the new ``folder`` and read by ``spark``; the folder goes when the block ends."""
    df.write.mode("errorifexists").parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def staging_path(path: str, label: str) -> str:
    """A fresh folder beside a stored table for one write's staged rows."""
    return f"{path.rstrip('/')}_staging/{label}-{uuid.uuid4().hex[:12]}"


def distinct_days(df: DataFrame, partition: str = DAY) -> list[dt.date]:
    """The (bounded) list of business days present in ``df``, for partition pruning."""
    return [r[0] for r in df.select(partition).distinct().collect()]


def _day_filter(days: Sequence, partition: str = DAY) -> F.Column:
    known = [d for d in days if d is not None]
    cond = F.col(partition).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(partition).isNull()
    return cond


def clear_days(spark: SparkSession, path: str, days: Sequence, partition: str = DAY) -> None:
    """Empty the given day partitions of the stored table at ``path``.

    Dynamic overwrite only replaces days that receive rows, so a day whose rows all
    moved elsewhere is cleared with a static ``INSERT OVERWRITE ... PARTITION`` of no
    rows through a temporary external table over the same folder. The table entry is
    dropped afterwards; dropping an external table leaves its files alone.
    """
    stored = read_table(spark, path)
    if stored is None or not days:
        return
    name = f"ledgerflow_clear_{uuid.uuid4().hex[:12]}"
    data = [f for f in stored.schema.fields if f.name != partition]
    part = stored.schema[partition]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + [part])
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data)
    configure_static = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    spark.sql(f"CREATE TABLE `{name}` ({cols}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
    try:
        for day in days:
            value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE `{name}` PARTITION (`{partition}` = {value}) "
                f"SELECT {empty} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", configure_static)


def merged_rows(target: DataFrame | None, source: DataFrame, keys: Sequence[str], keep_from_target: Sequence[str] = ()) -> DataFrame:
    """Keyed upsert of ``source`` into ``target`` as rows (no write).

    Matched target rows (keys compared null-safely) are replaced by the source row in
    every column except ``keep_from_target``, which keep the stored value; unmatched
    source rows are inserted and other target rows stay.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), null_safe_on(target, source.select(*keys), keys), "left_anti")
    if keep_from_target:
        # One stored row per key, so that keys stored twice don't multiply the source.
        t = target.groupBy(*keys).agg(*[F.min(c).alias(f"_kept_{c}") for c in keep_from_target])
        s = source.alias("s")
        joined = s.join(t, null_safe_on(s, t, keys), "left")
        replaced = joined.select(
            *[
                (F.coalesce(F.col(f"_kept_{c}"), F.col(f"s.{c}")) if c in keep_from_target else F.col(f"s.{c}")).alias(c)
                for c in source.columns
            ]
        )
        return kept.unionByName(replaced)
    return kept.unionByName(source)


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition: str = DAY,
    keep_from_target: Sequence[str] = (),
    same_day: bool = False,
) -> None:
    """Upsert ``source`` into the day-partitioned table at ``path``.

    Only the touched days are rewritten: the days of the source rows and the days of
    the stored rows they replace (a key may move day). The source is staged once; the
    new content of those days is written with dynamic partition overwrite, which stages
    its output and swaps the days in only at commit, so a retried task still reads the
    stored files. Untouched days keep their files. ``same_day`` says that a key never moves
    to another day, so that other days than the source's needn't be searched for it.
    """
    target = read_table(spark, path)
    if target is None:
        write_snapshot(source, path, partition)
        return
    src = stage(source, staging_path(path, "source"))
    source_days = set(distinct_days(src, partition))
    replaced_days = set()
    if not same_day:
        matched = target.join(src.select(*keys), null_safe_on(target, src.select(*keys), keys), "left_semi")
        replaced_days = set(distinct_days(matched, partition))
    days = sorted(source_days | replaced_days, key=lambda d: (d is None, d))
    touched = target.where(_day_filter(days, partition))
    new_content = merged_rows(touched, src, keys, keep_from_target)
    # Every source day receives rows, so a day can only empty when a replaced row sat
    # on a day the source does not write.
    emptied = set()
    if not replaced_days <= source_days:
        emptied = set(days) - set(distinct_days(new_content, partition))
    overwrite_days(new_content, path, partition)
    clear_days(spark, path, list(emptied), partition)


def sync_columns(stored: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored rows in ``schema``: new columns as typed NULLs, removed ones dropped,
    retyped ones cast."""
    present = set(stored.columns)
    return stored.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
