"""Loads of the restating posting feed into day-partitioned stored tables.

``incremental_load`` is restartable. Before any day is rewritten it stores the run's
plan (mark and reloaded days) and the full new content of those days below
``<target>_runs/<run stamp>``; a restart of the same run reuses both instead of
recomputing them from a half-rewritten target, so each day ends replaced whole and the
mark is read once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import as_date
from ledgerflow.operators import incremental as inc
from ledgerflow.session import fresh_store
from ledgerflow.sources import storage
from ledgerflow.sources.schemas import SOURCE_SCHEMAS
from ledgerflow.sources.tables import Sources

FIRST_DELIVERY_END = "2024-03-31"
FIRST_LOAD_TIME = "2024-04-01 02:00:00"
SECOND_LOAD_TIME = "2024-07-01 02:00:00"
STAMP = "inserted_datetime"


def ntz(value: str | dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal (wall-clock, no zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def _run_dir(target_path: str, stamp: str) -> str:
    return f"{target_path.rstrip('/')}_runs/{stamp.replace(' ', 'T').replace(':', '')}"


def ensure_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Align a stored table with ``schema``, rewriting it when its columns changed.

    New columns appear as typed NULLs, removed ones are dropped and changed types are
    cast; rows are staged before the rewrite, so nothing is lost if it is interrupted.
    """
    stored = storage.read_table(spark, path)
    if stored is None:
        return None
    if [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in schema.fields] or (
        {f.name: f.dataType for f in stored.schema.fields} == {f.name: f.dataType for f in schema.fields}
    ):
        return stored.select(*schema.fieldNames())
    synced = storage.stage(storage.sync_columns(stored, schema), storage.staging_path(path, "schema"))
    storage.write_snapshot(synced, path)
    return storage.read_table(spark, path, schema)


def load_with_schema_sync(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the stored table after aligning its schema to theirs."""
    ensure_schema(spark, path, rows.schema)
    storage.append_rows(rows, path)
    return storage.read_table(spark, path, rows.schema)


def _target_schema(source: DataFrame) -> T.StructType:
    return T.StructType(source.schema.fields + [T.StructField(STAMP, T.TimestampNTZType(), True)])


def plan_run(spark: SparkSession, source: DataFrame, target_path: str, stamp: str) -> tuple:
    """The run's mark and reloaded days, stored once and reused on restart."""
    plan_path = f"{_run_dir(target_path, stamp)}/plan"
    if not storage.finished(spark, plan_path):
        target = storage.read_table(spark, target_path)
        mark = inc.high_water_mark(target)
        days = inc.changed_day_rows(source, mark).withColumn("mark", F.lit(mark).cast("date"))
        days.coalesce(1).write.mode("overwrite").parquet(plan_path)
    rows = storage.read_table(spark, plan_path).collect()
    mark = rows[0]["mark"] if rows else None
    return mark, sorted(r[inc.DAY] for r in rows)


def stage_run(spark: SparkSession, source: DataFrame, target_path: str, stamp: str, days: list) -> DataFrame:
    """New content of the reloaded days: per key the newest revision among the days'
    source and stored rows (a source row wins a tie), stamped with the run's time."""
    content_path = f"{_run_dir(target_path, stamp)}/content"
    schema = _target_schema(source)
    if storage.finished(spark, content_path):
        return storage.read_table(spark, content_path, schema)
    in_days = F.col(inc.DAY).isin(days) if days else F.lit(False)
    target = storage.read_table(spark, target_path, schema).where(in_days).drop(STAMP)
    candidates = source.where(in_days).withColumn("_source", F.lit(1)).unionByName(
        target.withColumn("_source", F.lit(0))
    )
    survivors = inc.newest_revision(candidates, [F.desc("_source")]).drop("_source").withColumn(STAMP, ntz(stamp))
    return storage.stage(survivors, content_path)


def incremental_load(spark: SparkSession, source: DataFrame, target_path: str, stamp: str) -> DataFrame:
    """One incremental load of ``source`` into the target at ``target_path``.

    An empty target takes a full load (newest revision per key). Otherwise the days
    holding a source row updated on or after the target's mark are replaced by their
    newest revisions; other days stay untouched, so a key that moved to a day not
    reloaded keeps its old row as well.
    """
    schema = _target_schema(source)
    existing = ensure_schema(spark, target_path, schema)
    if existing is None or existing.limit(1).count() == 0:
        full = inc.newest_revision(source).withColumn(STAMP, ntz(stamp))
        storage.write_snapshot(full, target_path)
        return storage.read_table(spark, target_path, schema)
    _, days = plan_run(spark, source, target_path, stamp)
    content = stage_run(spark, source, target_path, stamp, days)
    if days:
        storage.overwrite_days(content, target_path)
        emptied = set(days) - set(storage.distinct_days(content))
        storage.clear_days(spark, target_path, sorted(emptied))
    return storage.read_table(spark, target_path, schema)


def first_delivery(revisions: DataFrame, end=FIRST_DELIVERY_END) -> DataFrame:
    """Rows of the feed updated up to ``end`` (the first delivery)."""
    return revisions.where(F.col(inc.UPDATED) <= F.lit(as_date(end)))


def later_delivery(revisions: DataFrame, end=FIRST_DELIVERY_END) -> DataFrame:
    """Rows of the feed updated after ``end``."""
    return revisions.where(F.col(inc.UPDATED) > F.lit(as_date(end)))


# Named jobs --------------------------------------------------------------------------


def incremental_posting_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Two incremental loads of the posting feed into an empty target."""
    revisions = Sources(spark, base).posting_revisions
    target = f"{store or fresh_store(spark, 'incremental_posting_load')}/postings"
    incremental_load(spark, first_delivery(revisions), target, FIRST_LOAD_TIME)
    return incremental_load(spark, revisions, target, SECOND_LOAD_TIME)


def revision_high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The mark after the first delivery and the number of days a load from it rereads."""
    revisions = Sources(spark, base).posting_revisions
    mark = inc.high_water_mark(first_delivery(revisions))
    changed = F.col(inc.UPDATED) >= F.lit(mark) if mark is not None else F.lit(False)
    return revisions.where(changed).agg(
        F.lit(mark).cast("date").alias("high_water_mark"),
        F.countDistinct(inc.DAY).alias("reloaded_days"),
    )


def changed_days(spark: SparkSession, base: str, mark=None) -> DataFrame:
    """Days an incremental load from ``mark`` rereads, with all and changed row counts."""
    revisions = Sources(spark, base).posting_revisions
    if mark is None:
        mark = inc.high_water_mark(first_delivery(revisions))
    changed = F.col(inc.UPDATED) >= F.lit(as_date(mark)) if mark is not None else F.lit(False)
    return (
        revisions.groupBy(inc.DAY)
        .agg(F.count(F.lit(1)).alias("rows_in_day"), F.count(F.when(changed, 1)).alias("changed_rows"))
        .where(F.col("changed_rows") > 0)
    )


def latest_revision_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Newest revision of every key over all days."""
    return inc.newest_revision(Sources(spark, base).posting_revisions)


def overwrite_changed_days(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """A stored first delivery whose days present in the later batch are replaced."""
    revisions = Sources(spark, base).posting_revisions
    path = f"{store or fresh_store(spark, 'overwrite_changed_days')}/postings"
    storage.write_snapshot(first_delivery(revisions), path)
    storage.overwrite_days(later_delivery(revisions), path)
    return storage.read_table(spark, path, SOURCE_SCHEMAS["posting_revisions"])


def merge_upsert(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Keyed upsert of the later delivery's newest revisions into the first's."""
    revisions = Sources(spark, base).posting_revisions
    path = f"{store or fresh_store(spark, 'merge_upsert')}/postings"
    storage.write_snapshot(inc.newest_revision(first_delivery(revisions)), path)
    storage.merge_upsert(spark, inc.newest_revision(later_delivery(revisions)), path, [inc.KEY])
    return storage.read_table(spark, path, SOURCE_SCHEMAS["posting_revisions"])


def late_revision_report(spark: SparkSession, base: str) -> DataFrame:
    """Per business day, rows by revision lag."""
    return inc.late_revision_report(Sources(spark, base).posting_revisions)


def revision_key_moves(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose revisions place them on more than one day."""
    return inc.revision_key_moves(Sources(spark, base).posting_revisions)


def revision_repeat_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the feed delivered more than once."""
    return inc.revision_repeat_report(Sources(spark, base).posting_revisions)
