"""Streaming jobs over the transaction feeds.

Feeds are read with ``readStream`` as Parquet file streams; lookups stay static. Every
job keeps a checkpoint, so a restart resumes where it stopped, and every sink write is
idempotent per micro-batch: appended rows go to the file sink (exactly once), and
``foreachBatch`` writers replace whole partitions keyed by the batch or by the groups
they recompute, so a replayed batch rewrites the same content instead of adding to it.

- ``stream_card_postings``: stateless conform, file sink.
- ``stream_revision_dedup``: streaming aggregation (newest revision per key, state store),
  update mode, upserted by key into a day-partitioned table.
- ``stream_leg_pairing``: the legs of each payment id are kept in the state store. A batch
  pairs those payment ids that it brings legs for, and appends changes: the ledger rows that
  now hold, and as retractions those that held before. Legs without a payment id never pair
  and pass straight to a file sink.
- ``stream_daily_flows``: the same changes, with term deposits and cards, are summed per
  flow. A batch appends the sums of its changes and reads no earlier ones; the snapshot is
  their total.

State is kept on the executors' disks (RocksDB), so it may outgrow their memory. All legs of
one payment id are one row of state: they are the few legs of one transfer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.incremental import KEY, UPDATED
from ledgerflow.operators.pairing import PUID, pair_legs, unpaired_rows
from ledgerflow.plans import flows as fl
from ledgerflow.plans import ledger as lg
from ledgerflow.session import configure, fresh_store
from ledgerflow.sources import storage
from ledgerflow.sources.schemas import LEDGER_SCHEMA, LEG_COLUMNS, SOURCE_SCHEMAS
from ledgerflow.sources.tables import FrameSources, Sources, source_path

DEPOSIT_FEEDS = ["deposits_classic", "deposits_plus"]
FLOW_FEEDS = [*DEPOSIT_FEEDS, "term_deposit_postings", "card_postings"]


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream location for a table: its folder, where new files of the feed land,
    or, for a table stored as one file, a pattern matching just that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one source table with its declared schema."""
    configure(spark)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, source_path(base, name)))


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# Cards -------------------------------------------------------------------------------


def stream_card_postings(spark: SparkSession, base: str, store: str, max_files: int | None = None) -> DataFrame:
    """Card postings conformed to the ledger shape as they stream in (file sink)."""
    taxonomy = lg.Lookups(Sources(spark, base)).taxonomy
    cards = lg.conform_cards(lg.posted_card_rows(read_stream(spark, base, "card_postings", max_files)), taxonomy)
    out = f"{store}/card_transactions"
    _run(cards.writeStream.format("parquet").option("path", out), f"{store}/_checkpoint_cards")
    return spark.read.schema(LEDGER_SCHEMA).parquet(out)


# Revisions ---------------------------------------------------------------------------

REVISION_COLUMNS = SOURCE_SCHEMAS["posting_revisions"].fieldNames()


def stream_revision_dedup(spark: SparkSession, base: str, store: str, max_files: int | None = None) -> DataFrame:
    """Newest revision per key, maintained in the state store as revisions stream in."""
    revisions = read_stream(spark, base, "posting_revisions", max_files)
    ordered = [UPDATED] + [c for c in REVISION_COLUMNS if c not in (KEY, UPDATED)]
    newest = revisions.groupBy(KEY).agg(F.max(F.struct(*ordered)).alias("_r")).select(
        KEY, *[F.col(f"_r.{c}").alias(c) for c in ordered]
    )
    target = f"{store}/latest_revisions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*REVISION_COLUMNS)
        if rows.limit(1).count() == 0:
            return
        storage.merge_upsert(batch.sparkSession, rows, target, [KEY])

    _run(newest.writeStream.outputMode("update").foreachBatch(upsert), f"{store}/_checkpoint_revisions")
    return storage.read_table(spark, target, SOURCE_SCHEMAS["posting_revisions"])


# Leg pairing -------------------------------------------------------------------------


def _streamed(spark: SparkSession, base: str, names: Sequence[str], max_files: int | None) -> FrameSources:
    """The tables below ``base``, the named ones as streams."""
    return FrameSources(spark, base, {name: read_stream(spark, base, name, max_files) for name in names})


def _transfers(legs: DataFrame) -> DataFrame:
    """All legs so far of each payment id that a batch brings legs for."""
    # In a stream this is the batch's own time, the same when the batch is repeated.
    arrived = legs.where(F.col(PUID).isNotNull()).withColumn("_arrived", F.current_timestamp())
    return arrived.groupBy(PUID).agg(F.collect_list(F.struct(*LEG_COLUMNS, "_arrived")).alias("legs")).select("legs")


def _pairing_changes(legs: DataFrame) -> DataFrame:
    """Ledger rows that a batch adds (``change`` 1) and retracts (-1), from the legs of its payment ids."""
    before = legs.where(F.col("_arrived") < F.col("_last"))
    return (
        pair_legs(legs.select(*LEG_COLUMNS)).withColumn("change", F.lit(1))
        .unionByName(pair_legs(before.select(*LEG_COLUMNS)).withColumn("change", F.lit(-1)))
    )


def _run_changes(stream: DataFrame, mode: str, path: str, name: str, changes: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``changes`` of each batch below ``path``; a repeated batch replaces its own rows only.

    The batch is stored first and read by the caller's session, where adaptive execution is on."""
    spark = stream.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        with storage.staged(spark, batch, storage.staging_path(path, f"{name}{batch_id}")) as rows:
            (changes(rows).withColumn("_batch", F.lit(f"{name}{batch_id}")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))

    _run(stream.writeStream.outputMode(mode).foreachBatch(add), f"{path}_checkpoint_{name}")


def _run_pairing(legs: DataFrame, path: str, changes: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``changes`` of the ledger rows that each batch of legs with a payment id adds and retracts."""
    transfers = _transfers(legs).select(F.array_max("legs._arrived").alias("_last"), F.inline("legs"))
    _run_changes(transfers, "update", path, "paired", lambda rows: changes(_pairing_changes(rows)))


def _standing(changes: DataFrame) -> DataFrame:
    """The ledger rows that no retraction took back, each as often as it holds."""
    columns = LEDGER_SCHEMA.fieldNames()
    left = changes.groupBy(*columns).agg(F.sum("change").cast("int").alias("_times")).where("_times > 0")
    return left.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*columns)


def stream_leg_pairing(
    spark: SparkSession, base: str, store: str, as_of=lg.DEFAULT_AS_OF, max_files: int | None = None
) -> DataFrame:
    """Pair transfer legs from both deposit feeds as they stream in."""
    legs = lg.enriched_deposit_legs(_streamed(spark, base, DEPOSIT_FEEDS, max_files), as_of)
    alone, changes = f"{store}/legs_without_payment_id", f"{store}/pairing_changes"
    single = unpaired_rows(legs.where(F.col(PUID).isNull()))
    _run(single.writeStream.format("parquet").option("path", alone), f"{alone}_checkpoint")
    _run_pairing(legs, changes, lambda rows: rows)
    schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("change", T.IntegerType())])
    paired = _standing(storage.read_or_empty(spark, changes, schema))
    return storage.read_or_empty(spark, alone, LEDGER_SCHEMA).unionByName(paired)


# Daily flows -------------------------------------------------------------------------


def stream_daily_flows(
    spark: SparkSession, base: str, store: str, as_of=lg.DEFAULT_AS_OF, max_files: int | None = None
) -> DataFrame:
    """Daily flow snapshot maintained as the four transaction feeds stream in."""
    sums = f"{store}/flow_changes"
    src = _streamed(spark, base, FLOW_FEEDS, max_files)
    lookups = lg.Lookups(src)
    legs = lg.enriched_deposit_legs(src, as_of, lookups)
    settled = unpaired_rows(legs.where(F.col(PUID).isNull())).unionByName(lookups.postings)
    inputs = fl.FlowInputs(Sources(spark, base), as_of)

    def summed(changes: DataFrame) -> DataFrame:
        return fl.snapshot_changes(inputs, changes)

    _run_changes(settled.withColumn("change", F.lit(1)), "append", sums, "settled", summed)
    _run_pairing(legs, sums, summed)
    return fl.snapshot_of_changes(storage.read_or_empty(spark, sums, fl.CHANGE_SCHEMA))


# Named jobs --------------------------------------------------------------------------


def streaming_card_postings(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Card postings conformed as the shards stream in."""
    return stream_card_postings(spark, base, store or fresh_store(spark, "streaming_card_postings"))


def streaming_revision_dedup(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Newest revision per key while the restating feed streams in."""
    return stream_revision_dedup(spark, base, store or fresh_store(spark, "streaming_revision_dedup"))


def streaming_leg_pairing(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Transfer legs paired as both deposit feeds stream in."""
    return stream_leg_pairing(spark, base, store or fresh_store(spark, "streaming_leg_pairing"))


def streaming_daily_flows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Daily flow snapshot maintained as the transaction feeds stream in."""
    return stream_daily_flows(spark, base, store or fresh_store(spark, "streaming_daily_flows"))
