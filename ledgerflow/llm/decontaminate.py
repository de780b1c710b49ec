"""Benchmark passages in documents, found by spaced seeds and verified word by word.

A spaced seed hashes the words under the ones of a fixed mask and skips those under its
zeros, so a replaced word spoils only the seeds that look at it. The seeds of all documents
are joined with those of the benchmark; a hit fixes how item and document lie on each other.
An item shorter than the masks has one seed, the hash of all its words.

Around each hit the words of the item are compared with those opposite, also as the hits at
up to ``SHIFT`` words beside it lay them, so that an added or left out word doesn't end a
passage. An item counts as leaked where at least ``percent`` of its words stand in place, or
where a passage of it does that has at least ``PASSAGE`` words in place.

Words are lower-cased runs of letters and digits. Everything runs on built-in functions.

Odd rows: a null or empty text matches nothing; an item of one word matches wherever that word
stands. Repeated items and documents are reported once per id. A null id is no id and isn't
reported. ``start_word`` is where the item's first word lies or would lie: below 0 if the document
begins inside the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored

#: Both of one length, so that a place has a seed under each.
MASKS = ("11010110", "11100101")
PERCENT = 80
#: Equal words that make a quoted part of an item a leak, and how far apart hits of one passage may lie.
PASSAGE, SHIFT = 13, 4


def words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """One row per place and mask: key, ``at`` and ``seed``."""
    places = F.size("words") - len(MASKS[0]) + 1
    shifted = [F.slice("words", i + 1, places).alias(f"w{i}") for i in range(len(MASKS[0]))]
    windows = table.where(places > 0).select(key, F.posexplode(F.arrays_zip(*shifted)).alias("at", "window"))
    under = [F.xxhash64(F.lit(mask), *(f"window.w{i}" for i, bit in enumerate(mask) if bit == "1")) for mask in MASKS]
    return windows.select(key, "at", F.explode(F.array(*under)).alias("seed"))


def _whole(table: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """One row per place and size: key, ``at`` and as ``seed`` the hash of so many words from there on."""

    def runs(size: int) -> Column:
        first = F.sequence(F.lit(0), F.size("words") - size)
        run = F.transform(first, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i + 1, size)).alias("seed")))
        return F.when(F.size("words") >= size, run)

    return table.select(key, F.explode(F.array(*map(runs, sizes))).alias("run")).select(key, F.inline("run"))


def _hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where seeds lay items on documents: doc_id, item_id and ``start``, the place of the item's first word."""
    #: Stored, so that its true size decides how it is joined.
    known = stored(_seeds(items, "item_id").withColumnRenamed("at", "item_at").distinct(), "item-seeds")
    start = (F.col("at") - F.col("item_at")).alias("start")
    hits = _seeds(texts, "doc_id").join(known, "seed").select("doc_id", "item_id", start)
    short = items.where(F.size("words").between(1, len(MASKS[0]) - 1))
    if sizes := sorted(row[0] for row in short.select(F.size("words")).distinct().collect()):
        short = short.select("item_id", F.xxhash64("words").alias("seed")).distinct()
        hits = hits.union(_whole(texts, "doc_id", sizes).join(short, "seed").select("doc_id", "item_id", F.col("at").alias("start")))
    return stored(hits.distinct(), "seed-hits")


def _is_quoted(places: Column, percent: int) -> Column:
    """Whether ``PASSAGE`` or more neighbours of the ascending ``places`` fill ``percent`` of the stretch that they span."""
    #: From the a-th place to the b-th, the share is reached if lead[b] + 100 - percent >= lead[a].
    lead = F.transform(places, lambda place, i: i * 100 - place * percent)
    ends = F.arrays_zip(
        F.slice(lead, F.lit(PASSAGE), F.size(places)).alias("last"),
        F.slice(lead, F.lit(1), F.greatest(F.size(places) - PASSAGE + 1, F.lit(0))).alias("first"),
    )
    none = F.struct(F.lit(2**31 - 1).alias("least"), F.lit(False).alias("found"))

    def extended(state: Column, end: Column) -> Column:
        least = F.least(state["least"], end["first"])
        return F.struct(least.alias("least"), (state["found"] | (end["last"] + 100 - percent >= least)).alias("found"))

    return F.aggregate(ends, none, extended, lambda state: state["found"])


def leaks(documents: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document and item leaked into it: where it starts, its words, those in place, their share."""
    texts = documents.where("doc_id is not null").select("doc_id", words("text").alias("words"))
    items = benchmark.where("item_id is not null").select("item_id", words("text").alias("words"))
    beside = Window.partitionBy("doc_id", "item_id").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    hits = _hits(texts, items).withColumn("starts", F.collect_list("start").over(beside))
    laid = hits.join(items.withColumnRenamed("words", "item"), "item_id").join(texts, "doc_id")

    def in_place(text: Column, starts: Column) -> Column:
        """Places of the item's words that the text has where one of ``starts`` lays them."""
        same = F.transform(
            "item", lambda word, i: F.when(F.exists(starts, lambda start: F.coalesce(F.get(text, start + i) == word, F.lit(False))), i)
        )
        return F.array_compact(same)

    #: The words as a lambda's variable, so that they are split once a row and not once a word.
    both = F.transform(
        F.array("words"),
        lambda text: F.struct(in_place(text, F.col("starts")).alias("places"), F.size(in_place(text, F.array("start"))).alias("n_own")),
    )
    placed = laid.select("doc_id", "item_id", "start", F.size("item").alias("n_words"), F.explode(both).alias("both")).select(
        "doc_id", "item_id", "start", "n_words", "both.*", F.size("both.places").alias("n_same")
    )
    leaked = (F.col("n_same") * 100 >= F.col("n_words") * percent) | _is_quoted(F.col("places"), percent)
    best = placed.where(leaked).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_same", "n_own", (-F.col("start")).alias("before"), "n_words")).alias("best")
    )
    return best.select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.n_same",
        (F.col("best.n_same") / F.col("best.n_words")).alias("similarity"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return leaks(read(spark, base, "documents", "doc_id", "text"), read(spark, base, "benchmark", "item_id", "text"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = leaks(docs, read(spark, base, "benchmark", "item_id", "text")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
