"""Groups of documents that share most of their word shingles: a grouped prefix join.

Words are split at ASCII white space and A-Z is lower-cased. A document's set holds the
64-bit hashes of its distinct shingles of ``width`` words; a shorter text is one shingle.
Two documents are linked when their sets' Jaccard similarity reaches ``percent``.

1. One pass over the texts turns each into its set's size, fingerprint, parity bitmap and
   the low end of its hashes. Documents with equal sets collapse into the one with the
   smallest id, so a hot group of copies is one row from here on.
2. Shingles are put in one order for all documents: first the low hashes that few
   documents share, then the low hashes that many share, then the rest. Similar sets have
   a shingle in common among the first ``size - required overlap + 1``, their prefixes.
   Passages that many documents quote come last, so that they start few comparisons.
3. Each document is compared with two anchors out of those that lead the lists of its prefix
   shingles: the closest, and the one that most documents could join. That joins most near copies at a cost linear in their number.
4. Documents with identical prefix and size, already joined to each other, form a group.
   Pairs of groups that share a prefix shingle, and aren't joined yet, are filtered by size,
   by position and by their bitmaps' distance; what is left expands to its members. Their
   sketches, bitmaps that grow with the set, rule out nearly all that aren't similar, so
   few whole sets are sent to be compared.

No pair that reaches the threshold escapes: every filter is a bound, none is a sample.

Odd rows: texts that are null, empty or blank have an empty set and no link. Rows that repeat
an id count as one document for links and keep a row each. A null id is returned with a null
component. Columns beside the id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read, stored
from ledgerflow.operators.graph import connected_components

WIDTH, PERCENT = 3, 90
#: A shingle that more documents share than this goes to the end of the order.
COMMON = 32
BITMAP_LONGS = 4
#: Shingles of a set for each 64 bits of its sketch, at most.
SHINGLES_PER_LONG = 128
PRIME = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Hashes of the distinct word shingles of a text, in ascending order, as 63-bit numbers."""

    def __init__(self, width: int):
        self.width = width
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.power) < size:
            self.power, self.inverse = np.full((2, 2 * size), 1, np.uint64)
            self.power[1:], self.inverse[1:] = PRIME, pow(PRIME, -1, 1 << 64)
            np.cumprod(self.power, out=self.power)
            np.cumprod(self.inverse, out=self.inverse)

    def words(self, text: str | None) -> np.ndarray:
        """A hash for each word, the same wherever the word stands."""
        raw = np.frombuffer((text or "").encode().lower(), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[raw], [True]])))
        start, end = edges[::2], edges[1::2]
        self._grow(len(raw))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * self.power[: len(raw)], dtype=np.uint64)])
        return _mix((sums[end] - sums[start]) * self.inverse[start])

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words(text)
        width = min(self.width, len(words))
        if not width:
            return np.empty(0, np.int64)
        grams = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            grams = _mix(grams * np.uint64(PRIME) + words[i : len(words) - width + 1 + i])
        return np.unique(grams >> np.uint64(1)).astype(np.int64)


def prefix_size(n: int, percent: int) -> int:
    """How many leading shingles of a set of ``n`` must meet those of any similar set."""
    return n * (100 - percent) // 100 + 1


def _sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: id, set size ``n``, ``print`` of the whole set, ``bits``, ``sketch``, prefix ``size``, ``low``, ``rest``."""
    limit = int((1 << 63) * 1.25 * (100 - percent) / 100)

    def parity(found: np.ndarray, longs: int) -> np.ndarray:
        odd = np.bincount(found & (64 * longs - 1), minlength=64 * longs) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            rows = []
            for doc_id, named, text in zip(batch["doc_id"], batch["named"], batch["text"], strict=True):
                found = shingles(text)
                n, low = len(found), int(np.searchsorted(found, limit))
                bits, size = parity(found, BITMAP_LONGS), prefix_size(n, percent)
                longs = 1 << max(0, n // SHINGLES_PER_LONG).bit_length()
                sketch = parity(found, longs) if longs > BITMAP_LONGS else bits
                rest = found[low : max(low, size)]
                rows.append((doc_id, named, n, xxhash.xxh3_128_digest(found.tobytes()), bits, sketch, size, found[:low], rest))
            yield pd.DataFrame(rows, columns=["doc_id", "named", "n", "print", "bits", "sketch", "size", "low", "rest"])

    schema = (
        "doc_id long, named boolean, n long, print binary, bits array<long>, sketch array<long>, size int, low array<long>, rest array<long>"
    )
    #: A null among the ids would turn them into floating-point numbers in pandas.
    doc_id = F.col("doc_id").cast("long")
    rows = documents.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("named"), "text")
    return rows.mapInPandas(summarised, schema).withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop("named")


def _prefixes(sets: DataFrame, percent: int, common: int) -> DataFrame:
    """Adds ``prefix``, the leading shingles, and ``entries``, those of them that others may share."""
    low = sets.select("doc_id", F.explode("low").alias("gram"))
    shared = low.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > common).alias("many"))
    known = low.join(shared, "gram").groupBy("doc_id").agg(
        F.collect_list("gram").alias("shared"), F.collect_list(F.when(F.col("many"), F.col("gram"))).alias("many")
    )
    none = F.array().cast("array<long>")
    sets = sets.join(known, "doc_id", "left").withColumns(
        {"shared": F.coalesce("shared", none), "many": F.array_sort(F.coalesce("many", none))}
    )
    ordered = F.concat(F.array_except("low", "many"), "many", "rest")
    sets = sets.withColumn("prefix", F.slice(ordered, F.lit(1), F.col("size")))
    met = F.array_distinct(F.concat("shared", "rest"))
    return sets.withColumn("_met", met).select(
        "doc_id", "n", "bits", "prefix",
        F.transform(
            F.array_intersect("prefix", "_met"),
            lambda gram: F.struct((F.array_position("prefix", gram) - 1).cast("int").alias("at"), gram.alias("gram")),
        ).alias("entries"),
    )


def _can_match(a: str, b: str, percent: int, distance: Column) -> Column:
    """Whether sets of these sizes can be similar, with a first common shingle at ``at`` in each."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (most * (100 + percent) >= (n + m) * percent)
        & (distance * (100 + percent) <= (n + m) * (100 - percent))
    )


def _distance(a: str, b: str) -> Column:
    """Bits in which two bitmaps differ: no more than the shingles that only one set has."""
    return sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP_LONGS))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't differ in more bits than similar sets can."""
    both = pairs.join(sketches.toDF("a", "n", "left"), "a").join(sketches.toDF("b", "m", "right"), "b")
    longs = F.least(F.size("left"), F.size("right"))

    def folded(sketch: str) -> Column:
        """The sketch of the same set with half as many bits, if the other one has half as many."""
        halves = F.zip_with(F.slice(sketch, F.lit(1), longs), F.slice(sketch, longs + 1, longs), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > longs, halves).otherwise(F.col(sketch))

    differing = F.zip_with(folded("left"), folded("right"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    # Sizes more than twice apart can't be similar at any percentage from 50 on.
    within = 2 * longs >= F.greatest(F.size("left"), F.size("right"))
    return both.where(within & (apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent))).select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(width)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grams": [shingles(text) for text in batch["text"]]})

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    sets = stored(texts.mapInPandas(shingled, "doc_id long, grams array<long>"), "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    both = both.withColumn("_same", F.size(F.array_intersect("left", "right")))
    size = F.size("left") + F.size("right") - F.col("_same")
    return both.where(F.col("_same") * 100 >= size * percent).select("a", "b")


def _anchored(docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document with two anchors of its prefix shingles: the closest, and the one that most could join."""
    entries = docs.select("doc_id", "n", "bits", F.inline("entries"))
    anchor = entries.groupBy("gram").agg(F.min(F.struct("at", "doc_id", "n", "bits")).alias("to")).select("gram", "to.*")
    x, y = entries.alias("x"), anchor.alias("y")
    apart = _distance("x", "y")
    met = x.join(y, F.col("x.gram") == F.col("y.gram")).where(
        (F.col("x.doc_id") != F.col("y.doc_id")) & _can_match("x", "y", percent, apart)
    )
    met = stored(met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), apart.alias("apart")).distinct(), "anchors")
    wanted = met.groupBy("b").agg(F.count("*").alias("many"))
    chosen = met.join(wanted, "b").groupBy("a").agg(
        F.min(F.struct("apart", "b"))["b"].alias("closest"), F.max(F.struct("many", "b"))["b"].alias("central")
    )
    return chosen.select("a", F.explode(F.array_distinct(F.array("closest", "central"))).alias("b"))


def _grouped(docs: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents, not joined yet, from groups that pass all filters."""
    docs = docs.join(joined.toDF("doc_id", "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    #: Bits that all members have, and bits that any has: what bounds the distance of any two members.
    agreed = {f"{how}{i}": f(F.col("bits")[i]) for i in range(BITMAP_LONGS) for how, f in (("all", F.bit_and), ("any", F.bit_or))}
    key = ["n", "component", "prefix"]
    docs = docs.withColumn("group", F.xxhash64(*key))
    groups = docs.groupBy("group", "n", "component").agg(
        F.first("entries").alias("entries"), *(f.alias(name) for name, f in agreed.items())
    )
    entries = groups.select("group", "n", "component", *agreed, F.inline("entries"))
    x, y = entries.alias("x"), entries.alias("y")
    apart = sum(
        F.bit_count(
            F.col(f"{a}.all{i}").bitwiseAND(F.bitwise_not(F.col(f"{b}.any{i}")))
        )
        for i in range(BITMAP_LONGS)
        for a, b in (("x", "y"), ("y", "x"))
    )
    pairs = x.join(
        y,
        (F.col("x.gram") == F.col("y.gram"))
        & (F.col("x.component") < F.col("y.component"))
        & _can_match("x", "y", percent, apart),
    ).select(F.col("x.group").alias("g"), F.col("y.group").alias("h"), F.col("y.n").alias("n"), *(f"y.{name}" for name in agreed)).distinct()
    members = docs.select("group", "doc_id", "n", "bits", F.lit(0).alias("at"))
    h, u, v = pairs.withColumn("at", F.lit(0)).alias("h"), members.alias("u"), members.alias("v")
    # The bounds stand in the joins' conditions, so members that can't match are never written out.
    least = sum(
        F.bit_count(F.col("u.bits")[i].bitwiseAND(F.bitwise_not(F.col(f"h.any{i}"))))
        + F.bit_count(F.col(f"h.all{i}").bitwiseAND(F.bitwise_not(F.col("u.bits")[i])))
        for i in range(BITMAP_LONGS)
    )
    half = h.join(u, (F.col("h.g") == F.col("u.group")) & _can_match("u", "h", percent, least))
    half = half.select("h.h", "u.doc_id", "u.n", "u.bits", "u.at").alias("u")
    both = half.join(v, (F.col("u.h") == F.col("v.group")) & _can_match("u", "v", percent, _distance("u", "v")))
    return both.select(F.col("u.doc_id").alias("a"), F.col("v.doc_id").alias("b"))


def similar_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT, common: int = COMMON) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles, and component_id, the smallest id that links reach."""
    sets = stored(_sets(documents, width, percent), "sets")
    first = stored(
        sets.where("n > 0 and doc_id is not null").groupBy("print").agg(F.min_by(F.struct("doc_id", "n", "bits", "sketch", "size", "low", "rest"), "doc_id").alias("doc")),
        "distinct-sets",
    )
    docs = stored(_prefixes(first.select("doc.*"), percent, common).where(F.size("entries") > 0), "prefixes")
    sketches = first.select("doc.doc_id", "doc.n", "doc.sketch")
    anchored = stored(_likely(_anchored(docs, percent), sketches, percent), "anchored")
    near = stored(_verified(anchored, documents, width, percent), "anchor-links")
    joined = connected_components(near, "a", "b")
    rest = stored(_likely(_grouped(docs, joined, percent), sketches, percent), "group-pairs")
    links = near.unionByName(_verified(rest, documents, width, percent))
    components = connected_components(links, "a", "b").toDF("id", "component")
    named = first.select("print", F.col("doc.doc_id").alias("id")).join(components, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component")
    )
    linked = sets.select("doc_id", "n", "print").join(named, "print", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
    return linked


def jaccard_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read(spark, base, "documents", "doc_id", "text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents without those that link, at four fifths of five-word shingles, to one with a smaller id."""
    groups = similar_groups(docs, width=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
