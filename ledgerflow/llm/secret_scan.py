"""Credentials in every version of every text, found by reading each different text once.

The ledger is a folder with two tables that grow from scan to scan:

- ``findings``: place of each match, by the text's digest and the version of the rule that found it;
- ``scanned``: the digests of the texts read so far, with the versions of the rules applied to them.

A scan addresses each text by its SHA-256, so copies and old versions that come again are one text.
It reads only texts with a rule version that the ledger lacks for them, applies only the rules
missing, and then joins the ledger's findings back to all rows. A rule's version is the digest of its
definition: a changed or a new rule is applied to all texts once, and no rule twice.

Findings are stored before their texts are entered as scanned. After a stop in between, the next scan reads
those texts again, and findings stored twice count once.

Odd rows: a null text counts as an empty one. Rows that repeat an id are kept, a null id too, and other columns
are ignored. Very long texts are searched whole, in time that grows with their length.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read
from ledgerflow.session import fresh_store
from ledgerflow.sources.storage import read_table

#: Rows of one text are dealt to so many groups when findings are joined back to them.
SPREAD = 32


class Rule(NamedTuple):
    """Matches of ``pattern``, from left to right, whose ``group`` has at least ``shortest`` characters."""

    name: str
    pattern: str
    group: int = 0
    shortest: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


#: Assigned passwords and tokens, cloud access keys and long hexadecimal keys.
BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Formats that name themselves: private keys, tokens of a code host, signed web tokens.
RULES = (
    *BASE,
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def address(text: Column) -> Column:
    """The digest by which the ledger knows a text."""
    return F.unhex(F.sha2(text, 256))


def _unseen(versions: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Each different text once, as ``blob`` and ``text``, with the rule versions ``due`` for it."""
    text = F.coalesce("text", F.lit(""))
    # Copies are combined before the shuffle, so a text that fills a third of the table is few rows in it.
    blobs = versions.select(address(text).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    current = F.array(*(F.lit(rule.version) for rule in rules))
    known = read_table(versions.sparkSession, f"{ledger}/scanned")
    if known is None:
        return blobs.withColumn("due", current)
    applied = known.groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("applied"))
    due = F.when(F.col("applied").isNull(), current).otherwise(F.array_except(current, "applied"))
    return blobs.join(applied, "blob", "left").select("blob", "text", due.alias("due")).where(F.size("due") > 0)


def _matches(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """blob, version, start and end (in characters, exclusive) of each match of a rule that is due."""
    found = {
        rule.version: F.when(F.array_contains("due", rule.version), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        for rule in rules
    }
    hit = blobs.select("blob", "text", *(column.alias(version) for version, column in found.items()))
    hit = hit.where(F.greatest(*(F.size(version) for version in found)) > 0)
    # A text is what stands between the matches and the matches in turn: their lengths add up to each match's place.
    lengths = [
        F.when(
            F.size(rule.version) > 0,
            F.struct(
                F.lit(rule.version).alias("version"), F.lit(rule.shortest).alias("shortest"),
                F.arrays_zip(
                    F.transform(F.split("text", rule.pattern, -1), F.length).alias("before"),
                    F.transform(rule.version, F.length).alias("whole"),
                    F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("part"),
                ).alias("lengths"),
            ),
        )
        for rule in rules
    ]
    by_rule = hit.select("blob", F.explode(F.array_compact(F.array(*lengths))).alias("rule"))
    each = by_rule.select("blob", "rule.version", "rule.shortest", F.posexplode("rule.lengths").alias("at", "length"))
    so_far = Window.partitionBy("blob", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("length.before") + F.coalesce("length.whole", F.lit(0))).over(so_far)
    placed = each.withColumn("end", end).where(F.col("length.part") >= F.col("shortest"))
    return placed.select("blob", "version", (F.col("end") - F.col("length.whole")).alias("start"), "end")


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``found`` (start, rule number, end; in this order) for each row of ``versions``.

    ``ledger`` is the folder of the ledger, which the first scan makes.
    """
    unseen = _unseen(versions, ledger, rules)
    _matches(unseen, rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", F.col("due").alias("versions")).write.mode("append").parquet(f"{ledger}/scanned")
    number = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)))
    found = versions.sparkSession.read.schema("blob binary, version string, start long, end long").parquet(f"{ledger}/findings")
    found = found.where(F.col("version").isin([rule.version for rule in rules]))
    by_blob = found.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", number[F.col("version")].alias("rule"), "end"))).alias("found"))
    # A text with many rows is dealt to several groups, each with its own copy of the findings.
    by_blob = by_blob.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = versions.select("doc_id", address(F.coalesce("text", F.lit(""))).alias("blob")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    )
    none = F.array().cast(by_blob.schema["found"].dataType)
    return rows.join(by_blob, ["blob", "part"], "left").select("doc_id", F.coalesce("found", none).alias("found"))


def secrets(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Counts, places and a digest of the credentials in each document."""
    found = scan(read(spark, base, "documents", "doc_id", "text"), ledger or fresh_store(spark, "secrets"))
    names = F.array(*(F.lit(rule.name) for rule in RULES))

    def spans(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", F.get(names, x["rule"]), x["start"], x["end"])), ",")

    def count(number: int) -> Column:
        # A second parameter of the lambda, even one with a default, would be given the place in the array.
        return F.size(F.filter("found", lambda x: x["rule"] == number)).cast("long")

    base_found = F.filter("found", lambda x: x["rule"] < len(BASE))
    counts = [count(i).alias(f"n_{rule.name}") for i, rule in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(spans(base_found), 256).alias("base_sha256"), spans(F.col("found")).alias("spans"))
