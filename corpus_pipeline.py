"""A corpus pipeline: each stage works on the documents that the one before it kept.

Toxic documents go, one document of each group of near copies stays, documents that hold a
benchmark item go, personal data are masked, and what is left is encoded to token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.bpe import count_tokens
from ledgerflow.llm.decontaminate import drop_leaks
from ledgerflow.llm.jaccard import keep_one_of_each_group
from ledgerflow.llm.pii import mask_personal_data
from ledgerflow.llm.tables import read, stored
from ledgerflow.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_groups", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("bpe", count_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The result of all stages for the documents below ``base``; every stage is written and read again."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
