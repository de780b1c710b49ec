"""ledgerflow: daily money-flow analytics for a retail bank, built on Spark DataFrames.

The package conforms deposit, term-deposit and card feeds into one ledger, pairs the
two legs of internal transfers, enriches legs with effective-dated cost centres, a
rule-based product taxonomy, an owner flag and institution names, and rolls them up
into fingerprinted daily flows that are versioned across runs.

Layout:

- ``sources``    declared source schemas, readers and table storage (writes).
- ``functions``  column expressions (directions, signs, hashing text, trimming).
- ``operators``  generic DataFrame -> DataFrame building blocks.
- ``plans``      the bank's jobs composed from operators (ledger, rollups, marts, loads).
- ``streaming``  Structured Streaming versions of the ledger stages.
"""

from ledgerflow.session import configure

__all__ = ["configure"]
