"""The transaction ledger: deposit, term-deposit and card feeds conformed to one shape.

Deposit legs are enriched with portfolio and product group (classic: effective-dated
cost centre, then taxonomy; plus: marketing code, then taxonomy), paired across both
feeds, and stacked with term-deposit and card transactions into the 23-column ledger.

Lookups are joined without a hint, so adaptive execution picks broadcast or a skew-aware
sort-merge join at run time. Enriched legs are stored before they are paired, so each feed
is read and enriched once, however many runs of a job pair them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import as_date, card_amount, signed_amount, utc_instant
from ledgerflow.operators.conform import conform, union_all
from ledgerflow.operators.lookups import cost_centre_map, marketing_codes
from ledgerflow.operators.pairing import RUNS, pair_legs, pair_legs_of_runs
from ledgerflow.operators.taxonomy import product_taxonomy
from ledgerflow.session import fresh_store
from ledgerflow.sources.schemas import LEDGER_SCHEMA, LEG_COLUMNS
from ledgerflow.sources.storage import stage
from ledgerflow.sources.tables import Sources

DEFAULT_AS_OF = "2024-07-01"
# The record end of the current version of a term-deposit posting.
CURRENT_RECORD_END = "9999-12-31T00:00:00+00:00"
DEFAULT_CARD_GROUP = "Consumer_Cards"
CARD_SOURCE = "Consumer_Cards"
TERM_DEPOSIT_SOURCE = "Term Deposit"


class Lookups:
    """Stage lookups and enriched rows that the runs of one job share.

    ``latest`` is the last run date of a job with several runs: rows enriched for it
    serve the earlier runs too, which only filter them by time. ``unused`` names columns of
    the legs that the job never reads: they are stored as NULL.
    """

    def __init__(self, src: Sources, latest=None, unused: Sequence[str] = ()):
        self.src = src
        self.unused = unused
        self.latest = latest
        self._taxonomy = None
        self._cost_centres = None
        self._legs = None
        self._closed = None
        self._postings = None

    def deposit_legs(self, as_of) -> DataFrame:
        """Enriched deposit legs of the days closed by ``as_of``, read from storage."""
        if self._legs is None or as_date(as_of) > self._closed:
            self._closed = max(as_date(as_of), as_date(self.latest or as_of))
            legs = enriched_deposit_legs(self.src, self._closed, self).withColumns({c: F.lit(None).cast("string") for c in self.unused})
            self._legs = stage(legs, fresh_store(self.src.spark, "deposit_legs"))
        return self._legs.where(F.col("transaction_datetime") < utc_instant(as_of))

    @property
    def postings(self) -> DataFrame:
        """Term-deposit and card transactions, the same in every run; stored if there are several."""
        if self._postings is None:
            rows = union_all([term_deposit_transactions(self.src, self), card_transactions(self.src, lookups=self)])
            self._postings = rows if self.latest is None else stage(rows, fresh_store(self.src.spark, "postings"))
        return self._postings

    @property
    def taxonomy(self) -> DataFrame:
        if self._taxonomy is None:
            self._taxonomy = product_taxonomy(self.src.taxonomy_seed)
        return self._taxonomy

    @property
    def cost_centres(self) -> DataFrame:
        if self._cost_centres is None:
            self._cost_centres = cost_centre_map(self.src.account_history)
        return self._cost_centres


def _deposit_base(feed: DataFrame, label: str, as_of) -> DataFrame:
    """Closed-day legs of one deposit feed with puid and raw counterparty resolved."""
    return feed.where(F.col("transaction_datetime") < utc_instant(as_of)).select(
        "transaction_datetime",
        "transaction_id",
        F.coalesce("transfer_puid", "payment_puid", "bpay_puid").alias("transaction_puid"),
        F.lit(label).alias("transaction_src"),
        "transaction_type",
        "transaction_status",
        F.col("account_number").alias("src_account_number"),
        F.col("account_bsb").alias("src_bsb_number"),
        F.col("product_code").alias("src_product_code"),
        F.col("sub_product_code").alias("src_sub_product_code"),
        F.col("marketing_code").alias("src_marketing_code"),
        F.lit(None).cast("string").alias("src_term"),
        F.coalesce("transfer_destination_account_number", "payment_other_entity_account_number").alias(
            "dst_account_number"
        ),
        F.coalesce("transfer_destination_account_bsb", "payment_other_entity_account_bsb").alias("dst_bsb_number"),
        "transaction_amount",
    )


def closed_legs(src: Sources, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Legs of both deposit feeds from the days closed by ``as_of``, before any lookup (repeats kept)."""
    return _deposit_base(src.deposits_classic, "classic", as_of).unionByName(_deposit_base(src.deposits_plus, "plus", as_of))


def _with_taxonomy(legs: DataFrame, taxonomy: DataFrame, on) -> DataFrame:
    t = taxonomy.select(
        F.col("portfolio").alias("src_portfolio"),
        F.col("product_group").alias("src_product_group"),
        F.col("product_code").alias("_t_product"),
        F.col("sub_product_code").alias("_t_sub"),
        F.col("cost_centre").alias("_t_centre"),
    )
    return legs.join(t, on(legs, t), "left")


def classic_legs(src: Sources, lookups: Lookups, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Classic-platform legs with cost centre (interval join) and taxonomy."""
    base = _deposit_base(src.deposits_classic, "classic", as_of)
    centres = lookups.cost_centres.where(F.col("acc_type") == "DDA").select(
        F.col("account_number").alias("_c_account"),
        F.col("bsb").alias("_c_bsb"),
        F.col("sub_product_code").alias("_c_sub"),
        F.col("cost_centre").alias("_c_centre"),
        F.col("effective_from_datetime").alias("_c_from"),
        F.col("effective_to_datetime").alias("_c_to"),
    )
    at = F.col("transaction_datetime").cast("timestamp_ntz")
    with_centre = base.join(
        centres,
        (F.right(F.col("src_account_number"), F.lit(9)) == F.col("_c_account"))
        & (F.expr("try_cast(right(src_bsb_number, 4) AS DECIMAL(38,9))") == F.col("_c_bsb"))
        & (F.col("src_sub_product_code") == F.col("_c_sub"))
        & (at >= F.col("_c_from"))
        & (at <= F.col("_c_to")),
        "left",
    )
    enriched = _with_taxonomy(
        with_centre,
        lookups.taxonomy,
        lambda l, t: (F.col("src_product_code") == F.col("_t_product"))
        & (F.col("src_sub_product_code") == F.col("_t_sub"))
        & (F.col("_c_centre").cast("string") == F.col("_t_centre")),
    )
    return enriched.select(*LEG_COLUMNS)


def plus_legs(src: Sources, lookups: Lookups, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plus-platform legs with every marketing code of the account and taxonomy."""
    base = _deposit_base(src.deposits_plus, "plus", as_of)
    codes = marketing_codes(src.account_view).select(
        F.col("account_number").alias("_m_account"), F.col("marketing_code").alias("_m_code")
    )
    with_code = base.join(codes, F.col("src_account_number") == F.col("_m_account"), "left")
    enriched = _with_taxonomy(
        with_code,
        lookups.taxonomy,
        lambda l, t: (F.concat(F.col("src_sub_product_code"), F.lit("|"), F.col("_m_code")) == F.col("_t_sub"))
        & (F.right(F.col("src_bsb_number"), F.lit(4)) == F.col("_t_centre")),
    )
    return enriched.select(*LEG_COLUMNS)


def enriched_deposit_legs(src: Sources, as_of=DEFAULT_AS_OF, lookups: Lookups | None = None) -> DataFrame:
    """Both deposit feeds as enriched legs, before transfer legs are paired."""
    lookups = lookups or Lookups(src)
    return classic_legs(src, lookups, as_of).unionByName(plus_legs(src, lookups, as_of))


def deposit_transactions(
    src: Sources, as_of=DEFAULT_AS_OF, strict: bool = False, lookups: Lookups | None = None
) -> DataFrame:
    """Deposit legs in the ledger shape, internal transfer legs carrying their other leg."""
    return pair_legs((lookups or Lookups(src)).deposit_legs(as_of), strict=strict)


def term_deposit_transactions(src: Sources, lookups: Lookups | None = None) -> DataFrame:
    """Current term-deposit postings in the ledger shape.

    The current version is selected with an equality filter on the record end, which
    reaches the Parquet scan. The posting date is read as yyyyMMdd at 00:00 UTC, the
    account is zero-padded to 23 digits, the BSB loses its dash and the amount is signed
    by its sign column alone. Cost centre and taxonomy come from the ``CDA`` records.
    """
    lookups = lookups or Lookups(src)
    current = src.term_deposit_postings.where(F.col("record_to") == utc_instant(CURRENT_RECORD_END))
    base = current.select(
        F.expr("try_to_timestamp(cast(post_date AS STRING), 'yyyyMMdd')").alias("transaction_datetime"),
        F.when(F.col("tran_type") == "C", F.lit("TD_CREDIT"))
        .when(F.col("tran_type") == "D", F.lit("TD_DEBIT"))
        .alias("transaction_type"),
        F.when(F.col("account_number").isNotNull(), F.format_string("%023d", F.col("account_number"))).alias(
            "src_account_number"
        ),
        F.replace(F.col("bsb"), F.lit("-"), F.lit("")).alias("src_bsb_number"),
        F.col("product_code").alias("src_product_code"),
        F.col("sub_product_code").alias("src_sub_product_code"),
        signed_amount("amount", "amount_sign").alias("transaction_amount"),
    )
    centres = lookups.cost_centres.where(F.col("acc_type") == "CDA").select(
        F.col("account_number").alias("_c_account"),
        F.col("bsb").alias("_c_bsb"),
        F.col("sub_product_code").alias("_c_sub"),
        F.col("cost_centre").alias("_c_centre"),
        F.col("effective_from_datetime").alias("_c_from"),
        F.col("effective_to_datetime").alias("_c_to"),
    )
    at = F.col("transaction_datetime").cast("timestamp_ntz")
    with_centre = base.join(
        centres,
        (F.right(F.col("src_account_number"), F.lit(9)) == F.col("_c_account"))
        & (F.expr("try_cast(src_bsb_number AS BIGINT)") == F.col("_c_bsb"))
        & (F.col("src_sub_product_code") == F.col("_c_sub"))
        & (at >= F.col("_c_from"))
        & (at <= F.col("_c_to")),
        "left",
    )
    enriched = _with_taxonomy(
        with_centre,
        lookups.taxonomy,
        lambda l, t: (F.col("src_product_code") == F.col("_t_product"))
        & (F.col("src_sub_product_code") == F.col("_t_sub"))
        & (F.col("_c_centre").cast("string") == F.col("_t_centre")),
    )
    return conform(
        enriched.withColumn("transaction_src", F.lit(TERM_DEPOSIT_SOURCE)),
        {c: c for c in [
            "transaction_datetime", "transaction_src", "transaction_type", "src_account_number",
            "src_bsb_number", "src_portfolio", "src_product_group", "src_product_code",
            "src_sub_product_code", "transaction_amount",
        ]},
        LEDGER_SCHEMA,
    )


def posted_card_rows(cards: DataFrame) -> DataFrame:
    """Posted debits and credits: input source not ``9``, posting flag 0, kind D or C."""
    return cards.where(
        (F.col("input_source") != "9") & (F.col("posting_flag") == 0) & F.col("kind").isin("D", "C")
    )


def conform_cards(cards: DataFrame, taxonomy: DataFrame, card_group: str = DEFAULT_CARD_GROUP) -> DataFrame:
    """Card postings (already filtered to posted rows) in the ledger shape.

    The taxonomy rows of ``card_group`` are matched on org (as a number) and logo (as
    text); every match yields a row, none leaves portfolio and product group NULL.
    """
    t = taxonomy.where(F.col("product_group") == card_group).select(
        F.col("portfolio").alias("src_portfolio"),
        F.col("product_group").alias("src_product_group"),
        F.expr("try_cast(product_code AS BIGINT)").alias("_t_org"),
        F.col("sub_product_code").alias("_t_logo"),
    )
    joined = cards.join(
        t, (F.col("org") == F.col("_t_org")) & (F.col("logo").cast("string") == F.col("_t_logo")), "left"
    )
    return conform(
        joined,
        {
            "transaction_datetime": "record_from",
            "transaction_src": F.lit(CARD_SOURCE),
            "transaction_type": "kind",
            "src_account_number": "account",
            "src_portfolio": "src_portfolio",
            "src_product_group": "src_product_group",
            "src_product_code": F.col("org").cast("string"),
            "src_sub_product_code": F.col("logo").cast("string"),
            "transaction_amount": card_amount("amount_cents", "kind"),
        },
        LEDGER_SCHEMA,
    )


def card_transactions(src: Sources, card_group: str = DEFAULT_CARD_GROUP, lookups: Lookups | None = None) -> DataFrame:
    """Posted card debits and credits in the ledger shape, in currency units."""
    lookups = lookups or Lookups(src)
    return conform_cards(posted_card_rows(src.card_postings), lookups.taxonomy, card_group)


def unified_ledger(src: Sources, as_of=DEFAULT_AS_OF, lookups: Lookups | None = None) -> DataFrame:
    """The 23-column ledger: deposit, term-deposit and card transactions stacked."""
    lookups = lookups or Lookups(src)
    return union_all([deposit_transactions(src, as_of, lookups=lookups), lookups.postings]).select(
        *LEDGER_SCHEMA.fieldNames()
    )


def ledger_of_runs(src: Sources, dates: Sequence, unused: Sequence[str] = ()) -> DataFrame:
    """The ledgers of several run dates as one: each row once, with the ``runs`` that have it."""
    lookups = Lookups(src, unused=unused)
    deposits = pair_legs_of_runs(lookups.deposit_legs(max(map(as_date, dates))), [utc_instant(d) for d in dates])
    postings = lookups.postings.withColumn(RUNS, F.lit(2 ** len(dates) - 1))
    return union_all([deposits, postings]).select(*LEDGER_SCHEMA.fieldNames(), RUNS)
