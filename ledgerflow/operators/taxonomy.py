"""Rule-based product taxonomy.

A seed row is labelled with *every* rule it meets (category ``v0``, ``portfolio`` and
``product_group``) and dropped when it meets none. The rules are held as data and
evaluated in a single pass over the seed: each rule becomes a conditional struct, the
matching structs are exploded, and duplicates are removed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETAIL = "Australia Retail Division"
COMMERCIAL = "Commercial Division"
DEPOSITS = "Deposits and other borrowings"
LOANS = "Net loans and advances"
SME = "Small to Medium Enterprise Banking"
DSI = "Diversified & Specialist Industries"
PBA = "Private Bank and Advice"

# Savings portfolio product groups: (ledger code, sub-products or None for any, label).
SAVINGS_GROUPS = [
    ("DDASAZ", ["SA"], "Progress Saver"),
    ("ONLSAV", ["ED"], "Online Saver"),
    ("ONLSAV", ["XD|SAVING01", "XD|SAVING02"], "Plus Save"),
    ("V2PLUS", ["V2"], "V2 Plus"),
    ("CMA002", ["ET"], "Share Investing"),
    ("CMA002", ["EB"], "CMA"),
    ("SMSFCH", None, "SMSF Cash Hub Account"),
]
# Transaction portfolio product groups: (ledger codes, sub-products or None, label).
TRANSACTION_GROUPS = [
    (["ACC003"], ["CX", "PT"], "Access"),
    (["ACC003"], ["XD|TRANSACT01"], "Plus Transact"),
    (["ACC002", "HPP001"], None, "Pensioner Advantage"),
    (["RSVBAZ"], None, "HPP"),
    (["CABI03", "CANBI2", "DDAS2Z"], None, "CABI"),
]
# Commercial loan products of the "Others" category.
PBA_PRODUCTS = ["Variable", "Fixed", "TCF", "Overdrafts", "Commercial Bills", "Commercial Cards"]
COMMERCIAL_PRODUCTS = PBA_PRODUCTS + ["Hire Purchase", "Lease"]
TD_THIRD_PARTY_CENTRES = ["3023", "3798"]


@dataclass(frozen=True)
class Rule:
    """One taxonomy rule.

    ``equal`` and ``among`` hold exact-match conditions, ``not_among`` exclusions and
    ``not_equal`` inequalities, all joined by AND; a NULL in a tested column fails the
    rule. ``group`` is a literal label, or ``("column", name)``, ``("td", name)`` (the
    column with ``TD`` shown as ``TDs``), ``("savings",)`` or ``("transaction",)``.
    """

    v0: str
    portfolio: str
    group: tuple | str
    equal: dict = field(default_factory=dict)
    among: dict = field(default_factory=dict)
    not_among: dict = field(default_factory=dict)
    not_equal: dict = field(default_factory=dict)


def _retail_deposit(**kw) -> dict:
    return {"division_name": RETAIL, "fum": DEPOSITS} | kw


RULES: list[Rule] = [
    Rule("Retail Deposits", "TD Portfolio", "Advance Notice TD - Retail",
         equal=_retail_deposit(retail_mapping="TD Portfolio", bu="Banking Prod", psgl_code="TD0003"),
         not_among={"cost_centre": TD_THIRD_PARTY_CENTRES}),
    Rule("Retail Deposits", "TD Portfolio", "Retail",
         equal=_retail_deposit(retail_mapping="TD Portfolio", bu="Banking Prod", psgl_code="TD0001"),
         not_among={"cost_centre": TD_THIRD_PARTY_CENTRES}),
    Rule("Retail Deposits", "TD Portfolio", "Third Party Deposits",
         equal=_retail_deposit(retail_mapping="TD Portfolio", bu="Banking Prod"),
         among={"psgl_code": ["TD0001", "TD0003"], "cost_centre": TD_THIRD_PARTY_CENTRES}),
    Rule("Retail Deposits", "Savings Portfolio", ("savings",),
         equal=_retail_deposit(retail_mapping="Savings Portfolio", bu="Banking Prod"),
         among={"psgl_code": ["DDASAZ", "ONLSAV", "V2PLUS", "CMA002", "SMSFCH"]}),
    Rule("Retail Deposits", "Transaction Portfolio", ("transaction",),
         equal=_retail_deposit(retail_mapping="Transaction Portfolio", bu="Banking Prod"),
         among={"psgl_code": ["ACC003", "ACC002", "HPP001", "RSVBAZ", "CABI03", "CANBI2", "DDAS2Z"]}),
    Rule("Retail Deposits", "Home Loans Offsets", "Home Loans Offsets",
         equal=_retail_deposit(bu="HOME LOANS")),
    Rule("Commercial Deposits", SME, ("td", "commercial_mapping"),
         equal={"division_name": COMMERCIAL, "fum": DEPOSITS, "bu": SME},
         among={"commercial_mapping": ["CABI", "CANBI", "TD"]}),
    Rule("Commercial Deposits", DSI, ("td", "commercial_mapping"),
         equal={"division_name": COMMERCIAL, "fum": DEPOSITS, "bu": DSI},
         among={"commercial_mapping": ["CABI", "CANBI", "TD"]}),
    Rule("Commercial Deposits", PBA, ("td", "commercial_mapping"),
         equal={"division_name": COMMERCIAL, "fum": DEPOSITS, "bu": PBA},
         among={"commercial_mapping": ["CABI", "CANBI", "TD"]}),
    Rule("Retail Lending", "Home Loans", ("column", "retail_mapping"),
         equal={"division_name": RETAIL, "fum": LOANS, "bu": "HOME LOANS"},
         among={"retail_mapping": ["Variable", "Fixed", "Equity", "Unproductive"]}),
    Rule("Retail Lending", "Cards and Payments", ("column", "bu"),
         equal={"division_name": RETAIL, "fum": LOANS},
         among={"bu": ["Personal Lending", "Consumer Cards"]}),
    Rule("Commercial Lending", "Commercial Lending", ("column", "bu"),
         equal={"division_name": COMMERCIAL, "fum": LOANS},
         not_equal={"commercial_mapping": "N/A"},
         among={"bu": [SME, DSI, PBA, "Asset Finance", "Asset Finance Dry"]}),
    Rule("Others", "Commercial Products", ("column", "commercial_mapping"),
         equal={"division_name": COMMERCIAL, "fum": LOANS},
         among={"bu": ["Commercial", DSI, PBA, "Asset Finance", "Asset Finance Dry"],
                "commercial_mapping": COMMERCIAL_PRODUCTS}),
    Rule("Others", "Private Bank and Advice Products", ("column", "commercial_mapping"),
         equal={"division_name": COMMERCIAL, "fum": LOANS},
         among={"bu": ["Commercial", PBA], "commercial_mapping": PBA_PRODUCTS}),
]


def _condition(rule: Rule) -> Column:
    cond = F.lit(True)
    for name, value in rule.equal.items():
        cond = cond & (F.col(name) == value)
    for name, value in rule.not_equal.items():
        cond = cond & (F.col(name) != value)
    for name, values in rule.among.items():
        cond = cond & F.col(name).isin(values)
    for name, values in rule.not_among.items():
        cond = cond & ~F.col(name).isin(values)
    return cond


def _group(rule: Rule) -> Column:
    g = rule.group
    if isinstance(g, str):
        return F.lit(g)
    kind = g[0]
    if kind == "column":
        return F.col(g[1])
    if kind == "td":
        return F.when(F.col(g[1]) == "TD", F.lit("TDs")).otherwise(F.col(g[1]))
    if kind == "savings":
        expr = None
        for code, subs, label in SAVINGS_GROUPS:
            cond = F.col("psgl_code") == code
            if subs is not None:
                cond = cond & F.col("sub_product_code").isin(subs)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr
    if kind == "transaction":
        expr = None
        for codes, subs, label in TRANSACTION_GROUPS:
            cond = F.col("psgl_code").isin(codes)
            if subs is not None:
                cond = cond & F.col("sub_product_code").isin(subs)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        return expr
    raise ValueError(f"unknown product group rule {g!r}")


TAXONOMY_COLUMNS = [
    "v0",
    "portfolio",
    "product_group",
    "division_name",
    "fum",
    "bu",
    "cost_centre",
    "product_code",
    "sub_product_code",
]


def prepare_seed(seed: DataFrame, ledger_overrides: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Derive the cost centre and product codes of each seed row.

    The cost centre is the first four characters of the profit centre; product and
    sub-product come from the deal type and sub-type, except for ledger codes listed in
    ``ledger_overrides`` (by default ``V2PLUS`` maps to product ``DDA``, sub-product ``V2``).
    """
    overrides = {"V2PLUS": ("DDA", "V2")} if ledger_overrides is None else ledger_overrides
    product = F.col("deal_type")
    sub_product = F.col("deal_subtype")
    for code, (prod, sub) in overrides.items():
        product = F.when(F.col("psgl_product_code") == code, F.lit(prod)).otherwise(product)
        sub_product = F.when(F.col("psgl_product_code") == code, F.lit(sub)).otherwise(sub_product)
    return seed.select(
        "division_name",
        "fum",
        "bu",
        "retail_mapping",
        "commercial_mapping",
        F.col("psgl_product_code").alias("psgl_code"),
        F.left(F.col("profit_centre").cast("string"), F.lit(4)).alias("cost_centre"),
        product.alias("product_code"),
        sub_product.alias("sub_product_code"),
    )


def classify(prepared: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Label every prepared seed row with all rules it meets, as distinct rows."""
    labels = [
        F.when(_condition(r), F.struct(F.lit(r.v0).alias("v0"), F.lit(r.portfolio).alias("portfolio"),
                                       _group(r).alias("product_group")))
        for r in (rules or RULES)
    ]
    matched = F.filter(F.array(*labels), lambda x: x.isNotNull())
    return (
        prepared.withColumn("label", F.explode(matched))
        .select("label.*", *TAXONOMY_COLUMNS[3:])
        .distinct()
    )


def product_taxonomy(seed: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Category, portfolio and product group per product, sub-product and cost centre.

    The result is small (bounded by the hand-kept seed times the number of rules), so
    it is safe to broadcast into the joins that use it. Sort with ``sort_taxonomy`` for
    display only; joins do not need an order.
    """
    return classify(prepare_seed(seed), rules)


def sort_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Display order: category, portfolio, product group (NULLs first)."""
    return taxonomy.orderBy(F.asc_nulls_first("v0"), F.asc_nulls_first("portfolio"), F.asc_nulls_first("product_group"))
