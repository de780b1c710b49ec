from ledgerflow.operators.taxonomy import product_taxonomy
from ledgerflow.plans import jobs
from tests.helpers import source_frame

RETAIL, COMMERCIAL = "Australia Retail Division", "Commercial Division"
DEP, LOAN = "Deposits and other borrowings", "Net loans and advances"


def seed(**kw):
    row = {
        "division_name": RETAIL, "fum": DEP, "bu": "Banking Prod", "retail_mapping": "N/A",
        "commercial_mapping": "N/A", "psgl_product_code": "X", "deal_type": "DDA", "deal_subtype": "SA",
        "profit_centre": 30001234,
    }
    row.update(kw)
    return row


def labels(spark, rows):
    t = product_taxonomy(source_frame(spark, "taxonomy_seed", rows))
    return sorted(((r.v0, r.portfolio, r.product_group, r.cost_centre, r.product_code, r.sub_product_code) for r in t.collect()), key=repr)


def test_term_deposit_rules_split_on_cost_centre(spark):
    got = labels(spark, [
        seed(retail_mapping="TD Portfolio", psgl_product_code="TD0003", deal_type="CDA", deal_subtype="TD03"),
        seed(retail_mapping="TD Portfolio", psgl_product_code="TD0001", deal_type="CDA", deal_subtype="TD01",
             profit_centre=30239999),
        seed(retail_mapping="TD Portfolio", psgl_product_code="TD0001", deal_type="CDA", deal_subtype="TD01",
             profit_centre=None),
    ])
    assert sorted(got) == [
        ("Retail Deposits", "TD Portfolio", "Advance Notice TD - Retail", "3000", "CDA", "TD03"),
        ("Retail Deposits", "TD Portfolio", "Third Party Deposits", "3023", "CDA", "TD01"),
    ]


def test_savings_case_and_ledger_override(spark):
    got = labels(spark, [
        seed(retail_mapping="Savings Portfolio", psgl_product_code="V2PLUS", deal_type="DDA", deal_subtype="SA"),
        seed(retail_mapping="Savings Portfolio", psgl_product_code="ONLSAV", deal_subtype="XD|SAVING02"),
        seed(retail_mapping="Savings Portfolio", psgl_product_code="CMA002", deal_subtype="ZZ"),
        seed(retail_mapping="Savings Portfolio", psgl_product_code="SMSFCH", deal_subtype="SM"),
    ])
    assert ("Retail Deposits", "Savings Portfolio", "V2 Plus", "3000", "DDA", "V2") in got
    assert ("Retail Deposits", "Savings Portfolio", "Plus Save", "3000", "DDA", "XD|SAVING02") in got
    assert ("Retail Deposits", "Savings Portfolio", None, "3000", "DDA", "ZZ") in got
    assert ("Retail Deposits", "Savings Portfolio", "SMSF Cash Hub Account", "3000", "DDA", "SM") in got


def test_transaction_portfolio_and_offsets(spark):
    got = labels(spark, [
        seed(retail_mapping="Transaction Portfolio", psgl_product_code="ACC003", deal_subtype="PT"),
        seed(retail_mapping="Transaction Portfolio", psgl_product_code="CANBI2", deal_subtype="CB"),
        seed(bu="HOME LOANS", deal_subtype="HO"),
    ])
    assert sorted(g[2] for g in got) == ["Access", "CABI", "Home Loans Offsets"]


def test_commercial_deposits_show_td_as_tds(spark):
    got = labels(spark, [
        seed(division_name=COMMERCIAL, bu="Small to Medium Enterprise Banking", commercial_mapping="TD"),
        seed(division_name=COMMERCIAL, bu="Private Bank and Advice", commercial_mapping="CANBI"),
    ])
    assert sorted((g[1], g[2]) for g in got) == [("Private Bank and Advice", "CANBI"), ("Small to Medium Enterprise Banking", "TDs")]


def test_overlapping_loan_rules_each_label(spark):
    # Private Bank and Advice, Fixed: meets the commercial lending, commercial products
    # and private bank products rules at once.
    got = labels(spark, [seed(division_name=COMMERCIAL, fum=LOAN, bu="Private Bank and Advice", commercial_mapping="Fixed")])
    assert sorted((g[0], g[1], g[2]) for g in got) == [
        ("Commercial Lending", "Commercial Lending", "Private Bank and Advice"),
        ("Others", "Commercial Products", "Fixed"),
        ("Others", "Private Bank and Advice Products", "Fixed"),
    ]


def test_retail_lending_and_unmatched_rows(spark):
    got = labels(spark, [
        seed(fum=LOAN, bu="HOME LOANS", retail_mapping="Variable"),
        seed(fum=LOAN, bu="Consumer Cards"),
        seed(bu="Banking Prod ", retail_mapping="Savings Portfolio", psgl_product_code="SMSFCH"),
        seed(division_name="Institutional", bu="Markets"),
    ])
    assert sorted((g[1], g[2]) for g in got) == [("Cards and Payments", "Consumer Cards"), ("Home Loans", "Variable")]


def test_repeated_seed_rows_collapse(spark):
    row = seed(fum=LOAN, bu="Personal Lending")
    assert len(labels(spark, [row, row])) == 1


def test_taxonomy_is_served_in_display_order(spark, small):
    rows = [(r.v0, r.portfolio, r.product_group) for r in jobs.product_taxonomy(spark, small).collect()]
    assert rows == sorted(rows, key=lambda row: [(x is not None, (x or "").encode()) for x in row]) and len(set(rows)) > 1
