import datetime as dt

from ledgerflow.operators.lookups import (
    account_flags,
    cost_centre_map,
    cost_centre_overlaps,
    institution_directory,
    marketing_codes,
)
from tests.helpers import source_frame


def ntz(text):
    return dt.datetime.fromisoformat(text)


def test_cost_centre_envelope_bridges_a_b_a(spark):
    rows = [
        {"account_key": 100000001, "ledger": "dda", "product_code": "DDA", "sub_product_code": "SA", "bsb": 1234,
         "cost_centre": 3001, "valid_from": ntz("2023-01-01 00:00:00"), "valid_to": ntz("2023-03-31 00:00:00")},
        {"account_key": 100000001, "ledger": "dda", "product_code": "DDA", "sub_product_code": "SA", "bsb": 1234,
         "cost_centre": 3002, "valid_from": ntz("2023-04-01 00:00:00"), "valid_to": ntz("2023-06-30 00:00:00")},
        {"account_key": 100000001, "ledger": "dda", "product_code": "DDA", "sub_product_code": "SA", "bsb": 1234,
         "cost_centre": 3001, "valid_from": ntz("2023-07-01 00:00:00"), "valid_to": None},
        {"account_key": 555000000123, "ledger": "loan", "product_code": "ILS", "sub_product_code": "VAR", "bsb": 11234,
         "cost_centre": 3003, "valid_from": ntz("2023-01-01 00:00:00"), "valid_to": ntz("9999-12-31 00:00:00")},
        {"account_key": 7, "ledger": "dda", "product_code": "CDA", "sub_product_code": "SA", "bsb": 1,
         "cost_centre": 1, "valid_from": ntz("2023-01-01 00:00:00"), "valid_to": None},
    ]
    cc = cost_centre_map(source_frame(spark, "account_history", rows))
    got = {(r.account_number, r.acc_type, r.cost_centre): (r.effective_from_datetime, r.effective_to_datetime) for r in cc.collect()}
    assert got == {
        ("100000001", "DDA", 3001): (ntz("2023-01-01 00:00:00"), ntz("2023-03-31 00:00:00")),
        ("100000001", "DDA", 3002): (ntz("2023-04-01 00:00:00"), ntz("2023-06-30 00:00:00")),
        ("000000123", "HL", 3003): (ntz("2023-01-01 00:00:00"), ntz("9999-12-31 00:00:00")),
    }
    overlaps = cost_centre_overlaps(cc).collect()
    assert overlaps == []


def test_overlapping_envelopes_are_reported_once(spark):
    base = {"account_key": 1, "ledger": "cda", "product_code": "CDA", "sub_product_code": "TD01", "bsb": 11234}
    rows = [
        base | {"cost_centre": 3001, "valid_from": ntz("2023-01-01 00:00:00"), "valid_to": ntz("2023-02-01 00:00:00")},
        base | {"cost_centre": 3002, "valid_from": ntz("2023-02-01 00:00:00"), "valid_to": ntz("2023-03-01 00:00:00")},
        base | {"cost_centre": 3001, "valid_from": ntz("2023-03-01 00:00:00"), "valid_to": ntz("2023-04-01 00:00:00")},
    ]
    got = cost_centre_overlaps(cost_centre_map(source_frame(spark, "account_history", rows))).collect()
    assert [(r.cost_centre_a, r.cost_centre_b, r.overlap_from, r.overlap_to) for r in got] == [
        (3001, 3002, ntz("2023-02-01 00:00:00"), ntz("2023-03-01 00:00:00"))]


def test_account_flags_use_prior_month_and_exact_owner_indicator(spark):
    accounts = source_frame(spark, "deposit_accounts", [
        {"account_number": "A", "product_code": "DDA", "sub_product_code": "SA", "marketing_code": "M"},
        {"account_number": "A", "product_code": "DDA", "sub_product_code": "SA", "marketing_code": "M"},
        {"account_number": "B", "product_code": "DDA", "sub_product_code": "SA", "marketing_code": None},
        {"account_number": "C", "product_code": "DDA", "sub_product_code": "SA", "marketing_code": None},
    ])
    links = source_frame(spark, "account_links", [
        {"account_number": "A", "product_code": "DDA", "sub_product_code": "SA", "ocv_id": "1", "legal_owner_indicator": "Y"},
        {"account_number": "A", "product_code": "DDA", "sub_product_code": "SA", "ocv_id": "2", "legal_owner_indicator": "Y"},
        {"account_number": "B", "product_code": "DDA", "sub_product_code": "SA", "ocv_id": "1", "legal_owner_indicator": "Y"},
        {"account_number": "C", "product_code": "DDA", "sub_product_code": "SA", "ocv_id": "2", "legal_owner_indicator": "y"},
    ])
    monthly = source_frame(spark, "customer_monthly", [
        {"ocv_id": "1", "summary_date": dt.date(2024, 2, 29), "all_retail_mfi_flag": 0},
        {"ocv_id": "2", "summary_date": dt.date(2024, 2, 29), "all_retail_mfi_flag": 1},
        {"ocv_id": "1", "summary_date": dt.date(2024, 3, 31), "all_retail_mfi_flag": 1},
    ])
    got = {(r.account_number, r.marketing_code): r.all_retail_mfi_flag
           for r in account_flags(accounts, links, monthly, "2024-03-15").collect()}
    assert got == {("A", "M"): "Y", ("B", None): "N"}


def test_directory_override_and_marketing_pairs(spark):
    d = source_frame(spark, "bsb_directory", [
        {"bsb_number": "016111", "fi_name": "Old"}, {"bsb_number": "016111", "fi_name": "Other"},
        {"bsb_number": "012345", "fi_name": "Bank "}, {"bsb_number": "012345", "fi_name": "BANK"},
        {"bsb_number": "019999", "fi_name": ""}, {"bsb_number": "019999", "fi_name": None},
    ])
    got = sorted((r.bsb_number, r.fi_name, r.interest_rate) for r in institution_directory(d).collect() if r.fi_name is not None)
    assert got == [("012345", "BANK", None), ("012345", "Bank ", None), ("016111", "Meridian Bank (Plus)", None),
                   ("019999", "", None)]
    assert institution_directory(d).count() == 5
    av = source_frame(spark, "account_view", [
        {"account_number": "A", "marketing_code": ""}, {"account_number": "A", "marketing_code": None},
        {"account_number": "A", "marketing_code": ""}, {"account_number": "A", "marketing_code": "X"},
    ])
    assert marketing_codes(av).count() == 3
