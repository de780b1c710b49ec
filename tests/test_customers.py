"""Customer flows and main-institution reports over hand-written rows; names and numbers are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from helpers import money, ts, write_sources

from ledgerflow.plans import customers

JUNE, MAY = dt.date(2024, 6, 1), dt.date(2024, 5, 1)


def leg(number, account, amount, other=None, bsb=None, at="2024-06-10T09:00:00"):
    return {
        "transaction_id": str(number), "transaction_datetime": None if at is None else ts(at), "transaction_amount": money(amount),
        "account_number": account, "transfer_destination_account_number": other, "payment_other_entity_account_bsb": bsb,
    }


def link(account, customer, legal="Y"):
    return {"account_number": account, "product_code": "DDA", "sub_product_code": "A", "ocv_id": customer, "legal_owner_indicator": legal}


def month_end(customer, day, flag):
    return {"ocv_id": customer, "summary_date": dt.date.fromisoformat(day), "all_retail_mfi_flag": flag}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_sources(spark, str(tmp_path_factory.mktemp("customers")), {
        "deposits_classic": [
            leg(1, "001", "-10.00", "2"),                      # a's joint account to a's own
            leg(2, "1", "-5.00", "3", "019999"),               # to b's account
            leg(3, "1", "7.00", "3", "020000"),                # b's number, but at another bank
            leg(4, "1", "1.50", None), leg(4, "1", "1.50", None),  # repeats count
            leg(5, "1", None, "9"),                            # an account without owner
            leg(6, "9", "100.00", "1"),                        # no owner: drops
            leg(7, "1", "100.00", "2", at=None), leg(8, "1", "100.00", "2", at="2024-07-01T00:00:00"),
            leg(9, "3", "4.00", "01", "", at="2024-05-31T23:59:59"),
        ],
        "deposits_plus": [leg(1, "0002", "10.00", "0001", "016111")],
        "account_links": [link("1", "a"), link("1", "c"), link("001", "a"), link("2", "a"), link("3", "b"), link("3", None), link("2", "b", "N"), link("9", "d", "y")],
        "customer_monthly": [
            month_end("a", "2024-04-30", 0), month_end("a", "2024-05-31", 1), month_end("a", "2024-06-30", 1), month_end("a", "2024-06-30", 1),
            month_end("b", "2024-04-30", 1), month_end("b", "2024-05-31", None), month_end("b", "2024-06-15", 1),
            month_end("c", "2024-04-30", 1), month_end("c", "2024-06-30", 1), month_end("e", "2024-05-31", 0), month_end("e", "2024-06-30", 0),
        ],
    })


def test_flows_by_kind_of_counterparty(spark, base):
    got = {(r.ocv_id, r.month): tuple(r)[2:] for r in customers.customer_monthly_flows(spark, base).collect()}
    zero = D("0.00")
    assert got == {
        # own in and out, bank in and out, outside in and out, transactions
        ("a", JUNE): (D("10.00"), D("-10.00"), zero, D("-5.00"), D("10.00"), zero, 7),
        # The joint owner doesn't own account 2.
        ("c", JUNE): (zero, zero, zero, D("-15.00"), D("10.00"), zero, 6),
        ("b", MAY): (zero, zero, D("4.00"), zero, zero, zero, 1),
    }


def test_changes_of_the_main_institution(spark, base):
    got = {(r.month, r.change): tuple(r)[2:] for r in customers.main_institution_changes(spark, base).collect()}
    zero, april = D("0.00"), dt.date(2024, 4, 1)
    assert got == {
        (april, "first"): (3, 0, zero, zero),
        (MAY, "gained"): (1, 0, zero, zero), (MAY, "lost"): (1, 1, zero, zero), (MAY, "first"): (1, 0, zero, zero),
        # c has no row for May.
        (JUNE, "kept"): (1, 1, D("10.00"), zero), (JUNE, "first"): (1, 1, D("10.00"), zero), (JUNE, "none"): (1, 0, zero, zero),
    }


def test_forecast_uses_earlier_months_only(spark, base, small):
    got = {r.ocv_id: r for r in customers.main_institution_forecast(spark, base).collect()}
    assert {k: (r.previous, r.actual) for k, r in got.items()} == {"a": (1, 1), "b": (1, None), "c": (1, 1), "e": (0, 0)}
    assert all(0 <= r.probability <= 1 for r in got.values())
    assert got["e"].probability < got["c"].probability
    earlier = {r.ocv_id: r.probability for r in customers.main_institution_forecast(spark, small, "2024-03-01").collect()}
    full = spark.read.parquet(f"{small}/customer_monthly.parquet")
    later_gone = full.where("summary_date < '2024-03-01'")

    class Cut(customers.Sources):
        def table(self, name):
            return later_gone if name == "customer_monthly" else super().table(name)

    original, customers.Sources = customers.Sources, Cut
    try:
        cut = customers.main_institution_forecast(spark, small, "2024-03-01").collect()
    finally:
        customers.Sources = original
    assert {r.ocv_id: r.probability for r in cut} == earlier
    assert {r.actual for r in cut} == {None}


def test_forecast_beats_the_share_of_main_months(spark, data_root):
    base = f"{data_root}/sf0.1"
    months = spark.read.parquet(f"{base}/customer_monthly.parquet").where("summary_date < '2024-06-01' and all_retail_mfi_flag is not null")
    share = months.distinct().groupBy("ocv_id").agg({"all_retail_mfi_flag": "avg"}).toDF("ocv_id", "share")
    rows = customers.main_institution_forecast(spark, base).where("actual is not null").join(share, "ocv_id").toPandas()
    assert len(rows) >= 500
    assert ((rows.probability - rows.actual) ** 2).mean() <= ((rows.share - rows.actual) ** 2).mean()
