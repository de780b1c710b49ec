"""Rollups, nightly runs and feed checks over a few hand-written rows; names and numbers are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import money, rows_of, ts, write_sources
from pyspark.sql import functions as F

from ledgerflow.plans import flows as fl
from ledgerflow.plans import history as hi
from ledgerflow.plans import ledger as lg
from ledgerflow.plans import nightly, reports
from ledgerflow.sources.tables import Sources

DAY = dt.date(2024, 4, 10)
ACCOUNT = {"account_number": "100000001", "product_code": "DDA", "sub_product_code": "AA"}


def leg(number, amount, kind, other_bsb="021111", at="2024-04-10T09:00:00"):
    return ACCOUNT | {
        "transaction_id": str(number), "transaction_datetime": ts(at), "transaction_amount": money(amount),
        "transaction_type": kind, "account_bsb": "011234", "transfer_destination_account_number": "9",
        "transfer_destination_account_bsb": other_bsb,
    }


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_sources(spark, str(tmp_path_factory.mktemp("flows")), {
        "deposits_classic": [
            leg(1, "10.00", "SALARY"), leg(2, "5.50", "SALARY"), leg(3, "2.00", None), leg(4, None, "FEE"),
            leg(5, "-3.00", "FEE"), leg(5, "-3.00", "FEE"), leg(6, "7.00", "SALARY", other_bsb="999999"),
            leg(7, "1.00", "CARD", at="2024-05-20T09:00:00"), leg(8, "1.00", "CARD", at="2024-07-01T00:00:00"),
        ],
        "deposit_accounts": [ACCOUNT],
        "account_links": [ACCOUNT | {"ocv_id": "c", "legal_owner_indicator": "Y"}],
        "customer_monthly": [{"ocv_id": "c", "summary_date": dt.date(2024, 4, 30), "all_retail_mfi_flag": 1}],
        "bsb_directory": [{"bsb_number": "011234", "fi_name": "Own"}, {"bsb_number": "021111", "fi_name": "Other"}],
    })


def test_wide_rollup_has_a_count_and_an_amount_per_type(spark, base):
    wide = fl.daily_flows_wide_run(fl.FlowInputs(Sources(spark, base), "2024-05-01"))
    got = {r.flow_direction: r.asDict() for r in wide.collect()}
    assert set(got) == {"IN", "OUT"}
    into, out = got["IN"], got["OUT"]
    assert (into["transaction_date"], into["src_fi"], into["dst_fi"]) == (DAY, "Own", "Other")
    # The leg to an unlisted institution is no part of it.
    assert into["total_amount"] == Decimal("17.50")
    assert (into["salary_transaction_count"], into["salary_transaction_amount"]) == (2, Decimal("15.50"))
    assert (into["unidentified_transaction_count"], into["unidentified_transaction_amount"]) == (1, Decimal("2.00"))
    assert (into["mfi_transaction_count"], into["mfi_transaction_amount"]) == (3, Decimal("17.50"))
    assert (out["fee_transaction_count"], out["fee_transaction_amount"]) == (3, Decimal("-6.00"))
    assert out["total_amount"] == Decimal("-6.00")


def test_nightly_runs_keep_the_tables_of_separate_jobs(spark, base, tmp_path):
    dates = ["2024-05-01", "2024-06-01"]
    store = str(tmp_path / "nightly")
    current = nightly.nightly_refresh(spark, base, store, dates)
    log = hi.build_change_log(spark, base, str(tmp_path / "log"), dates)
    stored = hi.read_log(spark, f"{store}/flow_change_log")
    assert rows_of(stored, *log.columns) == rows_of(log, *log.columns)
    for generation in ("long", "wide"):
        alone = hi.build_merged(spark, base, str(tmp_path / generation), generation, dates)
        merged = spark.read.parquet(f"{store}/flows_{generation}")
        assert rows_of(merged, *alone.columns) == rows_of(alone, *alone.columns)
    before = rows_of(current, *current.columns)
    # The flag of April no longer holds in the June run, so its groups take the place of those of the first.
    assert {r.all_retail_mfi_flag for r in current.where("src_fi is not null").collect()} == {"N"}
    again = nightly.run_nightly(spark, base, store, dates[-1])
    assert rows_of(again, *again.columns) == before
    assert rows_of(hi.read_log(spark, f"{store}/flow_change_log"), *log.columns) == rows_of(log, *log.columns)


def test_first_nights_read_the_feeds_once_and_leave_what_single_nights_leave(spark, base, tmp_path, monkeypatch):
    dates = ["2024-05-01", "2024-07-01"]
    enriched = []
    enrich = lg.enriched_deposit_legs
    monkeypatch.setattr(lg, "enriched_deposit_legs", lambda *args: enriched.append(args) or enrich(*args))
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    current = nightly.nightly_refresh(spark, base, together, dates)
    assert len(enriched) == 1
    current = rows_of(current, *current.columns)
    for as_of in dates:
        expected = nightly.run_nightly(spark, base, single, as_of)
    assert current == rows_of(expected, *expected.columns)
    for name in ("unified_ledger", "daily_flows_snapshot", "flows_long", "flows_wide"):
        got, wanted = (spark.read.parquet(f"{store}/{name}") for store in (together, single))
        assert dict(got.dtypes) == dict(wanted.dtypes)
        assert rows_of(got, *wanted.columns) == rows_of(wanted, *wanted.columns), name


def test_failing_rows_are_quarantined_and_clean_ones_reach_the_ledger(spark, base, tmp_path):
    store = str(tmp_path)
    failing = reports.feed_validation(spark, base, store=store)
    assert rows_of(failing, "feed", "row_ref", "check", "occurrences") == [
        ("deposits_classic", "3", "unknown_type", 1),
        ("deposits_classic", "4", "null_amount", 1),
        ("deposits_classic", "5", "repeat", 2),
        ("deposits_classic", "8", "open_day", 1),
    ]
    assert spark.read.parquet(f"{store}/quarantine").count() == 4
    ledger = lg.unified_ledger(reports.clean_sources(spark, base, store))
    amounts = ledger.agg(F.count("*"), F.sum("transaction_amount")).first()
    assert tuple(amounts) == (4, Decimal("23.50"))
