"""Pass-through accounts and the trace of their money, by hand and against plain Python; numbers are made up for the tests."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest
from helpers import money, ts, write_sources

from ledgerflow.operators.periods import over_period
from ledgerflow.plans import suspects
from ledgerflow.plans.ledger import closed_legs
from ledgerflow.sources.tables import Sources

DAY = dt.timedelta(days=1)


def leg(number, account, amount, at, other=None, bsb=None):
    return {
        "transaction_id": str(number), "transaction_datetime": ts(at), "transaction_amount": money(amount), "account_number": account,
        "transfer_destination_account_number": other, "transfer_destination_account_bsb": bsb,
    }


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rows = [
        leg(1, "1", "1000.00", "2024-03-01T10:00:00"),
        leg(2, "001", "-500.00", "2024-03-01T10:00:00", "2", "01"), leg(2, "001", "-500.00", "2024-03-01T10:00:00", "2", "01"),
        leg(3, "1", "-400.00", "2024-03-02T10:00:00", "8", "021111"),  # exactly 24 hours later
        leg(4, "1", "-1.00", "2024-03-02T10:00:01"),
        leg(5, "2", "-450.00", "2024-03-08T10:00:00", "0003"),  # exactly 168 hours after its arrival
        leg(6, "2", "-501.00", "2024-03-02T10:00:00", "4"),  # more than ever arrived
        leg(7, "3", "-450.00", "2024-03-08T09:59:59", "5"),  # before the money came
        leg(8, "3", "-20.00", "2024-03-09T10:00:00", "1"),
        leg(9, "1", "99.99", "2024-05-01T10:00:00"), leg(10, "1", "-99.99", "2024-05-01T11:00:00"),  # too small
        leg(11, "6", "100.00", "2024-05-01T10:00:00"), leg(12, "6", "-89.99", "2024-05-01T11:00:00"),
        leg(13, "7", "100.00", "2024-05-01T10:00:00"), leg(14, "7", "-100.01", "2024-05-01T11:00:00"),
    ]
    return write_sources(spark, str(tmp_path_factory.mktemp("suspects")), {"deposits_classic": rows[:5], "deposits_plus": rows[5:]})


def test_accounts_that_money_passes_through(spark, base):
    rows = suspects.pass_through_accounts(spark, base)
    first = rows.selectExpr("account_number", "incoming", "passes", "passed_amount", "unix_seconds(first_pass)", "unix_seconds(last_pass)")
    at = int(ts("2024-03-01T10:00:00").timestamp())
    assert [tuple(r) for r in first.collect()] == [("1", 1, 1, D("1000.00"), at, at)]


def test_money_is_followed_within_its_period_and_size(spark, base):
    rows = suspects.suspect_money_trace(spark, base).collect()
    assert {(r.account_number, r.bsb): (r.steps, r.payments, r.amount) for r in rows} == {
        ("2", None): (1, 1, D("500.00")), ("8", "021111"): (1, 1, D("400.00")), ("3", None): (2, 1, D("450.00")), ("1", None): (3, 1, D("20.00")),
    }


def test_aggregates_over_the_period_after_each_row(spark):
    import random

    r = random.Random(1)
    events = [(r.choice("ab"), r.randint(-60, 60), r.randint(1, 9)) for _ in range(200)]
    asked = [(r.choice("abc"), r.randint(-60, 60), i) for i in range(200)]
    got = over_period(
        spark.createDataFrame(asked, "key string, at long, id int"), spark.createDataFrame(events, "key string, at long, n int"), "key", 7, "n"
    )
    want = {i: sum(n for k, at, n in events if k == key and start <= at <= start + 7) for key, start, i in asked}
    assert {x.id: x.n or 0 for x in got.collect()} == want


def test_reports_equal_plain_searches(spark, data_root):
    base = f"{data_root}/sf0.01"
    legs = {}
    for r in closed_legs(Sources(spark, base)).collect():
        legs[r.transaction_src, r.transaction_id] = r
    legs = [r for r in legs.values() if r.transaction_amount is not None]
    out, into = defaultdict(list), []
    for r in legs:
        account = r.src_account_number.lstrip("0")
        if r.transaction_amount < 0:
            out[account].append(r)
        elif r.transaction_amount >= 100:
            into.append((account, r.transaction_datetime, r.transaction_amount))
    passed = []
    for account, at, amount in into:
        left = -sum((r.transaction_amount for r in out[account] if at <= r.transaction_datetime <= at + DAY), D(0))
        if amount * D("0.9") <= left <= amount:
            passed.append((account, at, amount))
    want = defaultdict(list)
    for account, at, amount in passed:
        want[account].append(amount)
    got = suspects.pass_through_accounts(spark, base).collect()
    assert {r.account_number: (r.passes, r.passed_amount) for r in got} == {a: (len(x), sum(x)) for a, x in want.items()}

    arrivals, done, reached, step = passed, set(), {}, 0
    while arrivals:
        step, found = step + 1, []
        for account, at, amount in arrivals:
            for r in out[account]:
                key = (r.transaction_src, r.transaction_id)
                other, bsb = r.dst_account_number, r.dst_bsb_number
                if other is None or key in done or -r.transaction_amount > amount or not at <= r.transaction_datetime <= at + 7 * DAY:
                    continue
                done.add(key)
                outside = bsb if bsb and not bsb.startswith("01") else None
                steps, n, total = reached.get((other.lstrip("0"), outside), (step, 0, D(0)))
                reached[other.lstrip("0"), outside] = (steps, n + 1, total - r.transaction_amount)
                if outside is None:
                    found.append((other.lstrip("0"), r.transaction_datetime, -r.transaction_amount))
        arrivals = found
    got = suspects.suspect_money_trace(spark, base).collect()
    assert {(r.account_number, r.bsb): (r.steps, r.payments, r.amount) for r in got} == reached
    assert reached
