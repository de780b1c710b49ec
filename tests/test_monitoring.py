"""Missing deliveries, outflow alerts and forecasts over hand-written rows; names and numbers are made up for the tests."""

import datetime as dt
import statistics
from decimal import Decimal as D

from helpers import ts, write_sources

from ledgerflow.plans import monitoring

START = dt.date(2024, 1, 1)
OUTFLOW = "dst_fi string, transaction_date date, amount_out decimal(28,2)"


def day(i):
    return START + dt.timedelta(days=i)


def test_sources_that_delivered_nothing_or_too_little(spark, tmp_path):
    def deposits(*days):
        return [{"account_number": "1", "transaction_id": str(i), "transaction_datetime": ts(f"2024-01-0{d}T00:00:00")} for i, d in enumerate(days)]

    base = write_sources(spark, str(tmp_path), {
        "deposits_classic": deposits(1, 1, 1, 1, 2, 2, 3, 4, 4, 4),
        "term_deposit_postings": [{"post_date": d, "product_code": "CDA"} for d in (20240101, 20240102, 20240103, 20240104, 20240230, None, 20240701)],
        "card_postings": [{"shard": "g1", "record_from": ts("2024-01-05T10:00:00")}, {"shard": "x1", "record_from": ts("2024-01-06T10:00:00")}],
    })
    rows = monitoring.missing_deliveries(spark, base).collect()
    got = {(r.source, r.day.day): (r.rows, r.usual) for r in rows}
    assert len(rows) == len(got)
    # Four, two, one, three and no rows: the median is two.
    assert {k: v for k, v in got.items() if k[0] == "deposits_classic"} == {("deposits_classic", 5): (0, 2.0)}
    assert {k: v for k, v in got.items() if k[0] == "term_deposit_postings"} == {("term_deposit_postings", 5): (0, 1.0)}
    assert {k[1] for k in got if k[0] == "card_postings/g1"} == {1, 2, 3, 4}
    assert {k[1] for k in got if k[0] == "card_postings/p6"} == {1, 2, 3, 4, 5}
    assert len({k[0] for k in got}) == 15


def test_alerts_need_more_than_three_deviations(spark):
    amounts = {"steady": {i: D("12.34") for i in range(40)}, "young": {0: D(1), 27: D(1000)}, "quiet": {0: D(5), 29: D("0.01"), 58: D(1)}}
    amounts["varied"] = {i: D(10 + i % 3) for i in range(28)} | {28: D(14), 29: D(20)}
    rows = [(name, day(i), x) for name, days in amounts.items() for i, x in days.items()]
    got = {(r.dst_fi, r.transaction_date): (r.amount_out, r.threshold) for r in monitoring.alerts(spark.createDataFrame(rows, OUTFLOW)).collect()}
    want = {}
    for name, days in amounts.items():
        for i, x in days.items():
            before = [float(days.get(j, 0)) for j in range(i - 28, i)]
            threshold = statistics.mean(before) + 3 * statistics.pstdev(before)
            if i - min(days) >= 28 and float(x) > threshold + 1e-9:
                want[name, day(i)] = (x, threshold)
    assert got.keys() == want.keys() == {("quiet", day(29)), ("quiet", day(58)), ("varied", day(28)), ("varied", day(29))}
    assert all(abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_forecasts_use_the_past_only(spark):
    start = day(210)
    # Sundays are ten times as busy; one institution pays only once, one appears after the start.
    past = [("weekly", day(i), D(100 if day(i).weekday() == 6 else 10)) for i in range(210)] + [("once", day(3), D(7))]
    later = [("weekly", day(211), D(33)), ("late", day(212), D(5))]
    got = monitoring.forecasts(spark.createDataFrame(past + later, OUTFLOW), start.isoformat()).collect()
    assert len(got) == 56
    assert {(r.dst_fi, r.transaction_date): r.forecast for r in got} == {
        (name, day(210 + i)): (0.0 if name == "once" else 100.0 if day(210 + i).weekday() == 6 else 10.0) for name in ("weekly", "once") for i in range(28)
    }
    assert {(r.dst_fi, r.transaction_date): r.actual for r in got if r.actual} == {("weekly", day(211)): D("33.00")}


def test_forecasts_beat_last_week(spark, data_root):
    outflow = monitoring._daily_outflow(spark, f"{data_root}/sf0.1")
    rows = outflow.collect()
    amounts = {(r.dst_fi, r.transaction_date): float(r.amount_out) for r in rows}
    frame = spark.createDataFrame(rows, OUTFLOW)
    for start in (dt.date(2024, 6, 3), dt.date(2024, 4, 8)):
        week = dt.timedelta(days=7)
        got = monitoring.forecasts(frame, start).collect()
        missed = sum(abs(r.forecast - float(r.actual)) for r in got)
        plain = sum(abs(amounts.get((r.dst_fi, r.transaction_date - week * (1 + (r.transaction_date - start).days // 7)), 0) - float(r.actual)) for r in got)
        assert 0 < missed <= plain
