"""Jobs without reference SQL checked against plain-Python versions over the sf0.001 tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerflow.plans import ledger as lg
from ledgerflow.plans import reports
from ledgerflow.sources.schemas import LEDGER_COLUMNS, SIDE_FIELDS
from ledgerflow.sources.tables import Sources


def test_strict_pairing_matches_python(spark, small):
    src = Sources(spark, small)
    legs = [r.asDict() for r in lg.enriched_deposit_legs(src).collect()]
    by_puid = defaultdict(list)
    for leg in legs:
        if leg["transaction_puid"] is not None:
            by_puid[leg["transaction_puid"]].append(leg)
    want = Counter()
    for leg in legs:
        row = dict(leg)
        for f in SIDE_FIELDS[2:]:
            row[f"dst_{f}"] = None
        group = by_puid.get(leg["transaction_puid"], [])
        named = [g for g in group if g["dst_account_number"] is not None]
        if (
            leg["dst_account_number"] is not None
            and len(named) == 2
            and named[0]["src_account_number"] != named[1]["src_account_number"]
        ):
            other = named[1] if named[0]["src_account_number"] == leg["src_account_number"] else named[0]
            for f in SIDE_FIELDS:
                row[f"dst_{f}"] = other[f"src_{f}"]
        want[tuple(repr(row[c]) for c in LEDGER_COLUMNS)] += 1
    got = Counter(tuple(repr(r[c]) for c in LEDGER_COLUMNS) for r in lg.deposit_transactions(src, strict=True).collect())
    assert got == want


def test_transfer_components_match_union_find(spark, small):
    from ledgerflow.operators.pairing import pair_legs

    edges = pair_legs(lg.enriched_deposit_legs(Sources(spark, small)), paired_only=True).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges:
        if r.src_account_number != r.dst_account_number:
            parent[find(r.src_account_number)] = find(r.dst_account_number)
    members = defaultdict(set)
    for account in list(parent):
        members[find(account)].add(account)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.account_number: (r.component, r.size) for r in reports.transfer_account_components(spark, small).collect()}
    assert got == want


def test_sketches_within_tolerance(spark, small):
    ledger = lg.unified_ledger(Sources(spark, small)).collect()
    exact = defaultdict(set)
    for r in ledger:
        if r.transaction_datetime is not None and r.src_account_number is not None:
            exact[(r.transaction_datetime.date(), r.transaction_src)].add(r.src_account_number)
    for r in reports.approx_distinct_accounts_daily(spark, small).collect():
        n = len(exact.get((r.transaction_date, r.transaction_src), ()))
        assert r.accounts == n if n < 100 else abs(r.accounts - n) <= 0.05 * n
    sizes = defaultdict(list)
    for r in ledger:
        if r.transaction_amount is not None:
            sizes[(r.transaction_src, "IN" if r.transaction_amount >= 0 else "OUT")].append(abs(r.transaction_amount))
    for r in reports.approx_amount_quantiles(spark, small).collect():
        values = sorted(sizes[(r.transaction_src, r.flow_direction)])
        assert r.rows == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, start=1) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(1, 0.01 * len(values))


def test_heavy_counterparties_exact(spark, small):
    legs = reports.raw_legs(spark, small).where(F.col("dst_account_number").isNotNull()).collect()
    counts = Counter(r.dst_account_number for r in legs)
    n = sum(counts.values())
    got = {r.dst_account_number: r.legs for r in reports.approx_heavy_counterparties(spark, small).collect()}
    assert got == {a: c for a, c in counts.items() if c >= 0.005 * n}
