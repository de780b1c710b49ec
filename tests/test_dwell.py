"""How long money stays, against a plain queue for each account."""

import random
from collections import defaultdict, deque
from decimal import Decimal as D

from ledgerflow.plans import dwell
from ledgerflow.plans.suspects import deposit_moves

SCHEMA = "transaction_src string, transaction_id string, account string, at long, amount decimal(18,2), sub_product_code string"


def plain(moves):
    """Amounts by month and product: arrived, left within 7, 30 and 90 days, held."""
    totals, queues = defaultdict(lambda: [D(0)] * 5), defaultdict(deque)
    for m in sorted(moves, key=lambda m: (m["at"], m["amount"] < 0, m["transaction_id"], m["transaction_src"])):
        queue, amount = queues[m["account"]], m["amount"]
        if amount > 0:
            key = (m["at"] // dwell.DAY // 31, m["sub_product_code"])
            queue.append([m["at"], amount, key])
            totals[key][0] += amount
            totals[key][4] += amount
        while amount < 0 and queue:
            at, there, key = queue[0]
            gone = min(there, -amount)
            amount += gone
            queue[0][1] -= gone
            totals[key][4] -= gone
            for i, days in enumerate(dwell.PERIODS, start=1):
                totals[key][i] += gone if m["at"] - at <= days * dwell.DAY else 0
            if not queue[0][1]:
                queue.popleft()
    return totals


def compared(rows, moves):
    got = defaultdict(lambda: [D(0)] * 5)
    for r in rows:
        got[r.sub_product_code] = [a + b for a, b in zip(got[r.sub_product_code], tuple(r)[2:], strict=True)]
    want = defaultdict(lambda: [D(0)] * 5)
    for (_, product), values in plain(moves).items():
        want[product] = [a + b for a, b in zip(want[product], values, strict=True)]
    assert got == want and got


def test_money_leaves_first_in_first_out(spark):
    r = random.Random(6)
    moves = [
        {"transaction_src": r.choice(["classic", "plus"]), "transaction_id": f"{i:04}", "account": r.choice("ab"),
         "at": r.randint(0, 100 if i % 2 else 400) * dwell.DAY // r.choice([1, 2]), "amount": D(r.randint(-60, 50)), "sub_product_code": r.choice(["x", "y", None])}
        for i in range(400)
    ]
    compared(dwell.dwell_times(spark.createDataFrame([tuple(m[c.split()[0]] for c in SCHEMA.split(", ")) for m in moves], SCHEMA)).collect(), moves)


def test_stays_over_the_given_tables(spark, small):
    moves = [m.asDict() for m in deposit_moves(spark, small, "2024-07-01").where("amount is not null").collect()]
    rows = dwell.money_dwell_times(spark, small).collect()
    compared(rows, moves)
    assert all(r.left_7 <= r.left_30 <= r.left_90 <= r.arrived - r.held for r in rows)
    assert len(rows) == len({(r.month, r.sub_product_code) for r in rows})
