import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.columns import utc_instant
from ledgerflow.operators.pairing import pair_legs, pair_legs_of_runs
from ledgerflow.sources.schemas import LEDGER_SCHEMA, LEG_COLUMNS

LEG_SCHEMA = T.StructType([f for f in LEDGER_SCHEMA.fields if f.name in LEG_COLUMNS])
WHEN = dt.datetime(2024, 1, 2, 3, 4, tzinfo=dt.timezone.utc)


def leg(tid, puid, account, dst=None, src="classic", product="DDA"):
    values = {c: None for c in LEG_COLUMNS}
    values.update(
        transaction_datetime=WHEN, transaction_id=tid, transaction_puid=puid, transaction_src=src,
        src_account_number=account, src_bsb_number="011234", src_product_code=product,
        dst_account_number=dst, transaction_amount=Decimal("1.00"),
    )
    return tuple(values[c] for c in LEG_COLUMNS)


def pairs(spark, legs, strict=False):
    out = pair_legs(spark.createDataFrame(legs, LEG_SCHEMA), strict=strict)
    return sorted((r.transaction_id, r.src_account_number, r.dst_account_number, r.dst_product_code) for r in out.collect())


def test_two_named_legs_pair_both_ways(spark):
    got = pairs(spark, [leg("1", "P", "A", "B"), leg("2", "P", "B", "A", product="CDA")])
    assert got == [("1", "A", "B", "CDA"), ("2", "B", "A", "DDA")]


def test_only_one_named_leg_stays_unpaired(spark):
    got = pairs(spark, [leg("1", "P", "A", "X"), leg("2", "P", "B")])
    assert got == [("1", "A", "X", None), ("2", "B", None, None)]


def test_same_account_and_three_named_legs_stay_unpaired(spark):
    assert pairs(spark, [leg("1", "P", "A", "A"), leg("2", "P", "A", "B")]) == [
        ("1", "A", "A", None), ("2", "A", "B", None)]
    assert len(pairs(spark, [leg("1", "Q", "A", "B"), leg("2", "Q", "B", "A"), leg("3", "Q", "C", "A")])) == 3


def test_third_leg_multiplies_unless_strict(spark):
    legs = [leg("1", "P", "A", "B"), leg("2", "P", "B", "A"), leg("3", "P", "C")]
    assert len(pairs(spark, legs)) == 6
    strict = pairs(spark, legs, strict=True)
    assert strict == [("1", "A", "B", "DDA"), ("2", "B", "A", "DDA"), ("3", "C", None, None)]


def test_null_puid_and_feed_in_key(spark):
    legs = [
        leg("1", None, "A", "B"),
        leg("7", "P", "A", "B"),
        leg("8", "P", "B", "A"),
        leg("7", "R", "C", "Z", src="plus"),
    ]
    got = pairs(spark, legs)
    assert ("1", "A", "B", None) in got
    assert ("7", "C", "Z", None) in got
    assert len(got) == 4


def test_repeated_legs_are_separate(spark):
    a = leg("1", "P", "A", "B")
    got = pairs(spark, [a, a, leg("2", "P", "B")])
    # Two counterparty legs (the copies) on one account name each other's account
    # through the third leg: the puid pairs, every leg takes every other-account leg.
    assert len(got) == 4


def test_runs_pair_in_one_pass_as_each_alone(spark):
    r = random.Random(5)
    made = [leg(str(i), r.choice([None, *map(str, range(150))]), r.choice(["A", "B", "C", None]), r.choice(["X", None])) for i in range(600)]
    days = [dt.datetime(2024, 1, r.randint(1, 9), tzinfo=dt.timezone.utc) for _ in made]
    at = LEG_COLUMNS.index("transaction_datetime")
    legs = spark.createDataFrame([(*row[:at], day, *row[at + 1 :]) for row, day in zip(made, days, strict=True)], LEG_SCHEMA)
    ends = [utc_instant(day) for day in ("2024-01-08", "2024-01-03", "2024-01-06")]
    together = [tuple(row) for row in pair_legs_of_runs(legs, ends).collect()]
    for i, end in enumerate(ends):
        alone = pair_legs(legs.where(F.col("transaction_datetime") < end)).collect()
        assert Counter(row[:-1] for row in together if row[-1] & 2**i) == Counter(map(tuple, alone))
