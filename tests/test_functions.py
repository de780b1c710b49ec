import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    card_amount,
    decimal_text,
    flow_direction,
    packed_hash,
    prior_month_end,
    signed_amount,
    trim_ws,
    unpacked_hash,
)


def test_decimal_text_drops_trailing_zeros(spark):
    df = spark.createDataFrame(
        [(Decimal("12.50"),), (Decimal("10.00"),), (Decimal("0.00"),), (Decimal("-3.05"),), (None,)],
        "a decimal(28,2)",
    )
    got = [r[0] for r in df.select(decimal_text("a")).collect()]
    assert got == ["12.5", "10", "0", "-3.05", None]


def test_trim_removes_unicode_white_space(spark):
    # Made-up padded names: tab, no-break space and ideographic space around the text.
    df = spark.createDataFrame([("\tBank A ",), ("　x y ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_ws("s")).collect()]
    assert got == ["Bank A", "x y", "", None]


def test_direction_sign_and_card_units(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00"), "+", 1250, "D"), (None, None, 1250, "C"), (Decimal("-1.00"), "-", None, "D")],
        "a decimal(18,2), sign string, cents long, kind string",
    )
    got = df.select(
        flow_direction("a").alias("d"), signed_amount("a", "sign").alias("s"), card_amount("cents", "kind").alias("c")
    ).collect()
    assert [r.d for r in got] == ["IN", "OUT", "OUT"]
    assert [r.s for r in got] == [Decimal("0.00"), None, Decimal("1.00")]
    assert [r.c for r in got] == [Decimal("12.50"), Decimal("-12.50"), None]


def test_prior_month_end():
    assert str(prior_month_end("2024-03-15")) == "2024-02-29"
    assert str(prior_month_end("2024-07-01")) == "2024-06-30"
    assert str(prior_month_end("2024-01-31")) == "2023-12-31"


def test_sha2_matches_python_hashlib(spark):
    text = "2024-01-02|IN|MERIDIAN BANK|ß"
    got = spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert got == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_packed_hashes_come_back(spark):
    # Made-up texts: a hash, and others that are nearly one.
    known = hashlib.sha256(b"a").hexdigest()
    texts = [known, known.upper(), known + "\n", known[1:], "é", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", packed_hash("s").alias("p"))
    got = df.select("s", unpacked_hash("p").alias("u"), F.octet_length("p").alias("n")).collect()
    assert [row.u for row in got] == texts
    assert [row.n == 32 for row in got] == [True] + [False] * 6
