"""Scalar column helpers.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date (``2024-07-01``) or pass a date through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """An aware UTC datetime from an ISO text, a naive datetime (taken as UTC) or a date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00")) if "T" in value or " " in value else as_date(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def utc_instant(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp`` literal for a UTC instant; a date means its 00:00 UTC."""
    micros = int((as_instant(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def prior_month_end(as_of: str | dt.date) -> dt.date:
    """Last day of the month before the month of ``as_of`` (2024-03-15 gives 2024-02-29)."""
    d = as_date(as_of)
    return d.replace(day=1) - dt.timedelta(days=1)


def flow_direction(amount: ColumnOrName) -> Column:
    """``IN`` when the amount is at least 0, else ``OUT``; a NULL amount is ``OUT``."""
    return F.when(_col(amount) >= 0, F.lit("IN")).otherwise(F.lit("OUT"))


def signed_amount(amount: ColumnOrName, sign: ColumnOrName) -> Column:
    """The amount when the sign is ``+``, else its negation (a NULL sign negates)."""
    a = _col(amount)
    return F.when(_col(sign) == "+", a).otherwise(-a)


def card_amount(cents: ColumnOrName, kind: ColumnOrName) -> Column:
    """Card cents in currency units: debits positive, credits negative, exact to the cent."""
    units = (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
    return F.when(_col(kind) == "D", units).when(_col(kind) == "C", -units)


def blank_to_null(c: ColumnOrName) -> Column:
    """``''`` becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def bare_account(c: ColumnOrName) -> Column:
    """An account number without leading zeros, by which accounts of all feeds compare."""
    return F.ltrim(_col(c), F.lit("0"))


def other_bank(bsb: ColumnOrName) -> Column:
    """Whether a BSB is another institution's: given, and not one of the bank's own, which start with 01."""
    b = _col(bsb)
    return F.coalesce((b != "") & ~b.startswith("01"), F.lit(False))


def trim_ws(c: ColumnOrName) -> Column:
    """Strip leading and trailing white space of any Unicode kind (tabs, no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def decimal_text(c: ColumnOrName) -> Column:
    """Plain decimal text without trailing fractional zeros or a bare point.

    ``12.50`` gives ``12.5`` and ``10.00`` gives ``10``; integers are left alone.
    """
    s = _col(c).cast("string")
    return F.when(s.contains("."), F.regexp_replace(s, r"\.?0+$", "")).otherwise(s)


def packed_hash(c: ColumnOrName) -> Column:
    """A text as bytes that only equal texts share; a lower-case hex SHA-256 takes 32 of them, half its length."""
    # Any other text gets 33 bytes in front, so that it can't be taken for a hash.
    other = F.encode(F.concat(F.lit("=" * 33), _col(c)), "UTF-8")
    return F.when(_col(c).rlike("^[0-9a-f]{64}\\z"), F.unhex(_col(c))).otherwise(other)


def unpacked_hash(c: ColumnOrName) -> Column:
    """The text that ``packed_hash`` packed."""
    text = F.substring(F.decode(_col(c), "UTF-8"), 34, 2**31 - 1)
    return F.when(F.octet_length(_col(c)) == 32, F.lower(F.hex(_col(c)))).otherwise(text)


def sha256_hex(c: ColumnOrName) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes (NULL stays NULL)."""
    return F.sha2(_col(c), 256)
