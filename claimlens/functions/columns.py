"""Scalar column expressions: hashing, day-first dates, spreadsheet serials, money texts.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
Spark runs in ANSI mode, where a bad cast raises; every parse goes through a ``try_`` function
or a regular-expression guard and yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.schemas import UNKNOWN_HASH


def short_sha256(col: Column, length: int = 12, null_token: str = UNKNOWN_HASH,
                 salt: str | None = None) -> Column:
    """First ``length`` hex digits of SHA-256 of the value's UTF-8 bytes; null gives the token.

    An optional salt is prepended before hashing: short unsalted hashes of known id formats can
    be reversed by enumeration, so deployments that share hashed tables should set one.
    """
    value = col.cast(T.StringType())
    if salt:
        value = F.concat(F.lit(salt), value)
    return F.coalesce(F.substring(F.sha2(value, 256), 1, length), F.lit(null_token))


# Whole-text layouts of dates: dd/MM/yyyy with or without HH:mm, and dd-MM-yyyy; and yyyy-MM-dd.
_DAY_FIRST = r"^(\d{2}/\d{2}/\d{4}( \d{2}:\d{2})?|\d{2}-\d{2}-\d{4})\z"
_YEAR_FIRST = r"^\d{4}-\d{2}-\d{2}\z"


def parse_day_first(col: Column) -> Column:
    """Timestamp without zone from one of the accepted layouts; anything else is null.

    The whole text must match, and the fields must name a real day and time, so
    ``29/02/2022`` and ``00/00/0000`` are null. Every digit of a day-first text has a fixed place, so it is
    put in year-first order and read by one cast. One cast for all layouts keeps the generated code of the
    whole conversion small enough for the JVM to compile.
    """
    year_first = F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 4, 2), F.lit("-"), F.substring(col, 1, 2),
                          F.substring(col, 11, 6))
    text = F.when(col.rlike(_DAY_FIRST), year_first).when(col.rlike(_YEAR_FIRST), col)
    return text.try_cast(T.TimestampNTZType())


# Day zero of spreadsheet serial dates, and the largest serial (9999-12-31).
EXCEL_EPOCH = "1899-12-30 00:00:00"
EXCEL_MAX_SERIAL = 2958465


def excel_serial_to_timestamp(text: Column) -> Column:
    """Spreadsheet day serial text ('45870', '45870.5') as a timestamp; other text gives null.

    The fraction is the time of day, rounded to the microsecond. Decimal arithmetic keeps the
    fraction exact.
    """
    is_serial = text.rlike(r"^\d+(\.\d+)?\z")
    value = F.when(is_serial, text.try_cast(T.DecimalType(38, 12)))
    in_range = (value >= F.lit(1)) & (value <= F.lit(EXCEL_MAX_SERIAL))
    micros = F.round(value * F.lit(86400000000), 0).cast(T.LongType())
    epoch = F.lit(EXCEL_EPOCH).cast(T.TimestampNTZType())
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, epoch))


def parse_amount(text: Column, remove=(",", "KES")) -> Column:
    """Money text as a double: drop separators and the currency word, then validate.

    What remains must be a plain decimal number (optional sign, digits, optional fraction) between
    blanks; otherwise null. No NaN or infinity can come out.
    """
    cleaned = text
    for token in remove:
        cleaned = F.replace(cleaned, F.lit(token), F.lit(""))
    # The cast ignores outer blanks. A number too large for a double becomes infinite.
    value = F.when(cleaned.rlike(r"^[ \t-\r]*[+-]?\d+(\.\d+)?[ \t-\r]*\z"), cleaned).try_cast(T.DoubleType())
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def nan_to_null(col: Column) -> Column:
    """Spark orders NaN above every number; missing amounts must be null instead."""
    return F.when(F.isnan(col), F.lit(None).cast(T.DoubleType())).otherwise(col)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``: elapsed time over 24 hours, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86400000000)).cast(T.LongType())


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, null when either is null or the divisor is zero."""
    return F.try_divide(num, F.when(den != 0, den))
