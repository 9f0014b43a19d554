"""Column expressions for epoch-millisecond times.

All of them are built-in Spark expressions (whole-stage codegen, no Python per
row) and none depends on the session time zone: calendar fields are derived
from whole UTC days with ``date_from_unix_date``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from klinekit import schema as S


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(col, width_ms: int) -> Column:
    """Start of the UTC bucket of ``width_ms`` holding each time (floors before 1970 too)."""
    c = _c(col)
    return c - F.pmod(c, F.lit(width_ms))


def utc_day(col) -> Column:
    """The UTC calendar date of an epoch-ms column."""
    return F.date_from_unix_date(F.floor(_c(col) / S.DAY_MS).cast("int"))


def month_of(col) -> Column:
    """``yyyyMM`` of an epoch-ms column in UTC."""
    day = utc_day(col)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def utc_label(col) -> Column:
    """``yyyy-MM-dd HH:mm:ss UTC`` for an epoch-ms column, milliseconds floored away."""
    c = _c(col)
    second_of_day = F.floor(F.pmod(c, F.lit(S.DAY_MS)) / 1000).cast("int")

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(c), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(second_of_day / 3600)), F.lit(":"),
        two(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(second_of_day, F.lit(60))), F.lit(" UTC"),
    )


def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digits()

# English month abbreviations, in calendar order.
_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# The accepted shapes of time text, each matched in full.
_YMD = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SHAPES = [
    _YMD,                                                   # yyyy-MM-dd
    _YMD + r" [0-9]{2}:[0-9]{2}",                           # yyyy-MM-dd HH:mm
    _YMD + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",                  # yyyy-MM-dd HH:mm:ss
    _YMD + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?",  # ISO 8601
    r"[A-Za-z]{3} [0-9]{1,2} [0-9]{4}",                     # MMM d yyyy
    r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",                      # M/d/yyyy
]
_ANY_SHAPE = "^(" + "|".join(f"(?:{x})" for x in _SHAPES) + r")\z"
# Rewrites of the last two shapes into year-month-day order.
_MONTH_NAME = r"^([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})\z"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# One pattern over the rewritten text: year, month (digits or name), day, hour,
# minute, second, fraction, zone.
_CANONICAL = (r"^([0-9]{4})-([0-9]{1,2}|[A-Za-z]{3})-([0-9]{1,2})"
              r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def is_blank_time(col) -> Column:
    """Null or empty time text: no bound, and valid."""
    raw = _c(col)
    return raw.isNull() | (raw == "")


def parse_time_text(col) -> Column:
    """Raw time text to epoch ms (BIGINT), null when blank or invalid.

    Text is valid when it is blank (see :func:`is_blank_time`) or parses.
    Keep the parsed value as a column and test it afterwards, rather than
    repeating this expression: it is large. Null or empty text is null. Text made only of decimal digits (any
    Unicode decimal digit) is a number n: milliseconds when n > 10^11, else
    seconds; more than 64 bits is invalid. Other text must match one of
    ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd HH:mm:ss``, ISO 8601
    ``yyyy-MM-ddTHH:mm:ss[.fff][Z|+HH:MM]``, ``MMM d yyyy`` or ``M/d/yyyy`` in
    full; times without an offset are UTC. Anything else, impossible dates
    included, is invalid.
    """
    raw = _c(col)
    digits = raw.rlike(r"^\p{Nd}+\z")
    number = F.translate(raw, _DIGITS_FROM, _DIGITS_TO).try_cast("bigint")
    from_number = F.when(number > F.lit(10 ** 11), number).otherwise(number * 1000)

    canon = F.regexp_replace(F.regexp_replace(raw, _US, "$3-$1-$2"), _MONTH_NAME, "$3-$1-$2")

    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(canon, _CANONICAL, i), F.lit(""))

    month_text = part(2)
    name_at = F.instr(F.lit(_MONTHS.lower()), F.lower(month_text))
    month = F.when(month_text.rlike("^[0-9]"), month_text.try_cast("int")).when(
        (name_at > 0) & (F.pmod(name_at - 1, F.lit(3)) == 0), ((name_at - 1) / 3 + 1).cast("int"))
    hour = F.coalesce(part(4).try_cast("int"), F.lit(0))
    fraction = F.coalesce(F.substring(part(7), 1, 4), F.lit(""))
    seconds = F.concat(F.coalesce(part(6), F.lit("00")), fraction).try_cast("decimal(16,6)")
    ts = F.try_make_timestamp(part(1).try_cast("int"), month, part(3).try_cast("int"), hour,
                              F.coalesce(part(5).try_cast("int"), F.lit(0)), seconds, F.lit("UTC"))
    zone = F.coalesce(part(8), F.lit("Z"))
    zone_h = F.substring(zone, 2, 2).try_cast("int")
    zone_m = F.substring(zone, 5, 2).try_cast("int")
    offset_ms = F.when(zone == "Z", F.lit(0)).when((zone_h < 24) & (zone_m < 60), (zone_h * 60 + zone_m) * S.MINUTE_MS * F.when(
        F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)))
    real = (hour < 24) & (F.coalesce(part(6), F.lit("00")) < "60")
    from_text = F.when(raw.rlike(_ANY_SHAPE) & real, F.unix_millis(ts) - offset_ms)

    return F.when(is_blank_time(raw), F.lit(None).cast("bigint")).when(digits, from_number).otherwise(from_text).cast("bigint")
