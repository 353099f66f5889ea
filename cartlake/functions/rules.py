"""Column rules that type and validate raw payload text.

Each rule is a native Column expression, so it runs inside whole-stage code
generation and also works on lambda variables of higher-order functions
(``transform``, ``filter``). A value that fails a rule becomes null; rows are
never dropped by validation.

The rules behave the same whether ANSI mode is on or off: they only use
``regexp_extract`` and ``try_cast``, never a throwing cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: white space, optional sign, digits, optional fraction, white space.
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# A sign (or nothing) followed only by a fraction, such as "-.5", is zero.
FRACTION_ONLY_TEXT = r"^\s*[+-]?\.\d+\s*$"
# Money text: optional sign, digits with an optional fraction, or only a fraction.
AMOUNT_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$"

# Seconds since 1970 of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC,
# the range Spark timestamps can hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def _integral(c: Column | str, type_name: str) -> Column:
    t = _text(c)
    # Other text than an integer's gives '', and so null. Only then can it be a bare fraction.
    number = F.regexp_extract(t, INTEGER_TEXT, 1).try_cast(type_name)
    return F.coalesce(number, F.when(t.rlike(FRACTION_ONLY_TEXT), F.lit(0).cast(type_name)))


def int_rule(c: Column | str) -> Column:
    """Integer part of integer or decimal text as INT; null when malformed or out of range.

    '002740' and ' 2740' give 2740, '1.5' gives 1, '+2' gives 2, '-.5' gives 0,
    'one', '' and '12,5' give null.
    """
    return _integral(c, "int")


def long_rule(c: Column | str) -> Column:
    """As :func:`int_rule`, as BIGINT (barcodes and epoch milliseconds)."""
    return _integral(c, "bigint")


def amount_rule(c: Column | str) -> Column:
    """Money text as DECIMAL(18,2), rounded half away from zero.

    A decimal comma, 'n/a', '', NaN, Infinity or more than 16 integer digits
    give null.
    """
    return F.regexp_extract(_text(c), AMOUNT_TEXT, 1).try_cast("decimal(18,2)")


def strict_boolean(c: Column | str) -> Column:
    """True or false for exactly the text 'true' or 'false'; anything else is null."""
    t = _text(c)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def seconds_to_timestamp(seconds: Column) -> Column:
    """UTC timestamp of whole epoch seconds; null outside years 1 to 9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND))
    return F.when(in_range, F.timestamp_seconds(seconds))


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Time rule: epoch-millisecond text to a timestamp in whole seconds.

    Milliseconds are dropped by division rounded toward zero, so -1 gives
    1970-01-01 00:00:00.
    """
    return seconds_to_timestamp(_div1000(long_rule(c)))


def _div1000(ms: Column) -> Column:
    # SQL's integral division, which rounds toward zero.
    return F.call_function("div", ms, F.lit(1000))


def past_epoch_ms(c: Column | str, as_of: Column) -> Column:
    """Epoch milliseconds by the long rule when strictly before ``as_of``, else null."""
    ms = long_rule(c)
    return F.when(ms < F.unix_millis(as_of), ms)


def day_first_text(ms: Column) -> Column:
    """dd/MM/yyyy HH:mm:ss in UTC of the second containing an epoch-ms instant."""
    seconds = F.floor(ms / F.lit(1000)).cast("bigint")
    return F.date_format(seconds_to_timestamp(seconds), DAY_FIRST_FORMAT)


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp in the session time zone (UTC in every job)."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts)


def store_code(store_id: Column) -> Column:
    """Zero-padded store code of at least six characters, as scanners send it (2740 gives '002740')."""
    sign = F.when(store_id < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(store_id.cast("string"), "^-", "")
    width = F.greatest(F.length(digits), F.lit(6) - F.length(sign))
    return F.when(store_id.isNotNull(), F.concat(sign, F.lpad(digits, width, F.lit("0"))))
