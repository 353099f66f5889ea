import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlake.functions import rules as R

INT_CASES = [
    ("002740", 2740), (" 2740", 2740), ("1.5", 1), ("-1.9", -1), ("+2", 2), ("-.5", 0),
    (".5", 0), ("1.", 1), ("one", None), ("", None), ("12,5", None), ("1e3", None),
    ("2147483648", None), ("-2147483648", -2147483648), ("0x10", None), (None, None),
    ("\t7\n", 7), ("\x017", None), ("  ", None), (".", None), ("3000000000.5", None),
]
AMOUNT_CASES = [
    ("25.9", Decimal("25.90")), ("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")),
    ("12,50", None), ("n/a", None), ("", None), ("NaN", None), ("Infinity", None),
    (" 7 ", Decimal("7.00")), (".5", Decimal("0.50")), ("+5", Decimal("5.00")),
    ("12345678901234567", None), ("1234567890123456.99", Decimal("1234567890123456.99")),
]
BOOL_CASES = [("true", True), ("false", False), ("TRUE", None), ("yes", None), ("1", None),
              (None, None)]
TIME_CASES = [
    ("1704096000000", dt.datetime(2024, 1, 1, 8, 0, 0)),
    ("1704096000999", dt.datetime(2024, 1, 1, 8, 0, 0)),
    ("-1", dt.datetime(1970, 1, 1)), ("0", dt.datetime(1970, 1, 1)),
    ("-1001", dt.datetime(1969, 12, 31, 23, 59, 59)),
    ("4102444800000", dt.datetime(2100, 1, 1)), ("99999999999999999", None), ("abc", None),
    (None, None), ("", None), ("-.5", dt.datetime(1970, 1, 1)), ("-9223372036854775808", None),
    ("253402300799999", dt.datetime(9999, 12, 31, 23, 59, 59)), ("253402300800000", None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, cases, rule):
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    return [r[0] for r in df.select(rule(F.col("t"))).collect()]


def test_int_rule(spark, ansi):
    assert _apply(spark, INT_CASES, R.int_rule) == [e for _, e in INT_CASES]


def test_long_rule_range(spark, ansi):
    cases = [("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
             (" 05750387755295 ", 5750387755295)]
    assert _apply(spark, cases, R.long_rule) == [e for _, e in cases]


def test_amount_rule(spark, ansi):
    assert _apply(spark, AMOUNT_CASES, R.amount_rule) == [e for _, e in AMOUNT_CASES]


def test_strict_boolean(spark, ansi):
    assert _apply(spark, BOOL_CASES, R.strict_boolean) == [e for _, e in BOOL_CASES]


def test_time_rule(spark, ansi):
    assert _apply(spark, TIME_CASES, R.epoch_ms_to_timestamp) == [e for _, e in TIME_CASES]


def test_day_first_text(spark):
    cases = [(-1, "31/12/1969 23:59:59"), (0, "01/01/1970 00:00:00"),
             (1704096000999, "01/01/2024 08:00:00")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ms bigint")
    got = [r[0] for r in df.select(R.day_first_text(F.col("ms"))).collect()]
    assert got == [e for _, e in cases]


def test_store_code(spark):
    df = spark.createDataFrame([(2740,), (None,), (123456,)], "s int")
    assert [r[0] for r in df.select(R.store_code(F.col("s"))).collect()] == ["002740", None, "123456"]
