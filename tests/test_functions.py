"""Scalar behaviour of the parsing, cleansing and money functions on hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from tributary.functions import (
    clean_string,
    coerce_boolean,
    coerce_numeric,
    coerce_timestamp,
    engagement_rate,
    normalize_metric,
    strip_trailing_cr,
    truncate,
    virtual_revenue,
)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_metrics_with_suffixes_commas_and_floats(spark):
    values = ["10K", "2.7M", "12.5K", "3M", "1b", " 1.5 k ", "1,234", "1e3", "500100.0", "12.9",
              None, "", "  ", "4.1M", "32.3K", "-0.5", "-1K"]
    assert one_column(spark, values, normalize_metric) == [
        10000, 2700000, 12500, 3000000, 1000000000, 1500, 1234, 1000, 500100, 12,
        0, 0, 0, 4099999, 32299, 0, -1000]


def test_long_counters_are_read_in_double_precision(spark):
    values = ["007", "999999999999999", "9007199254740993", " 12", "9223372036854775808"]
    assert one_column(spark, values, normalize_metric) == [7, 999999999999999, 9007199254740992, 12, None]


def test_metrics_junk_is_null(spark):
    values = ["K", "1KK", "abc", "nan", "inf", "1d", "1_000", "0x10", "１２", "1e400", "N/A"]
    assert one_column(spark, values, normalize_metric) == [None] * len(values)


def test_strings_strip_unicode_space_and_nan(spark):
    values = [" a ", "", "nan", "NaN", "null", " x​\t", "　\r\n", None, "\x1cz\x1f", "\\N"]
    assert one_column(spark, values, clean_string) == [
        "a", None, None, "NaN", "null", "x​", None, None, "z", "\\N"]


def test_clean_is_idempotent(spark):
    values = ["   a b 　", "nan ", "\ta\t"]
    once = one_column(spark, values, clean_string)
    assert one_column(spark, once, clean_string) == once


def test_truncate_counts_code_points(spark):
    long = "\U0001F600" * 300
    out = one_column(spark, [long, "short ", None], truncate)
    assert len(out[0]) == 255 and out[1] == "short " and out[2] is None


def test_trailing_carriage_returns(spark):
    assert one_column(spark, ["a\r\r", "a \r", "a\rb", "", None], strip_trailing_cr) == ["a", "a ", "a\rb", "", None]


def test_lengths(spark):
    values = ["", "150.5", "1.005", "1K", "-3", None, "1e400", "99999999999999", " 12 "]
    assert one_column(spark, values, coerce_numeric) == [
        Decimal("0.00"), Decimal("150.50"), Decimal("1.01"), None, Decimal("-3.00"), Decimal("0.00"),
        None, None, Decimal("12.00")]


def test_timestamps(spark):
    values = ["2019-11-19 06:00:00.000", "", "2019-02-30", "2024-1-5", "01/15/2024 06:00", "2024-01-05Z",
              "2024", "2024-01-05T06:00:00.123456", "yesterday"]
    out = one_column(spark, values, coerce_timestamp)
    assert str(out[0]) == "2019-11-19 06:00:00" and str(out[7]) == "2024-01-05 06:00:00.123456"
    assert [o is None for o in out] == [False, True, True, True, True, True, True, False, True]


def test_booleans(spark):
    assert one_column(spark, ["True", " TRUE ", "1", "yes", "", None, "false"], coerce_boolean) == [
        True, True, False, False, False, False, False]


def test_engagement_and_revenue(spark):
    df = spark.createDataFrame([(1, 0, 0, 32), (1943, 0, 0, 2721253), (5, 0, 0, 0), (1, 0, 0, 3)],
                               "l long, d long, c long, v long")
    out = df.select(engagement_rate(F.col("l"), F.col("d"), F.col("c"), F.col("v")).alias("r")).collect()
    assert [r.r for r in out] == [Decimal("0.0313"), Decimal("0.0007"), None, Decimal("0.3333")]
    views = spark.createDataFrame([(2,), (3,), (1253,), (2700000,)], "v long")
    assert [r.x for r in views.select(virtual_revenue(F.col("v")).alias("x")).collect()] == [
        Decimal("0.00"), Decimal("0.01"), Decimal("2.51"), Decimal("5400.00")]
