"""Column helpers and single-row cases worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions import md5_key, month_diff, parse_mixed_date, round_half_away, strip_blank


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_mixed_dates_accept_three_formats(spark):
    got = one_col(spark, ["2023-07-17", "01/05/2024", "30-Apr-2024", " 2023-7-4 ", "7/4/2023",
                          "1-Apr-2024"], parse_mixed_date)
    assert got == [dt.date(2023, 7, 17), dt.date(2024, 1, 5), dt.date(2024, 4, 30),
                   dt.date(2023, 7, 4), dt.date(2023, 7, 4), dt.date(2024, 4, 1)]


def test_mixed_dates_reject_everything_else(spark):
    bad = ["02/30/2023", "13/01/2023", "2023-02-29", "31-Sep-2024", "0000-00-00", "2024/03/15",
           "15.03.2024", "N/A", "", "TBD", None, "2023-001-01", "20231-01-01", "01/05/24"]
    assert one_col(spark, bad, parse_mixed_date) == [None] * len(bad)


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
                                (dt.date(2024, 3, 1), dt.date(2023, 12, 31))], "a date, b date")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, -3]


def test_round_half_away_from_zero(spark):
    got = one_col(spark, [0.25, -0.25, 56.05, 2.5], lambda c: round_half_away(c, 1), "double")
    assert got == [0.3, -0.3, 56.1, 2.5]


def test_strip_blank_keeps_case_and_inner_spaces(spark):
    # Padding with ordinary and no-break spaces, as in the CRM export.
    got = one_col(spark, [" Pro ", "  Organic Search  ", "PRO", "   ", None],
                  strip_blank)
    assert got == ["Pro", "Organic Search", "PRO", "", None]


def test_md5_key_is_lower_hex_and_null_safe(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))],
                               "id string, m date")
    rows = df.select(md5_key("id"), md5_key("id", "m")).collect()
    assert rows[0][0] == "0cc175b9c0f1b6a831c399e269772661"
    import hashlib
    assert rows[0][1] == hashlib.md5(b"a|2024-01-01").hexdigest()
    assert rows[1][0] is None and rows[1][1] is None
