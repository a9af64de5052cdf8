import datetime as dt

from pyspark.sql import functions as F

from lakesync.functions import text as X


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_replaces_breaks_removes_pipes_trims_and_truncates(spark):
    assert one(spark, "  a|b\r\nc\td  ", X.clean_text) == "ab  c d"
    assert one(spark, "x" * 10 + " " + "y" * 10, lambda c: X.clean_text(c, 11)) == "x" * 10
    assert one(spark, None, X.clean_text) is None
    once = one(spark, " |a \n", X.clean_text)
    assert one(spark, once, X.clean_text) == once


def test_clean_string_keeps_inner_spaces_case_and_unicode(spark):
    assert one(spark, "  Ação | Ltda  ", X.clean_string) == "Ação  Ltda"
    assert one(spark, "\ta\t", X.clean_string) == "\ta\t"


def test_strip_delimiters_deletes_without_replacement(spark):
    assert one(spark, " a|b\r\nc\td ", X.strip_delimiters) == "abc\td"
    assert one(spark, "|\n", X.strip_delimiters) == ""


def test_digits_only_keeps_leading_zeros(spark):
    assert one(spark, "01.234.567/0001-89", X.digits_only) == "01234567000189"
    assert one(spark, "abc", X.digits_only) == ""
    assert one(spark, None, X.digits_only) is None


def test_int_or_blank(spark):
    cases = {" 712 ": "712", "007": "7", "-0": "0", "+5": "5", "712.0": "", "1.234": "", "abc": "",
             "True": "", "": "", None: "", "99999999999999999999": "", "\t42\n": "42"}
    for raw, want in cases.items():
        assert one(spark, raw, X.int_or_blank) == want, raw


def test_normalize_datetime_text(spark):
    cases = {"2024-03-11 12:22:03.536829": "2024-03-11 12:22:03", "2024-03-11T12:22:03": "2024-03-11 12:22:03",
             "15/03/2024 17:05": None, "N/A": None, "": None, None: None, "2024-02-30 10:00:00": None}
    for raw, want in cases.items():
        assert one(spark, raw, X.normalize_datetime_text) == want, raw


def test_clean_quoted_text_no_trim(spark):
    assert one(spark, ' "a"\r\n\tb ', X.clean_quoted_text) == " a   b "
    assert one(spark, "x" * 20, lambda c: X.clean_quoted_text(c, 5)) == "xxxxx"


def test_strip_truncate_strips_all_outer_whitespace(spark):
    assert one(spark, "\n\t a b \r\n", X.strip_truncate) == "a b"
    assert one(spark, None, X.strip_truncate) is None


def test_landing_day_and_compact_date(spark):
    assert one(spark, "positions/2024/03/05/20240305-010000000.parquet", X.landing_day) == "2024-03-05"
    assert one(spark, "positions/LOAD00000001.parquet", X.landing_day) is None
    parts = X.split_compact_date(F.lit("20240305"))
    row = spark.range(1).select(parts["year"], parts["month"], parts["day"]).first()
    assert tuple(row) == ("2024", "03", "05")


def test_utc_day_and_epoch_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, 0, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(X.utc_day("v").alias("d"), X.epoch_seconds("v").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d"] == "2024-03-01"
    assert row["e"] == int(ts.timestamp())


def test_truncate_millis_cuts(spark):
    ts = dt.datetime(2024, 3, 1, 0, 0, 0, 123999, tzinfo=dt.timezone.utc)
    got = spark.createDataFrame([(ts,)], "v timestamp").select(X.truncate_millis("v").alias("r")).first()["r"]
    assert got.microsecond == 123000


def test_date_time_with_a_line_break_is_not_a_date_time(spark):
    rows = spark.createDataFrame([("2024-03-01 10:00:00\n",), ("2024-03-01 10:00:00",)], "t string")
    got = [r[0] for r in rows.select(X.normalize_datetime_text("t")).collect()]
    assert got[0] is None and got[1] is not None
