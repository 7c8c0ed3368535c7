import datetime


from wicketlake.functions import after_last_comma, iso_date, lenient_decimal, lenient_int, round_half_even, utc_day


def test_lenient_int_truncates_numbers_and_zeroes_junk(spark):
    texts = ["4", "4.0", " 4", "-4.7", "x", "NA", "", None, "1e3", "NaN", "+2", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [4, 4, 4, -4, 0, 0, 0, 0, 0, 0, 2, 0]


def test_lenient_decimal_keeps_fraction(spark):
    df = spark.createDataFrame([("12",), ("12.5",), ("NA",), (None,)], "t string")
    assert [r[0] for r in df.select(lenient_decimal("t")).collect()] == [12.0, 12.5, 0.0, 0.0]


def test_iso_date_accepts_only_real_days(spark):
    texts = ["2019-04-07", "2021-02-30", "0000-00-00", "2019/04/07", "07-04-2019", "TBD", "", " 2019-04-07", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert got == [datetime.date(2019, 4, 7)] + [None] * 8


def test_round_half_even_after_scaling(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,), (-0.001,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:2] == [0.12, 0.14] and got[3] == 0.0 and got[4] is None
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()][2] == 2.0


def test_after_last_comma(spark):
    df = spark.createDataFrame([("North Ground, Delhi",), ("A, B,  C ",), ("Hill Ground",)], "v string")
    assert [r[0] for r in df.select(after_last_comma("v")).collect()] == ["Delhi", "C", "Hill Ground"]


def test_utc_day_ignores_session_zone(spark):
    ts = datetime.datetime(2020, 1, 1, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_day("t")).first()[0] == datetime.date(2020, 1, 1)
