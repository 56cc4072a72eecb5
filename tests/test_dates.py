import datetime as dt

from pyspark.sql import functions as F

from quotestar.functions.dates import day_of_week, is_weekend, parse_trade_date


def test_parse_trade_date_keeps_written_date_and_nulls_bad_text(spark):
    cases = [
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-01-05 00:00:00", dt.date(2024, 1, 5)),
        ("2009-06-11T00:00:00-05:00", dt.date(2009, 6, 11)),
        ("2024-01-05 00:00:00+00:00", dt.date(2024, 1, 5)),
        ("2024-01-05T23:30:00-05:00", dt.date(2024, 1, 5)),
        ("2015-02-30", None),
        ("01/05/2024", None),
        ("20240105", None),
        ("2024-01-05x", None),
        ("2024-1-05", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want date")
    got = df.select("want", parse_trade_date("s").alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_weekday_numberings(spark):
    # 2024-03-29 is a Friday, 03-30 Saturday, 03-31 Sunday, 04-01 Monday.
    days = [dt.date(2024, 3, 29), dt.date(2024, 3, 30), dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    iso = df.select(day_of_week("d").alias("w")).select("w", is_weekend("w").alias("e")).collect()
    assert [(r["w"], r["e"]) for r in iso] == [(5, False), (6, True), (7, True), (1, False)]
    s0 = df.select(day_of_week("d", "sunday0").alias("w")).select("w", is_weekend("w").alias("e")).collect()
    assert [(r["w"], r["e"]) for r in s0] == [(5, False), (6, True), (0, False), (1, False)]
    assert df.select(F.lit(1)).count() == 4
