"""The transform on a small wide response; all tickers, names and prices are made up for the test."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar.functions.dates import parse_trade_date
from quotestar.operators.transform import requested_members, resolve_lookups, transform_bars, transform_wide_bars, wide_to_long

BAR = T.StructType([T.StructField(f, T.DoubleType()) for f in ["open", "high", "low", "close", "adj_close", "volume"]])
NAN = float("nan")


def _wide(spark):
    schema = T.StructType([T.StructField("quote_date", T.StringType())] + [
        T.StructField(c, BAR) for c in ["aaa", "bb_b", "zzz", "extra"]
    ])
    rows = [
        ("2024-03-28", (10.0, 12.0, 9.0, 11.0, 10.5, 100.0), (NAN,) * 6, (5.0,) * 6, (1.0,) * 6),
        ("2024-03-29 16:00:00", (11.0, 13.0, 10.0, 12.0, 11.5, 200.0), (50.0, 52.0, 49.0, 51.0, 51.0, 3e9),
         (6.0,) * 6, (1.0,) * 6),
        ("2024-02-30", (7.0,) * 6, None, (7.0,) * 6, (1.0,) * 6),
    ]
    return spark.createDataFrame(rows, schema)


def _lists(spark):
    universe = spark.createDataFrame(
        [("AAA", 1), ("BB-B", 2), ("AAA", 3), ("ZZZ", 4), ("GONE", 5)], "ticker string, list_pos bigint")
    names = spark.createDataFrame([("AAA", "Alpha Corp", 1), ("BB-B", "Beta Holdings", 2)],
                                  "ticker string, company_name string, entry_pos bigint")
    sectors = spark.createDataFrame([("AAA", "Technology", 1), ("BB-B", "Financials", 2)],
                                    "ticker string, sector string, entry_pos bigint")
    return universe, names, sectors


def test_wide_response_becomes_nine_clean_rows(spark):
    universe, names, sectors = _lists(spark)
    rows = transform_wide_bars(_wide(spark), universe, names, sectors).collect()
    assert len(rows) == 9
    by = {}
    for r in rows:
        by.setdefault(r["ticker"], []).append(r)
    assert sorted(by) == ["AAA", "BB-B", "ZZZ"]
    assert sum(1 for r in rows if r["trade_date"] is None) == 3
    assert {r["trade_date"] for r in rows} == {None, dt.date(2024, 3, 28), dt.date(2024, 3, 29)}
    bbb = by["BB-B"]
    empty = [r for r in bbb if all(r[m] is None for m in ["open_price", "high_price", "low_price",
                                                         "close_price", "adj_close", "volume"])]
    assert len(empty) == 2
    assert [r["volume"] for r in bbb if r not in empty] == [3_000_000_000]
    assert all(r["company_name"] is None and r["sector"] is None for r in by["ZZZ"])
    for r in rows:
        for m in ["open_price", "high_price", "low_price", "close_price", "adj_close"]:
            assert r[m] is None or not math.isnan(r[m])
        assert r["batch_id"] is None


def test_wide_to_long_keeps_raw_values(spark):
    long = wide_to_long(_wide(spark)).collect()
    assert len(long) == 12
    nan_rows = [r for r in long if r["ticker"] == "bb_b" and r["date_text"] == "2024-03-28"]
    assert math.isnan(nan_rows[0]["open"])
    null_rows = [r for r in long if r["ticker"] == "bb_b" and r["date_text"] == "2024-02-30"]
    assert null_rows[0]["open"] is None


def test_long_transform_keeps_repeats_and_exact_tickers(spark):
    universe, names, sectors = _lists(spark)
    bars = spark.createDataFrame(
        [("AAA", "2024-03-28", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, dt.datetime(2024, 3, 29, 22)),
         ("AAA", "2024-03-28", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, dt.datetime(2024, 3, 29, 22)),
         ("aaa", "2024-03-28", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, dt.datetime(2024, 3, 29, 22)),
         ("AAA ", "2024-03-28", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, dt.datetime(2024, 3, 29, 22)),
         ("ZZZ", "03/28/2024", NAN, 2.0, 0.5, 1.5, 1.4, NAN, 1, dt.datetime(2024, 3, 29, 22))],
        "ticker string, bar_date string, open double, high double, low double, close double, "
        "adj_close double, volume double, batch_id bigint, received_at timestamp")
    rows = transform_bars(bars, universe, names, sectors).collect()
    assert sorted(r["ticker"] for r in rows) == ["AAA", "AAA", "ZZZ"]
    z = [r for r in rows if r["ticker"] == "ZZZ"][0]
    assert z["trade_date"] is None and z["open_price"] is None and z["volume"] is None


def test_lookups_latest_entry_wins_even_when_null(spark):
    names = spark.createDataFrame([("A", "Old", 1), ("A", "New", 5), ("B", "Bee", 2)],
                                  "ticker string, company_name string, entry_pos bigint")
    sectors = spark.createDataFrame([("A", "Energy", 1), ("A", None, 3), ("C", "Utilities", 4)],
                                    "ticker string, sector string, entry_pos bigint")
    got = {r["ticker"]: (r["company_name"], r["sector"]) for r in resolve_lookups(names, sectors).collect()}
    assert got == {"A": ("New", None), "B": ("Bee", None), "C": (None, "Utilities")}


def test_lookups_of_many_tickers_are_still_broadcast(spark):
    entries = spark.range(3000).select(F.concat(F.lit("T"), "id").alias("ticker"), F.concat(F.lit("text "), "id").alias("text"),
                                       F.col("id").alias("entry_pos"))
    names, sectors = entries.withColumnRenamed("text", "company_name"), entries.withColumnRenamed("text", "sector")
    universe = names.select("ticker", F.col("entry_pos").alias("list_pos"))
    size = lambda df: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    assert size(resolve_lookups(names, sectors)) < 10_000_000
    assert size(requested_members(universe.where("list_pos < 2000"), names, sectors)) < 10_000_000
    assert requested_members(universe.where("list_pos < 2000"), names, sectors).count() == 2000


def test_dates_are_cast_and_not_parsed_by_pattern(spark):
    dates = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-13-01 x",), ("2024-03-28T23:00:00-05:00",)], "t string")
    parsed = dates.select(parse_trade_date("t").alias("d"))
    assert [r[0] for r in parsed.collect()] == [dt.date(2024, 2, 29), None, None, dt.date(2024, 3, 28)]
    assert "gettimestamp" not in parsed._jdf.queryExecution().analyzed().toString().lower()
