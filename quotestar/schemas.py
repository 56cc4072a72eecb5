"""Declared schemas for landed data, staging and the star tables."""

from pyspark.sql import types as T

MEASURES_LANDED = ["open", "high", "low", "close", "adj_close", "volume"]
PRICES_STAGED = ["open_price", "high_price", "low_price", "close_price", "adj_close"]
MEASURES_STAGED = PRICES_STAGED + ["volume"]

LANDED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_BARS.fields]

# A staged row before it is given a load number.
STAGED_ROW = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
STAGED_COLUMNS = [f.name for f in STAGED_ROW.fields]

# The staging table: staged rows plus the load they belong to (its partition column).
STAGING = T.StructType(STAGED_ROW.fields + [T.StructField("load_id", T.LongType())])
STAGING_COLUMNS = [f.name for f in STAGING.fields]

DIM_SECTOR = T.StructType(
    [T.StructField("sector_sk", T.LongType()), T.StructField("sector_name", T.StringType())]
)
DIM_COMPANY = T.StructType(
    [
        T.StructField("company_sk", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector_sk", T.LongType()),
    ]
)
DIM_DATE = T.StructType(
    [
        T.StructField("date_sk", T.LongType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("trade_year", T.IntegerType()),
        T.StructField("trade_quarter", T.IntegerType()),
        T.StructField("trade_month", T.IntegerType()),
        T.StructField("trade_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)
FACT_PRICES = T.StructType(
    [
        T.StructField("date_sk", T.LongType()),
        T.StructField("company_sk", T.LongType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("trade_year", T.IntegerType()),
    ]
)

# Kept beside each stored fact: the ticker and landed batch its bar came from, and the staging load that added it.
FACT_SOURCES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("added_by", T.LongType()),
    ]
)
STORED_FACTS = T.StructType(FACT_PRICES.fields[:-1] + FACT_SOURCES.fields + FACT_PRICES.fields[-1:])

STAR_TABLES = ["dim_sector", "dim_company", "dim_date", "fact_prices"]
STAR_SCHEMAS = {
    "dim_sector": DIM_SECTOR,
    "dim_company": DIM_COMPANY,
    "dim_date": DIM_DATE,
    "fact_prices": FACT_PRICES,
}
STAR_PARTITIONS = {"fact_prices": ["trade_year"]}

UNIVERSE = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("list_pos", T.LongType())]
)
NAMES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("entry_pos", T.LongType()),
    ]
)
SECTORS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("entry_pos", T.LongType()),
    ]
)
