"""Readers for landed bars, the wide provider response and the ticker lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotestar import schemas

# CSV landing files: a header row, NaN written as NaN, null as an empty field,
# timestamps in ISO form with their offset, and text kept with its spaces.
CSV_OPTIONS = {
    "header": "true",
    "nanValue": "NaN",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Landed long bars read with the declared landed schema, never inferred.

    Parquet, CSV and JSON files give the same columns.  A file that lacks a
    declared column, such as one without the adjusted close, reads it as null.
    """
    reader = spark.read.schema(schemas.LANDED_BARS).format(fmt)
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    return reader.options(**opts).load(path)


def write_landed_csv(df: DataFrame, path: str) -> None:
    """Write landed bars as CSV files that ``read_landed_bars(..., fmt="csv")`` reads back equal."""
    df.select(*schemas.LANDED_COLUMNS).write.mode("error").options(**CSV_OPTIONS).csv(path)


@dataclass
class MarketInputs:
    """The landed bars and the three lists that say which tickers to keep and how to name them."""

    bars: DataFrame
    universe: DataFrame
    names: DataFrame
    sectors: DataFrame
    wide: DataFrame | None = None


def read_inputs(spark: SparkSession, folder: str, bars_path: str | None = None,
                bars_format: str = "parquet") -> MarketInputs:
    """Read the landed tables kept as one Parquet file each in ``folder``.

    ``bars_path`` and ``bars_format`` point the landed bars elsewhere, for
    landings in another file format.
    """
    base = folder.rstrip("/")
    bars = read_landed_bars(spark, bars_path or f"{base}/price_bars.parquet", bars_format)
    return MarketInputs(
        bars=bars,
        universe=spark.read.schema(schemas.UNIVERSE).parquet(f"{base}/ticker_universe.parquet"),
        names=spark.read.schema(schemas.NAMES).parquet(f"{base}/ticker_names.parquet"),
        sectors=spark.read.schema(schemas.SECTORS).parquet(f"{base}/ticker_sectors.parquet"),
        wide=spark.read.parquet(f"{base}/wide_download.parquet"),
    )
