"""Turning landed bars into staging rows: requested tickers, parsed dates, clean measures, names and sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.functions.dates import parse_trade_date
from quotestar.functions.joins import join_small
from quotestar.functions.measures import all_measures_null, clean_price, clean_volume


def distinct_universe(universe: DataFrame) -> DataFrame:
    """The requested list as a set: first position and how often each ticker text is listed."""
    return universe.groupBy("ticker").agg(
        F.min("list_pos").alias("first_pos"), F.count(F.lit(1)).alias("times_listed")
    )


def requested_tickers(universe: DataFrame) -> DataFrame:
    """Distinct requested ticker texts; exact text, case and spaces included."""
    return universe.select("ticker").distinct()


def resolve_lookups(names: DataFrame, sectors: DataFrame) -> DataFrame:
    """At most one company name and one sector per ticker: the entry with the greatest entry_pos wins.

    A winning sector may itself be null.  Text is returned as stored.
    """
    return _resolved(_entries(names, sectors))


def _entries(names: DataFrame, sectors: DataFrame) -> DataFrame:
    """The entries of both lookups under each other."""
    return names.select("ticker", "company_name", F.col("entry_pos").alias("name_pos")).unionByName(
        sectors.select("ticker", "sector", F.col("entry_pos").alias("sector_pos")), allowMissingColumns=True)


def _resolved(entries: DataFrame, *more) -> DataFrame:
    """One row per ticker, by a group and not a join: a join's size is estimated as the product of its sides, and
    the planner would then shuffle all bars by ticker rather than broadcast a lookup that is small.
    """
    return entries.groupBy("ticker").agg(F.max_by("company_name", "name_pos").alias("company_name"),
                                         F.max_by("sector", "sector_pos").alias("sector"), *more)


def clean_landed(bars: DataFrame, kept: list | None = None) -> DataFrame:
    """Landed long bars with a parsed trade_date and cleaned measures (no filtering); columns in ``kept`` stay."""
    return bars.select(
        parse_trade_date("bar_date").alias("trade_date"),
        "ticker",
        clean_price("open").alias("open_price"),
        clean_price("high").alias("high_price"),
        clean_price("low").alias("low_price"),
        clean_price("close").alias("close_price"),
        clean_price("adj_close").alias("adj_close"),
        clean_volume("volume").alias("volume"),
        F.col("batch_id").cast("long").alias("batch_id"), *(kept or []),
    )


def keep_requested(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed rows whose ticker exactly equals a requested ticker; unrequested ones are skipped."""
    return join_small(bars, requested_tickers(universe), "ticker", "left_semi")


def enrich(rows: DataFrame, names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Attach company_name and sector by ticker; a ticker without an entry gets nulls."""
    return join_small(rows, resolve_lookups(names, sectors), "ticker", "left")


def requested_members(universe: DataFrame, names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each requested ticker once, with its company name and sector."""
    entries = _entries(names, sectors).unionByName(
        universe.select("ticker", F.lit(True).alias("requested")), allowMissingColumns=True)
    return _resolved(entries, F.max("requested").alias("requested")).where("requested").drop("requested")


def transform_with_members(bars: DataFrame, members: DataFrame, kept: list | None = None) -> DataFrame:
    """``transform_bars`` with lookups resolved by ``requested_members``, in a single join; columns in ``kept`` stay."""
    return join_small(clean_landed(bars, kept), members, "ticker").select(*schemas.STAGED_COLUMNS, *(kept or []))


def transform_bars(bars: DataFrame, universe: DataFrame, names: DataFrame,
                   sectors: DataFrame, drop_empty: bool = False, requested_only: bool = False) -> DataFrame:
    """Staging rows from landed long bars.

    One row per landed row of a requested ticker: repeats stay repeated and no
    row is dropped for bad values, except that ``drop_empty`` leaves out bars
    whose six measures are all missing.  ``requested_only`` says the bars are
    already limited to requested tickers.
    """
    rows = clean_landed(bars if requested_only else keep_requested(bars, universe))
    if drop_empty:
        rows = rows.where(~all_measures_null())
    return enrich(rows, names, sectors).select(*schemas.STAGED_COLUMNS)


def wide_to_long(wide: DataFrame, date_col: str = "quote_date") -> DataFrame:
    """Unpivot a wide response (one bar struct per ticker column) to one row per date and column.

    Values are kept raw, NaN included; a null struct gives six nulls, and a field
    that a ticker's struct lacks is null.  The
    rows are made without a shuffle.
    """
    def whole_bar(c: str) -> F.Column:
        given = wide.schema[c].dataType.names
        return F.struct(F.lit(c).alias("ticker"), *[(F.col(c)[m] if m in given else F.lit(None)).cast("double").alias(m)
                                                    for m in schemas.MEASURES_LANDED])

    value_cols = [c for c in wide.columns if c != date_col]
    if not value_cols:
        return wide.select(F.col(date_col).alias("date_text"), F.lit(None).cast("string").alias("ticker"),
                           *[F.lit(None).cast("double").alias(m) for m in schemas.MEASURES_LANDED]).limit(0)
    return wide.select(F.col(date_col).alias("date_text"), F.inline(F.array(*map(whole_bar, value_cols))))


def wide_column_name(ticker) -> F.Column:
    """The column a ticker's bars have in a wide response: lower case, '-' and '.' written as '_'."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.lower(F.regexp_replace(t, r"[-.]", "_"))


def transform_wide_bars(wide: DataFrame, universe: DataFrame, names: DataFrame,
                        sectors: DataFrame, date_col: str = "quote_date") -> DataFrame:
    """Staging rows for the requested tickers that have a column in a wide response.

    Requested tickers map to columns by ``wide_column_name``; each listed ticker
    sharing a column takes its rows, requested tickers without a column and
    unrequested columns give none.  batch_id is null.
    """
    long = wide_to_long(wide, date_col)
    wanted = requested_tickers(universe).select(
        F.col("ticker").alias("listed_ticker"), wide_column_name("ticker").alias("ticker")
    )
    matched = join_small(long, wanted, "ticker", "inner")
    rows = matched.select(
        parse_trade_date("date_text").alias("trade_date"),
        F.col("listed_ticker").alias("ticker"),
        clean_price("open").alias("open_price"),
        clean_price("high").alias("high_price"),
        clean_price("low").alias("low_price"),
        clean_price("close").alias("close_price"),
        clean_price("adj_close").alias("adj_close"),
        clean_volume("volume").alias("volume"),
        F.lit(None).cast("long").alias("batch_id"),
    )
    return enrich(rows, names, sectors).select(*schemas.STAGED_COLUMNS)


# Reference SQL (DuckDB, over the landed tables as views) for the lookup jobs above.
DISTINCT_UNIVERSE_SQL = """
SELECT ticker, MIN(list_pos) AS first_pos, COUNT(*) AS times_listed
FROM ticker_universe
GROUP BY ticker
"""

RESOLVE_LOOKUPS_SQL = """
WITH n AS (SELECT ticker, arg_max(company_name, entry_pos) AS company_name FROM ticker_names GROUP BY ticker),
     s AS (SELECT ticker, arg_max(sector, entry_pos) AS sector FROM ticker_sectors GROUP BY ticker)
SELECT COALESCE(n.ticker, s.ticker) AS ticker, n.company_name, s.sector
FROM n FULL OUTER JOIN s ON n.ticker = s.ticker
"""
