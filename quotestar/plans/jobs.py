"""Runnable jobs over a folder of landed tables, one function per query: ``job(spark, folder) -> DataFrame``.

Each job reads the landed tables in ``folder``, builds whatever staging and
star it needs in a fresh warehouse under the session's checkpoint folder, and
returns its result.  A standard warehouse (the default ingest followed by a
star load) is built once per session and folder and reused by the reports.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.operators import merge, transform
from quotestar.plans import audits, indicators, ingest, peers, refreshes, reports, signals, star, upkeep, workflows
from quotestar.sources.landed import MarketInputs, read_inputs
from quotestar.sources.warehouse import Warehouse
from quotestar.sources.workspace import new_work_dir

DEFAULT_AS_OF = dt.date(2027, 1, 1)
UTC = dt.timezone.utc

_BUILT: dict = {}
_BUILT_GUARD = threading.Lock()


def _key(spark: SparkSession, folder: str, what: str):
    """Changes with the landed files, so newly landed data is never answered from an older star."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = [f for table in fs.listStatus(path) for f in (fs.listStatus(table.getPath()) if table.isDirectory() else [table])]
    files = frozenset((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in landed)
    return (spark.sparkContext.applicationId, folder, files, what)


def _cached(spark: SparkSession, folder: str, what: str, build):
    k = _key(spark, folder, what)
    with _BUILT_GUARD:
        if k not in _BUILT:
            _BUILT[k] = build()
        return _BUILT[k]


def inputs(spark: SparkSession, folder: str) -> MarketInputs:
    return read_inputs(spark, folder)


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, name))


def default_staging(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse whose staging is the default ingest (every landed bar before 2027-01-01)."""
    def build():
        wh = fresh_warehouse(spark, "staging")
        ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
        return wh
    return _cached(spark, folder, "staging", build)


def default_star(spark: SparkSession, folder: str) -> Warehouse:
    """The default ingest followed by one star load, built once per session and folder."""
    def build():
        wh = fresh_warehouse(spark, "star")
        ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
        star.load_star(wh)
        return wh
    return _cached(spark, folder, "star", build)


def star_rows(spark: SparkSession, folder: str) -> DataFrame:
    return star.star_rows(default_star(spark, folder))


# ---- dashboard pages ------------------------------------------------------

def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and month: companies traded, mean close, total volume, bars up and down."""
    return reports.market_overview(star_rows(spark, folder))


def stock_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's latest bar up to 2026-12-31 with its change and 52-week range."""
    return reports.stock_details(star_rows(spark, folder), dt.date(2026, 12, 31))


def volume_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Top five companies by volume per sector and year, with their volume share."""
    return reports.volume_analysis(star_rows(spark, folder), 5)


def company_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars of the Financials companies from 2024-01-01 to 2026-12-31 with adjusted returns."""
    rows = star_rows(spark, folder).where(F.col("sector_name") == "Financials")
    return reports.company_detail(rows, dt.date(2024, 1, 1), dt.date(2026, 12, 31))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bars per company with the return on the previous month that has bars."""
    return reports.price_history(star_rows(spark, folder))


# ---- warehouses in standard states ----------------------------------------

RUN_DAYS = (dt.date(2026, 12, 1), dt.date(2027, 1, 1))


def _daily_refresh_state(spark: SparkSession, folder: str, runs: int = 2) -> tuple[Warehouse, list]:
    wh = fresh_warehouse(spark, f"daily{runs}")
    counts = workflows.daily_refresh(wh, inputs(spark, folder), RUN_DAYS[:runs])
    return wh, counts


def daily_state(spark: SparkSession, folder: str) -> tuple[Warehouse, list]:
    """Staging and star after the two daily runs (2026-12-01, then 2027-01-01), built once."""
    return _cached(spark, folder, "daily2", lambda: _daily_refresh_state(spark, folder, 2))


def first_run_state(spark: SparkSession, folder: str) -> Warehouse:
    """Staging and star after the first daily run only, built once."""
    return _cached(spark, folder, "daily1", lambda: _daily_refresh_state(spark, folder, 1))[0]


def _staged(wh: Warehouse) -> DataFrame:
    return wh.read_staging()


# ---- ingest ---------------------------------------------------------------

def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Default daily ingest into an empty staging: every requested bar dated before 2027-01-01."""
    return _staged(default_staging(spark, folder))


def ingest_bars_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Default daily ingest that leaves out bars whose six measures are all missing."""
    wh = fresh_warehouse(spark, "dropempty")
    ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF, drop_empty=True)
    return _staged(wh)


def ingest_wide_download(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the wide provider response as load 1 of an empty staging."""
    wh = fresh_warehouse(spark, "wide")
    ingest.ingest_wide_download(wh, inputs(spark, folder))
    return _staged(wh)


def transform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row of a requested ticker as a cleaned, enriched staging row."""
    i = inputs(spark, folder)
    return transform.transform_bars(i.bars, i.universe, i.names, i.sectors)


def transform_wide_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The wide provider response reshaped to staging rows of the requested tickers."""
    i = inputs(spark, folder)
    return transform.transform_wide_bars(i.wide, i.universe, i.names, i.sectors)


def wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide response unpivoted to one raw row per date and ticker column."""
    return transform.wide_to_long(inputs(spark, folder).wide)


def resolve_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """One company name and one sector per ticker, the latest entry winning."""
    i = inputs(spark, folder)
    return transform.resolve_lookups(i.names, i.sectors)


def distinct_universe(spark: SparkSession, folder: str) -> DataFrame:
    """The requested list as a set with first position and times listed."""
    return transform.distinct_universe(inputs(spark, folder).universe)


def present_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Which requested tickers were delivered and how many rows landed for each."""
    i = inputs(spark, folder)
    return audits.present_tickers(i.universe, i.bars)


def coerce_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed date text and the trade date it becomes."""
    return audits.coerce_trade_date(inputs(spark, folder).bars)


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars of the requested tickers dated in [2020-01-01, 2026-01-01)."""
    i = inputs(spark, folder)
    return ingest.scan_bars(i.bars, i.universe, dt.date(2020, 1, 1), dt.date(2026, 1, 1))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The latest staged trade date after the first daily run."""
    return ingest.high_water_mark(_staged(first_run_state(spark, folder)))


def incremental_range(spark: SparkSession, folder: str) -> DataFrame:
    """The range the second daily run fetches, after the first run's staging."""
    return ingest.incremental_range(_staged(first_run_state(spark, folder)), DEFAULT_AS_OF)


def extract_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The landed bars newer than the first run's staging, up to 2027-01-01."""
    wh = first_run_state(spark, folder)
    return ingest.extract_increment(inputs(spark, folder), _staged(wh), DEFAULT_AS_OF)


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed batch staged as its own load, then batch 5 staged again; rows per load."""
    wh = fresh_warehouse(spark, "loads")
    i = inputs(spark, folder)
    ingest.stage_batches(wh, i)
    ingest.stage_batches(wh, i, spark.createDataFrame([(5,)], "batch_id bigint"))
    return _staged(wh).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_staged"))


# ---- star loads -----------------------------------------------------------

def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full star load over the default staging into empty tables; rows inserted per table."""
    wh = fresh_warehouse(spark, "loadstar")
    ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
    return star.counts_frame(spark, star.load_star(wh))


def _star_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return default_star(spark, folder).read_star(table)


def load_dim_sector(spark: SparkSession, folder: str) -> DataFrame:
    """dim_sector after loading the default staging."""
    return _star_table(spark, folder, "dim_sector")


def load_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """dim_company after loading the default staging."""
    return _star_table(spark, folder, "dim_company")


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """dim_date after loading the default staging (ISO weekdays)."""
    return _star_table(spark, folder, "dim_date")


def load_dim_date_sunday0(spark: SparkSession, folder: str) -> DataFrame:
    """dim_date with weekdays numbered from Sunday 0 and the literal weekend test."""
    wh = fresh_warehouse(spark, "sunday0")
    wh_src = default_staging(spark, folder)
    star.load_dim_date(wh, wh_src.read_staging(), numbering="sunday0")
    return wh.read_star("dim_date")


def load_fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """fact_prices after loading the default staging."""
    return _star_table(spark, folder, "fact_prices")


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with their date and company keys: the input of the fact load."""
    wh = default_star(spark, folder)
    keyed = merge.resolve_fact_keys(wh.read_staging(), wh.read_star("dim_date"), wh.read_star("dim_company"))
    return keyed.select("date_sk", "company_sk", "ticker", "open_price", "high_price", "low_price",
                        "close_price", "adj_close", "volume", "batch_id", "load_id")


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact with its date, company and sector attributes."""
    return star.star_view(default_star(spark, folder))


def resume_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """A star load stopped after dim_company, then rerun; rows the rerun inserted."""
    wh = fresh_warehouse(spark, "resume")
    ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
    return star.counts_frame(spark, workflows.resume_star_load(wh))


def load_star_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run 2 of the daily refresh with a star load that reads only load 2; rows inserted."""
    wh = fresh_warehouse(spark, "incr")
    i = inputs(spark, folder)
    ingest.ingest_bars(wh, i, RUN_DAYS[0], workflows.run_time_of(RUN_DAYS[0]))
    star.load_star(wh)
    ingest.ingest_bars(wh, i, RUN_DAYS[1], workflows.run_time_of(RUN_DAYS[1]))
    return star.counts_frame(spark, star.load_star_incremental(wh))


def rebuild_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star of the daily refresh from staging and swap it in; sizes after the swap."""
    wh, _ = _daily_refresh_state(spark, folder)
    return star.counts_frame(spark, workflows.rebuild_star(wh), "row_count")


def concurrent_star_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Two star loads started together on the default staging; rows each inserted."""
    wh = fresh_warehouse(spark, "concurrent")
    ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
    rows = workflows.concurrent_star_loads(wh)
    return spark.createDataFrame(rows, "loader int, table_name string, rows_inserted bigint")


# ---- daily schedule -------------------------------------------------------

def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two daily runs of ingest then star load; rows inserted per run and table."""
    _, counts = daily_state(spark, folder)
    return spark.createDataFrame(counts, "run int, table_name string, rows_inserted bigint")


def replay_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The second daily run repeated; nothing is inserted and every table keeps its size."""
    wh, _ = _daily_refresh_state(spark, folder)
    rows = workflows.replay_run(wh, inputs(spark, folder), RUN_DAYS[1])
    return spark.createDataFrame(rows, "table_name string, rows_inserted bigint, rows_after bigint")


def ticker_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose staged history after the daily refresh stops short of what has landed."""
    wh, _ = daily_state(spark, folder)
    i = inputs(spark, folder)
    landed = transform.transform_bars(i.bars, i.universe, i.names, i.sectors)
    return audits.ticker_lag_report(landed, wh.read_staging(), DEFAULT_AS_OF)


def _backfilled(spark: SparkSession, folder: str) -> tuple[Warehouse, ingest.IngestResult]:
    wh, _ = _daily_refresh_state(spark, folder)
    return wh, _backfill(wh, inputs(spark, folder))


def _backfill(wh: Warehouse, i: MarketInputs) -> ingest.IngestResult:
    """Backfill the lagging tickers over 2000-01-01 .. 2027-01-01, then load the star."""
    landed = transform.transform_bars(i.bars, i.universe, i.names, i.sectors)
    # Written before the backfill adds to staging, which the report reads; the planner then knows that the list is short.
    wh.write_table("lagging_tickers", audits.ticker_lag_report(landed, wh.read_staging(), DEFAULT_AS_OF).select("ticker"),
                   mode="overwrite")
    lagging = wh.read_table("lagging_tickers", "ticker string")
    result = ingest.backfill_tickers(wh, i, lagging, dt.date(2000, 1, 1), DEFAULT_AS_OF)
    star.load_star(wh)
    return result


def backfill_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the tickers whose staging lags, then load the star; the staged rows."""
    wh, result = _backfilled(spark, folder)
    if result.load_id is None:
        return wh.read_staging().limit(0)
    return wh.read_staging().where(F.col("load_id") == F.lit(result.load_id))


def compact_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated rows from the staging that a backfill left; rows per load before and after."""
    return upkeep.compact_staging(_backfilled(spark, folder)[0])


def star_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The record of four star loads: two daily ones, a replay, and one after a backfill."""
    wh, _ = _daily_refresh_state(spark, folder)
    workflows.replay_run(wh, inputs(spark, folder), RUN_DAYS[1])
    _backfill(wh, inputs(spark, folder))
    return star.star_load_audit(wh)


def quality_gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh that loads only bars which pass every quality rule; per batch, what became of its rows."""
    return refreshes.quality_gated_refresh(fresh_warehouse(spark, "gated"), inputs(spark, folder), DEFAULT_AS_OF)


def restate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the facts of a full star load up to the latest delivery of each bar; closes before and after."""
    wh = fresh_warehouse(spark, "restate")
    ingest.ingest_bars(wh, inputs(spark, folder), DEFAULT_AS_OF)
    star.load_star(wh)
    return upkeep.restate_facts(wh)


def catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The daily schedule replayed from 2026-07-02 to 2027-01-01; rows staged and facts added per day."""
    wh = fresh_warehouse(spark, "catchup")
    rows = workflows.catch_up_runs(wh, inputs(spark, folder), dt.date(2026, 7, 2), dt.date(2027, 1, 1))
    return spark.createDataFrame(rows, "run_date date, staged_rows bigint, facts_inserted bigint")


# ---- staging and star audits ---------------------------------------------

def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging load, with every landed batch staged as its own load: rows, null dates, dates, tickers."""
    wh = _cached(spark, folder, "loads", lambda: _stage_all_batches(spark, folder))
    return audits.load_row_counts(wh.read_staging())


def _stage_all_batches(spark: SparkSession, folder: str) -> Warehouse:
    wh = fresh_warehouse(spark, "batches")
    ingest.stage_batches(wh, inputs(spark, folder))
    return wh


def reconcile_staging_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: staged rows, facts, rows without a known company and candidate pairs."""
    wh = default_star(spark, folder)
    return audits.reconcile_staging_to_fact(wh.read_staging(), wh.read_star("fact_prices"), wh.read_star("dim_company"))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the star's key rules, all 0 on a correct star."""
    wh = default_star(spark, folder)
    return audits.star_integrity_check(*(wh.read_star(t) for t in star.STAR_STEPS))


def restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bars staged in several versions and the close the fact kept."""
    wh = default_star(spark, folder)
    return audits.restatement_report(wh.read_staging(), wh.read_star("fact_prices"),
                                     wh.read_star("dim_date"), wh.read_star("dim_company"))


def unmapped_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged tickers without a name or sector and whether they still reach the fact."""
    wh = default_star(spark, folder)
    return audits.unmapped_tickers(wh.read_staging(), wh.read_star("dim_company"))


def sector_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose staged sector differs from the one their dimension row kept."""
    wh = default_star(spark, folder)
    return audits.sector_drift(wh.read_staging(), wh.read_star("dim_company"), wh.read_star("dim_sector"))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: first and last star day and market days without a bar in between."""
    wh = default_star(spark, folder)
    return audits.coverage_gaps(star.star_rows(wh), wh.read_star("dim_date"))


def forward_filled_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free close series per company over the market's dates."""
    wh = default_star(spark, folder)
    return indicators.forward_filled_closes(star.star_rows(wh), wh.read_star("dim_date"))


def shared_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Company names that several tickers resolve to."""
    i = inputs(spark, folder)
    return audits.shared_company_names(i.names, i.sectors)


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with several lookup entries, whether they disagree and which wins."""
    i = inputs(spark, folder)
    return audits.lookup_conflicts(i.names, i.sectors)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, requested bars dated at or before the mark of earlier batches."""
    return audits.late_arrivals(transform_bars(spark, folder))


def listing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested ticker: first and last day with a close and the padding before it."""
    return audits.listing_window(transform_bars(spark, folder))


def validate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows failing a quality rule, written to quarantine with their reasons."""
    i = inputs(spark, folder)
    return audits.validate_bars(fresh_warehouse(spark, "validate"), i.bars, i.universe)


def bar_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failing rows per landed batch and rule, next to the batch size."""
    i = inputs(spark, folder)
    return audits.bar_quality_summary(i.bars, i.universe)


def landed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that arrived more than once, with their number of copies."""
    return audits.landed_duplicates(inputs(spark, folder).bars)


def frequent_landed_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers holding at least 5% of a landed batch's rows."""
    return audits.frequent_landed_tickers(inputs(spark, folder).bars)


def ticker_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every company name each ticker has had, in entry order."""
    return audits.ticker_rename_history(inputs(spark, folder).names)


def adjusted_close_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact, how far the latest delivered adjusted close moved from the one it kept."""
    wh = default_star(spark, folder)
    return audits.adjusted_close_drift(wh.read_staging(), *(wh.read_star(t) for t in
                                                            ("fact_prices", "dim_date", "dim_company")))


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bar and the batches between which it was current, kept as a table."""
    wh = fresh_warehouse(spark, "versions")
    versions = audits.bar_version_history(transform_bars(spark, folder))
    wh.write_table("bar_versions", versions, mode="overwrite")
    return wh.read_table("bar_versions", versions.schema)


# ---- analytics --------------------------------------------------------------

def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close and adjusted daily returns per company."""
    return indicators.daily_returns(star_rows(spark, folder))


def sector_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted daily sector returns and index levels."""
    return indicators.sector_daily_index(daily_returns(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The five biggest gainers and losers of each day."""
    return indicators.top_movers(daily_returns(spark, folder), 5)


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's worst peak-to-trough fall of the adjusted close."""
    return indicators.drawdown(star_rows(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """20, 50 and 200 bar simple moving averages of the close."""
    return indicators.moving_averages(star_rows(spark, folder))


def exponential_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar exponential moving average of the close."""
    return signals.exponential_moving_average(star_rows(spark, folder), 20)


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Moving-average convergence, relative strength and Bollinger bands of every company's closes."""
    return signals.technical_indicators(star_rows(spark, folder))


def company_peers(spark: SparkSession, folder: str) -> DataFrame:
    """The five companies whose returns moved most like each company's own in 2026."""
    return peers.company_peers(daily_returns(spark, folder).where(F.year("trade_date") == 2026))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised 20-return rolling volatility of adjusted returns."""
    return indicators.rolling_volatility(daily_returns(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days with volume above three times the previous 20 bars' mean."""
    return indicators.volume_spikes(star_rows(spark, folder))


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-percent moves and closes beyond the previous 52 weeks' range."""
    return indicators.price_alerts(daily_returns(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Daily advancers, decliners, unchanged, new highs and new lows."""
    returns = daily_returns(spark, folder)
    return indicators.market_breadth(returns, indicators.price_alerts(returns))


def sector_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, correlations between sectors' daily mean returns."""
    return indicators.sector_return_correlation(sector_daily_index(spark, folder))


def company_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and year, beta against the sector's equal-weighted return."""
    returns = daily_returns(spark, folder)
    return indicators.company_beta(returns, indicators.sector_daily_index(returns))


def sector_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sector volume with the change on the previous year."""
    return indicators.sector_volume_trend(star_rows(spark, folder))


def approx_companies_traded(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct companies traded per day."""
    return indicators.approx_companies_traded(star_rows(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile adjusted returns per sector and year."""
    return indicators.approx_return_quantiles(daily_returns(spark, folder))


def momentum_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns of five groups of companies ordered by their rise over the year before."""
    return indicators.momentum_portfolios(star_rows(spark, folder))


def volume_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Volume by year, quarter and month for the market, its sectors and their companies."""
    return reports.volume_drilldown(star_rows(spark, folder))


# ---- publishing -------------------------------------------------------------

def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the five page tables after the star load; rows written per table."""
    wh = default_star(spark, folder)
    return star.counts_frame(spark, workflows.refresh_dashboard_tables(wh), "rows_written")


def export_star_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star view partitioned by year and sector; rows per partition."""
    wh = default_star(spark, folder)
    return workflows.export_star_partitions(wh, new_work_dir(spark, "export"))
