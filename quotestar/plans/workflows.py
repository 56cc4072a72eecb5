"""Multi-step workflows: daily refreshes and their replay, recovery, catch-up, rebuilds and exports."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.plans import ingest, reports, star
from quotestar.sources.landed import MarketInputs
from quotestar.sources.warehouse import Warehouse

UTC = dt.timezone.utc
TABLES = ("staging",) + star.STAR_STEPS


def run_time_of(day: dt.date) -> dt.datetime:
    """A day's scheduled run time, 22:30 UTC, after that day's batch has landed."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + ingest.RUN_AT


def daily_run(wh: Warehouse, inputs: MarketInputs, as_of: dt.date,
              run_time: dt.datetime | None = None, incremental: bool = False) -> dict:
    """One scheduled day: ingest with ``as_of``, then a star load; rows inserted per table.

    ``incremental`` uses the star load that reads only new staging loads,
    which gives the same star as a full rescan.
    """
    result = ingest.ingest_bars(wh, inputs, as_of, run_time)
    loaded = star.load_star_new_loads(wh) if incremental else star.load_star(wh)
    return {"staging": result.rows_written, **loaded}


def daily_refresh(wh: Warehouse, inputs: MarketInputs,
                  days=(dt.date(2026, 12, 1), dt.date(2027, 1, 1))) -> list:
    """Consecutive daily runs; returns (run, table_name, rows_inserted) per run and table."""
    out = []
    for i, day in enumerate(days, start=1):
        counts = daily_run(wh, inputs, day, run_time_of(day))
        out += [(i, t, int(counts[t])) for t in TABLES]
    return out


def replay_run(wh: Warehouse, inputs: MarketInputs, day: dt.date) -> list:
    """Rerun a day's refresh; returns (table_name, rows_inserted, rows_after), with the sizes before it."""
    before = star.table_sizes(wh, TABLES)
    counts = daily_run(wh, inputs, day, run_time_of(day))
    after = star.table_sizes(wh, TABLES)
    if after != before:
        raise AssertionError(f"replay changed the warehouse: {before} -> {after}")
    return [(t, int(counts[t]), int(before[t])) for t in TABLES]


def resume_star_load(wh: Warehouse, stopped_after=("dim_sector", "dim_company")) -> dict:
    """A star load that stopped after the given steps, then the full rerun that completes it."""
    star.load_star(wh, steps=stopped_after)
    return star.load_star(wh)


def catch_up_runs(wh: Warehouse, inputs: MarketInputs, first: dt.date, last: dt.date) -> list:
    """One ingest and star load per calendar day from ``first`` to ``last``, each seeing what had landed.

    What the days stage and add to the star is worked out together.  It is then
    let in day by day, so after each run staging and star are what an ingest and
    a star load on that day leave.  Returns (run_date, staged_rows, facts_inserted) per day.
    """
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    if max(wh.staged_loads(), default=0) > star.last_loaded_load_id(wh):  # left by a run that stopped before its star load
        star.load_star_new_loads(wh)
    ingests, facts = ingest.ingests_ahead(wh, inputs, first, last), {}
    if ingests.loads:
        with star.LoadsAhead(wh, ingests.aside, [load for load, _ in ingests.loads.values()]) as ahead:
            for day, (load, _) in ingests.loads.items():
                wh.admit_load(ingests.aside, load, 0)
                facts[day] = ahead.admit(load)["fact_prices"]
            ahead.done()
    ingest.keep_unparsed(wh, inputs, run_time_of(last))
    return [(day, ingests.loads.get(day, (0, 0))[1], facts.get(day, 0)) for day in days]


def rebuild_star(wh: Warehouse) -> dict:
    """Build the star afresh from all of staging in a new generation, then swap it in at once."""
    target = wh.current_generation() + 1
    star.load_star(wh, generation=target)
    wh.swap_generation(target)
    return star.table_sizes(wh, star.STAR_STEPS)


def export_star_partitions(wh: Warehouse, path: str) -> DataFrame:
    """Write the denormalised star to ``path`` partitioned by year and sector; a rerun replaces partitions.

    Returns rows per written partition, read back from the folder.
    """
    view = star.star_view(wh)
    view.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "trade_year", "sector_name"
    ).parquet(path)
    back = read_export(wh.spark, path)
    return back.groupBy("trade_year", "sector_name").agg(F.count(F.lit(1)).alias("rows_written"))


def read_export(spark, path: str) -> DataFrame:
    """Read an exported star folder with its declared schema, partition values as typed columns."""
    schema = (
        "trade_date date, trade_quarter int, trade_month int, day_of_week int, is_weekend boolean, "
        "company_name string, open_price double, high_price double, low_price double, close_price double, "
        "adj_close double, volume bigint, trade_year int, sector_name string"
    )
    return spark.read.schema(schema).parquet(path)


PAGE_TABLES = ("market_overview", "stock_details", "volume_analysis", "company_detail", "price_history")


def dashboard_pages(rows: DataFrame) -> dict:
    """The five page reports over star rows, each with its standard parameters."""
    financials = rows.where(F.col("sector_name") == "Financials")
    return {
        "market_overview": reports.market_overview(rows),
        "stock_details": reports.stock_details(rows, dt.date(2026, 12, 31)),
        "volume_analysis": reports.volume_analysis(rows, 5),
        "company_detail": reports.company_detail(financials, dt.date(2024, 1, 1), dt.date(2026, 12, 31)),
        "price_history": reports.price_history(rows),
    }


def refresh_dashboard_tables(wh: Warehouse) -> dict:
    """After a completed star load, rewrite the five page tables, replacing their contents."""
    with wh.star_lock():
        rows = star.star_rows(wh)
        return {name: wh.write_table(f"pages/{name}", df, mode="overwrite")
                for name, df in dashboard_pages(rows).items()}


def concurrent_star_loads(wh: Warehouse, loaders: int = 2) -> list:
    """Star loads started at the same time on one warehouse; returns (loader, table_name, rows_inserted).

    The warehouse lock lets one load at a time write, so the second finds
    nothing left to insert and the star has no duplicate member or fact.
    """
    results, errors = {}, []

    def run(i):
        try:
            results[i] = star.load_star(wh)
        except Exception as exc:  # reported after all loaders finish
            errors.append(exc)

    threads = [threading.Thread(target=run, args=(i,)) for i in range(1, loaders + 1)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    order = sorted(results, key=lambda i: -sum(results[i].values()))
    return [(rank, t, int(results[i][t])) for rank, i in enumerate(order, start=1) for t in star.STAR_STEPS]
