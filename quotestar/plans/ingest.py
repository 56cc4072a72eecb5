"""Ingest jobs: find the high-water mark, fetch the increment, stage it as a new load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.functions.dates import date_text_lower_bound, date_text_upper_bound, parse_trade_date
from quotestar.functions.measures import all_measures_null
from quotestar.operators.transform import (keep_requested, requested_members, transform_bars, transform_wide_bars,
                                           transform_with_members)
from quotestar.sources.landed import MarketInputs
from quotestar.sources.warehouse import Warehouse

DEFAULT_START = dt.date(2000, 1, 1)


@dataclass
class IngestResult:
    """What one ingest run did: its range, its load and how many rows it wrote or left out."""

    start_date: dt.date
    end_date: dt.date
    load_id: int | None
    rows_written: int
    rows_left_out: int = 0
    unparsed_rows: int = 0


def high_water_mark(staging: DataFrame) -> DataFrame:
    """One row: the greatest non-null staged trade_date, null for an empty staging."""
    return staging.agg(F.max("trade_date").alias("last_date"))


def incremental_range(staging: DataFrame, as_of: dt.date,
                      default_start: dt.date = DEFAULT_START) -> DataFrame:
    """One row: the half-open range [start_date, end_date) the next ingest fetches."""
    start = F.coalesce(F.date_add(F.col("last_date"), 1), F.lit(default_start))
    return high_water_mark(staging).select(
        start.alias("start_date"), F.lit(as_of).alias("end_date"),
        (start >= F.lit(as_of)).alias("is_empty"),
    )


def compute_range(staging: DataFrame, as_of: dt.date,
                  default_start: dt.date = DEFAULT_START) -> tuple[dt.date, dt.date]:
    row = incremental_range(staging, as_of, default_start).first()
    return row["start_date"], row["end_date"]


def visible_bars(bars: DataFrame, run_time: dt.datetime | None) -> DataFrame:
    """Landed rows received at or before ``run_time`` (all rows when it is None)."""
    if run_time is None:
        return bars
    return bars.where(F.col("received_at") <= F.lit(run_time))


def bars_between(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Landed rows whose parsed date d satisfies start <= d < end.

    The bounds are applied to the raw date text, so the file scan can skip row
    groups.  Text that parses begins with its ISO date, which sorts as the date
    does, so it only has to parse besides.  Unparseable dates are never in range.
    """
    in_range = bars.where(date_text_lower_bound("bar_date", start) & date_text_upper_bound("bar_date", end))
    return in_range.where(parse_trade_date("bar_date").isNotNull())


def scan_bars(bars: DataFrame, tickers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Landed rows of the given tickers dated in [start, end)."""
    return keep_requested(bars_between(bars, start, end), tickers)


def session_date(wh: Warehouse) -> dt.date:
    """Today in the session's time zone."""
    return wh.spark.range(1).select(F.current_date()).first()[0]


def extract_increment(inputs: MarketInputs, staging: DataFrame, as_of: dt.date,
                      run_time: dt.datetime | None = None,
                      default_start: dt.date = DEFAULT_START) -> DataFrame:
    """Landed rows of requested tickers dated from the day after the mark up to, not including, as_of."""
    start, end = compute_range(staging, as_of, default_start)
    return scan_bars(visible_bars(inputs.bars, run_time), inputs.universe, start, end)


def _stage(wh: Warehouse, rows: DataFrame, load_id: int) -> int:
    return wh.add_load(rows, load_id)


def keep_unparsed(wh: Warehouse, inputs: MarketInputs, run_time) -> int:
    """Set requested rows whose date text does not parse apart for review.

    Only batches newer than those already reviewed are read, so each landed
    row is reviewed once.
    """
    seen = wh.state.get("reviewed_batch")
    if seen is None:
        seen = wh.read_table("unparsed_dates", schemas.LANDED_BARS).agg(F.max("batch_id")).first()[0]
    fresh = visible_bars(inputs.bars, run_time)
    if seen is not None:
        fresh = fresh.where(F.col("batch_id") > F.lit(int(seen)))
    bad = keep_requested(fresh, inputs.universe).where(parse_trade_date("bar_date").isNull())
    obs = Observation("reviewed")
    bad = bad.observe(obs, F.max("batch_id").alias("top"))
    n = wh.write_table("unparsed_dates", bad.select(*schemas.LANDED_COLUMNS))
    top = obs.get["top"]
    wh.state["reviewed_batch"] = max(int(top), int(seen)) if (top is not None and seen is not None) else (top if top is not None else seen)
    return n


def ingest_bars(wh: Warehouse, inputs: MarketInputs, as_of: dt.date | None = None,
                run_time: dt.datetime | None = None, drop_empty: bool = False,
                default_start: dt.date = DEFAULT_START) -> IngestResult:
    """Daily ingest: stage every requested landed bar dated after the mark and before ``as_of``.

    The mark is recomputed from staging on every run, so rerunning with the same
    ``as_of`` finds an empty range and appends nothing.  The new load is
    numbered one above the greatest in staging.  ``as_of`` is the session's current date unless given.  With ``drop_empty`` bars whose
    six measures are all missing are left out and counted.
    """
    wh.refuse_stream_fed()
    staging = wh.read_staging()
    marks = staging.agg(F.max("trade_date").alias("last_date"), F.max("load_id").alias("last_load")).first()
    start = marks["last_date"] + dt.timedelta(days=1) if marks["last_date"] else default_start
    end = as_of or session_date(wh)
    load_id = int(marks["last_load"] or 0) + 1
    unparsed = keep_unparsed(wh, inputs, run_time)
    if start >= end:
        return IngestResult(start, end, None, 0, 0, unparsed)
    fetched = scan_bars(visible_bars(inputs.bars, run_time), inputs.universe, start, end)
    rows = transform_bars(fetched, inputs.universe, inputs.names, inputs.sectors, requested_only=True)
    left_out = 0
    if drop_empty:
        empty = all_measures_null()
        left_out = wh.write_table("left_out_empty", rows.where(empty).withColumn("load_id", F.lit(load_id).cast("long")))
        rows = rows.where(~empty)
    written = _stage(wh, rows, load_id)
    return IngestResult(start, end, load_id if written else None, written, left_out, unparsed)


#: When the scheduled ingest runs: this long after midnight UTC.
RUN_AT = dt.timedelta(hours=22, minutes=30)


def first_run_day(received_at, trade_date) -> F.Column:
    """The day of the first scheduled run that sees a bar: it has landed by then and is dated before that day."""
    day = dt.timedelta(days=1) // dt.timedelta(microseconds=1)
    # Midnight of the first day whose run is not before the landing.
    until = F.unix_micros(received_at) + F.lit(day - 1 - RUN_AT // dt.timedelta(microseconds=1))
    landed = F.date_from_unix_date(((until - F.pmod(until, F.lit(day))) / day).cast("int"))
    return F.greatest(landed, F.date_add(trade_date, 1))


@dataclass
class IngestsAhead:
    """Scheduled ingests worked out together: where their rows are set aside, and the load and row count of each day that has any."""

    aside: str
    loads: dict[dt.date, tuple[int, int]]


def ingests_ahead(wh: Warehouse, inputs: MarketInputs, first: dt.date, last: dt.date,
                  default_start: dt.date = DEFAULT_START) -> IngestsAhead:
    """What ``ingest_bars`` on each day from ``first`` to ``last`` would stage, set aside by load.

    A bar is staged by the first run that sees it, unless that run starts after
    its date because earlier runs staged later dates.  So the latest date that
    each run sees first gives every run's range, and the landed bars are read
    twice, whatever number of days there are.
    """
    wh.refuse_stream_fed()
    marks = wh.read_staging().agg(F.max("trade_date"), F.max("load_id")).first()
    mark, load_id = marks[0] or default_start - dt.timedelta(days=1), int(marks[1] or 0)
    run_day = F.greatest(F.lit(first), first_run_day(F.col("received_at"), parse_trade_date("bar_date")))
    seen = bars_between(inputs.bars, mark + dt.timedelta(days=1), last).where(F.col("received_at").isNotNull()) \
        .withColumn("run_day", run_day).where(F.col("run_day") <= F.lit(last))
    latest = keep_requested(seen, inputs.universe).groupBy("run_day").agg(F.max(parse_trade_date("bar_date"))).collect()
    runs = []
    for day, newest in sorted(latest):
        if newest > mark:
            load_id += 1
            runs.append((day, mark, load_id))
            mark = newest
    if not runs:
        return IngestsAhead("", {})
    starts = wh.spark.createDataFrame(runs, "run_day date, mark date, load_id long")
    fresh = seen.join(F.broadcast(starts), "run_day").where(parse_trade_date("bar_date") > F.col("mark"))
    members = requested_members(inputs.universe, inputs.names, inputs.sectors)
    aside = wh.set_aside_loads(transform_with_members(fresh, members, ["load_id"]))
    rows = dict(wh.read_table(aside, schemas.STAGING).groupBy("load_id").count().collect())
    return IngestsAhead(aside, {day: (load, rows[load]) for day, _, load in runs})


def backfill_tickers(wh: Warehouse, inputs: MarketInputs, tickers: DataFrame,
                     start: dt.date, as_of: dt.date,
                     run_time: dt.datetime | None = None) -> IngestResult:
    """Stage chosen tickers over an explicit range that the global mark would skip.

    ``tickers`` is a one-column frame of exact ticker texts.  Rows already
    staged are staged again; the star load afterwards only adds missing pairs.
    """
    wh.refuse_stream_fed()
    if start >= as_of:
        return IngestResult(start, as_of, None, 0)
    chosen = keep_requested(visible_bars(inputs.bars, run_time), tickers.select("ticker"))
    fetched = scan_bars(chosen, inputs.universe, start, as_of)
    rows = transform_bars(fetched, inputs.universe, inputs.names, inputs.sectors, requested_only=True)
    load_id = wh.next_load_id()
    written = _stage(wh, rows, load_id)
    return IngestResult(start, as_of, load_id if written else None, written)


def ingest_wide_download(wh: Warehouse, inputs: MarketInputs) -> IngestResult:
    """Stage one wide provider response as a new load; the response is the increment, so no range applies."""
    wh.refuse_stream_fed()
    rows = transform_wide_bars(inputs.wide, inputs.universe, inputs.names, inputs.sectors)
    load_id = wh.next_load_id()
    written = _stage(wh, rows, load_id)
    return IngestResult(DEFAULT_START, DEFAULT_START, load_id if written else None, written)


def ingest_wide_increment(wh: Warehouse, inputs: MarketInputs, as_of: dt.date | None = None) -> IngestResult:
    """Stage the rows of a wide response dated after the high-water mark and before ``as_of``, today unless given."""
    wh.refuse_stream_fed()
    start, end = compute_range(wh.read_staging(), as_of or session_date(wh))
    rows = transform_wide_bars(inputs.wide, inputs.universe, inputs.names, inputs.sectors)
    load_id = wh.next_load_id()
    written = _stage(wh, rows.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end))), load_id)
    return IngestResult(start, end, load_id if written else None, written)


def stage_batches(wh: Warehouse, inputs: MarketInputs, batches: DataFrame | None = None) -> int:
    """Stage the transformed rows of each landed batch b as load b, all in one write.

    A batch already staged is replaced, never doubled.  ``batches`` restricts
    the run to a one-column frame of batch ids.
    """
    bars = inputs.bars
    if batches is not None:
        bars = bars.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
    rows = transform_bars(bars, inputs.universe, inputs.names, inputs.sectors)
    return wh.write_loads(rows.withColumn("load_id", F.col("batch_id")))
