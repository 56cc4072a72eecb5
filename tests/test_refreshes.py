"""Refreshes from wide responses and with a quality gate, renamed companies and the record of star loads.

Companies and prices are made up for the test where they do not come from the given tables.
"""

import collections
import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.operators import quality, transform
from quotestar.plans import ingest, refreshes, renames, star
from quotestar.sources.landed import read_inputs
from quotestar.sources.warehouse import Warehouse
from quotestar.sources.workspace import new_work_dir

AS_OF = dt.date(2027, 1, 1)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return read_inputs(spark, f"{data_dir}/sf0.001")


def test_a_wide_response_may_lack_fields_for_some_tickers(spark):
    wide = spark.sql("select '2026-01-02' quote_date, named_struct('open', 1D, 'close', 2D) aa, "
                     "named_struct('close', 3D, 'volume', 4D, 'other', 'x') bb, cast(null as struct<high: double>) cc")
    rows = {r["ticker"]: tuple(r)[2:] for r in transform.wide_to_long(wide).collect()}
    assert rows == {"aa": (1.0, None, None, 2.0, None, None), "bb": (None, None, None, 3.0, None, 4.0), "cc": (None,) * 6}


def test_a_scheduled_refresh_adds_what_is_new_and_only_once(spark, inputs, warehouse):
    ingest.ingest_bars(warehouse, inputs, dt.date(2026, 12, 1))
    star.load_star(warehouse)
    before = warehouse.read_star("fact_prices").count()
    mark = warehouse.read_staging().agg(F.max("trade_date")).first()[0]
    added = refreshes.scheduled_wide_refresh(warehouse, inputs).collect()
    today = spark.sql("select current_date()").first()[0]
    response = transform.transform_wide_bars(inputs.wide, inputs.universe, inputs.names, inputs.sectors)
    known = {r[0] for r in warehouse.read_star("dim_company").select("company_name").collect()}
    want = {(r["company_name"], r["trade_date"]) for r in response.collect()
            if r["trade_date"] and mark < r["trade_date"] < today and r["company_name"] in known}
    assert {(r["company_name"], r["trade_date"]) for r in added} == want and len(added) == len(want) > 0
    assert warehouse.read_star("fact_prices").count() == before + len(added)
    assert refreshes.scheduled_wide_refresh(warehouse, inputs).count() == 0


def test_gated_rows_are_all_accounted_for(inputs, warehouse):
    found = {r["batch_id"]: r for r in refreshes.quality_gated_refresh(warehouse, inputs, AS_OF).collect()}
    landed = collections.Counter(r[0] for r in inputs.bars.select("batch_id").collect())
    failing = collections.Counter(r["batch_id"] for r in quality.validate_bars(inputs.bars, inputs.universe).collect())
    assert {b: r["landed_rows"] for b, r in found.items()} == landed
    assert {b: r["quarantined_rows"] for b, r in found.items() if r["quarantined_rows"]} == failing
    staged = warehouse.read_staging().where(F.greatest(*schemas.PRICES_STAGED) > 0)
    assert staged.count() == warehouse.read_staging().count() == sum(r["staged_rows"] for r in found.values())
    assert all(r["staged_rows"] <= r["landed_rows"] - r["quarantined_rows"] for r in found.values())
    assert sum(r["facts"] for r in found.values()) == warehouse.read_star("fact_prices").count() > 0


def _bar(day, ticker, name, load, close):
    return (dt.date(2024, 1, day), ticker, *[float(close)] * 5, 1, name, "Energy", load, load)


def test_facts_of_renamed_companies_move_once(spark):
    wh = Warehouse(spark, new_work_dir(spark, "renames"))
    names = spark.createDataFrame(
        [("A", "Old", 1), ("A", "New", 5), ("B", "Older", 2), ("B", "New", 6), ("C", "Split", 3), ("C", "New", 7), ("D", "Split", 4),
         ("D", "Other", 8), ("E", "Same", 9), ("F", "Kept", 10), ("F", "New", 11), ("G", "Kept", 12)],
        "ticker string, company_name string, entry_pos bigint")
    bars = [_bar(1, "A", "Old", 1, 1), _bar(2, "A", "Old", 1, 2), _bar(2, "B", "Older", 1, 3), _bar(3, "B", "Older", 1, 4),
            _bar(3, "C", "Split", 1, 5), _bar(4, "A", "Old", 1, 6), _bar(4, "A", "New", 2, 7), _bar(5, "F", "Kept", 1, 8)]
    wh.write_loads(spark.createDataFrame(bars, schemas.STAGING))
    star.load_star(wh)
    moved = lambda: sorted(tuple(r) for r in renames.relink_renamed_companies(wh, names).collect())
    assert moved() == [("Old", "New", 2, 1), ("Older", "New", 1, 1)]
    facts = {(r["company_name"], r["trade_date"].day): r["close_price"] for r in star.star_view(wh).collect()}
    assert facts == {("New", 1): 1, ("New", 2): 2, ("New", 3): 4, ("New", 4): 7, ("Old", 4): 6, ("Older", 2): 3,
                     ("Split", 3): 5, ("Kept", 5): 8}
    assert moved() == [("Old", "New", 0, 1), ("Older", "New", 0, 1)] and wh.read_star("fact_prices").count() == 8


def test_every_star_load_is_recorded(spark, warehouse):
    star.load_star(warehouse)
    for load in (1, 2):
        warehouse.write_loads(spark.createDataFrame([_bar(load, "A", "Ab", load, 1)], schemas.STAGING))
        if load == 1:
            star.load_star_new_loads(warehouse)
    star.load_star(warehouse)
    star.load_star_new_loads(warehouse)
    rows = sorted(tuple(r)[:6] for r in star.star_load_audit(warehouse).where("finished_at is not null").collect())
    inserted = [(0, 0, 0, 0), (1, 1, 1, 1), (0, 0, 1, 1), (0, 0, 0, 0)]
    sizes = [(0, 0, 0, 0), (1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 2, 2)]
    loads = [[], [1], [2], []]
    assert rows == [(i + 1, n + 1, table, inserted[i][n], sizes[i][n], loads[i])
                    for i in range(4) for n, table in enumerate(star.STAR_STEPS)]


def test_a_different_response_may_come_without_adjusted_closes(spark, inputs, warehouse):
    narrow = replace(inputs, wide=inputs.wide.select("quote_date", *[
        F.col(c).dropFields("adj_close").alias(c) for c in inputs.wide.columns if c != "quote_date"]))
    rows = refreshes.scheduled_wide_refresh(warehouse, narrow, AS_OF)
    assert rows.count() > 0 and rows.where("adj_close is not null").count() == 0
