"""Star loads over a small two-load staging; the companies and prices are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.operators import merge
from quotestar.plans import star
from quotestar.plans.ingest import high_water_mark

D = dt.date
ROWS = [
    (1, D(2024, 3, 28), "AAA", 10, 12, 9, 11, 10.5, 100, "Alpha Corp", "Technology"),
    (1, D(2024, 3, 28), "AAA", 10, 12, 9, 11, 10.5, 100, "Alpha Corp", "Technology"),
    (1, D(2024, 3, 28), "BB-B", None, None, None, None, None, None, "Beta Holdings", "Financials"),
    (1, D(2024, 3, 29), "AAA", 11, 13, 10, 12, 11.5, 200, "Alpha Corp", "Technology"),
    (1, D(2024, 3, 29), "BB-B", 50, 52, 49, 51, 51, 3000000000, "Beta Holdings", "Financials"),
    (1, D(2024, 3, 29), "BB-B", None, 2, 2, 2, 2, 2, "Beta Holdings", "Utilities"),
    (1, D(2024, 3, 29), "DDD", 8, 8, 8, 8, 8, 8, "Delta Labs", None),
    (1, D(2024, 3, 30), "ZZZ", 5, 5, 5, 5, 5, 5, None, None),
    (1, None, "AAA", 7, 7, 7, 7, 7, 7, "Alpha Corp", "Technology"),
    (2, D(2024, 3, 29), "AAA", 1, 1, 1, 1, 1, 1, "Alpha Corp", "Technology"),
    (2, D(2024, 3, 31), "CCC", 20, 21, 19, 20, 20, 0, "Acme Energy", "Energy"),
    (2, D(2024, 4, 1), "AAA", 12, 14, 11, 13, 12.5, 300, "Alpha Corp", "Industrials"),
]


def staging_rows(spark, rows):
    data = [
        (d, t, *(None if x is None else float(x) for x in (o, h, lo, c, a)), v, name, sector, None, n)
        for (n, d, t, o, h, lo, c, a, v, name, sector) in rows
    ]
    return spark.createDataFrame(data, schemas.STAGING)


def contents(wh):
    sector = sorted((r["sector_sk"], r["sector_name"]) for r in wh.read_star("dim_sector").collect())
    company = sorted(tuple(r) for r in wh.read_star("dim_company").collect())
    dates = sorted((r["date_sk"], r["trade_date"], r["trade_quarter"], r["day_of_week"], r["is_weekend"])
                   for r in wh.read_star("dim_date").collect())
    fact = sorted(tuple(r) for r in wh.read_star("fact_prices").collect())
    return sector, company, dates, fact


def test_two_loads_then_replay(spark, warehouse):
    wh = warehouse
    wh.write_loads(staging_rows(spark, [r for r in ROWS if r[0] == 1]))
    assert star.load_star(wh) == {"dim_sector": 3, "dim_company": 2, "dim_date": 3, "fact_prices": 4}
    assert high_water_mark(wh.read_staging()).first()["last_date"] == D(2024, 3, 30)
    wh.write_loads(staging_rows(spark, [r for r in ROWS if r[0] == 2]))
    assert star.load_star(wh) == {"dim_sector": 2, "dim_company": 1, "dim_date": 2, "fact_prices": 2}
    before = contents(wh)
    assert star.load_star(wh) == {"dim_sector": 0, "dim_company": 0, "dim_date": 0, "fact_prices": 0}
    assert contents(wh) == before
    sector, company, dates, fact = before
    assert sector == [(1, "Financials"), (2, "Technology"), (3, "Utilities"), (4, "Energy"), (5, "Industrials")]
    assert company == [(1, "Alpha Corp", 2), (2, "Beta Holdings", 1), (3, "Acme Energy", 4)]
    assert dates == [(1, D(2024, 3, 28), 1, 4, False), (2, D(2024, 3, 29), 1, 5, False),
                     (3, D(2024, 3, 30), 1, 6, True), (4, D(2024, 3, 31), 1, 7, True),
                     (5, D(2024, 4, 1), 2, 1, False)]
    assert [(f[0], f[1], f[5], f[7]) for f in fact] == [
        (1, 1, 11.0, 100), (1, 2, None, None), (2, 1, 12.0, 200), (2, 2, 51.0, 3000000000),
        (4, 3, 20.0, 0), (5, 1, 13.0, 300)]


def test_later_loads_sort_only_bars_of_loads_that_add_facts(spark, warehouse, monkeypatch):
    sorted_loads, firsts = [], merge.first_written_bars
    monkeypatch.setattr(merge, "first_written_bars", lambda keyed, *a: sorted_loads.append(
        {r[0] for r in keyed.select("load_id").distinct().collect()}) or firsts(keyed, *a))
    for n in (1, 2):
        warehouse.write_loads(staging_rows(spark, [r for r in ROWS if r[0] == n]))
        star.load_star(warehouse)
    assert star.load_star(warehouse)["fact_prices"] == 0
    assert sorted_loads == [{1}, {2}] and warehouse.read_star("fact_prices").count() == 6


def test_stopped_load_is_completed_by_rerun(spark, warehouse):
    wh = warehouse
    wh.write_loads(staging_rows(spark, ROWS))
    star.load_star(wh, steps=("dim_sector", "dim_company"))
    rerun = star.load_star(wh)
    assert rerun["dim_sector"] == 0 and rerun["dim_company"] == 0
    assert rerun["dim_date"] == 5 and rerun["fact_prices"] == 6


def _random_loads(seed, loads=4):
    rng = random.Random(seed)
    tickers = ["AA", "BB", "CC", "DD", "EE"]
    names = {"AA": "Acme", "BB": "Bolt", "CC": "Acme", "DD": "Dyn", "EE": None}
    out = []
    for n in range(1, loads + 1):
        for _ in range(rng.randint(3, 12)):
            t = rng.choice(tickers)
            sector = rng.choice(["Energy", "Energy ", "energy", None, "Utilities"]) if n > 1 or t != "DD" else None
            d = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 9)) if rng.random() > 0.1 else None
            px = rng.choice([None, 1.0, 2.0, 3.0])
            out.append((n, d, t, px, px, px, px, px, rng.choice([None, 5, 7]), names[t], sector))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_new_loads_pass_equals_loading_after_each_load(spark, seed):
    from quotestar.sources.warehouse import Warehouse
    from quotestar.sources.workspace import new_work_dir
    rows = _random_loads(seed)
    per_load = Warehouse(spark, new_work_dir(spark, "seq"))
    incremental = Warehouse(spark, new_work_dir(spark, "inc"))
    one_pass = Warehouse(spark, new_work_dir(spark, "pass"))
    for n in sorted({r[0] for r in rows}):
        part = staging_rows(spark, [r for r in rows if r[0] == n])
        for wh in (per_load, incremental, one_pass):
            wh.write_loads(part)
        star.load_star(per_load)
        star.load_star_new_loads(incremental)
    star.load_star_new_loads(one_pass)
    assert contents(incremental) == contents(per_load)
    assert contents(one_pass) == contents(per_load)


def test_star_view_keeps_every_fact(spark, warehouse):
    wh = warehouse
    wh.write_loads(staging_rows(spark, ROWS))
    star.load_star(wh)
    view = star.star_view(wh)
    assert view.count() == wh.read_star("fact_prices").count() == 6
    assert star.star_rows(wh).count() == 5
    assert view.where(F.col("sector_name").isNull()).count() == 0


def test_facts_set_aside_are_written_by_several_tasks(spark, warehouse):
    rows = spark.range(0, 400, 1, 4).select(*[
        F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STORED_FACTS.fields if f.name != "trade_year"],
        (F.col("id") % 20 + 2000).cast("int").alias("trade_year"), F.lit(1).alias("for_load"))
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(least, "1b")
    try:
        aside = warehouse.set_aside_star("aside", "fact_prices", rows)
    finally:
        spark.conf.unset(least)
    files = [f.rpartition("/")[2] for f in aside.inputFiles()]
    assert len(files) == 20 and len({f.split("-")[1] for f in files}) > 1
    warehouse.admit_star("aside", "fact_prices", 1)
    assert warehouse.read_star("fact_prices").groupBy("trade_year").count().where("count = 20").count() == 20


def test_few_new_members_are_numbered_without_sorted_ranges(spark, warehouse, monkeypatch):
    used = []
    assign = merge.assign_keys
    monkeypatch.setattr(merge, "assign_keys", lambda *a: used.append(a[-1]) or assign(*a))
    warehouse.write_loads(staging_rows(spark, ROWS))
    star.load_star(warehouse)
    few = contents(warehouse)
    assert used == [True] * 3
    monkeypatch.setattr(merge, "FEW", 0)
    star.load_star(warehouse, generation=1)
    assert used[3:] == [False, False, True]
    warehouse.swap_generation(1)
    assert contents(warehouse) == few


def test_bars_are_sorted_only_after_they_are_dealt_out(spark):
    keyed = staging_rows(spark, ROWS).withColumns({"date_sk": F.dayofyear("trade_date"), "company_sk": F.col("load_id"), "trade_year": F.lit(2024)})
    plan = merge.first_written_bars(keyed)._jdf.queryExecution().executedPlan().toString()
    before, _, dealt = plan.partition("Exchange hashpartitioning(date_sk")
    assert "Sort" in before and dealt and "Sort" not in dealt and "Exchange" not in dealt


def test_first_written_bars_come_sorted_by_year(spark, warehouse):
    """Writing facts by year then needs no second sort."""
    warehouse.write_loads(staging_rows(spark, ROWS))
    star.load_star(warehouse)
    keyed = merge.resolve_fact_keys(warehouse.read_staging(), warehouse.read_star("dim_date"), warehouse.read_star("dim_company"))
    plan = merge.first_written_bars(keyed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == plan.count("Sort [trade_year") == 1


def test_a_new_load_moves_in_once_and_never_empty(spark, warehouse):
    rows = staging_rows(spark, ROWS)
    assert warehouse.add_load(rows.where("false"), 1) == 0 and warehouse.staged_loads() == []
    assert warehouse.add_load(rows, 1) == len(ROWS) == warehouse.read_staging().where("load_id = 1").count()
    with pytest.raises(FileExistsError):
        warehouse.add_load(rows, 1)
    assert warehouse.read_staging().count() == len(ROWS)
