"""Loads that arrive in parts, are replayed or were stopped end with the same tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.functions.keys import assign_keys
from quotestar.operators import merge
from quotestar.plans import indicators, ingest, reports, star
from quotestar.sources.landed import read_inputs
from quotestar.sources.warehouse import Warehouse
from quotestar.sources.workspace import new_work_dir
from quotestar.streaming.feed_watch import SilenceWatcher
from quotestar.streaming.stream_load import OverviewMaintainer, QualityRecorder, StarLoader


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return read_inputs(spark, f"{data_dir}/sf0.001")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_batch_in_two_parts_is_staged_and_loaded_whole(spark, inputs):
    first = inputs.bars.where("batch_id = 2")
    parts = [first.where("pmod(hash(ticker), 2) = 0"), first.where("pmod(hash(ticker), 2) = 1")]
    whole, split = (Warehouse(spark, new_work_dir(spark, "parts")) for _ in range(2))
    StarLoader(whole, inputs.universe, inputs.names, inputs.sectors)(first, 0)
    loader = StarLoader(split, inputs.universe, inputs.names, inputs.sectors)
    for epoch in (0, 1, 1):  # the second part is replayed
        loader(parts[epoch], epoch)
    assert _bag(split.read_staging()) == _bag(whole.read_staging())
    view = lambda wh: _bag(star.star_view(wh))
    assert view(split) == view(whole) and view(whole)
    recorder, at_once = QualityRecorder(split, inputs.universe), QualityRecorder(whole, inputs.universe)
    for epoch in (0, 1, 1):
        recorder(parts[epoch], epoch)
    at_once(first, 0)
    assert _bag(recorder.read()) == _bag(at_once.read())
    with pytest.raises(RuntimeError, match="fed by a stream"):
        ingest.ingest_bars(split, inputs)


def test_a_second_part_with_other_years_repeats_no_fact(spark, inputs):
    first = inputs.bars.where("batch_id = 1 and (bar_date like '2024%' or bar_date like '2026%')")
    wh = Warehouse(spark, new_work_dir(spark, "years"))
    loader = StarLoader(wh, inputs.universe, inputs.names, inputs.sectors)
    for epoch, year in enumerate(("2024", "2026")):
        loader(first.where(f"bar_date like '{year}%'"), epoch)
    facts = wh.read_star("fact_prices")
    assert facts.count() == facts.select("date_sk", "company_sk").distinct().count() > 0
    assert facts.select("trade_year").distinct().count() == 2


def test_a_replay_repairs_an_overview_that_was_never_written(spark, inputs):
    batch = inputs.bars.where("batch_id = 2")
    stopped = Warehouse(spark, new_work_dir(spark, "stopped"))
    StarLoader(stopped, inputs.universe, inputs.names, inputs.sectors)(batch, 0)
    overview = OverviewMaintainer(stopped)
    StarLoader(stopped, inputs.universe, inputs.names, inputs.sectors, on_loaded=overview)(batch, 0)
    assert overview.read().count() > 0


def test_a_stop_between_two_batches_leaves_both_complete(spark, inputs, monkeypatch):
    some = inputs.bars.where("batch_id between 2 and 5")
    wh = Warehouse(spark, new_work_dir(spark, "between"))
    admit = Warehouse.admit_load

    def stop(self, aside, load_id, part):
        if load_id == 4:
            raise RuntimeError("stopped")
        admit(self, aside, load_id, part)

    members = inputs.universe, inputs.names, inputs.sectors
    monkeypatch.setattr(Warehouse, "admit_load", stop)
    overview = OverviewMaintainer(wh)
    with pytest.raises(RuntimeError, match="stopped"):
        StarLoader(wh, *members, on_loaded=overview)(some, 0)
    current = lambda: _bag(reports.market_overview(star.star_rows(wh)))
    assert {r[0] for r in wh.read_staging().select("load_id").distinct().collect()} == {2, 3}
    assert star.load_star(wh)["fact_prices"] == 0
    assert _bag(OverviewMaintainer(wh).read()) == current() and current()
    monkeypatch.setattr(Warehouse, "admit_load", admit)
    overview = OverviewMaintainer(wh)
    StarLoader(wh, *members, on_loaded=overview)(some, 0)
    assert {r[0] for r in wh.read_staging().select("load_id").distinct().collect()} == {2, 3, 4, 5}
    assert star.load_star(wh)["fact_prices"] == 0 and _bag(overview.read()) == current()


def test_many_batches_at_once_give_the_star_of_one_load_after_another_without_more_jobs(spark, inputs):
    some = inputs.bars.where("batch_id between 2 and 9 and bar_date like '2026%'")
    at_once, in_turn = (Warehouse(spark, new_work_dir(spark, "turns")) for _ in range(2))
    members = inputs.universe, inputs.names, inputs.sectors
    jobs = {}
    for last in (3, 9):
        wh = at_once if last == 9 else Warehouse(spark, new_work_dir(spark, "few"))
        spark.sparkContext.setJobGroup(f"to-{last}", "")
        StarLoader(wh, *members)(some.where(F.col("batch_id") <= last), 0)
        jobs[last] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"to-{last}"))
    spark.sparkContext.setJobGroup("in-turn", "")
    assert 0 < jobs[9] < jobs[3] + 12
    staged = at_once.read_staging()
    for load in range(2, 10):
        in_turn.write_loads(staged.where(F.col("load_id") == load))
        star.load_star(in_turn)
    for table in star.STAR_STEPS:
        assert _bag(at_once.read_star(table)) == _bag(in_turn.read_star(table)), table
    added = lambda wh: _bag(wh.read_stored_facts().groupBy("added_by").count())
    assert added(at_once) == added(in_turn)


def test_a_company_whose_sector_comes_later_gets_its_facts_then(spark):
    wh = Warehouse(spark, new_work_dir(spark, "later"))
    bar = lambda load, day, sector: {"trade_date": dt.date(2026, 7, day), "ticker": "AB", "company_name": "Ab", "sector": sector,
                                     "load_id": load, "close_price": float(load)}
    aside = wh.set_aside_loads(_staged(spark, [bar(1, 1, None), bar(2, 1, "Energy"), bar(2, 2, None), bar(3, 2, "Energy")]))
    with star.LoadsAhead(wh, aside, [1, 2, 3]) as ahead:
        assert [ahead.admit(n)["fact_prices"] for n in (1, 2, 3)] == [0, 2, 0]
    assert _bag(wh.read_stored_facts().select("close_price", "added_by")) == [(1.0, 2), (2.0, 2)]


def test_every_silence_is_alerted_once_however_batches_arrive(spark):
    rng = random.Random(5)
    sent = [(t, b) for b in range(3, 60, 2) for t in "ABCDE" if rng.random() < {"A": 1, "B": .6, "C": .25, "D": .1, "E": .5}[t]]
    sent += [("Z", b) for b in range(3, 60, 2)]
    batches = sorted({b for _, b in sent})
    want = []
    for t in "ABCDF":
        at = [n for n, b in enumerate(batches) if (t, b) in sent]
        for n, after in zip(at, [*at[1:], None]):
            length = (len(batches) if after is None else after) - n - 1
            if length >= 5:
                want.append((t, batches[n], length, after and batches[after]))
    bars = spark.createDataFrame(sent + sent[:20], "ticker string, batch_id bigint")
    universe = spark.createDataFrame([(t,) for t in "ABCDFA"], "ticker string")
    for cuts in ((0, 60), (0, 9, 10, 31, 44, 60)):
        wh = Warehouse(spark, new_work_dir(spark, "feed"))
        for epoch, (a, b) in enumerate(zip(cuts, cuts[1:])):
            part = bars.where(f"batch_id >= {a} and batch_id < {b}")
            SilenceWatcher(wh, universe)(part, epoch)
            SilenceWatcher(wh, universe)(part, epoch)  # replayed after a stop
        assert _bag(SilenceWatcher(wh, universe).silences()) == sorted(want, key=repr) and len(want) >= 4


def _staged(spark, rows):
    blank = {"trade_date": None, "ticker": None, "company_name": None, "sector": None, "batch_id": None}
    return spark.createDataFrame([tuple(({**blank, **r}).get(f.name) for f in schemas.STAGING.fields) for r in rows],
                                 schemas.STAGING)


def test_facts_skipped_by_an_incremental_load_are_found_later(spark):
    wh = Warehouse(spark, new_work_dir(spark, "marks"))
    bar = lambda load, day, sector: {"trade_date": dt.date(2026, 7, day), "ticker": "AB", "company_name": "Ab",
                                     "sector": sector, "sector_name": sector, "load_id": load, "close_price": 1.0}
    wh.write_loads(_staged(spark, [bar(1, 1, None)]))
    star.load_star_new_loads(wh)
    wh.write_loads(_staged(spark, [bar(2, 2, "Energy")]))
    star.load_star_incremental(wh)
    wh.write_loads(_staged(spark, [bar(3, 3, "Energy")]))
    star.load_star_new_loads(wh)
    assert star.load_star(wh)["fact_prices"] == 0
    assert wh.read_star("fact_prices").count() == 3


def test_a_lock_left_behind_ends_in_an_error(spark):
    wh = Warehouse(spark, new_work_dir(spark, "lock"))
    fs, path = wh._file("_star_load.lock")
    fs.createNewFile(path)
    with pytest.raises(TimeoutError, match="_star_load.lock"), wh.star_lock(wait_seconds=0.5):
        pass


def test_keys_are_dense_and_ordered_however_members_are_dealt(spark):
    names = [f"n{i:05d}" for i in range(3000)]
    members = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(7)
    keyed = {r["name"]: r["k"] for r in assign_keys(members, "k", ["name"], 10).collect()}
    assert keyed == {n: i + 11 for i, n in enumerate(names)}


def test_sector_correlation_tells_spellings_apart_and_keeps_pairs_without_shared_days(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=i)
    rows = [(day(i), s, f * (i % 5)) for i in range(30) for s, f in (("Energy", 1.0), ("energy", -2.0), ("Flat", 0.0))]
    rows += [(day(100), "Late", 1.0), (day(3), "Energy2", None)]
    index = spark.createDataFrame(rows, "trade_date date, sector_name string, mean_return double")
    found = {(r["sector_a"], r["sector_b"]): (r["n_days"], r["correlation"])
             for r in indicators.sector_return_correlation(index).collect()}
    assert found[("Energy", "energy")] == (30, pytest.approx(-1.0))
    assert found[("Energy", "Flat")] == (30, None)
    assert found[("Energy", "Late")] == (0, None) and found[("Energy2", "Late")] == (0, None)
    assert len(found) == 10


def test_the_view_does_not_shuffle_the_fact(spark):
    folder = new_work_dir(spark, "view")
    n = 5000
    save = lambda df, name: (df.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    companies = save(spark.range(n).select(F.col("id").alias("company_sk"), F.concat(F.lit("c"), "id").alias("company_name"),
                                           (F.col("id") % 11).alias("sector_sk")), "company")
    sectors = save(spark.range(11).select(F.col("id").alias("sector_sk"), F.concat(F.lit("s"), "id").alias("sector_name")), "sector")
    dates = save(spark.createDataFrame([], schemas.STAR_SCHEMAS["dim_date"]), "date")
    fact = save(spark.createDataFrame([], schemas.STAR_SCHEMAS["fact_prices"]), "fact")
    plan = merge.star_view(fact, dates, companies, sectors)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
