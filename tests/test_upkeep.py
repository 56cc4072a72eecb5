"""Restating facts and compacting staging; the companies and prices are made up for the test."""

import datetime as dt
import random

import pytest

from quotestar import schemas
from quotestar.plans import star, upkeep
from quotestar.sources.warehouse import Warehouse
from quotestar.sources.workspace import new_work_dir

MEASURES = len(schemas.MEASURES_STAGED)


def _staged(spark, seed, n=400):
    """Deliveries of a few bars over three loads, with repeats, corrections and missing values."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        ticker = rng.choice(["AA", "BB", "BB-B", "CC"])
        day = dt.date(2023 + rng.randrange(3), 1, rng.randint(1, 5)) if rng.random() > 0.05 else None
        prices = [rng.choice([1.0, 2.0, None]) for _ in range(MEASURES - 1)]
        name = {"AA": "Acme", "CC": None}.get(ticker, "Bolt")
        batch = rng.choice([1, 2, 3, 4, 5, None])
        rows.append((day, ticker, *prices, rng.choice([5, None]), name, "Energy", batch, 1 + (batch or 0) // 2))
    return spark.createDataFrame(rows + rows[:50], schemas.STAGING), rows


def _facts(wh):
    dates = {r["date_sk"]: r["trade_date"] for r in wh.read_star("dim_date").collect()}
    names = {r["company_sk"]: r["company_name"] for r in wh.read_star("dim_company").collect()}
    return {(names[r["company_sk"]], dates[r["date_sk"]]): (r["ticker"], tuple(r[m] for m in schemas.MEASURES_STAGED))
            for r in wh.read_stored_facts().collect()}


def _loaded(spark, seed):
    wh = Warehouse(spark, new_work_dir(spark, "upkeep"))
    staged, rows = _staged(spark, seed)
    wh.write_loads(staged)
    star.load_star(wh)
    return wh, rows


def _latest(rows):
    """The latest complete delivery of each ticker and date."""
    nulls_last = lambda values: [(v is None, v or 0) for v in values]
    latest = {}
    for day, ticker, *rest in rows:
        bar, batch = rest[:MEASURES], rest[-2]
        if day and bar[3] is not None and bar[4] is not None:
            order = (batch is None, -(batch or 0), nulls_last(bar))
            latest[ticker, day] = min(latest.get((ticker, day), (order, tuple(bar))), (order, tuple(bar)), key=lambda x: x[0])
    return {k: bar for k, (_, bar) in latest.items()}


def test_facts_take_the_latest_delivery_and_keep_what_it_replaced(spark):
    wh, rows = _loaded(spark, 1)
    before, latest = _facts(wh), _latest(rows)
    want = {k: (t, latest.get((t, k[1]), bar)) for k, (t, bar) in before.items()}
    found = {(r["company_name"], r["trade_date"]): r for r in upkeep.restate_facts(wh).collect()}
    changed = {k for k in want if want[k] != before[k]}
    assert _facts(wh) == want and set(found) == changed and 5 < len(changed) < len(want)
    for k in changed:
        assert (found[k]["old_close_price"], found[k]["new_close_price"]) == (before[k][1][3], want[k][1][3])
    history = wh.read_table("fact_history", upkeep._HISTORY)
    assert history.count() == len(changed)
    assert upkeep.restate_facts(wh).count() == 0 and _facts(wh) == want and history.count() == len(changed)


def test_a_restatement_stopped_amid_its_moves_is_completed(spark, monkeypatch):
    wh, _ = _loaded(spark, 2)
    other, _ = _loaded(spark, 2)
    upkeep.restate_facts(other)
    move, moved = Warehouse._move, []

    def stop(fs, source, target):
        if len(moved) == 3:
            raise OSError("stopped")
        moved.append(target)
        move(fs, source, target)

    monkeypatch.setattr(Warehouse, "_move", staticmethod(stop))
    with pytest.raises(OSError, match="stopped"):
        upkeep.restate_facts(wh)
    monkeypatch.setattr(Warehouse, "_move", staticmethod(move))
    assert star.load_star(wh)["fact_prices"] == 0
    assert _facts(wh) == _facts(other)
    assert upkeep.restate_facts(wh).count() == 0


def test_compacted_staging_gives_the_same_star(spark, monkeypatch):
    wh, rows = _loaded(spark, 3)
    before = sorted(map(repr, wh.read_staging().collect()))
    monkeypatch.setattr(Warehouse, "_file", lambda *a, f=Warehouse._file: 1 / 0 if "staging_version/" in a[1] else f(*a))
    with pytest.raises(ZeroDivisionError):
        upkeep.compact_staging(wh)
    monkeypatch.undo()
    assert sorted(map(repr, Warehouse(spark, wh.root).read_staging().collect())) == before
    counts = {r["load_id"]: (r["rows_before"], r["rows_after"]) for r in upkeep.compact_staging(wh).collect()}
    distinct = {}
    for r in (r for r in rows if r[0]):
        key = tuple(r[:-2])
        distinct[key] = min(distinct.get(key, (9,)), (r[-1],))
    undated = [r for r in rows + rows[:50] if not r[0]]
    for load in counts:
        assert counts[load] == (sum(r[-1] == load for r in rows + rows[:50]),
                                sum(v == (load,) for v in distinct.values()) + sum(r[-1] == load for r in undated))
    again = Warehouse(spark, wh.root)
    assert again.read_staging().count() == sum(after for _, after in counts.values())
    fresh = Warehouse(spark, new_work_dir(spark, "rebuilt"))
    fresh.write_loads(again.read_staging())
    star.load_star(fresh)
    assert _facts(fresh) == _facts(wh)
    assert all(r["rows_before"] == r["rows_after"] for r in upkeep.compact_staging(again).collect())


def test_compaction_leaves_the_staying_row_as_it_was(spark, warehouse):
    bar = (dt.date(2024, 1, 2), "AA", -0.0, *[1.0] * (MEASURES - 2), 5, "Acme", "Energy")
    warehouse.write_loads(spark.createDataFrame([(*bar, None, 1), (*bar, 2, 1), (*bar, 1, 2)], schemas.STAGING))
    upkeep.compact_staging(warehouse)
    stays, = warehouse.read_staging().collect()
    assert (str(stays["open_price"]), stays["load_id"], stays["batch_id"]) == ("-0.0", 1, 2)
