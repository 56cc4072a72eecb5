"""Recursive chart signals and company peers, against plain loops; the companies and prices are made up for the test."""

import datetime as dt
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from quotestar.plans import peers, signals

DAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def closes():
    rng = random.Random(8)
    out = {"Flat": [5.0] * 30, "One": [3.0], "Short": [1.0, 2.0, 1.5]}
    for name, n in (("Long", 431), ("Exact", 200), ("Other", 101)):
        price, out[name] = 100.0, []
        for _ in range(n):
            price = max(1.0, round(price + rng.uniform(-3, 3), 2))
            out[name].append(price)
    return out


@pytest.fixture(scope="module")
def star(spark, closes):
    rows = [(c, DAY + dt.timedelta(days=n), x) for c, prices in closes.items() for n, x in enumerate(prices)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "company_name string, trade_date date, close_price double")


def _average(values, span):
    out = []
    for x in values:
        out.append(out[-1] + 2 / (span + 1) * (x - out[-1]) if out else x)
    return out


def _strength(prices):
    moves = [b - a for a, b in zip(prices, prices[1:])]
    out = [None] * min(len(prices), 14)
    for n in range(14, len(prices)):
        if n == 14:
            gain, loss = (sum(max(s * m, 0) for m in moves[:14]) / 14 for s in (1, -1))
        else:
            gain, loss = (13 * gain + max(moves[n - 1], 0)) / 14, (13 * loss + max(-moves[n - 1], 0)) / 14
        out.append(100 * gain / (gain + loss) if gain + loss else None)
    return out


def _near(found, want):
    assert len(found) == len(want)
    assert [x is None for x in found] == [x is None for x in want]
    assert [x for x in found if x is not None] == pytest.approx([x for x in want if x is not None], rel=1e-9, abs=1e-9)


def test_signals_equal_a_plain_loop(star, closes):
    rows = sorted(signals.technical_indicators(star).collect(), key=lambda r: r["trade_date"])
    averages = sorted(signals.exponential_moving_average(star, 20).collect(), key=lambda r: r["trade_date"])
    for company, prices in closes.items():
        mine = [r for r in rows if r["company_name"] == company]
        macd = [a - b for a, b in zip(_average(prices, 12), _average(prices, 26))]
        _near([r["macd"] for r in mine], macd)
        _near([r["macd_signal"] for r in mine], _average(macd, 9))
        _near([r["rsi_14"] for r in mine], _strength(prices))
        for side, column in ((2, "band_upper"), (-2, "band_lower")):
            _near([r[column] for r in mine], [
                None if n < 19 else statistics.fmean(prices[n - 19:n + 1]) + side * statistics.pstdev(prices[n - 19:n + 1])
                for n in range(len(prices))])
        _near([r["ema_20"] for r in averages if r["company_name"] == company], _average(prices, 20))
    plan = signals.technical_indicators(star)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert signals.technical_indicators(star.limit(0)).count() == 0


def test_peers_are_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    market = rng.standard_normal((4, 90)) / 50
    returns = {f"c{i:02d}": np.where(rng.random(90) < 0.85, market[i % 4] + rng.standard_normal(90) / 80, np.nan) for i in range(37)}
    returns["twin a"] = returns["twin b"] = returns["c03"]
    returns["constant"], returns["zero"], returns["few"] = np.full(90, 0.01), np.zeros(90), np.where(np.arange(90) < 50, market[0], np.nan)
    want = []
    for name, x in returns.items():
        found = []
        for peer, y in returns.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if peer != name and both.sum() >= 60 and np.ptp(x[both]) and np.ptp(y[both]):
                found.append((-round(float(np.corrcoef(x[both], y[both])[0, 1]), 9), peer, int(both.sum())))
        want += [(name, rank, peer, -c, n) for rank, (c, peer, n) in enumerate(sorted(found)[:5], 1)]
    rows = [(c, DAY + dt.timedelta(days=n), None if np.isnan(r) else float(r)) for c, x in returns.items() for n, r in enumerate(x)]
    table = spark.createDataFrame(rows, "company_name string, trade_date date, adj_return double")
    for block in (1000, 9):
        monkeypatch.setattr(peers, "BLOCK", block)
        got = sorted(tuple(r) for r in peers.company_peers(table).collect())
        assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in sorted(want)]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(want)], abs=1e-8)
    assert peers.company_peers(table.limit(0)).count() == 0


def test_returns_reach_the_matrix_as_arrays_of_numbers():
    group = pd.DataFrame({"days": [np.array([3, 1]), np.array([2])], "returns": [np.array([0.3, 0.1]), np.array([0.2])]})
    values, known = peers._matrix(group, np.array([1, 2, 3]))
    assert values.tolist() == [[0.1, 0, 0.3], [0, 0.2, 0]] and known.tolist() == [[1, 0, 1], [0, 1, 0]]
