"""Analytics checked against plain-Python brute force on small star rows made up for the test."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from quotestar.plans import audits, indicators, reports, signals

START = dt.date(2023, 12, 25)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for company, sector in [("Acme", "Energy"), ("Bolt", "Energy"), ("Cora", "Utilities"), ("Dyn", "Utilities")]:
        day, price = START, 50.0
        for _ in range(260):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 3]))
            price = max(1.0, price * (1 + rng.gauss(0, 0.05)))
            close = round(price, 2)
            data.append((day, day.year, company, sector, round(close * 0.99, 2), round(close * 1.02, 2),
                         round(close * 0.97, 2), close, round(close * 0.9, 4),
                         rng.choice([None, rng.randint(0, 10_000)]), (day.month - 1) // 3 + 1, day.month,
                         day.isoweekday(), day.isoweekday() >= 6))
    schema = ("trade_date date, trade_year int, company_name string, sector_name string, open_price double, "
              "high_price double, low_price double, close_price double, adj_close double, volume bigint, "
              "trade_quarter int, trade_month int, day_of_week int, is_weekend boolean")
    df = spark.createDataFrame(data, schema)
    return df, data


def _series(data):
    by = {}
    for r in sorted(data, key=lambda r: (r[2], r[0])):
        by.setdefault(r[2], []).append(r)
    return by


def test_daily_returns_and_moving_averages(rows):
    df, data = rows
    got = {(r["company_name"], r["trade_date"]): r for r in indicators.daily_returns(df).collect()}
    sma = {(r["company_name"], r["trade_date"]): r for r in indicators.moving_averages(df).collect()}
    for company, series in _series(data).items():
        for i, r in enumerate(series):
            g = got[(company, r[0])]
            if i == 0:
                assert g["prev_close"] is None and g["close_return"] is None
            else:
                assert g["close_return"] == pytest.approx(r[7] / series[i - 1][7] - 1, rel=1e-12)
            s = sma[(company, r[0])]
            if i >= 19:
                assert s["sma_20"] == pytest.approx(sum(x[7] for x in series[i - 19:i + 1]) / 20, rel=1e-12)
            else:
                assert s["sma_20"] is None
            assert (s["sma_200"] is None) == (i < 199)


def test_ema_recursion(rows):
    df, data = rows
    got = {(r["company_name"], r["trade_date"]): r["ema_20"]
           for r in signals.exponential_moving_average(df).collect()}
    a = 2 / 21
    for company, series in _series(data).items():
        ema = None
        for r in series:
            ema = r[7] if ema is None else a * r[7] + (1 - a) * ema
            assert got[(company, r[0])] == pytest.approx(ema, rel=1e-12)


def test_drawdown_brute_force(rows):
    df, data = rows
    got = {r["company_name"]: r for r in indicators.drawdown(df).collect()}
    for company, series in _series(data).items():
        best, peak, peak_day, at = -1.0, None, None, None
        for r in series:
            if peak is None or r[8] > peak:
                peak, peak_day = r[8], r[0]
            dd = 1 - r[8] / peak
            if dd > best:
                best, at = dd, (peak_day, r[0])
        g = got[company]
        assert g["max_drawdown"] == pytest.approx(best, rel=1e-12)
        assert (g["peak_date"], g["trough_date"]) == at


def test_top_movers_and_volume_ranks(rows):
    df, data = rows
    movers = indicators.top_movers(indicators.daily_returns(df), 1).collect()
    returns = indicators.daily_returns(df).collect()
    by_day = {}
    for r in returns:
        if r["close_return"] is not None:
            by_day.setdefault(r["trade_date"], []).append(r)
    for m in movers:
        day = by_day[m["trade_date"]]
        key = (lambda r: (-r["close_return"], r["company_name"])) if m["direction"] == "gain" else \
            (lambda r: (r["close_return"], r["company_name"]))
        assert sorted(day, key=key)[0]["company_name"] == m["company_name"]
    va = reports.volume_analysis(df, 1).collect()
    assert all(0 <= (r["volume_share"] or 0) <= 1 for r in va)


def test_sector_correlation_and_beta_match_numpy(rows):
    df, data = rows
    returns = indicators.daily_returns(df)
    index = indicators.sector_daily_index(returns)
    idx = {(r["sector_name"], r["trade_date"]): r["mean_return"] for r in index.collect()}
    corr = indicators.sector_return_correlation(index, min_days=5).collect()
    for c in corr:
        days = sorted(d for (s, d) in idx if s == c["sector_a"] and d.year == c["trade_year"]
                      and (c["sector_b"], d) in idx)
        assert c["n_days"] == len(days)
        if c["correlation"] is not None:
            a = [idx[(c["sector_a"], d)] for d in days]
            b = [idx[(c["sector_b"], d)] for d in days]
            assert c["correlation"] == pytest.approx(float(np.corrcoef(a, b)[0, 1]), rel=1e-9)
    beta = indicators.company_beta(returns, index, min_days=5).collect()
    rets = {(r["company_name"], r["trade_date"]): r for r in returns.collect()}
    for b in beta:
        pairs = [(r["adj_return"], idx[(r["sector_name"], d)]) for (c, d), r in rets.items()
                 if c == b["company_name"] and d.year == b["trade_year"] and r["adj_return"] is not None
                 and (r["sector_name"], d) in idx]
        assert b["n_days"] == len(pairs)
        x = np.array([p[0] for p in pairs])
        m = np.array([p[1] for p in pairs])
        if b["beta"] is not None:
            assert b["beta"] == pytest.approx(float(np.cov(x, m, bias=True)[0, 1] / np.var(m)), rel=1e-9)


def test_price_history_rolls_up_months(rows):
    df, data = rows
    got = {(r["company_name"], r["period_start"]): r for r in reports.price_history(df).collect()}
    groups = {}
    for r in data:
        groups.setdefault((r[2], r[0].replace(day=1)), []).append(r)
    assert set(got) == set(groups)
    for k, g in groups.items():
        g = sorted(g, key=lambda r: r[0])
        assert got[k]["open_price"] == g[0][4] and got[k]["close_price"] == g[-1][7]
        assert got[k]["bars"] == len(g)
        vols = [r[9] for r in g if r[9] is not None]
        assert got[k]["volume"] == (sum(vols) if vols else None)


def test_volatility_window(rows):
    df, data = rows
    got = {(r["company_name"], r["trade_date"]): r["vol_20"]
           for r in indicators.rolling_volatility(indicators.daily_returns(df)).collect()}
    for company, series in _series(data).items():
        rets = [series[i][8] / series[i - 1][8] - 1 for i in range(1, len(series))]
        for j in range(len(rets)):
            want = None if j < 19 else float(np.std(rets[j - 19:j + 1], ddof=1)) * math.sqrt(252)
            g = got[(company, series[j + 1][0])]
            assert (g is None) == (want is None)
            if want is not None:
                assert g == pytest.approx(want, rel=1e-9)


def _within(series, day, first, last):
    return [r for r in series if day - dt.timedelta(days=first) <= r[0] <= day - dt.timedelta(days=last)]


def test_stock_details_take_the_latest_bar_and_a_year_before_it(rows):
    df, data = rows
    as_of = START + dt.timedelta(days=400)
    got = {r["company_name"]: r for r in reports.stock_details(df, as_of).collect()}
    series = _series([r for r in data if r[0] <= as_of])
    assert set(got) == set(series)
    for company, bars in series.items():
        last, before = bars[-1], bars[-2]
        year = _within(bars, last[0], 364, 0)
        assert len(year) < len(bars)
        g = got[company]
        assert (g["sector_name"], g["last_date"], g["close_price"], g["prev_close"]) == (last[3], last[0], last[7], before[7])
        assert (g["high_52w"], g["low_52w"]) == (max(r[5] for r in year), min(r[6] for r in year))
        assert g["pct_change"] == pytest.approx(last[7] / before[7] - 1, rel=1e-9)
    first_day = reports.stock_details(df, min(r[0] for r in data)).collect()
    assert first_day and all(r["prev_close"] is None and r["pct_change"] is None for r in first_day)


@pytest.mark.parametrize("grain, size", [("year", 1), ("quarter", 2), ("month", 2)])
def test_volume_analysis_ranks_companies_in_each_period(rows, grain, size):
    df, data = rows
    period = {"year": lambda r: (r[1],), "quarter": lambda r: (r[1], r[10]), "month": lambda r: (r[1], r[11])}[grain]
    volume = {}
    for r in data:
        of = volume.setdefault((r[3], *period(r)), {})
        of[r[2]] = of.get(r[2], 0) + (r[9] or 0)
    want = set()
    for key, of in volume.items():
        company, top = min(of.items(), key=lambda x: (-x[1], x[0]))
        want.add((*key, 1, company, top, sum(of.values())))
    assert {tuple(r)[:size + 5] for r in reports.volume_analysis(df, 1, grain).collect()} == want


def test_company_detail_has_the_adjusted_close_before_the_range(rows):
    df, data = rows
    start, end = START + dt.timedelta(days=100), START + dt.timedelta(days=130)
    got = {(r["company_name"], r["trade_date"]): r for r in
           reports.company_detail(df.where("sector_name = 'Energy'"), start, end).collect()}
    want = {(c, b[0]): a[8] for c, bars in _series(data).items() for a, b in zip(bars, bars[1:])
            if b[3] == "Energy" and start <= b[0] <= end}
    assert {k: r["prev_adj_close"] for k, r in got.items()} == want


def test_alerts_and_breadth_follow_moves_and_the_year_before(rows):
    df, data = rows
    returns = indicators.daily_returns(df)
    alerts = indicators.price_alerts(returns)
    want, breadth = set(), {}
    for company, bars in _series(data).items():
        for i, r in enumerate(bars):
            year = [x[7] for x in _within(bars, r[0], 364, 1)]
            move = r[7] / bars[i - 1][7] - 1 if i else None
            fired = [a for a, on in (("move", i and abs(move) >= 0.1), ("high_52w", year and r[7] > max(year)),
                                     ("low_52w", year and r[7] < min(year))) if on]
            want |= {(company, r[0], a) for a in fired}
            if i:
                day = breadth.setdefault(r[0], [0] * 5)
                for at, on in enumerate((move > 0, move < 0, move == 0, "high_52w" in fired, "low_52w" in fired)):
                    day[at] += on
    assert {(r["company_name"], r["trade_date"], r["alert"]) for r in alerts.collect()} == want
    assert {r[0]: list(r)[1:] for r in indicators.market_breadth(returns, alerts).collect()} == breadth


def test_closes_are_carried_over_market_days_and_gaps_counted(rows):
    df, data = rows
    dim_date = df.select("trade_date", "is_weekend").distinct()
    days = {r[0]: r[13] for r in data}
    filled, gaps = {}, {}
    for company, bars in _series(data).items():
        own = {r[0]: r[7] for r in bars}
        span = sorted(d for d in days if bars[0][0] <= d <= bars[-1][0])
        for d in span:
            close = own.get(d, filled[(company, before)][0] if d not in own else None)
            filled[(company, d)], before = (close, d not in own), d
        gaps[company] = (bars[0][0], bars[-1][0], len(bars), sum(not days[d] and d not in own for d in span))
    got = indicators.forward_filled_closes(df, dim_date).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == filled and len(got) == len(filled)
    assert {r[0]: tuple(r)[1:] for r in audits.coverage_gaps(df, dim_date).collect()} == gaps


def test_volume_spikes_and_yearly_trend(rows):
    df, data = rows
    spikes, total = {}, {}
    for company, bars in _series(data).items():
        traded = [r for r in bars if r[9] is not None]
        for i in range(20, len(traded)):
            mean = sum(r[9] for r in traded[i - 20:i]) / 20
            if traded[i][9] > 1.9 * mean:
                spikes[(company, traded[i][0])] = mean
    for r in data:
        total[(r[3], r[1])] = total.get((r[3], r[1]), 0) + (r[9] or 0)
    got = {(r["company_name"], r["trade_date"]): r["avg_volume_20"] for r in indicators.volume_spikes(df, factor=1.9).collect()}
    assert spikes and got == pytest.approx(spikes)
    trend = {(r["sector_name"], r["trade_year"]): (r["total_volume"], r["prev_year_volume"])
             for r in indicators.sector_volume_trend(df).collect()}
    assert trend == {(s, y): (v, total.get((s, y - 1))) for (s, y), v in total.items()}
