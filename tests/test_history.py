"""Histories, roll-ups and successive loads, on small tables made up for the tests."""

import datetime as dt

from quotestar import schemas
from quotestar.plans import audits, indicators, ingest, reports, star, workflows
from quotestar.sources.landed import MarketInputs, read_inputs
from quotestar.sources.warehouse import Warehouse
from quotestar.sources.workspace import new_work_dir

DAY = dt.date(2026, 3, 2)


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_catch_up_equals_plain_daily_runs(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    fast, plain = (Warehouse(spark, new_work_dir(spark, "days")) for _ in range(2))
    days = [dt.date(2026, 7, d) for d in (2, 3, 4, 5)]
    runs = workflows.catch_up_runs(fast, inputs, days[0], days[-1])
    expected = []
    for day in days:
        staged = ingest.ingest_bars(plain, inputs, day, workflows.run_time_of(day)).rows_written
        expected.append((day, staged, star.load_star(plain)["fact_prices"]))
    assert runs == expected and sum(facts for _, _, facts in runs[1:]) > 0
    for table in star.STAR_STEPS:
        assert sorted(map(repr, fast.read_star(table).collect())) == sorted(map(repr, plain.read_star(table).collect()))
    assert sorted(map(repr, fast.read_staging().collect())) == sorted(map(repr, plain.read_staging().collect()))


def test_catching_up_reads_landed_bars_once_for_all_days(spark, warehouse, monkeypatch):
    # Landings and prices are made up for the test.
    def bar(day, month, batch, *landed):
        return ("A", f"2026-{month:02}-{day:02}", *[1.0] * 6, batch, dt.datetime(2026, 7, *landed, tzinfo=dt.timezone.utc))

    bars = [bar(30, 6, 1, 1, 22), bar(1, 7, 1, 1, 22), bar(2, 7, 2, 3, 22, 30), bar(3, 7, 3, 4, 22, 30, 0, 1), bar(1, 7, 3, 4, 9),
            bar(4, 7, 4, 5, 23)]
    one = lambda row, schema: spark.createDataFrame([row], schema)
    inputs = MarketInputs(spark.createDataFrame(bars, schemas.LANDED_BARS), one(("A", 0), schemas.UNIVERSE),
                          one(("A", "Acme", 0), schemas.NAMES), one(("A", "Energy", 0), schemas.SECTORS))
    reads, between = [], ingest.bars_between
    monkeypatch.setattr(ingest, "bars_between", lambda *a: reads.append(a) or between(*a))
    runs = workflows.catch_up_runs(warehouse, inputs, dt.date(2026, 7, 2), dt.date(2026, 7, 6))
    assert [r[1:] for r in runs] == [(2, 2), (1, 1), (0, 0), (1, 1), (1, 1)]
    assert len(reads) == 1 and warehouse.staged_loads() == [1, 2, 3, 4]


def test_names_that_return_are_listed_again(spark):
    names = spark.createDataFrame(
        [("A", "One", 1), ("A", "One", 2), ("A", "Two", 5), ("A", "One", 9), ("B", "Bee", 3)],
        "ticker string, company_name string, entry_pos long")
    assert _rows(audits.ticker_rename_history(names), "ticker") == [
        ("A", ["One", "Two", "One"], 2, "One"), ("B", ["Bee"], 0, "Bee")]


def _bar(ticker, batch, close, adj, company="Co", day=DAY):
    return {"trade_date": day, "ticker": ticker, "company_name": company, "sector": "Energy", "close_price": close,
            "adj_close": adj, "batch_id": batch, "load_id": 1}


def _staged(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.STAGING.fields) for r in rows], schemas.STAGING)


def test_versions_skip_repeats_and_keep_returns(spark):
    rows = [_bar("A", 1, None, None), _bar("A", 2, 5.0, 4.0), _bar("A", 2, 5.0, 4.5), _bar("A", 3, 5.0, 4.0),
            _bar("A", 4, 6.0, 4.0), _bar("A", 6, 5.0, 4.0), _bar("A", 7, 1.0, 1.0, day=None)]
    got = audits.bar_version_history(_staged(spark, rows)).select(
        "version_no", "close_price", "adj_close", "from_batch_id", "until_batch_id")
    assert _rows(got, "version_no") == [(1, None, None, 1, 2), (2, 5.0, 4.0, 2, 4), (3, 6.0, 4.0, 4, 6),
                                        (4, 5.0, 4.0, 6, None)]


def test_drift_follows_the_ticker_the_fact_came_from(spark, warehouse):
    staged = _staged(spark, [_bar("A", 1, 5.0, 4.0), _bar("A", 3, 5.0, 3.0), _bar("A", 4, 5.0, None),
                             _bar("B", 5, 9.0, 9.0), _bar("Z", 1, 2.0, 0.0, "Zero"), _bar("N", 1, 2.0, None, "None")])
    star.load_star(warehouse, staged)
    tables = [warehouse.read_star(t) for t in ("fact_prices", "dim_date", "dim_company")]
    assert _rows(audits.adjusted_close_drift(staged, *tables), "company_name") == [
        ("Co", DAY, "A", 4.0, 3.0, 3, -0.25), ("None", DAY, "N", None, None, None, None),
        ("Zero", DAY, "Z", 0.0, 0.0, 1, None)]


def test_momentum_groups_by_the_year_before(spark):
    rows = []
    for n in range(6):  # company n rose n-fold over the year, then gained n percent
        for day, value in ((dt.date(2025, 3, 3), 100.0), (dt.date(2026, 2, 2), 100.0 * (n + 1)),
                           (dt.date(2026, 3, 2), (n + 1) * (100.0 + n))):
            rows.append((f"c{n}", day, value))
    got = _rows(indicators.momentum_portfolios(
        spark.createDataFrame(rows, "company_name string, trade_date date, adj_close double")), "group_no")
    assert [(r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in got] == [
        (1, 2, 0.005, 1.005), (2, 1, 0.02, 1.02), (3, 1, 0.03, 1.03), (4, 1, 0.04, 1.04), (5, 1, 0.05, 1.05)]


def test_drilldown_shares_and_ranks(spark):
    rows = spark.createDataFrame(
        [("E", "a", dt.date(2026, 1, 5), 30), ("E", "b", dt.date(2026, 2, 5), 10), ("F", "c", dt.date(2026, 2, 6), None)],
        "sector_name string, company_name string, trade_date date, volume long")
    year = reports.volume_drilldown(rows).where("grain = 'year'").drop("grain", "period_start")
    assert _rows(year, "level", "member") == [
        ("company", "a", 30, 0.75, 1), ("company", "b", 10, 0.25, 2), ("company", "c", 0, None, 1),
        ("market", "all", 40, 1.0, 1), ("sector", "E", 40, 1.0, 1), ("sector", "F", 0, 0.0, 2)]
