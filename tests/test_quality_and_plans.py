"""Quality rules, physical plans, and a full load over the odd tables (nulls, repeats, repeated keys)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quotestar.operators.quality import validate_bars
from quotestar.plans import audits, ingest, star
from quotestar.sources.landed import read_inputs

NAN = float("nan")
SCHEMA = ("ticker string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, batch_id bigint, received_at timestamp")
T0 = dt.datetime(2024, 1, 2, 22)


def test_rules_and_their_order(spark):
    # Made-up landed rows, each breaking known rules.
    rows = [
        ("AAA", "2024-01-02", 10.0, 11.0, 9.0, 10.5, 10.0, 100.0, 1, T0),
        ("AAA", "2024-01-06", 10.0, 11.0, 9.0, 10.5, 10.0, 100.0, 1, T0),
        ("XXX", "bad", 10.0, 9.0, 11.0, 10.5, 10.0, -5.0, 1, T0),
        ("AAA", "2024-01-02", 0.0, 11.0, 9.0, 12.0, NAN, None, 2, T0),
        ("AAA", "2024-01-02", NAN, NAN, NAN, NAN, NAN, NAN, 2, T0),
    ]
    universe = spark.createDataFrame([("AAA", 1)], "ticker string, list_pos bigint")
    got = validate_bars(spark.createDataFrame(rows, SCHEMA), universe).collect()
    reasons = sorted(tuple(r["reasons"]) for r in got)
    assert reasons == sorted([
        ("weekend_date",),
        ("bad_date", "unrequested_ticker", "high_below_low", "outside_range", "negative_volume"),
        ("missing_value", "nonpositive_price", "outside_range"),
        ("missing_value",),
    ])


def test_scan_pushes_date_and_time_bounds_to_parquet(spark, data_dir):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    visible = ingest.visible_bars(inputs.bars, dt.datetime(2026, 12, 1, 22, 30, tzinfo=dt.timezone.utc))
    plan = ingest.scan_bars(visible, inputs.universe, dt.date(2020, 1, 1), dt.date(2026, 1, 1)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "bar_date" in plan and "received_at" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_odd_tables_load_into_a_consistent_star(spark, data_dir, warehouse):
    inputs = read_inputs(spark, os.path.join(data_dir, "odd"))
    ingest.ingest_bars(warehouse, inputs, dt.date(2027, 1, 1))
    first = star.load_star(warehouse)
    again = star.load_star(warehouse)
    assert sum(first.values()) > 0 and sum(again.values()) == 0
    checks = audits.star_integrity_check(*(warehouse.read_star(t) for t in star.STAR_STEPS)).collect()
    assert {r["check_name"]: r["violations"] for r in checks} == {r["check_name"]: 0 for r in checks}
    staged = warehouse.read_staging()
    assert staged.where(F.col("trade_date").isNull()).count() == 0
    plan = star.star_view(warehouse)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
