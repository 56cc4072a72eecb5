"""Daily ingest over the small landed tables: ranges, idempotent reruns and loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quotestar.plans import ingest, workflows
from quotestar.sources.landed import read_inputs


def test_rerun_appends_nothing_and_second_run_starts_after_mark(spark, data_dir, warehouse):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    day1, day2 = dt.date(2026, 12, 1), dt.date(2027, 1, 1)
    first = ingest.ingest_bars(warehouse, inputs, day1, workflows.run_time_of(day1))
    assert first.load_id == 1 and first.rows_written > 0
    mark = ingest.high_water_mark(warehouse.read_staging()).first()["last_date"]
    assert mark < day1
    again = ingest.ingest_bars(warehouse, inputs, day1, workflows.run_time_of(day1))
    assert again.rows_written == 0 and again.load_id is None
    second = ingest.ingest_bars(warehouse, inputs, day2, workflows.run_time_of(day2))
    assert second.load_id == 2
    load2 = warehouse.read_staging().where(F.col("load_id") == 2)
    assert load2.where(F.col("trade_date") <= F.lit(mark)).count() == 0
    assert load2.where(F.col("trade_date").isNull()).count() == 0
    rng = ingest.incremental_range(warehouse.read_staging(), day2).first()
    assert rng["is_empty"] and rng["end_date"] == day2


def test_staged_load_replay_replaces_its_partition(spark, data_dir, warehouse):
    inputs = read_inputs(spark, os.path.join(data_dir, "sf0.001"))
    ingest.stage_batches(warehouse, inputs)
    before = warehouse.read_staging().groupBy("load_id").count().collect()
    ingest.stage_batches(warehouse, inputs, spark.createDataFrame([(5,)], "batch_id bigint"))
    after = warehouse.read_staging().groupBy("load_id").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
