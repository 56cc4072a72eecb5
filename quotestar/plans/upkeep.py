"""Upkeep of a loaded warehouse: restating facts, compacting staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.operators.merge import measures_order
from quotestar.sources.warehouse import Warehouse

_HISTORY = ("date_sk bigint, company_sk bigint, batch_id bigint, "
            + ", ".join(f"{side}_{m} {'bigint' if m == 'volume' else 'double'}" for side in ("old", "new") for m in schemas.MEASURES_STAGED)
            + ", trade_year int, restated_in bigint")


def latest_bars(staging: DataFrame) -> DataFrame:
    """Per ticker and date, the batch and measures of the latest delivery that has a close and an adjusted close.

    Within a batch the measures decide, ascending with nulls last.  The choice is an aggregation, so a ticker
    that is sent again and again is combined before the shuffle.
    """
    known = staging.where("trade_date is not null and close_price is not null and adj_close is not null")
    bar = F.struct("batch_id", *schemas.MEASURES_STAGED)
    order = F.struct(F.col("batch_id").isNull(), -F.col("batch_id"), *measures_order())
    return known.groupBy("ticker", "trade_date").agg(F.min_by(bar, order).alias("latest"))


def restate_facts(wh: Warehouse) -> DataFrame:
    """Bring every fact up to the latest delivery of its ticker's bar; returns what changed.

    A fact whose six measures all equal that bar's stays as it is.  Others take all six, and the replaced ones are kept in
    the table ``fact_history`` under the number of this run.  Only years with restated facts are written anew, together with
    the history, so a stopped run loses nothing and a rerun changes nothing.
    """
    with wh.star_lock():
        runs = wh.read_table("fact_history", _HISTORY)
        run = int(runs.agg(F.max("restated_in")).first()[0] or 0) + 1
        facts = wh.read_stored_facts()
        dated = facts.join(wh.read_star("dim_date").select("date_sk", "trade_date"), "date_sk")
        bars = dated.join(latest_bars(wh.read_staging()), ["ticker", "trade_date"])
        differs = ~F.struct(*schemas.MEASURES_STAGED).eqNullSafe(F.struct(*[F.col(f"latest.{m}") for m in schemas.MEASURES_STAGED]))
        changes = bars.where(differs).select(
            "date_sk", "company_sk", F.col("latest.batch_id").alias("batch_id"),
            *[F.col(m).alias(f"old_{m}") for m in schemas.MEASURES_STAGED],
            *[F.col(f"latest.{m}").alias(f"new_{m}") for m in schemas.MEASURES_STAGED],
            "trade_year").checkpoint()
        years = [r[0] for r in changes.select("trade_year").distinct().collect()]
        if years:
            new = changes.select("date_sk", "company_sk", F.struct(
                F.col("batch_id"), *[F.col(f"new_{m}").alias(m) for m in schemas.MEASURES_STAGED]).alias("new"))
            replaced = ["batch_id", *schemas.MEASURES_STAGED]
            renewed = facts.where(F.col("trade_year").isin(years)).join(new, ["date_sk", "company_sk"], "left").select(*[
                F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
                for c in facts.columns])
            wh.replace_partitions({"fact_prices": (renewed, "trade_year"),
                                   "fact_history": (changes.withColumn("restated_in", F.lit(run)), "restated_in")})
    return restated(wh, run)


def restated(wh: Warehouse, run: int) -> DataFrame:
    """The facts that a restatement changed, with their closes before and after."""
    found = wh.read_table("fact_history", _HISTORY).where(F.col("restated_in") == run)
    return (found.join(wh.read_star("dim_date").select("date_sk", "trade_date"), "date_sk")
            .join(wh.read_star("dim_company").select("company_sk", "company_name"), "company_sk")
            .select("company_name", "trade_date", "old_close_price", "new_close_price", "old_adj_close", "new_adj_close", "batch_id"))


def compact_staging(wh: Warehouse) -> DataFrame:
    """Leave one staged row of each set of copies; returns the rows of every load before and after.

    Copies are equal in all but their load and batch.  The one with the lowest load stays, then the one with the lowest
    batch: the row that a star load would take.  Rows without a date all stay.  Rows are dealt out by bar and sorted once, as
    few of them are copies.
    """
    wh.refuse_stream_fed()
    staging = wh.read_staging()
    bar = ["ticker", "trade_date"]
    same = bar + [c for c in schemas.STAGING_COLUMNS if c not in ("load_id", "batch_id", *bar)]
    first = Window.partitionBy(*same).orderBy("load_id", F.col("batch_id").asc_nulls_last())
    kept = (staging.where("trade_date is not null").repartition(*bar)
            .withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth"))
    wh.replace_staging(kept.unionByName(staging.where("trade_date is null")))
    count = lambda df, name: df.groupBy("load_id").agg(F.count("*").alias(name))
    return count(staging, "rows_before").join(count(wh.read_staging(), "rows_after"), "load_id", "left").select(
        "load_id", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
