"""Refreshes beside the plain daily one: from a wide response on schedule, and with a quality gate in front."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.operators import quality
from quotestar.plans import ingest, star
from quotestar.sources.landed import MarketInputs
from quotestar.sources.warehouse import Warehouse


def scheduled_wide_refresh(wh: Warehouse, inputs: MarketInputs, as_of: dt.date | None = None) -> DataFrame:
    """Stage what a wide response holds between the latest staged date and today, then load the star; the facts added.

    Today is the session's current date unless ``as_of`` is given.  A rerun with the same response adds nothing.
    """
    result = ingest.ingest_wide_increment(wh, inputs, as_of)
    star.load_star(wh)
    added = wh.read_stored_facts().where(F.col("added_by") == F.lit(result.load_id))
    return (added.join(wh.read_star("dim_date").select("date_sk", "trade_date"), "date_sk")
            .join(wh.read_star("dim_company").select("company_sk", "company_name"), "company_sk")
            .select("company_name", "trade_date", *schemas.MEASURES_STAGED))


def quality_gated_refresh(wh: Warehouse, inputs: MarketInputs, as_of: dt.date) -> DataFrame:
    """Check every landed bar first, then stage the clean ones and load the star; per batch, what became of its rows.

    One write splits the landed rows: the failing ones are the quarantine, with their reasons, and the ingest reads the
    others.  Where a bar's first delivery fails, the next clean one becomes its fact.
    """
    gated = quality.with_reasons(inputs.bars, inputs.universe).withColumn("clean", F.size("reasons") == 0)
    wh.write_table("gated_bars", gated, mode="overwrite", partition_by=["clean"])
    checked = wh.read_table("gated_bars", gated.schema)
    ingest.ingest_bars(wh, replace(inputs, bars=checked.where("clean").select(*inputs.bars.columns)), as_of)
    star.load_star(wh)
    count = lambda df, name: df.groupBy("batch_id").agg(F.count("*").alias(name))
    batches = checked.groupBy("batch_id").agg(F.count("*").alias("landed_rows"), F.count_if(~F.col("clean")).alias("quarantined_rows"))
    return batches.join(count(wh.read_staging(), "staged_rows"), "batch_id", "left").join(
        count(wh.read_stored_facts(), "facts"), "batch_id", "left").na.fill(0, ["staged_rows", "facts"])
