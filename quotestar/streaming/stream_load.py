"""Structured Streaming loads: landed batches staged and carried into the star as they arrive.

The landing folder holds one sub-folder per landed batch (``batch_id=N``),
which is how deliveries arrive.  A file stream with a declared schema picks up
new files; ``foreachBatch`` stages each landed batch as its own load and carries
it into the star before the next, in batch order.  All state lives in the warehouse
tables and the checkpoint, so a restart continues where the stream stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.operators import quality
from quotestar.operators.transform import requested_members, transform_with_members
from quotestar.plans import star
from quotestar.sources.warehouse import Warehouse


def landed_stream(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream of landed bars, read with the declared schema."""
    return spark.readStream.schema(schemas.LANDED_BARS).parquet(landing)


def batch_ids(df: DataFrame) -> list:
    """The landed batches in a micro-batch, in order."""
    return sorted(int(r[0]) for r in df.select("batch_id").distinct().collect())


def run_available(stream: DataFrame, handler, checkpoint: str):
    """Hand everything that has landed since ``checkpoint`` to ``handler``, then stop."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class StarLoader:
    """foreachBatch handler: each landed batch becomes staging load ``batch_id`` and reaches the star before the next one.

    The rows of a micro-batch are transformed, and what each batch adds to the star is worked out, in one pass whatever number
    of batches it holds.  They are then let into staging and the star batch by batch, so after each one the star is what a
    star load at that time would leave.  ``on_loaded``, if given, gets ready with ``prepare(loads_ahead)`` and is called with
    each batch once that is in the star.
    A landed batch may arrive over several micro-batches: each brings a part of its load.  After a stop the
    micro-batch runs again: parts already in staging stay, and the star gets what is missing.
    """

    def __init__(self, wh: Warehouse, universe: DataFrame, names: DataFrame, sectors: DataFrame,
                 on_loaded=None):
        self.wh, self.on_loaded = wh, on_loaded
        self.members = requested_members(universe, names, sectors).checkpoint()
        self.batches_seen: list = []

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        ids = batch_ids(df)
        if not ids:
            return
        self.wh.mark_stream_fed()
        aside = self.wh.set_aside_loads(
            transform_with_members(df, self.members).withColumn("load_id", F.col("batch_id")))
        with star.LoadsAhead(self.wh, aside, ids) as ahead:
            if self.on_loaded is not None:
                self.on_loaded.prepare(ahead)
            for batch_id in ids:
                self.wh.admit_load(aside, batch_id, epoch_id)
                ahead.admit(batch_id)
                if self.on_loaded is not None:
                    self.on_loaded(batch_id)
                self.batches_seen.append(batch_id)
            ahead.done()


def stream_load_bars(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                     universe: DataFrame, names: DataFrame, sectors: DataFrame, on_loaded=None):
    """Process every landed batch not yet processed under ``checkpoint``, then stop.

    Returns the handler, whose ``batches_seen`` lists the batches this run
    processed.
    """
    handler = StarLoader(wh, universe, names, sectors, on_loaded)
    run_available(landed_stream(spark, landing), handler, checkpoint)
    return handler


class OverviewMaintainer:
    """Keeps the market overview current: after each batch, the months that it touched are brought up to date.

    What a batch adds is kept as monthly sums per company, in a partition of its own that a replay replaces.
    The overview of a month adds these sums up, so no bar is read twice, however old the dates of a late batch are.
    Each batch has a version with the overview rows that it changed.  Readers see the latest version of every row.
    """

    SUMS = ("period_start date, company_sk bigint, bars bigint, close_sum decimal(38,10), volume bigint, "
            "bars_up bigint, bars_down bigint, added_by bigint")
    OVERVIEW = ("sector_name string, period_start date, companies_traded bigint, mean_close double, total_volume bigint, "
                "bars_up bigint, bars_down bigint, version bigint")

    def __init__(self, wh: Warehouse, table: str = "pages/market_overview_live"):
        self.wh, self.table, self.sums = wh, table, f"{table}_sums"
        self.version = self._versions().agg(F.max("version")).first()[0] or 0

    def _versions(self) -> DataFrame:
        return self.wh.read_table(self.table, self.OVERVIEW)

    def prepare(self, ahead: star.LoadsAhead) -> None:
        """Work out the overview after each of the loads, and set it aside."""
        self.aside, self.coming = f"{ahead.aside}-overview", {n: self.version + i for i, n in enumerate(ahead.loads, 1)}
        facts = [ahead.added["fact_prices"].drop("for_load")] if "fact_prices" in ahead.added else []
        if ahead.begun:  # facts from earlier parts of these loads, or from before a stop
            facts.append(self.wh.read_stored_facts().where(F.col("added_by").isin(ahead.begun)))
        if not facts:
            return
        dates = ahead.star["dim_date"].select("date_sk", F.trunc("trade_date", "month").alias("period_start"))
        added = reduce(DataFrame.unionByName, facts).where(F.col("close_price").isNotNull()).join(dates, "date_sk")
        self.wh.write_table(self.sums, added.groupBy("added_by", "period_start", "company_sk").agg(
            F.count("*").alias("bars"), F.sum(F.col("close_price").cast("decimal(38,10)")).cast("decimal(38,10)").alias("close_sum"),
            F.sum("volume").alias("volume"), F.count_if(F.col("close_price") > F.col("open_price")).alias("bars_up"),
            F.count_if(F.col("close_price") < F.col("open_price")).alias("bars_down"),
        ).hint("rebalance", "added_by"), mode="overwrite", partition_by=["added_by"], dynamic=True)

        # The loads count in turn; whatever is in the star already counts from the start.
        turn = F.when(F.col("added_by").isin(ahead.begun), 1).otherwise(F.array_position(F.lit(ahead.loads), F.col("added_by")))
        sums = self.wh.read_table(self.sums, self.SUMS).withColumn("turn", turn)
        months = sums.where("turn > 0").select("period_start").distinct()
        company = ahead.star["dim_company"].join(ahead.star["dim_sector"].select("sector_sk", "sector_name"), "sector_sk", "left")
        totals = ("bars", "close_sum", "volume", "bars_up", "bars_down")
        by_company = sums.join(months, "period_start", "left_semi").join(company.select("company_sk", "sector_name"), "company_sk") \
            .groupBy("sector_name", "period_start", "company_sk", "turn").agg(*[F.sum(c).alias(c) for c in totals])
        first = F.row_number().over(Window.partitionBy("period_start", "company_sk").orderBy("turn")) == 1
        steps = by_company.withColumn("first", first).groupBy("sector_name", "period_start", "turn").agg(
            F.count_if("first").alias("companies_traded"), *[F.sum(c).alias(c) for c in totals])
        so_far = Window.partitionBy("sector_name", "period_start").orderBy("turn")
        reached = steps.select("sector_name", "period_start", "turn",
                               *[F.sum(c).over(so_far).alias(c) for c in ("companies_traded", *totals)])
        self.wh.write_table(self.aside, reached.where("turn > 0").select(
            "sector_name", "period_start", "companies_traded", (F.col("close_sum").cast("double") / F.col("bars")).alias("mean_close"),
            F.col("volume").alias("total_volume"), "bars_up", "bars_down", (F.col("turn") + self.version).alias("version"),
        ).hint("rebalance", "version"), partition_by=["version"])

    def __call__(self, batch_id: int) -> None:
        """Let readers see the overview as it is after this batch."""
        self.version = self.coming[batch_id]
        self.wh.admit_partition(self.aside, self.table, f"version={self.version}")

    def read(self) -> DataFrame:
        """The overview after the latest batch."""
        columns = [c for c in self._versions().columns if c not in ("sector_name", "period_start", "version")]
        latest = self._versions().where(F.col("version") <= self.version).groupBy("sector_name", "period_start").agg(
            F.max_by(F.struct(*columns), "version").alias("row"))
        return latest.select("sector_name", "period_start", "row.*")


class QualityRecorder:
    """foreachBatch handler: quarantine failing rows and record rule counts per landed batch.

    Both tables are partitioned by batch and micro-batch and overwritten by
    partition, so a replayed micro-batch is counted once and a batch that arrives in
    parts is counted whole.
    """

    def __init__(self, wh: Warehouse, universe: DataFrame):
        self.wh, self.universe = wh, universe

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        self.wh.write_table("quarantine", quality.validate_bars(df, self.universe).withColumn("part", F.lit(epoch_id)),
                            mode="overwrite", partition_by=["batch_id", "part"], dynamic=True)
        self.wh.write_table("batch_quality", quality.rule_counts(df, self.universe).withColumn("part", F.lit(epoch_id)),
                            mode="overwrite", partition_by=["batch_id", "part"], dynamic=True)

    def read(self) -> DataFrame:
        t = self.wh.read_table(
            "batch_quality",
            schemas.T.StructType([
                schemas.T.StructField("rule", schemas.T.StringType()),
                schemas.T.StructField("failing_rows", schemas.T.LongType()),
                schemas.T.StructField("batch_rows", schemas.T.LongType()),
                schemas.T.StructField("batch_id", schemas.T.LongType()),
            ]),
        )
        return t.groupBy("batch_id", "rule").agg(F.sum("failing_rows").alias("failing_rows"),
                                                 F.sum("batch_rows").alias("batch_rows"))


def stream_batch_quality(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                         universe: DataFrame) -> DataFrame:
    """Validate landed batches as they arrive; returns the per-batch rule counts so far."""
    recorder = QualityRecorder(wh, universe)
    run_available(landed_stream(spark, landing), recorder, checkpoint)
    return recorder.read()


def stream_market_overview(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str,
                           universe: DataFrame, names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Stream batches into the star and keep the overview of the touched months current."""
    maintainer = OverviewMaintainer(wh)
    stream_load_bars(spark, wh, landing, checkpoint, universe, names, sectors, on_loaded=maintainer)
    return maintainer.read()


