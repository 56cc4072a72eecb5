"""Watching landed batches as they stream in, to raise an alert when a requested ticker stops arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.joins import join_small
from quotestar.operators.transform import requested_tickers
from quotestar.sources.warehouse import Warehouse
from quotestar.streaming.stream_load import batch_ids, landed_stream, run_available


class SilenceWatcher:
    """foreachBatch handler: alerts for tickers absent from ``least`` landed batches in a row.

    What is carried from one micro-batch to the next is each ticker's last batch, one row per ticker.  Every micro-batch
    writes the alerts that it raises, the silences that it ends and the new last batches under its own number, and
    derives them from what earlier ones wrote.  One that runs again after a stop therefore replaces its own rows, and no alert is lost or
    raised twice.  Batches are counted in order of ``batch_id`` and have to arrive whole.
    """

    TABLES = {
        "batches": "batch_id bigint, nth bigint",
        "last_seen": "ticker string, batch_id bigint, nth bigint",
        "alerts": "ticker string, last_batch_id bigint, nth bigint, raised_in_batch bigint",
        "resumed": "ticker string, last_batch_id bigint, silent_batches bigint, resumed_batch_id bigint",
    }

    def __init__(self, wh: Warehouse, universe: DataFrame, least: int = 5):
        self.wh, self.tickers, self.least = wh, requested_tickers(universe), least

    def _read(self, table: str) -> DataFrame:
        return self.wh.read_table(f"feed_{table}", f"{self.TABLES[table]}, epoch bigint")

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        ids = batch_ids(df)
        if not ids:
            return
        past = self._read("batches").where(F.col("epoch") < epoch_id).agg(F.max("nth"), F.max("epoch")).first()
        counted, last_epoch = past[0] or 0, past[1]
        batches = self.wh.spark.createDataFrame([(b, counted + n) for n, b in enumerate(ids, 1)], self.TABLES["batches"])
        arrived = join_small(df.select("ticker", "batch_id").distinct(), self.tickers, "ticker", "left_semi")
        before = self._read("last_seen").where(F.col("epoch").eqNullSafe(F.lit(last_epoch))).drop("epoch")
        seen = before.unionByName(join_small(arrived, batches, "batch_id"))

        order = Window.partitionBy("ticker").orderBy("nth")
        now = counted + len(ids)
        silent = seen.select(
            "ticker", F.col("batch_id").alias("last_batch_id"), "nth",
            (F.coalesce(F.lead("nth").over(order), F.lit(now + 1)) - F.col("nth") - 1).alias("silent_batches"),
            F.lead("batch_id").over(order).alias("resumed_batch_id"),
        ).where(F.col("silent_batches") >= self.least)
        due = batches.select((F.col("nth") - self.least).alias("nth"), F.col("batch_id").alias("raised_in_batch"))
        last = seen.groupBy("ticker").agg(F.max_by("batch_id", "nth").alias("batch_id"), F.max("nth").alias("nth"))
        for table, rows in (("alerts", join_small(silent.select("ticker", "last_batch_id", "nth"), due, "nth")),
                            ("resumed", silent.where("resumed_batch_id is not null").drop("nth")),
                            ("last_seen", last), ("batches", batches)):
            columns = [c.split()[0] for c in self.TABLES[table].split(", ")]
            self.wh.write_table(f"feed_{table}/epoch={epoch_id}", rows.select(*columns), mode="overwrite")

    def silences(self) -> DataFrame:
        """Every silence that raised an alert: the batch before it, its length so far, and the batch that ended it."""
        now = self._read("batches").agg(F.max("nth").alias("now"))
        ended = self._read("resumed").drop("epoch")
        return self._read("alerts").join(ended, ["ticker", "last_batch_id"], "left").join(F.broadcast(now)).select(
            "ticker", "last_batch_id", F.coalesce("silent_batches", F.col("now") - F.col("nth")).alias("silent_batches"),
            "resumed_batch_id")


def watch_feed(spark: SparkSession, wh: Warehouse, landing: str, checkpoint: str, universe: DataFrame) -> DataFrame:
    """Watch every landed batch not yet seen under ``checkpoint``, then return all silences so far."""
    watcher = SilenceWatcher(wh, universe)
    run_available(landed_stream(spark, landing), watcher, checkpoint)
    return watcher.silences()
