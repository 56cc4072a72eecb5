"""Reading the text tables, and writing a step's result once for the steps after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestar.sources.workspace import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    Later steps neither recompute it nor depend on the executors that made it,
    and the planner knows its true size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
