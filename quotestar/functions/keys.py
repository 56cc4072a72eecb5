"""Stable surrogate keys for new dimension members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def assign_keys(new_members: DataFrame, key_col: str, order_cols: list, start: int,
                bounded: bool = False) -> DataFrame:
    """Number distinct new members start+1, start+2, ... in ``order_cols`` order.

    The numbering depends only on the members and the order, never on how the
    data is partitioned, so a rerun assigns the same keys.  Members are
    range-partitioned on the order, numbered within each sorted range, and shifted by
    the sizes of the ranges before them; only one count per range reaches the
    driver.  ``bounded`` is for sets known to be small, which one ordered
    window numbers.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_cols]
    if bounded:
        w = Window.orderBy(*order)
        return new_members.withColumn(key_col, (F.row_number().over(w) + F.lit(start)).cast("long"))

    spark = new_members.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        new_members.repartitionByRange(parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    sizes = sorted(
        (r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], start
    for rng, n in sizes:
        offsets.append((rng, running))
        running += n
    offsets_df = spark.createDataFrame(offsets, "_range int, _offset long")
    w = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.withColumn("_rn", F.row_number().over(w))
        .join(F.broadcast(offsets_df), "_range")
        .withColumn(key_col, (F.col("_rn") + F.col("_offset")).cast("long"))
        .drop("_range", "_rn", "_offset")
    )
