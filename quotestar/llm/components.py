"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component_id`` for every id in ``links``; the component is named by its least id.

    Each round hangs every id's larger neighbours, then its smaller ones, under the least id it
    knows, until the links are stars around the least ids.  Every round works on as many rows as there are links,
    whatever the size of a component.  Links to itself and repeated links are allowed, nulls are passed over.
    """
    star = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(
        f"{a} is not null and {b} is not null and child != parent")
    star, before = stored(star.distinct(), "links"), None
    while True:
        both = star.union(star.select("parent", "child")).toDF("id", "near")
        least = both.groupBy("id").agg(F.min("near").alias("least")).withColumn("least", F.least("id", "least"))
        large = (both.join(least, "id").where("near > id").select(F.col("near").alias("child"), F.col("least").alias("parent"))
                 .distinct())
        lower = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = (large.join(lower, "child")
                 .select(F.explode(F.array(F.struct("child", F.col("least").alias("parent")),
                                           F.struct(F.col("parent").alias("child"), F.col("least").alias("parent")))).alias("s"))
                 .select("s.*").where("child != parent").distinct())
        star = stored(small, "links")
        now = star.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = star.select(F.col("parent").alias("id"), F.col("parent").alias("component_id")).distinct()
    return star.toDF("id", "component_id").union(roots)
