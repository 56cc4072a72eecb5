"""Splitting groups of any size into blocks of bounded size that still bring every two members together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_parts(members: DataFrame, group: list[str], member: str, part: int) -> DataFrame:
    """``members`` of groups with at least two rows, with ``block``, ``own`` (part) and ``within`` added.

    A group of up to ``part`` rows is one block.  A larger one is dealt into parts, and every two
    parts make a block, besides one for each part alone (``within``).
    """
    counted = members.groupBy(*group).agg(F.count("*").alias("members")).where("members > 1").withColumn(
        "parts", F.ceil(F.col("members") / part))
    own = F.pmod(F.xxhash64(member), F.col("parts"))
    return (members.join(counted, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("block", F.xxhash64(*group, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("within", F.col("own") == F.col("other"))
            .drop("members", "parts", "other"))
