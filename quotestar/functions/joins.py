"""Join helpers that keep the choice of broadcast behind a size check.

The lookups and dimensions joined to bars are small at any realistic scale
(one row per ticker, date or sector), but they grow with the data, so they are
never forced into a broadcast.  ``join_small`` leaves the choice to the
planner: a side is broadcast only when its estimated size, which for scans,
filters and aggregates of files is bounded by the files' size, is below
``spark.sql.autoBroadcastJoinThreshold``; beyond that it is a shuffle join, and
adaptive execution still converts it at run time when the shuffled side proves
small, or splits skewed partitions of the large side.
"""

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large relation with a lookup-sized one; the planner's size check picks the strategy."""
    return big.join(small, on, how)
