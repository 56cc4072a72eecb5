"""Companies whose daily returns move alike, by products of company-by-date matrices.

Companies are dealt out in blocks and every two blocks are multiplied once, so no bar is ever joined to
the other bars of its day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Companies in one block.
BLOCK = 1_000
#: Correlations are rounded to this many decimals, so that equal ones tie wherever they were computed.
DECIMALS = 12

_PAIRS = "company_name string, peer_name string, correlation double, common_days bigint"


def _matrix(group: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by company and date, zero where there is none, and whether there is one."""
    values, known = np.zeros((2, len(group), len(days)))
    for row, (own_days, returns) in enumerate(zip(group["days"], group["returns"])):
        at = np.searchsorted(days, own_days)
        values[row, at], known[row, at] = returns, 1
    return values, known


def _correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The correlation of every row of x with every row of y over the dates that both have, and the number of these.

    It is NaN where either is constant over them.
    """
    n, sum_x, sum_y = has_x @ has_y.T, x @ has_y.T, has_x @ y.T
    square_x, square_y = n * (x * x @ has_y.T), n * (has_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    # Where rounding could hide that a series is constant, it is looked at itself.
    for i, j in zip(*np.nonzero(((spread_x < 1e-9 * square_x) | (spread_y < 1e-9 * square_y)) & (n > 0))):
        both = (has_x[i] > 0) & (has_y[j] > 0)
        if np.ptp(x[i, both]) == 0 or np.ptp(y[j, both]) == 0:
            spread_x[i, j] = 0
    varied = (spread_x > 0) & (spread_y > 0)
    return np.where(varied, (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(np.where(varied, spread_x * spread_y, 1)), np.nan), n


def company_peers(returns: DataFrame, peers: int = 5, least_days: int = 60) -> DataFrame:
    """For each company the ``peers`` others whose adjusted returns correlate most with its own.

    ``returns`` has the daily returns of the period to compare.  Companies are comparable if they share ``least_days``
    dates with a return and neither return is constant over them.  Ties go to the lower name.
    """
    known = returns.where("adj_return is not null")
    series = known.groupBy("company_name").agg(
        F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "adj_return")).alias("bars")).select(
            # Two arrays of numbers take far less memory in Python than an array of structs.
            "company_name", F.col("bars.day").alias("days"), F.col("bars.adj_return").alias("returns")).checkpoint()
    blocks = max(1, math.ceil(series.count() / BLOCK))
    own = F.pmod(F.xxhash64("company_name"), F.lit(blocks))
    dealt = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "company_name", "days", "returns", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("company_name", ignore_index=True)
        days = np.unique(np.concatenate(group["days"].to_list()))
        values, has = _matrix(group, days)
        first = (group["own"] == group["a"]).to_numpy()
        second = (group["own"] == group["b"]).to_numpy()
        names, out = group["company_name"].to_numpy(), []
        if not first.any() or not second.any():
            return pd.DataFrame({c.split()[0]: [] for c in _PAIRS.split(", ")})
        found, n = _correlations(values[first], has[first], values[second], has[second])
        found = np.where(n >= least_days, np.round(found, DECIMALS), np.nan)
        within = group["a"].iloc[0] == group["b"].iloc[0]
        if within:  # one value for both directions, and none for a company with itself
            found = np.triu(found, 1) + np.triu(found, 1).T
            np.fill_diagonal(found, np.nan)
        sides = [(names[first], names[second], found, n)] + ([] if within else [(names[second], names[first], found.T, n.T)])
        for mine, others, value, days_shared in sides:
            best = np.argsort(-value, axis=1, kind="stable")[:, :peers]  # NaN comes last
            row = np.repeat(np.arange(len(mine)), best.shape[1])
            at = best.ravel()
            out.append(pd.DataFrame({"company_name": mine[row], "peer_name": others[at], "correlation": value[row, at],
                                     "common_days": days_shared[row, at].astype(np.int64)}).dropna(subset="correlation"))
        return pd.concat(out)

    order = Window.partitionBy("company_name").orderBy(F.desc("correlation"), "peer_name")
    pairs = dealt.groupBy("a", "b").applyInPandas(nearest, _PAIRS)
    return pairs.withColumn("peer_rank", F.row_number().over(order)).where(F.col("peer_rank") <= peers).select(
        "company_name", "peer_rank", "peer_name", "correlation", "common_days")
