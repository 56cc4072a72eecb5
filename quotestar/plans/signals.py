"""Chart signals of each company that follow from their own value on the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.recurrences import moving_towards, running_states

FAST, SLOW, SIGNAL = 12, 26, 9
STRENGTH_ROWS = 14
BAND_ROWS = 20


def _series(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per company with its ``bars`` in date order; a company has one bar per trading date at most."""
    return rows.groupBy("company_name").agg(F.sort_array(F.collect_list(F.struct("trade_date", *columns))).alias("bars"))


def exponential_moving_average(star: DataFrame, span: int = 20) -> DataFrame:
    """A ``span``-bar exponential moving average of the close, beginning with each company's first close."""
    averages = running_states(F.col("bars.close_price"), F.lit(None).cast("double"), lambda s, x: moving_towards(s, x, span))
    return _series(star, "close_price").select("company_name", F.inline(F.arrays_zip("bars", averages.alias("ema")))).select(
        "company_name", "bars.trade_date", "bars.close_price", F.col("ema").alias(f"ema_{span}"))


def _next_signals(state: Column, close: Column) -> Column:
    """Moving averages of the close, that of their difference, and the mean gain and loss.

    Until the first mean is due, the gains and losses are summed.
    """
    n = state["n"] + 1
    fast, slow = moving_towards(state["fast"], close, FAST), moving_towards(state["slow"], close, SLOW)
    change = F.coalesce(close - state["close"], F.lit(0.0))

    def mean(before: Column, now: Column) -> Column:
        return (F.when(n <= STRENGTH_ROWS, before + now).when(n == STRENGTH_ROWS + 1, (before + now) / STRENGTH_ROWS)
                .otherwise(((STRENGTH_ROWS - 1) * before + now) / STRENGTH_ROWS))

    return F.struct(
        n.alias("n"), close.alias("close"), fast.alias("fast"), slow.alias("slow"),
        moving_towards(state["signal"], fast - slow, SIGNAL).alias("signal"),
        mean(state["gain"], F.greatest(change, F.lit(0.0))).alias("gain"),
        mean(state["loss"], F.greatest(-change, F.lit(0.0))).alias("loss"))


def technical_indicators(star: DataFrame) -> DataFrame:
    """Moving-average convergence, relative strength and Bollinger bands for every star row, in each company's date order.

    ``macd`` is the 12-bar less the 26-bar exponential average of the close, ``macd_signal`` its own 9-bar average.
    ``rsi_14`` weighs mean gains against mean losses, null before the 15th bar and for a price that never moved.  The bands lie two standard
    deviations around the mean of 20 closes, null before the 20th bar.
    """
    latest = Window.partitionBy("company_name").orderBy("trade_date").rowsBetween(1 - BAND_ROWS, 0)
    full = F.count("close_price").over(latest) == BAND_ROWS
    mean, deviation = F.avg("close_price").over(latest), F.stddev_pop("close_price").over(latest)
    banded = star.select("company_name", "trade_date", "close_price", F.when(full, mean + 2 * deviation).alias("band_upper"),
                         F.when(full, mean - 2 * deviation).alias("band_lower"))
    none = F.lit(None).cast("double")
    start = F.struct(F.lit(0).alias("n"), none.alias("close"), none.alias("fast"), none.alias("slow"), none.alias("signal"),
                     F.lit(0.0).alias("gain"), F.lit(0.0).alias("loss"))
    states = running_states(F.col("bars.close_price"), start, _next_signals)
    rows = _series(banded, "close_price", "band_upper", "band_lower").select(
        "company_name", F.inline(F.arrays_zip("bars", states.alias("state"))))
    strength = F.try_divide(100 * F.col("state.gain"), F.col("state.gain") + F.col("state.loss"))
    return rows.select(
        "company_name", "bars.trade_date", "bars.close_price", (F.col("state.fast") - F.col("state.slow")).alias("macd"),
        F.col("state.signal").alias("macd_signal"), F.when(F.col("state.n") > STRENGTH_ROWS, strength).alias("rsi_14"),
        "bars.band_upper", "bars.band_lower")
