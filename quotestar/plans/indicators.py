"""Market analytics over the star rows: returns, sector indices, movers, risk and trend indicators.

Every per-company computation is a window partitioned by company and ordered
by date.  The fact holds one row per (date, company), so a window partition
never exceeds the number of trading dates, however skewed the landed bars are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.measures import safe_ratio, simple_return

def _by_company():
    return Window.partitionBy("company_name").orderBy("trade_date")


def _rows_back(n_back: int, n_ahead: int = 0):
    return _by_company().rowsBetween(n_back, n_ahead)


def daily_returns(star: DataFrame) -> DataFrame:
    """Close-to-close and adjusted returns on each company's previous star row, gaps not filled."""
    prev = star.select(
        "company_name", "trade_date", "sector_name", "close_price", "adj_close",
        F.lag("trade_date").over(_by_company()).alias("prev_date"),
        F.lag("close_price").over(_by_company()).alias("prev_close"),
        F.lag("adj_close").over(_by_company()).alias("prev_adj_close"),
    )
    return prev.select(
        "company_name", "trade_date", "sector_name", "prev_date", "close_price", "prev_close",
        simple_return("close_price", "prev_close").alias("close_return"),
        "adj_close", "prev_adj_close",
        simple_return("adj_close", "prev_adj_close").alias("adj_return"),
    )


def sector_daily_index(returns: DataFrame) -> DataFrame:
    """Equal-weighted daily return per sector and the index level compounding it from 100."""
    daily = returns.where(F.col("adj_return").isNotNull()).groupBy("sector_name", "trade_date").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("adj_return").alias("mean_return")
    )
    running = Window.partitionBy("sector_name").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "sector_name", "trade_date", "companies", "mean_return",
        (F.lit(100.0) * F.product(F.lit(1.0) + F.col("mean_return")).over(running)).alias("index_level"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest gainers and losers of each day by close return; ties go to the lower name.

    A per-day row_number filter is planned as a group limit, so each task
    keeps only its own top ``k`` per day before the shuffle.
    """
    rows = returns.where(F.col("close_return").isNotNull()).select(
        "trade_date", "company_name", "sector_name", "close_return"
    )
    day = Window.partitionBy("trade_date")
    out = []
    for direction, order in (("gain", F.col("close_return").desc()), ("loss", F.col("close_return").asc())):
        ranked = rows.withColumn("mover_rank", F.row_number().over(day.orderBy(order, "company_name")))
        out.append(ranked.where(F.col("mover_rank") <= k).select(
            "trade_date", F.lit(direction).alias("direction"), F.col("mover_rank").cast("int"),
            "company_name", "sector_name", "close_return",
        ))
    return out[0].unionByName(out[1])


def drawdown(star: DataFrame) -> DataFrame:
    """Each company's worst fall from a running peak of the adjusted close, with peak and trough dates."""
    rows = star.where(F.col("adj_close") > 0).select("company_name", "trade_date", "adj_close")
    upto = _by_company().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The running peak and the earliest date it was reached: the max of (value, -day).
    peak = F.max(F.struct(F.col("adj_close").alias("v"), (-F.unix_date("trade_date")).alias("nd"))).over(upto)
    with_peak = rows.withColumn("peak", peak)
    dd = with_peak.select(
        "company_name", "trade_date",
        (F.lit(1.0) - F.col("adj_close") / F.col("peak.v")).alias("dd"),
        F.date_from_unix_date(-F.col("peak.nd")).alias("peak_date"),
    )
    worst = dd.groupBy("company_name").agg(
        F.min(F.struct((-F.col("dd")).alias("neg_dd"), "trade_date", "peak_date")).alias("w")
    )
    return worst.select(
        "company_name", (-F.col("w.neg_dd")).alias("max_drawdown"),
        F.col("w.peak_date").alias("peak_date"), F.col("w.trade_date").alias("trough_date"),
    )


def forward_filled_closes(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per company, one row per market date from its first to its last star date, gaps carried forward.

    Market dates get a dense index; each company's span is generated as a
    sequence of indexes and joined to the dates on that index (an equi-join),
    then the last close is carried forward by a window per company.
    """
    # Dates are calendar days, at most 366 a year, so one ordered window numbers them.
    dates = dim_date.select("trade_date").distinct().withColumn(
        "d_idx", F.row_number().over(Window.orderBy("trade_date"))
    )
    spans = star.groupBy("company_name").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    bounds = spans.join(dates.select(F.col("trade_date").alias("first_date"), F.col("d_idx").alias("i0")), "first_date") \
        .join(dates.select(F.col("trade_date").alias("last_date"), F.col("d_idx").alias("i1")), "last_date")
    grid = bounds.select("company_name", F.explode(F.sequence("i0", "i1")).alias("d_idx")).join(dates, "d_idx")
    closes = star.select("company_name", "trade_date", "close_price")
    filled = grid.join(closes, ["company_name", "trade_date"], "left")
    carried = F.last("close_price", ignorenulls=True).over(
        _by_company().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.select(
        "company_name", "trade_date", F.coalesce("close_price", carried).alias("close_price"),
        F.col("close_price").isNull().alias("filled"),
    )


def moving_averages(star: DataFrame, spans=(20, 50, 200)) -> DataFrame:
    """Simple moving averages of the close over each company's latest N star rows, null before N rows."""
    cols = []
    for n in spans:
        w = _rows_back(-(n - 1))
        cols.append(F.when(F.count("close_price").over(w) == n, F.avg("close_price").over(w)).alias(f"sma_{n}"))
    return star.select("company_name", "trade_date", "close_price", *cols)


def rolling_volatility(returns: DataFrame, n: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Annualised sample standard deviation of the latest ``n`` adjusted returns, null before ``n``."""
    rows = returns.where(F.col("adj_return").isNotNull()).select("company_name", "trade_date", "adj_return")
    w = _rows_back(-(n - 1))
    vol = F.when(F.count("adj_return").over(w) == n,
                 F.stddev_samp("adj_return").over(w) * F.lit(math.sqrt(periods_per_year)))
    return rows.select("company_name", "trade_date", "adj_return", vol.alias("vol_20"))


def volume_spikes(star: DataFrame, n: int = 20, factor: float = 3.0) -> DataFrame:
    """Days a company traded more than ``factor`` times its mean volume of the previous ``n`` bars."""
    rows = star.where(F.col("volume").isNotNull()).select("company_name", "trade_date", "volume")
    w = _rows_back(-n, -1)
    avg = F.when(F.count("volume").over(w) == n, F.avg("volume").over(w))
    with_avg = rows.withColumn("avg_volume_20", avg)
    spikes = with_avg.where(F.col("volume") > F.lit(factor) * F.col("avg_volume_20"))
    return spikes.select(
        "company_name", "trade_date", "volume", "avg_volume_20",
        safe_ratio(F.col("volume").cast("double"), "avg_volume_20").alias("ratio"),
    )


def price_alerts(returns: DataFrame, move: float = 0.10) -> DataFrame:
    """Alerts for moves of ``move`` or more and closes beyond the previous 52 weeks' closing range."""
    prior_year = Window.partitionBy("company_name").orderBy(F.unix_date("trade_date")).rangeBetween(-364, -1)
    rows = returns.select(
        "company_name", "trade_date", "close_price", "close_return",
        F.max("close_price").over(prior_year).alias("hi"),
        F.min("close_price").over(prior_year).alias("lo"),
    )
    alerts = F.array(
        F.when(F.abs("close_return") >= F.lit(move), F.struct(F.lit("move").alias("alert"), F.col("close_return").alias("ref"))),
        F.when(F.col("close_price") > F.col("hi"), F.struct(F.lit("high_52w").alias("alert"), F.col("hi").alias("ref"))),
        F.when(F.col("close_price") < F.col("lo"), F.struct(F.lit("low_52w").alias("alert"), F.col("lo").alias("ref"))),
    )
    fired = rows.select("company_name", "trade_date", "close_price",
                        F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("a"))
    return fired.select("company_name", "trade_date", F.col("a.alert").alias("alert"), "close_price",
                        F.col("a.ref").alias("reference_value"))


def market_breadth(returns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per day: advancing, declining and unchanged companies and new 52-week highs and lows."""
    moves = returns.where(F.col("close_return").isNotNull()).groupBy("trade_date").agg(
        F.count_if(F.col("close_return") > 0).alias("advancers"),
        F.count_if(F.col("close_return") < 0).alias("decliners"),
        F.count_if(F.col("close_return") == 0).alias("unchanged"),
    )
    extremes = alerts.groupBy("trade_date").agg(
        F.count_if(F.col("alert") == "high_52w").alias("new_highs"),
        F.count_if(F.col("alert") == "low_52w").alias("new_lows"),
    )
    joined = moves.join(extremes, "trade_date", "left")
    return joined.select(
        "trade_date", "advancers", "decliners", "unchanged",
        F.coalesce("new_highs", F.lit(0)).cast("long").alias("new_highs"),
        F.coalesce("new_lows", F.lit(0)).cast("long").alias("new_lows"),
    )


def sector_return_correlation(index: DataFrame, min_days: int = 20) -> DataFrame:
    """Per year, the Pearson correlation of every two sectors' daily mean returns.

    Pairs come from the sectors with rows in the year, so two that share no date are
    reported with no days.  The daily series meet by date.  Null means fewer than ``min_days``
    shared days or a series that never changes.
    """
    daily = index.select(F.year("trade_date").alias("trade_year"), "trade_date", "sector_name", "mean_return")
    side = lambda df, tag: df.withColumnsRenamed({"sector_name": f"sector_{tag}", "mean_return": f"return_{tag}"})
    present = daily.select("trade_year", "sector_name").distinct()
    pairs = side(present, "a").join(side(present, "b"), "trade_year").where("sector_a < sector_b")
    known = daily.where("mean_return is not null")
    both = (side(known, "a").join(side(known, "b").drop("trade_year"), "trade_date").where("sector_a < sector_b")
            .groupBy("trade_year", "sector_a", "sector_b")
            .agg(F.count("*").alias("n_days"), F.covar_pop("return_a", "return_b").alias("cov"),
                 F.var_pop("return_a").alias("va"), F.var_pop("return_b").alias("vb")))
    return pairs.join(both, ["trade_year", "sector_a", "sector_b"], "left").select(
        "trade_year", "sector_a", "sector_b", F.coalesce("n_days", F.lit(0)).alias("n_days"),
        F.when((F.col("n_days") >= min_days) & (F.col("va") > 0) & (F.col("vb") > 0),
               F.col("cov") / F.sqrt(F.col("va") * F.col("vb"))).alias("correlation"))


def company_beta(returns: DataFrame, index: DataFrame, min_days: int = 20) -> DataFrame:
    """Per company and year: beta of adjusted returns against the sector's equal-weighted return."""
    pairs = returns.where(F.col("adj_return").isNotNull()).join(
        index.select("sector_name", "trade_date", "mean_return"), ["sector_name", "trade_date"], "inner"
    ).withColumn("trade_year", F.year("trade_date").cast("int"))
    agg = pairs.groupBy("company_name", "trade_year", "sector_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("adj_return", "mean_return").alias("cov"),
        F.var_pop("mean_return").alias("var"),
    )
    beta = F.when((F.col("n_days") >= min_days) & (F.col("var") != 0), F.col("cov") / F.col("var"))
    return agg.select("company_name", "trade_year", "sector_name", "n_days", beta.alias("beta"))


def sector_volume_trend(star: DataFrame) -> DataFrame:
    """Total volume per sector and year, with the change against the sector's previous calendar year."""
    yearly = star.groupBy("sector_name", "trade_year").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("total_volume")
    )
    w = Window.partitionBy("sector_name").orderBy("trade_year")
    prev = F.lag(F.struct("trade_year", "total_volume")).over(w)
    with_prev = yearly.withColumn("p", prev)
    prev_volume = F.when(F.col("p.trade_year") == F.col("trade_year") - 1, F.col("p.total_volume"))
    out = with_prev.withColumn("prev_year_volume", prev_volume.cast("long"))
    return out.select(
        "sector_name", "trade_year", "total_volume", "prev_year_volume",
        simple_return(F.col("total_volume").cast("double"), F.col("prev_year_volume").cast("double")).alias("yoy_change"),
    )


def approx_companies_traded(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct companies per trading day, from a mergeable HyperLogLog++ sketch."""
    return star.groupBy("trade_date").agg(
        F.approx_count_distinct("company_name", rsd).cast("double").alias("companies_estimate")
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of adjusted returns per sector and year."""
    rows = returns.where(F.col("adj_return").isNotNull()).withColumn("trade_year", F.year("trade_date").cast("int"))
    q = F.percentile_approx("adj_return", [0.01, 0.5, 0.99], accuracy)
    agg = rows.groupBy("sector_name", "trade_year").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("q"))
    return agg.select("sector_name", "trade_year", "n_returns",
                      F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def momentum_portfolios(rows: DataFrame, groups: int = 5) -> DataFrame:
    """Monthly returns of companies grouped by their rise over the year before, with each group's growth.

    A group is chosen by the change from twelve months to one month before,
    and earns the change over the month itself.
    """
    month = F.trunc("trade_date", "month")
    values = rows.where(F.col("adj_close") > 0).groupBy("company_name", month.alias("period_start")).agg(
        F.max_by("adj_close", "trade_date").alias("value"))

    def earlier(months: int, name: str) -> DataFrame:
        return values.select("company_name", F.add_months("period_start", months).alias("period_start"),
                             F.col("value").alias(name))

    on = ["company_name", "period_start"]
    held = values.join(earlier(1, "last_month"), on).join(earlier(12, "last_year"), on).select(
        *on, (F.col("last_month") / F.col("last_year") - 1).alias("signal"),
        (F.col("value") / F.col("last_month") - 1).alias("result"))
    in_month = Window.partitionBy("period_start")
    grouped = held.withColumn("taking_part", F.count(F.lit(1)).over(in_month)).where(F.col("taking_part") >= groups) \
        .withColumn("group_no", F.ntile(groups).over(in_month.orderBy("signal", "company_name")))
    so_far = Window.partitionBy("group_no").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return grouped.groupBy("period_start", "group_no").agg(
        F.count(F.lit(1)).alias("companies"), F.mean("result").alias("mean_return"),
    ).withColumn("growth", F.product(1 + F.col("mean_return")).over(so_far))
