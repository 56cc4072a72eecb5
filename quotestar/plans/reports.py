"""Dashboard pages over the star rows: market overview, stock details, volume, company detail, price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.functions.measures import safe_ratio, simple_return


def _sum_or_null(c: str):
    """Sum of non-null values, null when all are null, as BIGINT."""
    return F.sum(F.col(c)).cast("long")


def market_overview(star: DataFrame, grain: str = "month") -> DataFrame:
    """Per sector and period: companies traded, mean close, total volume, bars up and down.

    Mean close sums prices as DECIMAL so the result does not depend on the
    order rows are added in.
    """
    period = F.trunc("trade_date", grain).alias("period_start")
    return star.groupBy("sector_name", period).agg(
        F.count_distinct("company_name").alias("companies_traded"),
        (F.sum(F.col("close_price").cast("decimal(38,10)")).cast("double")
         / F.count("close_price")).alias("mean_close"),
        _sum_or_null("volume").alias("total_volume"),
        F.count_if(F.col("close_price") > F.col("open_price")).alias("bars_up"),
        F.count_if(F.col("close_price") < F.col("open_price")).alias("bars_down"),
    )


def stock_details(star: DataFrame, as_of: dt.date) -> DataFrame:
    """Per company: the latest bar up to ``as_of``, the change from the previous close, the 52-week range.

    The range covers the 365 days ending at the latest bar.  One aggregation finds each company's
    last date and a second one the rest; the rows are shuffled by company at most once, and no window runs
    over the history.
    """
    rows = star.where(F.col("trade_date") <= F.lit(as_of))
    last = rows.groupBy("company_name").agg(F.max("trade_date").alias("last_date"))
    day, year_start = F.col("trade_date"), F.date_sub("last_date", 364)
    found = rows.join(last, "company_name").groupBy("company_name", "last_date").agg(
        F.max_by("sector_name", day).alias("sector_name"),
        F.max_by("close_price", day).alias("close_price"),
        F.max_by("close_price", F.when(day < F.col("last_date"), day)).alias("prev_close"),
        F.max(F.when(day >= year_start, F.col("high_price"))).alias("high_52w"),
        F.min(F.when(day >= year_start, F.col("low_price"))).alias("low_52w"),
    )
    change = F.col("close_price") - F.col("prev_close")
    return found.select(
        "company_name", "sector_name", "last_date", "close_price", "prev_close", change.alias("change"),
        safe_ratio(change, F.col("prev_close")).alias("pct_change"), "high_52w", "low_52w",
    )


#: Columns that name a period of each grain.
PERIODS = {"year": ["trade_year"], "quarter": ["trade_year", "trade_quarter"], "month": ["trade_year", "trade_month"]}


def volume_analysis(star: DataFrame, k: int = 5, grain: str = "year") -> DataFrame:
    """Per sector and year, quarter or month: the top ``k`` companies by volume and their share of the sector's volume.

    Ties go to the lower company name.  Volumes are summed per company first;
    the ranking window then sees one row per company and period.
    """
    group = ["sector_name", *PERIODS[grain]]
    per_company = star.groupBy(*group, "company_name").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("company_volume")
    )
    sector = Window.partitionBy(*group)
    ranked = per_company.select(
        "*",
        F.sum("company_volume").over(sector).cast("long").alias("sector_volume"),
        F.row_number().over(sector.orderBy(F.col("company_volume").desc(), "company_name")).alias("volume_rank"),
    ).where(F.col("volume_rank") <= k)
    return ranked.select(
        *group, F.col("volume_rank").cast("int"), "company_name",
        "company_volume", "sector_volume",
        safe_ratio(F.col("company_volume").cast("double"), F.col("sector_volume").cast("double")).alias("volume_share"),
    )


def company_detail(star: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily bars from ``start`` to ``end`` inclusive, with the adjusted return.

    ``star`` holds the rows of the chosen companies or sector over all dates: the previous adjusted
    close is taken before the range is applied, so the first row in range has one.
    """
    w = Window.partitionBy("company_name").orderBy("trade_date")
    with_prev = star.withColumn("prev_adj_close", F.lag("adj_close").over(w))
    in_range = with_prev.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") <= F.lit(end)))
    return in_range.select(
        "company_name", "trade_date", "sector_name", "trade_year", "trade_quarter", "trade_month",
        "day_of_week", "is_weekend", "open_price", "high_price", "low_price", "close_price",
        "adj_close", "volume", "prev_adj_close",
        simple_return(F.col("adj_close"), F.col("prev_adj_close")).alias("adj_return"),
    )


def price_history(star: DataFrame, grain: str = "month") -> DataFrame:
    """Bars rolled up per company and period, with the return on the previous period that has bars."""
    period = F.trunc("trade_date", grain).alias("period_start")
    rolled = star.groupBy("company_name", period).agg(
        F.min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        _sum_or_null("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    w = Window.partitionBy("company_name").orderBy("period_start")
    with_prev = rolled.withColumn("prev_close", F.lag("close_price").over(w))
    return with_prev.select(
        "company_name", "period_start", "open_price", "high_price", "low_price", "close_price",
        "volume", "bars", "prev_close",
        simple_return(F.col("close_price"), F.col("prev_close")).alias("period_return"),
    )


def volume_drilldown(rows: DataFrame) -> DataFrame:
    """Volume of the market, its sectors and their companies by year, quarter and month, with share and rank.

    Bars are summed per company and month first; everything coarser adds up those sums.
    """
    monthly = rows.groupBy("sector_name", "company_name", F.trunc("trade_date", "month").alias("month")).agg(
        F.sum(F.coalesce("volume", F.lit(0))).alias("volume"))
    periods = F.inline(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("month", g).alias("period_start"))
                                 for g in ("year", "quarter", "month")]))
    by_period = monthly.select("sector_name", "company_name", "volume", "month", periods)

    def level(name: str, member, parent) -> DataFrame:
        return by_period.groupBy("grain", "period_start", F.lit(name).alias("level"), member.alias("member"),
                                 parent.alias("parent")).agg(F.sum("volume").alias("volume"))

    members = level("market", F.lit("all"), F.lit(None).cast("string")) \
        .unionByName(level("sector", F.col("sector_name"), F.lit("all"))) \
        .unionByName(level("company", F.col("company_name"), F.col("sector_name")))
    siblings = Window.partitionBy("grain", "period_start", "level", "parent")
    share = F.try_divide(F.col("volume"), F.sum("volume").over(siblings))
    return members.select(
        "grain", "period_start", "level", "member", "volume",
        F.when(F.col("level") == "market", F.lit(1.0)).otherwise(share).alias("share"),
        F.row_number().over(siblings.orderBy(F.desc("volume"), "member")).cast("long").alias("volume_rank"),
    )
