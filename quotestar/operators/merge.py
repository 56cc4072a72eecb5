"""Insert-only merges that carry staging into the star, with stable surrogate keys.

Every merge is "insert when not matched": source members whose natural key is
absent from the target are numbered after the target's greatest key and
appended.  Nothing already present is updated or deleted, so a rerun inserts
nothing and a stopped load is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar import schemas
from quotestar.functions.dates import calendar_attributes
from quotestar.functions.joins import join_small
from quotestar.functions.keys import assign_keys


def sector_members(staging: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Distinct non-null staged sector texts absent from dim_sector (exact text), with their first load."""
    return (
        staging.where(F.col("sector").isNotNull())
        .groupBy(F.col("sector").alias("sector_name")).agg(F.min("load_id").alias("first_load"))
        .join(dim_sector.select("sector_name"), "sector_name", "left_anti")
    )


def company_sectors(staging: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """One sector key per staged company name: its sector with the lowest load_id, then the lowest name.

    Rows are first reduced to one per company and sector, which needs no sorting, so the choice is made among few.
    """
    staged = staging.where(F.col("company_name").isNotNull() & F.col("sector").isNotNull()) \
        .groupBy("company_name", "sector").agg(F.min("load_id").alias("load_id"))
    keyed = join_small(
        staged, dim_sector.select(F.col("sector_name").alias("sector"), "sector_sk"), "sector", "inner",
    )
    first = keyed.groupBy("company_name").agg(
        F.min(F.struct("load_id", "sector", "sector_sk")).alias("pick")
    )
    return first.select("company_name", F.col("pick.sector_sk").alias("sector_sk"),
                        F.col("pick.load_id").alias("first_load"))


def company_members(staging: DataFrame, dim_sector: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Company names staged with a known sector and absent from dim_company, with their sector key."""
    return company_sectors(staging, dim_sector).join(
        dim_company.select("company_name"), "company_name", "left_anti"
    )


def date_members(staging: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct non-null staged trade dates absent from dim_date, with their first load."""
    return (
        staging.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date").agg(F.min("load_id").alias("first_load"))
        .join(dim_date.select("trade_date"), "trade_date", "left_anti")
    )


def with_date_attributes(keyed_dates: DataFrame, numbering: str = "iso", kept: list | None = None) -> DataFrame:
    """Calendar attributes for keyed dates, derived after the dates are deduplicated; columns in ``kept`` stay."""
    return keyed_dates.select("date_sk", "trade_date", *calendar_attributes("trade_date", numbering), *(kept or []))


def count_and_max_key(members: DataFrame, dim: DataFrame, key_col: str) -> tuple[int, int]:
    """How many new members there are and the dimension's greatest key (0 when empty), in one job."""
    both = members.agg(F.count(F.lit(1)).cast("long").alias("n"), F.lit(None).cast("long").alias("k")).unionByName(
        dim.agg(F.lit(None).cast("long").alias("n"), F.max(key_col).cast("long").alias("k"))
    ).collect()
    n = sum(int(r["n"] or 0) for r in both)
    k = max(int(r["k"] or 0) for r in both)
    return n, k


#: So many new members are numbered by one ordered window, which takes fewer jobs than sorted ranges.
FEW = 10_000


def keyed_members(members: DataFrame, dim: DataFrame, key_col: str, order_cols: list,
                  bounded: bool = False) -> tuple[DataFrame | None, int]:
    """New members numbered after the dimension's greatest key, or None when there are none.

    Returns the keyed frame and the number of new members.  The members are
    checkpointed first, so staging is read once for counting, numbering and writing them.
    """
    members = members.checkpoint()
    n, start = count_and_max_key(members, dim, key_col)
    if n == 0:
        return None, 0
    return assign_keys(members, key_col, order_cols, start, bounded or n <= FEW), n


def resolve_fact_keys(staging: DataFrame, dim_date: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Staged rows with their date and company keys; rows without a date or known company drop out.

    The name identifies the company, so every ticker of one name keeps its rows,
    and a row whose own sector is null still matches.
    """
    rows = staging.where(F.col("trade_date").isNotNull() & F.col("company_name").isNotNull())
    with_date = join_small(rows, dim_date.select("trade_date", "date_sk", "trade_year"), "trade_date", "inner")
    return join_small(with_date, dim_company.select("company_name", "company_sk"), "company_name", "inner")


def _nulls_last(c: str) -> list:
    return [F.col(c).isNull(), F.col(c)]


def measures_order() -> list:
    """Sort fields that choose among bars of one delivery: the six measures, ascending with nulls last."""
    return [field for m in schemas.MEASURES_STAGED for field in _nulls_last(m)]


# The order that picks the first-written bar of a (date, company): lowest load,
# then batch, ticker and the six measures, each ascending with nulls last.
FIRST_WRITTEN_ORDER = ["load_id", "batch_id", "ticker"] + schemas.MEASURES_STAGED


def first_written_bars(keyed: DataFrame, ahead: list | None = None) -> DataFrame:
    """One row per (date_sk, company_sk) holding all six measures of its first-written staged bar.

    Bars are dealt out by pair and sorted once, in small partitions, as most pairs have few of them; a hot ticker is
    spread over its dates.  The year follows from the date.  It leads the sort, so that facts are written by year without
    another one.
    ``ticker`` and ``batch_id`` tell which share class and delivery the bar came from.
    Columns in ``ahead``, without nulls, go before that order and are kept.
    """
    ahead = ahead or []
    rows = keyed.select("date_sk", "company_sk", "trade_year", *ahead, *FIRST_WRITTEN_ORDER)
    first = Window.partitionBy("trade_year", "date_sk", "company_sk").orderBy(
        *[F.col(c).asc_nulls_last() for c in [*ahead, *FIRST_WRITTEN_ORDER]])
    firsts = rows.repartition("date_sk", "company_sk").withColumn("nth", F.row_number().over(first)).where("nth = 1")
    return firsts.select("date_sk", "company_sk", *schemas.MEASURES_STAGED, "trade_year", "ticker", "batch_id", *ahead)


def new_facts(staging: DataFrame, dim_date: DataFrame, dim_company: DataFrame,
              fact: DataFrame) -> DataFrame:
    """Facts for (date, company) pairs that are not in the fact yet; corrections never replace a fact.

    Candidates are reduced to one row per pair before the anti-join, and both
    sides are partitioned on the pair, so the join reuses the aggregation's
    shuffle.
    """
    firsts = first_written_bars(resolve_fact_keys(staging, dim_date, dim_company))
    return firsts.join(fact.select("date_sk", "company_sk"), ["date_sk", "company_sk"], "left_anti")


def missing_pairs(staging: DataFrame, dim_date: DataFrame, dim_company: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged (date, company) pairs without a fact, each with the load that staged it first.

    Only keys are dealt out, and nothing is sorted, so looking through all of staging again costs little.
    """
    staged = resolve_fact_keys(staging, dim_date, dim_company).select("date_sk", "company_sk", "load_id", F.lit(False).alias("there"))
    there = fact.select("date_sk", "company_sk", F.lit(None).cast("long").alias("load_id"), F.lit(True).alias("there"))
    return staged.unionByName(there).groupBy("date_sk", "company_sk").agg(
        F.min("load_id").alias("load_id"), F.max("there").alias("there")).where("not there").drop("there")


def star_view(fact: DataFrame, dim_date: DataFrame, dim_company: DataFrame,
              dim_sector: DataFrame) -> DataFrame:
    """Each fact with its date attributes, company name and the sector of that company's sector key.

    Each dimension is read directly, so its file size bounds its estimate and the
    planner can broadcast it instead of shuffling the fact.
    """
    company = dim_company.select("company_sk", "company_name", "sector_sk")
    sector = dim_sector.select("sector_sk", "sector_name")
    dates = dim_date.select("date_sk", "trade_date", F.col("trade_year").alias("d_year"),
                            "trade_quarter", "trade_month", "day_of_week", "is_weekend")
    joined = fact.join(dates, "date_sk").join(company, "company_sk").join(sector, "sector_sk", "left")
    return joined.select(
        "trade_date", F.col("d_year").alias("trade_year"), "trade_quarter", "trade_month",
        "day_of_week", "is_weekend", "company_name", "sector_name", *schemas.MEASURES_STAGED,
    )


def star_rows(view: DataFrame) -> DataFrame:
    """The rows reports read: star facts with a non-null close."""
    return view.where(F.col("close_price").isNotNull())

