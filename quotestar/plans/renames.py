"""Making the history of renamed companies whole again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.sources.warehouse import Warehouse


def renamed_companies(names: DataFrame, dim_company: DataFrame) -> DataFrame:
    """``old_name, new_name, old_sk, new_sk`` of companies that the lookup renamed as a whole.

    All tickers whose first entry gives the old name have to end with the same new name, no ticker may still have the
    old one, and both names have to be in the dimension.
    """
    entries = names.groupBy("ticker").agg(F.min_by("company_name", "entry_pos").alias("old_name"),
                                          F.max_by("company_name", "entry_pos").alias("new_name"))
    pairs = entries.groupBy("old_name").agg(F.min("new_name").alias("new_name"), F.max("new_name").alias("also")) \
        .where("new_name = also and new_name != old_name").drop("also") \
        .join(entries.select(F.col("new_name").alias("old_name")).distinct(), "old_name", "left_anti")
    member = lambda side: dim_company.select(F.col("company_name").alias(f"{side}_name"), F.col("company_sk").alias(f"{side}_sk"))
    return pairs.join(member("old"), "old_name").join(member("new"), "new_name")


def relink_renamed_companies(wh: Warehouse, names: DataFrame) -> DataFrame:
    """Move the facts of renamed companies to their new member; per renaming, the facts moved and left.

    A fact stays where the new member has one of that date.  Of several old members with a date, the one with the lowest key
    moves.  Only years with moved facts are written anew, and a rerun moves nothing.  Staged rows keep the old name, so a later
    ``load_star``, which reads them again, would add their facts to the old member once more; the loads that read
    new staging only do not.
    """
    with wh.star_lock():
        pairs = renamed_companies(names, wh.read_star("dim_company")).checkpoint()
        facts = wh.read_stored_facts()
        old = facts.select("date_sk", F.col("company_sk").alias("old_sk"), "trade_year").join(pairs, "old_sk")
        taken = facts.select("date_sk", F.col("company_sk").alias("new_sk"))
        moving = old.groupBy("date_sk", "new_sk").agg(F.min("old_sk").alias("company_sk"), F.min("trade_year").alias("trade_year")) \
            .join(taken, ["date_sk", "new_sk"], "left_anti").checkpoint()
        moved = moving.groupBy(F.col("company_sk").alias("old_sk")).agg(F.count("*").alias("facts_moved"))
        counts = pairs.join(old.groupBy("old_sk").agg(F.count("*").alias("had")), "old_sk", "left").join(moved, "old_sk", "left") \
            .select("old_name", "new_name", F.coalesce("facts_moved", F.lit(0)).alias("facts_moved"),
                    (F.coalesce("had", F.lit(0)) - F.coalesce("facts_moved", F.lit(0))).alias("facts_left")).checkpoint()
        years = [r[0] for r in moving.select("trade_year").distinct().collect()]
        if years:
            relinked = facts.where(F.col("trade_year").isin(years)).join(moving.drop("trade_year"), ["date_sk", "company_sk"], "left")
            wh.replace_partitions({"fact_prices": (relinked.select(
                *[F.coalesce("new_sk", c).alias(c) if c == "company_sk" else F.col(c) for c in facts.columns]), "trade_year")})
    return counts
