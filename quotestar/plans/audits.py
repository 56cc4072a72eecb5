"""Audits of landed data, staging and the star: quality, coverage, lateness, restatements and lookups.

Grouping by ticker goes through aggregations, which combine rows map-side
before the shuffle, rather than windows, so a hot ticker holding a large share
of the landed rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestar import schemas
from quotestar.functions.dates import parse_trade_date
from quotestar.functions.joins import join_small
from quotestar.functions.measures import all_measures_null
from quotestar.operators import merge, quality
from quotestar.operators.transform import requested_tickers, resolve_lookups
from quotestar.sources.warehouse import Warehouse


def coerce_trade_date(bars: DataFrame) -> DataFrame:
    """Every distinct landed date text (null as one) with the trade date it parses to and its row count."""
    return bars.groupBy("bar_date").agg(F.count(F.lit(1)).alias("rows")).select(
        "bar_date", parse_trade_date("bar_date").alias("trade_date"), "rows"
    )


def present_tickers(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Per requested ticker: whether the provider delivered it (exact text) and how many rows landed."""
    wanted = requested_tickers(universe)
    landed = join_small(bars.select("ticker"), wanted, "ticker", "left_semi").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = join_small(wanted, landed, "ticker", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("ticker", (n > 0).alias("delivered"), n.alias("landed_rows"))


def landed_duplicates(bars: DataFrame) -> DataFrame:
    """Landed rows delivered two or more times with identical content, and how many copies arrived.

    Grouping compares null with null and NaN with NaN as equal.
    """
    return bars.groupBy(*schemas.LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") > 1
    )


def frequent_landed_tickers(bars: DataFrame, share: float = 0.05) -> DataFrame:
    """Tickers holding at least ``share`` of their batch's landed rows, with the batch's size.

    Counts are exact: a (batch, ticker) count is aggregated map-side, so even a
    ticker holding a third of a batch costs one row per task in the shuffle.
    """
    per_ticker = bars.groupBy("batch_id", "ticker").agg(F.count(F.lit(1)).alias("rows_estimate"))
    per_batch = bars.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    joined = per_ticker.join(per_batch, "batch_id")
    return joined.where(F.col("rows_estimate") >= F.lit(share) * F.col("batch_rows")).select(
        "batch_id", "ticker", F.col("rows_estimate").cast("long"), F.col("batch_rows").cast("long")
    )


def validate_bars(wh: Warehouse, bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Write failing landed rows with their reasons to the quarantine table and return them.

    Each batch's rows replace that batch's quarantine partition, so validating
    a batch again never doubles it.
    """
    failing = quality.validate_bars(bars, universe)
    wh.write_table("quarantine", failing, mode="overwrite", partition_by=["batch_id"], dynamic=True)
    q = wh.read_table("quarantine", QUARANTINE)
    return q.select(*schemas.LANDED_COLUMNS, "reasons")


QUARANTINE = T.StructType(schemas.LANDED_BARS.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])


def bar_quality_summary(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per landed batch and rule with failures: failing rows next to the batch's size."""
    return quality.rule_counts(bars, universe)


def star_integrity_check(dim_sector: DataFrame, dim_company: DataFrame, dim_date: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """Violation counts of the star's key rules; every count is 0 on a correct star."""
    spark = fact.sparkSession

    def beyond_first(df, keys):
        return df.agg((F.count(F.lit(1)) - F.count_distinct(*keys)).alias("v"))

    def not_dense(df, key):
        n = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        in_set = F.when((F.col(key) >= 1) & (F.col(key) <= F.lit(n)), F.col(key))
        return df.agg((F.lit(n) - F.count_distinct(in_set)).alias("v"))

    def unresolved(df, dim, key):
        return df.join(dim.select(key).distinct(), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))

    checks = [
        ("sector_name_unique", beyond_first(dim_sector, ["sector_name"])),
        ("company_name_unique", beyond_first(dim_company, ["company_name"])),
        ("trade_date_unique", beyond_first(dim_date, ["trade_date"])),
        ("sector_sk_dense", not_dense(dim_sector, "sector_sk")),
        ("company_sk_dense", not_dense(dim_company, "company_sk")),
        ("date_sk_dense", not_dense(dim_date, "date_sk")),
        ("fact_key_unique", beyond_first(fact, ["date_sk", "company_sk"])),
        ("fact_date_resolves", unresolved(fact, dim_date, "date_sk")),
        ("fact_company_resolves", unresolved(fact, dim_company, "company_sk")),
        ("company_sector_resolves", unresolved(dim_company, dim_sector, "sector_sk")),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out if out is not None else spark.createDataFrame([], "check_name string, violations bigint")


def fact_closes(fact: DataFrame, dim_date: DataFrame, dim_company: DataFrame) -> DataFrame:
    """(company_name, trade_date, close_price) of every fact."""
    return join_small(
        join_small(fact.select("date_sk", "company_sk", "close_price"),
                   dim_date.select("date_sk", "trade_date"), "date_sk"),
        dim_company.select("company_sk", "company_name"), "company_sk",
    ).select("company_name", "trade_date", F.col("close_price").alias("fact_close"))


def restatement_report(staging: DataFrame, fact: DataFrame, dim_date: DataFrame,
                       dim_company: DataFrame) -> DataFrame:
    """Bars staged in more than one version of the six measures, and the close the fact kept.

    Versions are found by two aggregations (per version, then per bar), so the
    many redeliveries of a hot ticker are combined before each shuffle.
    """
    rows = staging.where(F.col("company_name").isNotNull() & F.col("trade_date").isNotNull())
    per_version = rows.groupBy("company_name", "trade_date", *schemas.MEASURES_STAGED).agg(
        F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("b0"), F.max("batch_id").alias("b1")
    )
    per_bar = per_version.groupBy("company_name", "trade_date").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"),
        F.min("b0").alias("first_batch_id"), F.max("b1").alias("last_batch_id"),
    ).where(F.col("versions") > 1)
    closes = fact_closes(fact, dim_date, dim_company)
    return per_bar.join(closes, ["company_name", "trade_date"], "left").select(
        "company_name", "trade_date", F.col("versions").cast("long"), F.col("rows").cast("long"),
        "first_batch_id", "last_batch_id", "fact_close",
    )


def unmapped_tickers(staging: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Staged tickers lacking a name or a sector, their staged rows, and whether they reach the fact."""
    per = staging.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.max(F.col("company_name").isNotNull()).alias("has_name"),
        F.max(F.col("sector").isNotNull()).alias("has_sector"),
        F.min(F.col("company_name").isNotNull() & F.col("sector").isNotNull()).alias("complete"),
        F.max("company_name").alias("company_name"),
    ).where(~F.col("complete"))
    known = dim_company.select("company_name").distinct().withColumn("known", F.lit(True))
    joined = join_small(per, known, "company_name", "left")
    return joined.select(
        "ticker", "has_name", "has_sector", F.col("staged_rows").cast("long"),
        F.coalesce(F.col("known"), F.lit(False)).alias("reaches_fact"),
    )


def coverage_gaps(star: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per company: first and last star date, bars, and market days in between without a bar.

    A running count of market days per date turns "market days in a range"
    into two lookups, so no calendar is generated per company.
    """
    # Dates are calendar days, at most 366 a year, so one ordered window numbers them.
    market = dim_date.select("trade_date", (~F.col("is_weekend")).cast("int").alias("m")).distinct()
    upto = market.select(
        "trade_date", "m",
        F.sum("m").over(Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
    )
    spans = star.groupBy("company_name").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"), F.count_if(~F.col("is_weekend")).alias("market_bars"),
    )
    a = upto.select(F.col("trade_date").alias("first_date"), F.col("upto").alias("u0"), F.col("m").alias("m0"))
    b = upto.select(F.col("trade_date").alias("last_date"), F.col("upto").alias("u1"))
    joined = spans.join(a, "first_date").join(b, "last_date")
    market_days = F.col("u1") - F.col("u0") + F.col("m0")
    return joined.select(
        "company_name", "first_date", "last_date", F.col("bars").cast("long"),
        (market_days - F.col("market_bars")).cast("long").alias("missing_days"),
    )


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per batch, requested bars dated at or before the greatest date of all earlier batches.

    ``rows`` are transformed landed rows.  Batch marks are one row per batch
    (a daily landing), so the running mark over batches is a small window.
    """
    dated = rows.where(F.col("trade_date").isNotNull())
    marks = dated.groupBy("batch_id").agg(F.max("trade_date").alias("m"))
    prior = marks.select(
        "batch_id",
        F.max("m").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_mark"),
    )
    late = join_small(dated, prior, "batch_id").where(F.col("trade_date") <= F.col("prior_mark"))
    return late.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("ticker").alias("late_tickers"),
        F.min("trade_date").alias("earliest_date"), F.max("trade_date").alias("latest_date"),
    )


def sector_drift(staging: DataFrame, dim_company: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Companies whose staged bars carry a sector text other than the one their dimension row kept."""
    kept = join_small(dim_company, dim_sector, "sector_sk").select(
        "company_name", F.col("sector_name").alias("dim_sector_name")
    )
    staged = staging.where(F.col("sector").isNotNull() & F.col("company_name").isNotNull()).groupBy(
        "company_name", "sector"
    ).agg(F.count(F.lit(1)).alias("staged_rows"))
    joined = join_small(staged, kept, "company_name")
    return joined.where(F.col("sector") != F.col("dim_sector_name")).select(
        "company_name", "dim_sector_name", F.col("sector").alias("staged_sector"),
        F.col("staged_rows").cast("long"),
    )


def shared_company_names(names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Company names that two or more tickers resolve to, with those tickers in code-point order."""
    resolved = resolve_lookups(names, sectors).where(F.col("company_name").isNotNull())
    grouped = resolved.groupBy("company_name").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    return grouped.select("company_name", "tickers", F.size("tickers").cast("long").alias("n_tickers")).where(
        F.col("n_tickers") >= 2
    )


def lookup_conflicts(names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Tickers entered more than once in a lookup, whether the entries disagree, and the winning value."""
    def one(df, lookup, value):
        g = df.groupBy("ticker").agg(
            F.count(F.lit(1)).alias("entries"),
            (F.count_distinct(value) + F.max(F.col(value).isNull()).cast("long")).alias("distinct_values"),
            F.max_by(value, "entry_pos").alias("winning_value"),
        ).where(F.col("entries") >= 2)
        return g.select(F.lit(lookup).alias("lookup"), "ticker", F.col("entries").cast("long"),
                        F.col("distinct_values").cast("long"), "winning_value")
    return one(names, "names", "company_name").unionByName(one(sectors, "sectors", "sector"))


def listing_window(rows: DataFrame) -> DataFrame:
    """Per ticker: first and last day with a real close, padding bars before it, and days with a close.

    Two aggregations joined on ticker, rather than a window per ticker, so a
    hot ticker is combined map-side.
    """
    dated = rows.where(F.col("trade_date").isNotNull())
    closes = dated.where(F.col("close_price").isNotNull()).groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("landed_days"),
    )
    padding = join_small(dated.where(all_measures_null()), closes.select("ticker", "first_date"), "ticker") \
        .where(F.col("trade_date") < F.col("first_date")).groupBy("ticker").agg(F.count(F.lit(1)).alias("padding_rows"))
    joined = join_small(closes, padding, "ticker", "left")
    return joined.select(
        "ticker", "first_date", "last_date",
        F.coalesce("padding_rows", F.lit(0)).cast("long").alias("padding_rows"),
        F.col("landed_days").cast("long"),
    )


def load_row_counts(staging: DataFrame) -> DataFrame:
    """Per staging load: rows, rows without a date, the dates covered and distinct tickers."""
    return staging.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_staged"),
        F.count_if(F.col("trade_date").isNull()).alias("null_date_rows"),
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_distinct("ticker").alias("tickers"),
    )


def reconcile_staging_to_fact(staging: DataFrame, fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per year: staged rows, facts, staged rows without a known company, and candidate pairs."""
    known = dim_company.select("company_name").distinct().withColumn("known", F.lit(True))
    rows = join_small(staging.where(F.col("trade_date").isNotNull()), known, "company_name", "left").withColumn(
        "trade_year", F.year("trade_date").cast("int")
    )
    matched = F.coalesce(F.col("known"), F.lit(False))
    per_year = rows.groupBy("trade_year").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(~matched).alias("unmatched_rows"),
    )
    pairs = rows.where(matched).select("trade_year", "trade_date", "company_name").distinct() \
        .groupBy("trade_year").agg(F.count(F.lit(1)).alias("candidate_pairs"))
    facts = fact.groupBy("trade_year").agg(F.count(F.lit(1)).alias("fact_rows"))
    out = per_year.join(pairs, "trade_year", "left").join(facts, "trade_year", "left")
    return out.select(
        "trade_year", F.col("staged_rows").cast("long"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.col("unmatched_rows").cast("long"),
        F.coalesce("candidate_pairs", F.lit(0)).cast("long").alias("candidate_pairs"),
    )


def ticker_lag_report(landed: DataFrame, staging: DataFrame, before: dt.date) -> DataFrame:
    """Tickers whose staged history stops short of what has landed before ``before``.

    ``landed`` are transformed landed rows.  One global high-water mark never
    backfills a ticker whose history landed late, and this lists them.
    """
    have = landed.where(F.col("trade_date").isNotNull() & (F.col("trade_date") < F.lit(before))).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.max("trade_date").alias("last_landed_date")
    )
    got = staging.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.min("trade_date").alias("first_staged_date"), F.max("trade_date").alias("last_staged_date"),
    )
    joined = have.join(got, "ticker", "left")
    missing = F.col("landed_rows") - F.coalesce(F.col("staged_rows"), F.lit(0))
    return joined.select(
        "ticker", "last_landed_date", "first_staged_date", "last_staged_date",
        missing.cast("long").alias("missing_rows"),
    ).where(F.col("missing_rows") > 0)


# Reference SQL (DuckDB, over the landed tables as views) for some of the audits above.
PRESENT_TICKERS_SQL = """
WITH wanted AS (SELECT DISTINCT ticker FROM ticker_universe),
     landed AS (SELECT ticker, COUNT(*) AS n FROM price_bars GROUP BY ticker)
SELECT w.ticker, COALESCE(l.n, 0) > 0 AS delivered, COALESCE(l.n, 0) AS landed_rows
FROM wanted w LEFT JOIN landed l ON w.ticker = l.ticker
"""

LOOKUP_CONFLICTS_SQL = """
SELECT 'names' AS lookup, ticker, COUNT(*) AS entries,
       COUNT(DISTINCT company_name) + MAX(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       arg_max(company_name, entry_pos) AS winning_value
FROM ticker_names GROUP BY ticker HAVING COUNT(*) >= 2
UNION ALL
SELECT 'sectors' AS lookup, ticker, COUNT(*) AS entries,
       COUNT(DISTINCT sector) + MAX(CASE WHEN sector IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       arg_max(sector, entry_pos) AS winning_value
FROM ticker_sectors GROUP BY ticker HAVING COUNT(*) >= 2
"""

FREQUENT_LANDED_TICKERS_SQL = """
WITH t AS (SELECT batch_id, ticker, COUNT(*) AS rows_estimate FROM price_bars GROUP BY batch_id, ticker),
     b AS (SELECT batch_id, COUNT(*) AS batch_rows FROM price_bars GROUP BY batch_id)
SELECT t.batch_id, t.ticker, t.rows_estimate, b.batch_rows
FROM t JOIN b ON t.batch_id = b.batch_id
WHERE t.rows_estimate >= 0.05 * b.batch_rows
"""


def ticker_rename_history(names: DataFrame) -> DataFrame:
    """Per ticker, the company names its entries gave it in entry order, repeats in a row listed once."""
    entries = Window.partitionBy("ticker").orderBy("entry_pos")
    changes = names.withColumn("before", F.lag("company_name").over(entries)) \
        .where(~F.col("company_name").eqNullSafe(F.col("before")))
    listed = F.array_sort(F.collect_list(F.struct("entry_pos", "company_name")))
    return changes.groupBy("ticker").agg(listed.getField("company_name").alias("company_names")).select(
        "ticker", "company_names", (F.size("company_names") - 1).cast("long").alias("renames"),
        F.element_at("company_names", -1).alias("current_name"),
    )


def adjusted_close_drift(staging: DataFrame, fact: DataFrame, dim_date: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per fact, how far the latest delivered adjusted close of its ticker moved from the one it kept.

    Both sides are reduced to one row per bar before they are joined, so a
    ticker that is sent again and again costs no more there than any other.
    """
    sources = merge.first_written_bars(merge.resolve_fact_keys(staging, dim_date, dim_company))
    delivered = staging.where(F.col("adj_close").isNotNull() & F.col("trade_date").isNotNull())
    newest_first = F.struct(F.col("batch_id").isNull(), -F.col("batch_id"), *merge.measures_order())
    latest = delivered.groupBy("ticker", "trade_date").agg(
        F.min_by(F.struct("adj_close", "batch_id"), newest_first).alias("latest"))
    kept = (
        fact.select("date_sk", "company_sk", F.col("adj_close").alias("kept_adj_close"))
        .join(sources.select("date_sk", "company_sk", "ticker"), ["date_sk", "company_sk"], "left")
        .join(dim_date.select("date_sk", "trade_date"), "date_sk")
        .join(dim_company.select("company_sk", "company_name"), "company_sk")
    )
    moved = F.try_divide(F.col("latest.adj_close"), F.col("kept_adj_close")) - 1
    return kept.join(latest, ["ticker", "trade_date"], "left").select(
        "company_name", "trade_date", "ticker", "kept_adj_close", F.col("latest.adj_close").alias("latest_adj_close"),
        F.col("latest.batch_id").alias("latest_batch_id"), moved.alias("drift"),
    )


def bar_version_history(transformed: DataFrame) -> DataFrame:
    """Every version of each bar with the batches between which it was current.

    Repeats within a batch are combined before the shuffle; the windows then hold
    one row per batch that delivered the bar.
    """
    bar = F.struct(*schemas.MEASURES_STAGED)
    sent = transformed.where(F.col("trade_date").isNotNull()).groupBy("ticker", "trade_date", "batch_id").agg(
        F.min_by(bar, F.struct(*merge.measures_order())).alias("bar"))
    in_order = Window.partitionBy("ticker", "trade_date").orderBy("batch_id")
    versions = sent.withColumn("before", F.lag("bar").over(in_order)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return versions.select(
        "ticker", "trade_date", F.row_number().over(in_order).cast("long").alias("version_no"), "bar.*",
        F.col("batch_id").alias("from_batch_id"), F.lead("batch_id").over(in_order).alias("until_batch_id"),
    )
