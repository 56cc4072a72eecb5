"""Quality rules for landed bars; validation flags rows and never changes or rejects them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.functions.dates import parse_trade_date

# Rule names in the order they are listed in a row's reasons.
RULES = [
    "bad_date",
    "weekend_date",
    "unrequested_ticker",
    "missing_value",
    "high_below_low",
    "nonpositive_price",
    "outside_range",
    "negative_volume",
]


def _lt(a: Column, b: Column) -> Column:
    """a < b that is false when a term is null or NaN."""
    return F.coalesce((a < b) & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def rule_columns(requested_flag: Column) -> dict:
    """Each rule as a boolean column over landed columns; null or NaN comparisons do not fail."""
    d = parse_trade_date("bar_date")
    o, h, lo, c, a, v = (F.col(x) for x in ["open", "high", "low", "close", "adj_close", "volume"])
    missing = F.lit(False)
    for x in (o, h, lo, c, a, v):
        missing = missing | x.isNull() | F.isnan(x)
    nonpos = F.lit(False)
    for x in (o, h, lo, c, a):
        nonpos = nonpos | _lt(x, F.lit(0.0)) | F.coalesce(x == 0, F.lit(False))
    return {
        "bad_date": d.isNull(),
        "weekend_date": F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)),
        "unrequested_ticker": ~requested_flag,
        "missing_value": missing,
        "high_below_low": _lt(h, lo),
        "nonpositive_price": nonpos,
        "outside_range": _lt(h, o) | _lt(o, lo) | _lt(h, c) | _lt(c, lo),
        "negative_volume": _lt(v, F.lit(0.0)),
    }


def with_reasons(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed rows with ``reasons``: the names of the rules each breaks, in rule order."""
    requested = universe.select("ticker").distinct().withColumn("_requested", F.lit(True))
    flagged = bars.join(requested, "ticker", "left")
    rules = rule_columns(F.coalesce(F.col("_requested"), F.lit(False)))
    reasons = F.filter(
        F.array(*[F.when(rules[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    return flagged.select(*bars.columns, reasons.alias("reasons"))


def validate_bars(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed rows breaking at least one rule, as often as they landed, with their reasons."""
    return with_reasons(bars, universe).where(F.size("reasons") > 0)


def rule_counts(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Per batch and rule with failures: failing rows next to the batch's landed rows.

    One pass: each row contributes one count per rule it breaks; batch sizes
    come from the same aggregation, so hot tickers are combined map-side.
    """
    flagged = with_reasons(bars, universe)
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in RULES],
    )
    stacked = per_batch.select(
        "batch_id", "batch_rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failing_rows")) for r in RULES])).alias("x"),
    )
    return stacked.select(
        "batch_id", "x.rule", F.col("x.failing_rows").cast("long").alias("failing_rows"),
        F.col("batch_rows").cast("long").alias("batch_rows"),
    ).where(F.col("failing_rows") > 0)
