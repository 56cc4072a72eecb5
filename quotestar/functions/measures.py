"""Cleaning of landed measures: NaN becomes null, volume becomes a whole share count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotestar.schemas import MEASURES_STAGED


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(c) -> Column:
    """A price with NaN turned into null; every other value is kept as sent."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def clean_volume(c) -> Column:
    """Shares traded as BIGINT: null for null, NaN or a value that does not fit."""
    v = _col(c)
    return F.when(F.isnan(v), F.lit(None).cast("bigint")).otherwise(v.try_cast("bigint"))


def all_measures_null(prefix: str = "") -> Column:
    """True when the six staged measures are all null (padding or an empty bar)."""
    cond = F.lit(True)
    for m in MEASURES_STAGED:
        cond = cond & F.col(prefix + m).isNull()
    return cond


def safe_ratio(num, den) -> Column:
    """num / den, null when either is null or the divisor is 0."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def simple_return(price, prev_price) -> Column:
    """price / prev_price - 1, null when a term is null or prev_price is 0."""
    return safe_ratio(price, prev_price) - F.lit(1.0)
