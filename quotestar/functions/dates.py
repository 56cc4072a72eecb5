"""Date expressions: lenient parsing of landed date text and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed date is usable when it starts with yyyy-MM-dd and that is the whole
# text or is followed by a space or a T (a time and offset that are ignored).
_LEADING_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trade_date(text) -> Column:
    """The written calendar date at the start of ``text``, or null.

    The time and offset after the date are dropped without moving the date, so
    ``2009-06-11T00:00:00-05:00`` stays 2009-06-11.  Impossible dates such as
    ``2015-02-30``, other layouts (``MM/dd/yyyy``), empty text and null give null
    instead of failing the load.
    """
    t = _col(text)
    return F.when(
        t.rlike(_LEADING_ISO_DATE), F.substring(t, 1, 10).try_cast("date")
    )


def date_text_lower_bound(text, start) -> Column:
    """A string predicate implied by ``parse_trade_date(text) >= start``.

    Parseable text begins with its ISO date, so comparing the raw text with the
    bound's ISO form keeps every row in range; Parquet can push it to the scan.
    """
    return _col(text) >= F.lit(start.isoformat())


def date_text_upper_bound(text, end) -> Column:
    """A string predicate implied by ``parse_trade_date(text) < end``."""
    return _col(text) < F.lit(end.isoformat())


def day_of_week(d, numbering: str = "iso") -> Column:
    """Weekday number: ISO (Monday 1 .. Sunday 7) or ``sunday0`` (Sunday 0 .. Saturday 6)."""
    d = _col(d)
    if numbering == "iso":
        return (F.weekday(d) + 1).cast("int")
    if numbering == "sunday0":
        return (F.dayofweek(d) - 1).cast("int")
    raise ValueError(f"unknown weekday numbering: {numbering!r}")


def is_weekend(dow) -> Column:
    """The literal weekend test ``day_of_week IN (6, 7)``.

    Under ISO numbering that is Saturday and Sunday; under ``sunday0`` it marks
    Saturday only, which is the documented behaviour of that option.
    """
    return F.coalesce(_col(dow).isin(6, 7), F.lit(False))


def calendar_attributes(d, numbering: str = "iso") -> list:
    """The date dimension's attribute columns derived from date column ``d``."""
    d = _col(d)
    dow = day_of_week(d, numbering)
    return [
        F.year(d).cast("int").alias("trade_year"),
        F.quarter(d).cast("int").alias("trade_quarter"),
        F.month(d).cast("int").alias("trade_month"),
        F.dayofmonth(d).cast("int").alias("trade_day"),
        dow.alias("day_of_week"),
        is_weekend(dow).alias("is_weekend"),
    ]
