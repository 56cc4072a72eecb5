"""quotestar: a Spark warehouse for daily equity price bars.

Landed open/high/low/close/volume bars are cleaned, reshaped from wide to
long form, enriched with company name and sector, appended to a staging
table as numbered loads, and carried into a star schema (sector, company
and date dimensions plus a deduplicated price fact) by insert-only merges
with stable surrogate keys.  Reports, indicators and audits read the star.
"""

__version__ = "0.1.0"
