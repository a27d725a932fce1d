"""Price bands.

Two schemes exist.  The named tiers are used by the initial reports; the numeric
ranges are used by the refreshed reports, and their last range also takes unknown
prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinlake.functions.keys import as_col

# Named tiers: (exclusive upper bound, label); prices at or above the last bound are Luxury.
TIER_EDGES = [(15, "Budget (<15)"), (30, "Mid (15-30)"), (75, "Premium (30-75)")]
TIER_TOP = "Luxury (>75)"
TIER_UNKNOWN = "Unknown"

# Numeric ranges: (inclusive upper bound, label); anything else, null included, is 50+.
RANGE_EDGES = [(10, "0-10"), (20, "11-20"), (50, "21-50")]
RANGE_TOP = "50+"


def price_tier(price: str | Column) -> Column:
    """Named tier of a price; null price is 'Unknown' and exactly 75 is Luxury."""
    p = as_col(price)
    expr = F.when(p.isNull(), F.lit(TIER_UNKNOWN))
    for edge, label in TIER_EDGES:
        expr = expr.when(p < edge, F.lit(label))
    return expr.otherwise(F.lit(TIER_TOP))


def price_range(price: str | Column) -> Column:
    """Numeric range of a price, right-closed; null price falls in '50+'."""
    p = as_col(price)
    expr = None
    for edge, label in RANGE_EDGES:
        expr = F.when(p <= edge, F.lit(label)) if expr is None else expr.when(p <= edge, F.lit(label))
    return expr.otherwise(F.lit(RANGE_TOP))


def price_band(price: str | Column, bands: str = "tiers") -> Column:
    if bands == "tiers":
        return price_tier(price)
    if bands == "ranges":
        return price_range(price)
    raise ValueError(f"unknown band scheme {bands!r}; use 'tiers' or 'ranges'")


TIER_SQL = """CASE WHEN {p} IS NULL THEN 'Unknown' WHEN {p} < 15 THEN 'Budget (<15)'
  WHEN {p} < 30 THEN 'Mid (15-30)' WHEN {p} < 75 THEN 'Premium (30-75)' ELSE 'Luxury (>75)' END"""
RANGE_SQL = """CASE WHEN {p} <= 10 THEN '0-10' WHEN {p} <= 20 THEN '11-20'
  WHEN {p} <= 50 THEN '21-50' ELSE '50+' END"""
