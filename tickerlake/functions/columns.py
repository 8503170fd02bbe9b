"""Scalar column expressions: price cleaning, labels, period ends and safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Rule for the periods-per-year factor: return dates / panel dates above 0.9 is daily
# data (252 sessions a year), above 0.15 weekly (52), anything less monthly (12).
FACTOR_RULE = ((0.9, 252), (0.15, 52))
FACTOR_FALLBACK = 12

# Trading sessions per year used by rolling volatility and the dashboard, whatever the period.
SESSIONS_PER_YEAR = 252


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_price(c: str | Column) -> Column:
    """A price as the analytics use it: NaN becomes null, and so does a value <= 0."""
    c = col(c)
    return F.when(F.isnan(c) | (c <= 0), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_label(c: str | Column) -> Column:
    """Trim a free-text label and capitalise each word; empty becomes null.

    'health care ' and 'HEALTH CARE' both become 'Health Care', so case and outer
    spaces never split a group.
    """
    trimmed = trim_space(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(F.initcap(trimmed))


def normalize_ticker(c: str | Column) -> Column:
    """A ticker as a user typed it, trimmed and upper-cased; null when blank."""
    trimmed = trim_space(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(F.upper(trimmed))


def label_matches(c: str | Column, wanted: str) -> Column:
    """Label equality ignoring case and outer white space."""
    return F.lower(trim_space(c)) == wanted.strip().lower()


def week_end(c: str | Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week containing the date."""
    return F.next_day(F.date_sub(col(c), 1), "Sun")


def month_end(c: str | Column) -> Column:
    return F.last_day(col(c))


def period_end(c: str | Column, period: str) -> Column:
    if period == "weekly":
        return week_end(c)
    if period == "monthly":
        return month_end(c)
    raise ValueError(f"unknown period {period!r}; expected 'weekly' or 'monthly'")


def ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null (no ANSI error, never infinity)."""
    return F.try_divide(a, b)


def simple_return(price: Column, previous: Column) -> Column:
    return F.try_divide(price, previous) - F.lit(1.0)


def factor_from_ratio(r: Column) -> Column:
    """Periods-per-year factor inferred from return dates / panel dates."""
    (hi, hi_factor), (mid, mid_factor) = FACTOR_RULE
    return (F.when(r > hi, F.lit(hi_factor))
            .when(r > mid, F.lit(mid_factor))
            .otherwise(F.lit(FACTOR_FALLBACK))).cast("int")


def sharpe(mean: Column, vol: Column) -> Column:
    """Mean over volatility with a zero risk-free rate; null for a zero or null volatility."""
    return F.when(vol != 0, mean / vol)


def linspace_point(lo: Column, hi: Column, i: Column, points: int) -> Column:
    """Point i of ``points`` evenly spaced values from lo to hi inclusive (last is hi exactly)."""
    step = (hi - lo) / F.lit(float(points - 1))
    return F.when(i == points - 1, hi).otherwise(lo + i.cast("double") * step)
