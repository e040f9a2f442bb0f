"""Column expressions over the money ledger (``actions``) and the change log.

A *booking* is a row with ``type = 'action'`` and a *payout* one with
``type = 'referral'``; both carry ``action_type = 'booking'``.  States and
types are compared as exact strings.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campaigns of the core programme; reports that split segments use these.
CORE_CAMPAIGNS = (100, 101)
# The campaign most reports leave out.
EXCLUDED_CAMPAIGNS = (0,)
# First day the reports look at.
DEFAULT_SINCE = "2014-01-01"
# Last day of the reporting period.
DEFAULT_END = "2020-11-30"

USD_TYPE = "decimal(38,10)"
_CENT = Decimal("0.01")


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(value: str | dt.date) -> Column:
    """Midnight of a day as a ``timestamp_ntz`` literal.

    Comparing the raw timestamp with it (rather than ``to_date(ts)`` or a
    month truncation) keeps the predicate pushable to the Parquet scan.  The
    literal is a date, so no time zone of the machine or the session shifts it.
    """
    return F.lit(as_date(value)).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def month_start(col: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def is_booking() -> Column:
    return (F.col("type") == "action") & (F.col("action_type") == "booking")


def is_paid_booking() -> Column:
    return is_booking() & (F.col("action_state") == "paid")


def is_payout() -> Column:
    return (F.col("type") == "referral") & (F.col("action_type") == "booking")


def is_paid_payout() -> Column:
    return is_payout() & (F.col("action_state") == "paid")


def booked_from(since: str | dt.date | None, col: str = "booked_at") -> Column:
    """``col >= since`` on the raw timestamp; always true when since is None."""
    if since is None:
        return F.lit(True)
    return F.col(col) >= ts_lit(since)


def booked_in_months(start: str | dt.date | None, end_month: str | dt.date | None,
                     col: str = "booked_at") -> Column:
    """Rows booked from ``start`` through the end of the month of ``end_month``."""
    cond = booked_from(start, col)
    if end_month is not None:
        last = as_date(end_month).replace(day=1)
        nxt = (last.replace(year=last.year + 1, month=1) if last.month == 12
               else last.replace(month=last.month + 1))
        cond = cond & (F.col(col) < ts_lit(nxt))
    return cond


def usd(amount: str | Column, rate: str | Column = "rate_usd") -> Column:
    """Minor units to USD at the row's own rate, exactly, as decimal(38,10).

    A NULL amount counts as 0; a NULL rate gives NULL, which sums skip.  The
    amount is widened to decimal(20,0) and the cent factor is a decimal, so
    the product is decimal(38,10) and sums of it stay exact.
    """
    amount_col = F.col(amount) if isinstance(amount, str) else amount
    rate_col = F.col(rate) if isinstance(rate, str) else rate
    return (F.coalesce(amount_col, F.lit(0)).cast("decimal(20,0)") * rate_col
            * F.lit(_CENT)).cast(USD_TYPE)


def usd_margin(revenue: str = "action_profit", cost: str = "affiliate_commission",
               rate: str = "rate_usd") -> Column:
    """Revenue less commission in USD, per row, so that sums keep scale 10."""
    diff = (F.coalesce(F.col(revenue), F.lit(0)).cast("decimal(20,0)")
            - F.coalesce(F.col(cost), F.lit(0)).cast("decimal(20,0)")
            ).cast("decimal(20,0)")
    return (diff * F.col(rate) * F.lit(_CENT)).cast(USD_TYPE)


def zero_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def usd_zero() -> Column:
    return F.lit(Decimal(0)).cast(USD_TYPE)


def usd_minus(left: str | Column, right: str | Column) -> Column:
    """Difference of two USD amounts, kept at decimal(38,10).

    Subtracting two decimal(38,10) values would give decimal(38,9); narrowing
    the operands by one integer digit first keeps all ten decimals.
    """
    lc = F.col(left) if isinstance(left, str) else left
    rc = F.col(right) if isinstance(right, str) else right
    return (lc.cast("decimal(37,10)") - rc.cast("decimal(37,10)")).cast(USD_TYPE)
