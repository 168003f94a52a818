"""Risk scores and bands shown next to predictions and cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .params import as_col, col_of


#: ``floor`` returns 64-bit integers, and a double beyond this is a whole number.
LARGEST_ROUNDED = 9e16


def round2(x) -> Column:
    """Round to 2 places with halves up: floor(x * 100 + 0.5) / 100.

    Larger numbers than ``floor`` can return have no such places and stay, as does NaN.
    """
    value = col_of(x)
    return F.when(F.abs(value) < LARGEST_ROUNDED, F.floor(value * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)).otherwise(
        value.cast("double"))


# Money is summed as exact decimals so the mean, and its rounding, do not
# depend on the order in which partial sums are combined.
MONEY = "decimal(38,12)"
#: A sum of 10^12 amounts below this one fits MONEY.
LARGEST_EXACT = 1e14


def exact_sum(col) -> Column:
    """The exact sum of all amounts below ``LARGEST_EXACT``."""
    c = col_of(col)
    return F.coalesce(F.sum(F.when(F.abs(c) < LARGEST_EXACT, c.cast(MONEY))), F.lit(0).cast(MONEY)).cast(MONEY)


def rest_sum(col) -> Column:
    """The sum of the amounts that ``exact_sum`` leaves out, NaN among them, in double precision."""
    c = col_of(col)
    return F.coalesce(F.sum(F.when(F.abs(c) >= LARGEST_EXACT, c)), F.lit(0.0))


def exact_mean(col) -> Column:
    """Mean of a money column from an exact decimal sum.

    Where a value, or the sum, does not fit the decimal type, it is the plain ``avg``.
    """
    c = col_of(col)
    fits = F.count(c) == F.count(c.try_cast(MONEY))
    exact = F.try_divide(F.try_sum(c.try_cast(MONEY)).cast("double"), F.count(c).cast("double"))
    return F.coalesce(F.when(fits, exact), F.avg(c))


def risk_score(prediction="churn_prediction", tenure="tenure", spend="total_spend",
               support_calls="support_calls", payment_delay="payment_delay",
               probability=None) -> Column:
    """Risk of one customer in [0, 1].

    A predicted churner scores 0.7 plus up to 0.3 from short tenure, high
    spend, support calls and payment delay, with missing inputs as 0.  A
    retained customer scores 0.3 x the churn probability when one is given,
    else 0.  Inputs are coalesced first because ``least`` skips NULLs.
    """
    def num(c):
        return F.coalesce(F.col(c).cast("double") if isinstance(c, str) else c.cast("double"), F.lit(0.0))

    t, s, calls, delay = num(tenure), num(spend), num(support_calls), num(payment_delay)
    churner = (
        F.lit(0.7)
        + F.lit(0.1) * F.greatest(F.lit(0.0), F.lit(1.0) - t / F.lit(36.0))
        + F.lit(0.1) * F.least(F.lit(1.0), s / F.lit(1000.0))
        + F.lit(0.05) * F.least(F.lit(1.0), calls / F.lit(5.0))
        + F.lit(0.05) * F.least(F.lit(1.0), delay / F.lit(30.0))
    )
    retained = F.lit(0.0) if probability is None else F.lit(0.3) * F.coalesce(
        as_col(probability).cast("double"), F.lit(0.0))
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(pred == 1, churner).otherwise(retained)


def risk_badge(score) -> Column:
    """'High Risk' above 0.7, 'Medium Risk' above 0.3, else 'Low Risk'."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s > 0.7, F.lit("High Risk"))
        .when(s > 0.3, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def risk_band(rate) -> Column:
    """Band of a rounded churn rate: 'high' above 20, 'medium' above 10, else 'low'."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(r > 20, F.lit("high")).when(r > 10, F.lit("medium")).otherwise(F.lit("low"))


def gauge(rate) -> Column:
    """A rate clamped to 0-100 for a gauge."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.least(F.greatest(r, F.lit(0.0)), F.lit(100.0))
