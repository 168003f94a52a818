"""Display formats used by the dashboard and the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .params import col_of

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_wall_clock(ts) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def format_time(ts) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in UTC, fractions of a second dropped."""
    return F.date_format(utc_wall_clock(ts), TIME_FORMAT)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(ts))


def truncate_to_second(ts) -> Column:
    return F.date_trunc("second", col_of(ts))


def tenure_bucket_label(tenure, width: int = 10, upper: int = 60) -> Column:
    """'lo-hi' for the width-wide bucket holding tenure in [0, upper), else NULL."""
    t = col_of(tenure)
    lo = F.floor(t / F.lit(width)) * F.lit(width)
    return F.when(
        (t >= 0) & (t < upper),
        F.concat_ws("-", lo.cast("bigint").cast("string"), (lo + width).cast("bigint").cast("string")),
    )


def percent_text(rate) -> Column:
    """A rounded rate in shortest decimal form plus '%': 74.63%, 12.3%, 50%, 0%."""
    r = F.coalesce(col_of(rate).cast("double"), F.lit(0.0))
    fixed = F.format_string("%.2f", r)
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.concat(trimmed, F.lit("%"))


def dollar_text(amount) -> Column:
    """'$' and an amount with exactly two decimals; a missing amount shows '$0.00'."""
    return F.concat(F.lit("$"), F.format_string("%.2f", F.coalesce(col_of(amount).cast("double"), F.lit(0.0))))
