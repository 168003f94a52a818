"""Column builders that read the dashboard's raw text parameters.

Requests carry their filters as text.  Every parameter can be a Python value
(one cohort) or a ``Column`` (one value per logged request), so single reports
and request-log jobs share one definition of each filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report clock used when a job is not given one.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

# Age bands the dashboard offers, with their inclusive bounds.
AGE_BANDS = {"18-30": (18, 30), "31-50": (31, 50), "51+": (51, None)}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def as_col(value) -> Column:
    """A literal for a Python value, or the value itself when it is a Column."""
    if isinstance(value, Column):
        return value
    return F.lit(value)


def col_of(value) -> Column:
    """A column by name, or the value itself when it is already a Column."""
    if isinstance(value, Column):
        return value
    return F.col(value)


def as_of_col(as_of=None) -> Column:
    """The report clock as a timestamp column (UTC when given as naive)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime) and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_col(as_of).cast("timestamp")


def int_param(text) -> Column:
    """The integer a text parameter spells after trimming spaces, else NULL.

    An integer beyond 64 bits counts as the largest or smallest one within.
    """
    t = F.trim(as_col(text).cast("string"))
    beyond = F.when(t.startswith("-"), F.lit(-2 ** 63 + 1)).otherwise(F.lit(2 ** 63 - 1))
    return F.when(t.rlike(_INTEGER_TEXT), F.coalesce(t.try_cast("bigint"), beyond))


def timeframe_days(text, default: int = 30) -> Column:
    """Days of a timeframe parameter; text that is not an integer means the default."""
    return F.coalesce(int_param(text), F.lit(default).cast("bigint"))


def age_band(age) -> Column:
    """The dashboard's age band of an age column: '18-30', '31-50', '51+', else NULL."""
    a = col_of(age)
    return (
        F.when(a.between(18, 30), F.lit("18-30"))
        .when(a.between(31, 50), F.lit("31-50"))
        .when(a >= 51, F.lit("51+"))
    )


def band_param(text) -> Column:
    """A band parameter when it names one of the bands exactly, else NULL (no filter)."""
    t = as_col(text).cast("string")
    return F.when(t.isin(*AGE_BANDS), t)


def text_param(text) -> Column:
    """A text parameter, with empty text read as absent (NULL)."""
    t = as_col(text).cast("string")
    return F.when(t != F.lit(""), t)
