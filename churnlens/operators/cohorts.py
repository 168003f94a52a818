"""Cohort filters of the dashboard and the paged table.

Each filter is a predicate ``Column`` over bare columns of the prediction
table, so Catalyst pushes the time, age and decision bounds into the Parquet
scan.  Parameters are raw request text; a parameter that is absent or
unreadable means "no filter", as the dashboard treats it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.params import (
    AGE_BANDS,
    as_of_col,
    band_param,
    int_param,
    text_param,
    timeframe_days,
)


def timeframe_predicate(timeframe: Any = "30", as_of: Any = None,
                        time_col: str = "prediction_time") -> Column:
    """prediction_time >= as_of - days x 24 h, with no upper bound.

    The text is read as an integer after trimming spaces; anything else
    means 30 days.  A negative number puts the cutoff in the future.
    """
    return F.col(time_col) >= timeframe_cutoff(timeframe, as_of)


# Day counts beyond this reach outside any stored time either way; clamping
# keeps the microsecond arithmetic clear of overflow.
_MAX_DAYS = 10_000_000


def timeframe_cutoff(timeframe: Any = "30", as_of: Any = None) -> Column:
    """The earliest prediction time a timeframe keeps: as_of - days x 24 h."""
    days = F.least(F.greatest(timeframe_days(timeframe), F.lit(-_MAX_DAYS)), F.lit(_MAX_DAYS))
    clock = as_of if isinstance(as_of, Column) else as_of_col(as_of)
    return F.timestamp_micros(F.unix_micros(clock) - days * F.lit(86_400_000_000))


def subscription_predicate(value: Any, col: str = "subscription_type") -> Column:
    """Case-insensitive equality; empty or NULL means no filter."""
    v = text_param(value)
    return v.isNull() | (F.lower(F.col(col)) == F.lower(v))


def age_band_predicate(band: Any, col: str = "age") -> Column:
    """18-30 and 31-50 include both ends, 51+ is age >= 51; other text, no filter."""
    b = band_param(band)
    age = F.col(col)
    cond = b.isNull()
    for name, (lo, hi) in AGE_BANDS.items():
        inside = (age >= lo) if hi is None else age.between(lo, hi)
        cond = cond | ((b == F.lit(name)) & inside)
    return cond


def prediction_predicate(value: Any, col: str = "churn_prediction") -> Column:
    """Equality with an integer parameter; empty or non-integer text means no filter."""
    v = int_param(value)
    return v.isNull() | (F.col(col).cast("bigint") == v)


def search_predicate(text: Any, id_col: str = "customer_id",
                     sub_col: str = "subscription_type") -> Column:
    """Literal, case-insensitive substring of the id or the subscription type.

    ``%`` and ``_`` are ordinary characters: this is ``contains``, not LIKE.
    """
    t = text_param(text)
    needle = F.lower(t)
    hit = F.coalesce(F.lower(F.col(id_col)).contains(needle), F.lit(False)) | F.coalesce(
        F.lower(F.col(sub_col)).contains(needle), F.lit(False)
    )
    return t.isNull() | hit


@dataclass(frozen=True)
class Cohort:
    """The dashboard's optional filters, ANDed.

    Reports pass a timeframe and no search; the paged table passes a search
    and no timeframe.  ``None`` leaves a filter out.
    """

    timeframe: Any = None
    subscription_type: Any = None
    age_range: Any = None
    churn_prediction: Any = None
    search: Any = None
    as_of: Any = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.timeframe is not None:
            cond = cond & timeframe_predicate(self.timeframe, self.as_of)
        if self.subscription_type is not None:
            cond = cond & subscription_predicate(self.subscription_type)
        if self.age_range is not None:
            cond = cond & age_band_predicate(self.age_range)
        if self.churn_prediction is not None:
            cond = cond & prediction_predicate(self.churn_prediction)
        if self.search is not None:
            cond = cond & search_predicate(self.search)
        return cond

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.predicate())


def report_cohort(timeframe: Any = "30", **filters) -> Cohort:
    """A report's cohort: a timeframe (30 days by default) and no search."""
    return Cohort(timeframe=timeframe, **filters)


def filter_timeframe(df: DataFrame, timeframe: Any = "30", as_of: Any = None) -> DataFrame:
    return df.filter(timeframe_predicate(timeframe, as_of))


def filter_subscription(df: DataFrame, value: Any = None) -> DataFrame:
    return df.filter(subscription_predicate(value))


def filter_age_band(df: DataFrame, band: Any = None) -> DataFrame:
    return df.filter(age_band_predicate(band))


def filter_prediction(df: DataFrame, value: Any = None) -> DataFrame:
    return df.filter(prediction_predicate(value))


def search(df: DataFrame, text: Any = None) -> DataFrame:
    return df.filter(search_predicate(text))


def labelled(df: DataFrame, label: str = "churn") -> DataFrame:
    """Rows that carry a label."""
    return df.filter(F.col(label).isNotNull())
