"""Report labels for missing values, unfiltered totals and threshold breaches."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
ALL = "All"
OK, WARN, ALERT = "OK", "WARN", "ALERT"


class Thresholds(NamedTuple):
    """Warning and alert thresholds for a metric."""

    warn: float | Column
    alert: float | Column


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_as_unknown(text: Column | str) -> Column:
    """Replace nulls with `unknown`."""
    return F.coalesce(text, F.lit(UNKNOWN))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of `substrings`."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def filter_choices(text: Column) -> Column:
    """Return the dashboard filter values that match a row: `All`, plus the row's value if it is not null."""
    return F.when(text != ALL, F.array(F.lit(ALL), text)).otherwise(F.array(F.lit(ALL)))


def classify_severity(
    value: Column, thresholds: Thresholds, *, inclusive: bool
) -> Column:
    """Classify a value as OK, WARN or ALERT. If `inclusive`, a value equal to a threshold breaches it. Null is OK."""

    def breaches(threshold: float | Column) -> Column:
        return value >= threshold if inclusive else value > threshold

    return (
        F.when(breaches(thresholds.alert), ALERT)
        .when(breaches(thresholds.warn), WARN)
        .otherwise(OK)
    )
