"""Regression metrics for evaluating predictions against actual sale prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuewatch.functions.homes import TARGET

_ERROR = f"({TARGET} - prediction_yen)"
_METRICS = {
    "n": "count(*)",
    "mae": f"avg(abs({_ERROR}))",
    "rmse": f"sqrt(avg({_ERROR} * {_ERROR}))",
    "mape": f"100 * avg(abs({_ERROR}) / greatest({TARGET}, 1))",
    "r2": f"CASE WHEN min({TARGET}) < max({TARGET}) THEN 1 - avg({_ERROR} * {_ERROR}) / var_pop({TARGET}) END",
}


def regression_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions over scored rows for any of n, mae, rmse, mape (in percent) and r2."""
    return [F.expr(f"{_METRICS[name]} AS {name}") for name in names]
