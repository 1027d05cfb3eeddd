"""Row-level and aggregate error metrics for the forecast ``yhat`` against ``actual``.

There are three distinct percentage error metrics: ``ape`` is a single forecast's absolute error
as a fraction of the actual, ``mape_pct`` is the mean ``ape`` in percent, and ``nmae_pct`` is the
MAE as a percentage of the mean actual. A metric is null where it would divide by zero.
"""

from __future__ import annotations

from pyspark.sql import Column

from hourahead.functions.values import named_exprs
from hourahead.settings import EXPECTED_RANGE_FRACTION, NEAR_ZERO

_ERROR = "(actual - yhat)"
_APE = f"if(abs(actual) > {NEAR_ZERO}D, abs{_ERROR} / abs(actual), null)"
_MAE = f"avg(abs{_ERROR})"
_MSE = f"avg({_ERROR} * {_ERROR})"

_ROW_METRICS = {
    "signed_error": _ERROR,
    "abs_error": f"abs{_ERROR}",
    "ape": _APE,
    "accuracy_pct": f"100 - try_divide(100 * abs{_ERROR}, actual)",
}
_AGGREGATE_METRICS = {
    "n": f"count{_ERROR}",
    "mae": _MAE,
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mean_actual": "avg(actual)",
    "mape_pct": f"100 * avg({_APE})",
    "nmae_pct": f"try_divide(100 * {_MAE}, avg(actual))",
    "r2": f"if(min(actual) < max(actual), 1 - try_divide({_MSE}, var_pop(actual)), null)",
}


def row_error_metrics(*names: str) -> list[Column]:
    """Return the requested metrics: signed_error, abs_error, ape or accuracy_pct (not clipped)."""
    return named_exprs(**{name: _ROW_METRICS[name] for name in names})


def aggregate_error_metrics(*names: str) -> list[Column]:
    """Return the requested aggregates: n, mae, mse, rmse, mean_actual, mape_pct, nmae_pct or r2."""
    return named_exprs(**{name: _AGGREGATE_METRICS[name] for name in names})


def expected_range(fraction: float = EXPECTED_RANGE_FRACTION) -> list[Column]:
    """Return bounds a fixed fraction below and above the forecast; not a confidence interval."""
    return named_exprs(
        lower_bound=f"yhat - yhat * {fraction}D",
        upper_bound=f"yhat + yhat * {fraction}D",
    )
