"""Min-max scaling using each row's ``data_min`` and ``data_max`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourahead.settings import WINDOW_SIZE

# Use a range of 1 for a constant series, so that it scales to 0.
_RANGE = "if(data_max = data_min, 1D, data_max - data_min)"


def data_range() -> Column:
    return F.expr(f"{_RANGE} as data_range")


def scale(value: str) -> Column:
    """Scale MWh to model units. Values outside the fitted range aren't clipped."""
    return F.expr(_scale_sql(value))


def scale_window(size: int = WINDOW_SIZE) -> Column:
    """Scale ``window`` to model units. Unrolled because ``transform`` doesn't support codegen."""
    elements = ", ".join(_scale_sql(f"window[{i}]") for i in range(size))
    return F.expr(f"array({elements}) as features")


def unscale(value: Column) -> Column:
    """Convert model units back to MWh."""
    return value * F.expr(_RANGE) + F.expr("data_min")


def _scale_sql(value: str) -> str:
    return f"({value} - data_min) / {_RANGE}"
