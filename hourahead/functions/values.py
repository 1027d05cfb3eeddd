"""Missing-value handling and safe division. Null, NaN and infinite doubles count as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert Spark SQL expressions to columns aliased by their keyword names."""
    return [F.expr(f"{sql} as {name}") for name, sql in expressions.items()]


def is_finite(value: str) -> Column:
    """Return whether ``value`` is finite. The result is never null.

    Spark orders NaN above infinity, so a single comparison excludes both.
    """
    return F.expr(f"{value} is not null and abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.expr(f"try_divide(100D * ({part}), {total})")


def improvement_pct(old: str, new: str) -> Column:
    """Return the percentage reduction in error from ``old`` to ``new``; negative if it rose."""
    return percent(f"{old} - {new}", old)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never inlines
    through a generator. This prevents an expensive parse from running several times per row.
    """
    return F.explode(F.array(value))
