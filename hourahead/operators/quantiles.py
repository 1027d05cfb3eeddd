"""Summary statistics and exact quantiles, for series too long to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.values import named_exprs
from hourahead.operators.joins import join_series_facts
from hourahead.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# At this accuracy, a quantile sketch has a relative rank error of at most 1 / 10,000.
ACCURACY = 10_000

# Maximum number of values to rank per bracket. A larger bracket is split into MARKS
# equal-frequency bins and narrowed to the five around the target value.
RANKED_VALUES = 100_000
MARKS = 1_000


class Quantile(NamedTuple):
    """A probability (``share``) and SQL for its 0-based rank (``place``) among ``n`` values.

    The rank must be within 1 of share * n. Fractional ranks are linearly interpolated.
    """

    share: float
    place: str

    @classmethod
    def interpolated(cls, probability: float) -> Quantile:
        return cls(probability, f"(n - 1) * {probability}D")


def approximate_quantiles(
    df: DataFrame,
    by: list[str],
    value: str,
    probabilities: dict[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``n`` and one quantile per probability for each group, within ``rank_error`` * n ranks."""
    # Reserve half the error tolerance for the error added by merging many partial sketches.
    sketch = F.percentile_approx(
        value, list(probabilities.values()), int(2 / rank_error)
    )
    estimates = df.groupBy(*by).agg(
        F.count(value).alias("n"), sketch.alias("estimates")
    )
    return estimates.select(
        *by,
        "n",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(probabilities)),
    )


def compute_summary_stats(df: DataFrame) -> DataFrame:
    """Compute n, mean, std, min, quartiles and max of ``value`` per series.

    Also returns n_rows, first_ts and last_ts, the only statistics that include null-valued rows.
    """
    return exact_quantiles(
        df,
        {
            name: Quantile.interpolated(probability)
            for name, probability in QUARTILES.items()
        },
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        mean="avg(value)",
        std="if(count(value) > 1 and min(value) = max(value), 0, stddev_samp(value))",
        min="min(value)",
        max="max(value)",
    )


def exact_quantiles(
    df: DataFrame, quantiles_by_name: Mapping[str, Quantile], **aggregates: str
) -> DataFrame:
    """Compute ``n``, exact quantiles of non-null ``value``s and extra ``aggregates`` per series.

    An out-of-range rank yields null. Spark's exact ``percentile`` would hold a whole series in
    memory. Instead, a sketch brackets each quantile, and further passes narrow the brackets until
    each holds at most ``RANKED_VALUES`` values. Only those are ranked. Each pass narrows them by
    a factor of 125, so a series needs no narrowing up to 125 million values, one pass up to
    15 billion and two up to 2 trillion.
    """
    quantiles = list(quantiles_by_name.values())
    values = df.filter("value is not null")
    margins = (-3 / ACCURACY, 3 / ACCURACY)
    probabilities = [
        min(max(p + margin, 0.0), 1.0) for p, _ in quantiles for margin in margins
    ]
    sketch = F.percentile_approx("value", probabilities, ACCURACY).alias("edges")
    summary = df.groupBy("series_id").agg(
        *named_exprs(n="count(value)", **aggregates), sketch
    )
    summary = materialize(
        summary.withColumn("n_inside", F.expr(f"n * 8 div {ACCURACY}"))
    )

    brackets = summary.select("series_id", "n", "edges", "n_inside")
    while not (oversized := brackets.filter(f"n_inside > {RANKED_VALUES}")).isEmpty():
        narrowed = materialize(
            _narrow_brackets(_join_brackets(values, oversized), quantiles)
        )
        brackets = brackets.filter(f"n_inside <= {RANKED_VALUES}").union(narrowed)

    runs = _ranked_runs(_join_brackets(values, brackets), len(quantiles))
    quantile_exprs = named_exprs(
        **{
            name: _interpolation_sql(rank)
            for name, (_, rank) in quantiles_by_name.items()
        }
    )
    quantile_values = runs.groupBy("series_id").agg(*quantile_exprs)
    return summary.drop("edges", "n_inside").join(quantile_values, "series_id", "left")


def _join_brackets(values: DataFrame, brackets: DataFrame) -> DataFrame:
    return join_series_facts(values.select("series_id", "ts", "value"), brackets)


def _narrow_brackets(bracketed: DataFrame, quantiles: Sequence[Quantile]) -> DataFrame:
    """Narrow each bracket using an exact count up to its lower bound and a sketch of its interior.

    Each sketch cut point is off by at most one bin, so two on either side enclose the target
    rank. Values equal to a bound are excluded, so heavily repeated values don't stall narrowing.
    """
    probabilities = [step / MARKS for step in range(MARKS + 1)]
    aggregates = []
    bounds = []
    for i, (_, rank) in enumerate(quantiles):
        low = f"edges[{2 * i}]"
        high = f"edges[{2 * i + 1}]"
        interior_value = F.expr(f"if({low} < value and value < {high}, value, null)")
        aggregates += [
            F.expr(f"count_if(value <= {low}) as before{i}"),
            F.count(interior_value).alias(f"inside{i}"),
            F.percentile_approx(interior_value, probabilities, 2 * MARKS).alias(
                f"marks{i}"
            ),
        ]
        step = f"try_divide((({rank}) + 1D - before{i}) * {MARKS}, inside{i})"
        bounds += [
            f"coalesce(get(marks{i}, int(greatest(least(floor({step}) - 2, {MARKS}), -1))), {low})",
            f"coalesce(get(marks{i}, int(least(greatest(ceil({step}) + 2, 0), 1e9))), {high})",
        ]
    max_count = f"greatest(0, {', '.join(f'inside{i}' for i in range(len(quantiles)))})"
    bracket_exprs = named_exprs(
        edges=f"array({', '.join(bounds)})", n_inside=f"{max_count} * 8 div {MARKS}"
    )
    bracket_stats = bracketed.groupBy("series_id", "n", "edges").agg(*aggregates)
    return bracket_stats.select("series_id", "n", *bracket_exprs)


def _ranked_runs(bracketed: DataFrame, n_brackets: int) -> DataFrame:
    """Collapse each series' sorted values into runs, each with its first and last 0-based rank.

    Each distinct value inside a bracket forms one run, as does each interval between brackets.
    """
    brackets = [(f"edges[{2 * i}]", f"edges[{2 * i + 1}]") for i in range(n_brackets)]
    is_inside = " or ".join(f"value between {low} and {high}" for low, high in brackets)
    interval_index = " + ".join(f"int(value > {high})" for _, high in brackets)
    run_keys = named_exprs(stretch=interval_index, own=f"if({is_inside}, value, null)")
    running_count = "sum(size) over (partition by series_id order by lowest)"
    return (
        bracketed.groupBy("series_id", "n", *run_keys)
        .agg(*named_exprs(size="count(*)", lowest="min(value)", highest="max(value)"))
        .select(
            "*",
            *named_exprs(
                first_rank=f"{running_count} - size", last_rank=f"{running_count} - 1"
            ),
        )
    )


def _interpolation_sql(place: str) -> str:
    lower = _value_at_rank_sql(f"floor({place})")
    upper = _value_at_rank_sql(f"ceil({place})")
    return f"{lower} + ({upper} - {lower}) * max(({place}) - floor({place}))"


def _value_at_rank_sql(rank: str) -> str:
    """Build SQL for the value at ``rank``.

    A target rank is inside or adjacent to a bracket, so its value is its run's minimum or maximum.
    """
    return f"""max(case when {rank} not between first_rank and last_rank then null
                        when {rank} = first_rank then lowest
                        when {rank} = last_rank or lowest = highest then highest
                        else raise_error('A sketch missed its quantile.') end)"""
