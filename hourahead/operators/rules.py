"""Row validation against a table's not-null, length and unique constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.sources.schemas import Schema


def first_violated_rule(schema: Schema) -> Column:
    """Return the name of the first row-level rule violated, or null if all pass."""
    conditions = {
        "null_key": " or ".join(f"{name} is null" for name in schema.key),
        **schema.rules,
    }
    cases = " ".join(
        f"when {condition} then '{name}'" for name, condition in conditions.items()
    )
    return F.expr(f"case {cases} end")


def all_rows_valid(df: DataFrame, schema: Schema) -> bool:
    """Return whether all rules pass and all keys are unique, using one hash aggregate by key."""
    n_violations = F.count("*") - 1 + F.count(first_violated_rule(schema))
    return (
        df.groupBy(*schema.key)
        .agg(n_violations.alias("faults"))
        .filter("faults > 0")
        .count()
        == 0
    )


def validate_rows(df: DataFrame, schema: Schema) -> DataFrame:
    """Return a batch's rows with ``copies`` per ``verdict``, accepting one valid row per key."""
    incoming = df.withColumn("draw", F.xxhash64(*df.columns))
    return validate_inserts(incoming, df.limit(0), schema, "draw")


def validate_inserts(
    incoming: DataFrame, existing: DataFrame, schema: Schema, order_col: str
) -> DataFrame:
    """Simulate sequential inserts by ``order_col``, counting each row's ``copies`` per ``verdict``.

    The first valid row for each key not in ``existing`` is accepted. It is found by partial
    aggregation and joined back on the full row, so a hot key can't overload a single task.
    """
    row = F.struct(order_col, *schema.types).alias("offer")
    row_counts = (
        schema.conform(incoming, order_col).groupBy(order_col, *schema.types).count()
    )
    checked = row_counts.select("*", row, first_violated_rule(schema).alias("broken"))
    first_valid = (
        checked.filter("broken is null")
        .groupBy(*schema.key)
        .agg(F.min("offer").alias("offer"))
    )
    accepted = first_valid.join(existing, schema.key, "anti").selectExpr(
        "offer", "1L as n_accepted"
    )
    outcomes = """stack(2, 'accepted', n_accepted,
                           coalesce(broken, 'duplicate'), count - coalesce(n_accepted, 0))"""
    validated = checked.join(accepted, "offer", "left")
    return validated.selectExpr("offer.*", f"{outcomes} as (verdict, copies)").filter(
        "copies > 0"
    )


def get_rejected_rows(validated: DataFrame, schema: Schema) -> DataFrame:
    """Return rejected rows as JSON with their ``verdict`` and ``copies``, for ``schema.refused``."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    row_json = F.to_json(F.struct(*schema.types), json_options).alias("entry")
    rejected = validated.filter("verdict != 'accepted'")
    return rejected.groupBy(row_json, "verdict").agg(F.sum("copies").alias("copies"))
