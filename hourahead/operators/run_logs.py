"""Analysis of loss logs from past training runs. Each run is one row, possibly duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.functions.values import finite_or_null, named_exprs, percent
from hourahead.settings import (
    LEARNING_RATE,
    MIN_LEARNING_RATE_DELTA,
    PLATEAU_THRESHOLD,
    PLATEAU_PATIENCE,
)

TAIL_EPOCHS = 20


def compute_running_best_loss(runs: DataFrame) -> DataFrame:
    """Compute the running best loss, flagging epochs that beat the incumbent and earlier epochs."""
    epochs = _clean_runs(runs).selectExpr(
        "*", "posexplode(val_losses) as (epoch_no, val_loss)"
    )
    previous_best = "least(incumbent_loss, array_min(slice(val_losses, 1, epoch_no)))"
    metrics = named_exprs(
        best_loss=f"least({previous_best}, val_loss)",
        kept=f"val_loss is not null and (val_loss < {previous_best}) is not false",
    )
    return epochs.select("run_id", "epoch_no", "val_loss", *metrics)


def build_loss_curves(runs: DataFrame) -> DataFrame:
    """Return train and validation loss per epoch, flagging each run's last ``TAIL_EPOCHS``."""
    zipped_losses = (
        "arrays_zip(coalesce(train_losses, array()), coalesce(val_losses, array()))"
    )
    logs = _clean_runs(runs).selectExpr(
        "run_id",
        f"cast({zipped_losses} as array<struct<train_loss double, val_loss double>>) as epochs",
    )
    return logs.selectExpr("*", "posexplode(epochs) as (epoch_no, losses)").selectExpr(
        "run_id",
        "epoch_no",
        "losses.*",
        f"epoch_no >= size(epochs) - {TAIL_EPOCHS} as in_tail",
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return each run's best epoch, outcome against the incumbent and final epochs' mean losses."""
    best_loss = "array_min(val_losses)"
    metrics = named_exprs(
        n_epochs="coalesce(array_size(val_losses), 0)",
        best_epoch=f"int(array_position(val_losses, {best_loss}) - 1)",
        best_val_loss=best_loss,
        outcome=f"""case when {best_loss} is null then 'no_result'
                         when incumbent_loss is null then 'first_model'
                         when {best_loss} < incumbent_loss then 'improved' else 'not_improved' end""",
    )
    improvement = F.expr(
        f"if({best_loss} < incumbent_loss, incumbent_loss - {best_loss}, null)"
    )
    improvement_pct = percent("improvement", "incumbent_loss").alias("improvement_pct")
    tail_means = named_exprs(
        tail_train_loss=_tail_mean_sql("train_losses"),
        tail_val_loss=_tail_mean_sql("val_losses"),
    )
    logs = _clean_runs(runs).withColumn("improvement", improvement)
    return logs.select(
        "run_id", "series_id", *metrics, "improvement", improvement_pct, *tail_means
    )


def compute_learning_rate_schedule(runs: DataFrame) -> DataFrame:
    """Return each epoch's learning rate, stalled epoch count and whether a reduction followed."""
    # The fold prepends each epoch's state, so ``states[0]`` is the previous epoch's state.
    lr = "states[0].lr"
    best_loss = "states[0].best"
    n_stalled = "states[0].stalled"
    was_reduced = f"{n_stalled} > {PLATEAU_PATIENCE}"
    improved = f"loss < {best_loss} * (1 - {PLATEAU_THRESHOLD}D)"
    initial_state = (
        f"struct({LEARNING_RATE}D as lr, double('inf') as best, 0 as stalled)"
    )
    new_state = f"""struct(if({was_reduced} and {lr} / 2 > {MIN_LEARNING_RATE_DELTA}D, {lr} / 2, {lr}) as lr,
                           if({improved}, loss, {best_loss}) as best,
                           if({improved}, 0, if({was_reduced}, 1, {n_stalled} + 1)) as stalled)"""
    states = f"aggregate(val_losses, array({initial_state}), (states, loss) -> array({new_state}) || states)"
    epochs = _clean_runs(runs).selectExpr(
        "run_id", f"posexplode(reverse({states})) as (place, state)"
    )
    return epochs.filter("place > 0").selectExpr(
        "run_id",
        "place - 1 as epoch_no",
        "state.lr",
        "state.stalled as stalled_epochs",
        f"state.stalled > {PLATEAU_PATIENCE} as reduced",
    )


def _clean_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate by ``run_id`` and replace non-finite losses with null."""
    loss_arrays = {
        name: F.expr(
            f"transform({name}, loss -> if(abs(loss) < double('inf'), loss, null))"
        )
        for name in ("train_losses", "val_losses")
    }
    deduplicated = runs.dropDuplicates(["run_id"])
    return deduplicated.withColumns(
        {"incumbent_loss": finite_or_null("incumbent_loss"), **loss_arrays}
    )


def _tail_mean_sql(losses_col: str) -> str:
    tail = f"array_compact(slice(reverse({losses_col}), 1, {TAIL_EPOCHS}))"
    return f"try_divide(aggregate({tail}, 0D, (total, loss) -> total + loss), array_size({tail}))"
