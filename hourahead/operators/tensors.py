"""Convert per-series networks to and from their interchange format, a table of named tensors.

A network's tensors are ``layer<k>.w_ih``, ``.w_hh``, ``.b_ih`` and ``.b_hh`` for each layer k
from 0, then ``head.w_fc`` and ``head.b_fc``. Weights are flat and row-major. Every tensor includes
its network's ``scaler_set``, so a reloaded network is served with the scaler used in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAYER_TENSORS = ("w_ih", "w_hh", "b_ih", "b_hh")


def to_tensors(checkpoints: DataFrame) -> DataFrame:
    """Explode checkpoints into one row per tensor: series_id, name, shape, weights and scaler_set."""
    return checkpoints.select(
        "series_id", F.inline(_checkpoint_tensors()), "scaler_set"
    )


def from_tensors(tensors: DataFrame) -> DataFrame:
    """One checkpoint row per series. Evaluating it fails for tensors that don't fit together."""
    entries = F.collect_list(F.struct("name", F.struct("shape", "weights")))
    tensor_maps = tensors.groupBy("series_id").agg(
        F.map_from_entries(entries).alias("saved"),
        F.max("scaler_set").alias("scaler_set"),
    )

    def get_tensor(name: Column) -> Column:
        return F.try_element_at("saved", name)

    def build_layer(index: Column) -> Column:
        fields = (
            get_tensor(_layer_tensor_name(index, param))["weights"].alias(param)
            for param in _LAYER_TENSORS
        )
        return F.struct(*fields)

    def has_expected_shape(expected: Column) -> Column:
        expected_size = F.aggregate(
            expected["shape"], F.lit(1), lambda acc, dim: acc * dim
        )
        shape_matches = get_tensor(expected["name"])["shape"] == expected["shape"]
        return shape_matches & (F.array_size(expected["weights"]) == expected_size)

    last_layer_index = F.greatest(
        F.expr(f"size(saved) div {len(_LAYER_TENSORS)} - 1"), F.lit(0)
    )
    networks = tensor_maps.withColumns(
        {
            "layers": F.transform(F.sequence(F.lit(0), last_layer_index), build_layer),
            "w_fc": get_tensor(F.lit("head.w_fc"))["weights"],
            "b_fc": F.get(get_tensor(F.lit("head.b_fc"))["weights"], 0),
        }
    ).withColumn("needed", _checkpoint_tensors())
    is_valid = (
        (F.size("needed") == F.size("saved"))
        & F.forall("needed", has_expected_shape)
        & (F.array_size(get_tensor(F.lit("head.b_fc"))["weights"]) == 1)
    )
    error_message = F.format_string(
        "The tensor shapes of series %d don't fit together.", "series_id"
    )
    validated = networks.filter(F.assert_true(is_valid, error_message).isNull())
    return validated.select("series_id", "layers", "w_fc", "b_fc", "scaler_set")


def describe_networks(checkpoints: DataFrame) -> DataFrame:
    """Return each network's layer count, hidden size, parameter count and L2 weight norm."""
    flattened = checkpoints.withColumn(
        "weights", F.flatten(_checkpoint_tensors()["weights"])
    )
    sum_of_squares = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
    )
    return flattened.select(
        "series_id",
        F.size("layers").alias("n_layers"),
        F.size("w_fc").alias("hidden_size"),
        F.size("weights").cast("bigint").alias("n_parameters"),
        F.sqrt(sum_of_squares).alias("weight_norm"),
    )


def _layer_tensor_name(index: Column, param: str) -> Column:
    return F.concat(F.lit("layer"), index.cast("string"), F.lit(f".{param}"))


def _checkpoint_tensors() -> Column:
    """Build an array of a checkpoint row's tensors, with shapes derived from its hidden size."""
    one, hidden_size = F.lit(1), F.array_size("w_fc")

    def build_tensor(name: Column, shape: list[Column], weights: Column) -> Column:
        fields = {"name": name, "shape": F.array(*shape), "weights": weights}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def build_layer_tensors(layer: Column, index: Column) -> Column:
        input_dims = {
            "w_ih": [F.when(index == 0, one).otherwise(hidden_size)],
            "w_hh": [hidden_size],
        }
        shapes = {
            param: [4 * hidden_size, *input_dims.get(param, [])]
            for param in _LAYER_TENSORS
        }
        return F.array(
            *(
                build_tensor(
                    _layer_tensor_name(index, param), shapes[param], layer[param]
                )
                for param in shapes
            )
        )

    head_tensors = F.array(
        build_tensor(F.lit("head.w_fc"), [one, hidden_size], F.col("w_fc")),
        build_tensor(F.lit("head.b_fc"), [one], F.array("b_fc")),
    )
    return F.concat(F.flatten(F.transform("layers", build_layer_tensors)), head_tensors)
