"""Tests for the network's forward pass and its serialization to and from tables."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourahead.model.network import Network
from hourahead.operators.tensors import from_tensors, to_tensors
from hourahead.sources.schemas import SERIES_CHECKPOINTS, TRAINING_RUNS
from tests.brute_force import lstm_output
from tests.compare import collect_rows
from tests.rows import make_dataframe

INPUT_WINDOWS = np.random.default_rng(0).uniform(-0.5, 1.5, (200, 24))


def test_two_layers_of_fifty_units_have_31051_weights():
    assert Network.random(2, 50, seed=0).weights.size == 31_051


def test_single_unit_with_constant_candidate_matches_closed_form():
    layer = {
        "w_ih": [0.0] * 4,
        "w_hh": [0.0] * 4,
        "b_ih": [0.0, 0.0, 1.0, 0.0],
        "b_hh": [0.0] * 4,
    }
    network = Network.from_checkpoint({"layers": [layer], "w_fc": [1.0], "b_fc": 0.0})
    expected = 0.5 * math.tanh(math.tanh(1) * (1 - 2**-24))
    assert network.predict(INPUT_WINDOWS[:3]) == pytest.approx(
        [expected] * 3, rel=1e-14
    )


@pytest.mark.parametrize(("n_layers", "hidden"), [(1, 4), (2, 50), (3, 7)])
def test_predictions_match_reference_lstm_including_extreme_inputs(n_layers, hidden):
    network = Network.random(n_layers, hidden, seed=1)
    windows = np.vstack([INPUT_WINDOWS, INPUT_WINDOWS[:3] * 1e6])
    checkpoint = network.to_checkpoint()
    expected = [lstm_output(checkpoint, window) for window in windows[::-4]]
    assert network.predict(windows)[::-4] == pytest.approx(expected, abs=1e-13)
    assert np.array_equal(Network.from_checkpoint(checkpoint).weights, network.weights)


@pytest.fixture
def checkpoints(spark):
    networks = {1: Network.random(1, 4, seed=1), 2: Network.random(11, 2, seed=2)}
    rows = [
        {"series_id": key, **network.to_checkpoint()}
        for key, network in networks.items()
    ]
    rows[0]["scaler_set"] = 7
    return make_dataframe(SERIES_CHECKPOINTS, rows)


def test_checkpoints_round_trip_through_tensors(checkpoints):
    shuffled_df = to_tensors(checkpoints).orderBy(F.rand(1))
    assert sorted(collect_rows(from_tensors(shuffled_df))) == sorted(
        collect_rows(checkpoints)
    )


@pytest.mark.parametrize(
    ("column", "damage"),
    [
        ("shape", "if(name = 'layer0.w_hh', reverse(shape), shape)"),
        ("weights", "if(name = 'layer3.b_ih', slice(weights, 1, 3), weights)"),
        ("weights", "if(name = 'head.b_fc', weights || weights, weights)"),
        ("name", "replace(name, 'layer10.', 'layer12.')"),
        ("series_id", "if(name = 'layer10.b_hh', 1, series_id)"),
    ],
)
def test_rejects_inconsistent_tensors(checkpoints, column, damage):
    tensors_df = to_tensors(checkpoints).withColumn(column, F.expr(damage))
    with pytest.raises(Exception, match="don't fit together"):
        from_tensors(tensors_df).select("series_id").collect()
