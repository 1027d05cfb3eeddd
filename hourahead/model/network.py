"""NumPy LSTM that Spark tasks apply to batches of windows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Hidden units times windows per matrix product, sized so that the gates stay in the CPU cache.
_CHUNK_CELLS = 4_800


def empty_aligned(shape: tuple[int, ...], dtype: np.dtype = np.float64) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array for faster vector loads."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + 64, np.uint8)
    offset = -buffer.ctypes.data % 64
    return buffer[offset : offset + n_bytes].view(dtype).reshape(shape)


@dataclass(frozen=True)
class Network:
    """A stacked LSTM with a linear head, stored as one flat weight vector.

    Each layer is the matrix ``[w_ih | w_hh | b_ih | b_hh]`` with rows in gate order i, f, g, o,
    so one time step is a single product with the column vector ``[x, h, 1, 1]``.
    """

    n_layers: int
    hidden: int
    weights: np.ndarray

    @classmethod
    def random(cls, n_layers: int, hidden: int, seed: int) -> Network:
        """Initialise a network with weights drawn uniformly within +/- 1 / sqrt(hidden)."""
        n_weights = (
            4 * hidden * (hidden + 3 + (n_layers - 1) * (2 * hidden + 2)) + hidden + 1
        )
        weights = np.random.default_rng(seed).uniform(-1, 1, n_weights) / np.sqrt(
            hidden
        )
        return cls(n_layers, hidden, weights)

    @classmethod
    def from_checkpoint(cls, row: Mapping) -> Network:
        """Load a network from a checkpoint row with columns ``layers``, ``w_fc`` and ``b_fc``."""
        hidden = len(row["w_fc"])
        layer_weights = []
        for depth, layer in enumerate(row["layers"]):
            widths = {
                "w_ih": hidden if depth else 1,
                "w_hh": hidden,
                "b_ih": 1,
                "b_hh": 1,
            }
            blocks = [
                np.reshape(layer[name], (4 * hidden, n)) for name, n in widths.items()
            ]
            layer_weights.append(np.hstack(blocks).ravel())
        return cls(
            len(layer_weights),
            hidden,
            np.concatenate([*layer_weights, row["w_fc"], [row["b_fc"]]]),
        )

    def to_checkpoint(self) -> dict:
        """Serialise the network to a dict of checkpoint columns."""
        layers = [
            {
                "w_ih": layer[:, : -self.hidden - 2].ravel().tolist(),
                "w_hh": layer[:, -self.hidden - 2 : -2].ravel().tolist(),
                "b_ih": layer[:, -2].tolist(),
                "b_hh": layer[:, -1].tolist(),
            }
            for layer in self.layers
        ]
        return {
            "layers": layers,
            "w_fc": self.head[:-1].tolist(),
            "b_fc": float(self.head[-1]),
        }

    @property
    def layers(self) -> list[np.ndarray]:
        """The layer matrices, input layer first, as views of ``weights``."""
        n_gate_rows = 4 * self.hidden
        ends = n_gate_rows * (
            self.hidden + 3 + np.arange(self.n_layers) * (2 * self.hidden + 2)
        )
        *layers, _ = np.split(self.weights, ends, axis=-1)
        return [layer.reshape(*layer.shape[:-1], n_gate_rows, -1) for layer in layers]

    @property
    def head(self) -> np.ndarray:
        """The output weights followed by the output bias, as a view of ``weights``."""
        return self.weights[..., -self.hidden - 1 :]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return one float64 prediction per row of ``windows``, each from a zero initial state."""
        # With these factors, 1 + 2**z is 1 / sigmoid for i, f and o, and 2 / (1 + tanh) for g.
        factors = np.array([-1, -1, -2, -1]).reshape(4, 1, 1) / math.log(2)
        layers = [factors * layer.reshape(4, self.hidden, -1) for layer in self.layers]
        chunk_size = 8 * max(_CHUNK_CELLS // (8 * self.hidden), 1)
        outputs = np.empty(len(windows))
        with np.errstate(over="ignore"):
            for start in range(0, len(windows), chunk_size):
                last_hidden = self._last_state(
                    layers, windows[start : start + chunk_size]
                )
                outputs[start : start + chunk_size] = (
                    self.head[:-1] @ last_hidden + self.head[-1]
                )
        return outputs

    def _last_state(self, layers: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
        hidden, batch_size = self.hidden, len(windows)
        layer_inputs = [
            empty_aligned((layer.shape[-1], batch_size)) for layer in layers
        ]
        cell_states = empty_aligned((len(layers), hidden, batch_size))
        for layer_input, cell_state in zip(layer_inputs, cell_states):
            layer_input[:-2], layer_input[-2:], cell_state[:] = 0, 1, 0
        i, f, g, o = gates = empty_aligned((4, hidden, batch_size))
        for x in windows.T:
            for layer, layer_input, cell_state in zip(
                layers, layer_inputs, cell_states
            ):
                layer_input[: -hidden - 2] = x
                np.exp2(np.matmul(layer, layer_input, out=gates), out=gates)
                gates += 1
                np.subtract(np.divide(2, g, out=g), 1, out=g)
                cell_state /= f
                cell_state += np.divide(g, i, out=g)
                x = np.divide(
                    np.tanh(cell_state, out=g), o, out=layer_input[-hidden - 2 : -2]
                )
        return x
