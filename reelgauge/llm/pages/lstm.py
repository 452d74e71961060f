"""A bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence

import numpy as np

from reelgauge.llm.arrays import pack_sequences

_DIRECTIONS = ("forward", "backward")


class SequenceLabeller:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three.

    Sequences are passed concatenated, along with their lengths, and processed as a packed batch.
    """

    def __init__(
        self,
        input_dim: int,
        rng: np.random.Generator,
        dense: int = 32,
        hidden: int = 16,
    ):
        shapes = {
            "dense": (input_dim + 1, dense),
            "output": (dense + 2 * hidden + 1, 1),
        }
        for direction in _DIRECTIONS:
            shapes[direction] = (dense + 1, 4 * hidden)
            shapes[f"{direction} loop"] = (hidden, 4 * hidden)
        self.weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            for name, shape in shapes.items()
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer. Rows are independent, so wide features can be built in chunks."""
        return np.maximum(_affine(features, self.weights["dense"]), 0)

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each item, conditioned on its whole sequence."""
        states = [
            self._read(embedded, lengths, direction).states for direction in _DIRECTIONS
        ]
        return _affine(np.hstack([embedded, *states]), self.weights["output"])[:, 0]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. NaN labels contribute zero."""
        embedded = self.embed(features)
        passes = [self._read(embedded, lengths, direction) for direction in _DIRECTIONS]
        combined = np.hstack([embedded, *(lstm_pass.states for lstm_pass in passes)])
        probabilities = _sigmoid(_affine(combined, self.weights["output"]))
        d_logits = np.nan_to_num(probabilities - labels[:, None]) / len(labels)
        gradients = {"output": _affine_gradient(combined, d_logits)}

        d_combined = d_logits @ self.weights["output"][:-1].T
        d_embedded, d_states = np.hsplit(d_combined, [embedded.shape[1]])
        for direction, lstm_pass, d_hidden in zip(
            _DIRECTIONS, passes, np.hsplit(d_states, 2)
        ):
            d_gates, gradients[f"{direction} loop"] = lstm_pass.backpropagate(d_hidden)
            gradients[direction] = _affine_gradient(embedded, d_gates)
            d_embedded += d_gates @ self.weights[direction][:-1].T
        gradients["dense"] = _affine_gradient(features, d_embedded * (embedded > 0))
        return gradients

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 32,
        learning_rate: float = 0.02,
        weight_decay: float = 0.05,
    ) -> None:
        """Train on (features, labels) sequences with AdamW and linear learning rate decay to 0."""
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch = [examples[i] for i in rng.integers(len(examples), size=batch_size)]
            features, labels = map(np.concatenate, zip(*batch))
            lengths = np.array([len(seq_labels) for _, seq_labels in batch])
            lr = learning_rate * (1 - (step - 1) / steps)
            for name, gradient in self.gradients(features, lengths, labels).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-4
                update = exp_avg[name] / (1 - 0.9**step) / denom
                self.weights[name] -= lr * (update + weight_decay * self.weights[name])

    def _read(
        self, embedded: np.ndarray, lengths: np.ndarray, direction: str
    ) -> "_Reading":
        is_forward = direction == "forward"
        order, steps = pack_sequences(lengths if is_forward else lengths[::-1])
        order = order if is_forward else len(order) - 1 - order
        gates = _affine(embedded[order], self.weights[direction])
        return _Reading(gates, self.weights[f"{direction} loop"], order, steps)


class _Reading:
    """A single-direction LSTM pass over a batch. Gate order: input, forget, output, candidate."""

    def __init__(
        self, gates: np.ndarray, w_hh: np.ndarray, order: np.ndarray, steps: np.ndarray
    ):
        n_items, hidden_size = len(gates), len(w_hh)
        n_sequences = n_items - int(steps[:, 2].sum())
        # The first time step reads its initial state from zero rows appended after the real rows.
        self._steps = [(n_items, 0, n_sequences), *steps.tolist()]
        self._hidden, self._cells = np.zeros(
            (2, n_items + n_sequences, hidden_size), gates.dtype
        )
        self._gates = gates.reshape(n_items, 4, hidden_size)
        self._loop = w_hh
        self._order = order
        for prev_start, start, count in self._steps:
            prev = slice(prev_start, prev_start + count)
            curr = slice(start, start + count)
            gates[curr] += self._hidden[prev] @ w_hh
            gates_t = self._gates[curr]
            gates_t[:, :3], gates_t[:, 3] = _sigmoid(gates_t[:, :3]), np.tanh(
                gates_t[:, 3]
            )
            self._cells[curr] = (
                gates_t[:, 0] * gates_t[:, 3] + gates_t[:, 1] * self._cells[prev]
            )
            self._hidden[curr] = gates_t[:, 2] * np.tanh(self._cells[curr])
        self.states = self._in_given_order(self._hidden[:n_items])

    def backpropagate(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients with respect to the gate pre-activations and the recurrent weights."""
        d_hidden = np.zeros_like(self._hidden)
        d_cells = np.zeros_like(self._cells)
        d_hidden[: len(d_states)] = d_states[self._order]
        d_gates = self._gates * (1 - self._gates)
        d_w_hh = np.zeros_like(self._loop)
        d_gates[:, 3] = 1 - self._gates[:, 3] ** 2
        for prev_start, start, count in reversed(self._steps):
            prev = slice(prev_start, prev_start + count)
            curr = slice(start, start + count)
            gates_t = self._gates[curr]
            d_gates_t = d_gates[curr]
            tanh_c = np.tanh(self._cells[curr])
            d_cell = d_cells[curr] + d_hidden[curr] * gates_t[:, 2] * (1 - tanh_c**2)
            d_gates_t[:, 0] *= d_cell * gates_t[:, 3]
            d_gates_t[:, 1] *= d_cell * self._cells[prev]
            d_gates_t[:, 2] *= d_hidden[curr] * tanh_c
            d_gates_t[:, 3] *= d_cell * gates_t[:, 0]
            d_cells[prev] = d_cell * gates_t[:, 1]
            d_hidden[prev] += d_gates_t.reshape(count, -1) @ self._loop.T
            d_w_hh += self._hidden[prev].T @ d_gates_t.reshape(count, -1)
        return self._in_given_order(d_gates.reshape(len(d_states), -1)), d_w_hh

    def _in_given_order(self, packed: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(packed)
        unpacked[self._order] = packed
        return unpacked


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply an affine transform, using the last row of ``weights`` as the bias."""
    return inputs @ weights[:-1] + weights[-1]


def _affine_gradient(inputs: np.ndarray, d_output: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_output, d_output.sum(axis=0)])
