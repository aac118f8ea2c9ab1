"""A NumPy GRU language model that predicts the next symbol with a class-factored softmax.

The cell follows Cho et al. (2014), and the output layer Mikolov et al., "Extensions of Recurrent Neural Network
Language Model" (2011): a symbol's probability is P(class) * P(symbol | class).

Symbols are laid out as ``[step, lane]``, where a lane is one position in the batch, so many texts are processed in
parallel. ``END_SYMBOL`` terminates each text, and as an input it resets the lane's hidden state, so no state leaks
from one text into the next.
"""

from __future__ import annotations

import heapq
import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickerloom.llm.words import lengths_to_offsets, run_starts

END_SYMBOL = 0
_SCORING_BATCH_SIZE = 512
_SCORING_CHUNK_SIZE = 2**14
_LOGITS_PER_CHUNK = 50_000
# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 64


class Weights(NamedTuple):
    """Views into a flat parameter vector. The gates are stacked as update, reset and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ForwardCache(NamedTuple):
    """Values cached for the backward pass.

    ``cell`` holds the fused weights. The cell inputs (``fed``), activations (``gates``) and hidden states (``after``)
    have shape ``[step, ..., lane]``.
    """

    cell: np.ndarray
    fed: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """The network architecture for symbols with the given prior probabilities, in roughly descending order."""

    def __init__(self, priors: np.ndarray, units: int, n_classes: int):
        self.priors, self.units = priors, units
        # Each class gets an equal share of the total sqrt(prior): a few frequent symbols, or many rare ones.
        sqrt_priors = np.sqrt(priors)
        is_class_start = run_starts(
            (
                (np.cumsum(sqrt_priors) - sqrt_priors) / sqrt_priors.sum() * n_classes
            ).astype(int)
        )
        self.class_of = (np.cumsum(is_class_start) - 1).astype(np.int16)
        self.class_bounds = np.append(np.flatnonzero(is_class_start), len(priors))
        n_symbols = len(priors)
        n_classes = len(self.class_bounds) - 1
        gate_shapes = [(3 * units, units), (3 * units, units), (3 * units, 1)]
        # The last column of an output matrix is its bias.
        self.shapes = [
            (n_symbols, units),
            *gate_shapes,
            (n_classes, units + 1),
            (n_symbols, units + 1),
        ]
        self.size = sum(map(math.prod, self.shapes))

    def parts(self, params: np.ndarray) -> Weights:
        """Split the flat vector ``params`` into weight matrices that share its memory."""
        offsets = lengths_to_offsets([math.prod(shape) for shape in self.shapes])
        return Weights(
            *(
                params[start:end].reshape(shape)
                for start, end, shape in zip(offsets, offsets[1:], self.shapes)
            )
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize the embedding and GRU weights randomly, and the output layer to predict exactly the priors."""
        params = np.zeros(self.size, np.float32)
        rng = np.random.default_rng(seed)
        weights = self.parts(params)
        class_priors = np.bincount(self.class_of, self.priors)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(self.units), matrix.shape)
        # Spread the update gate biases so that units range from retaining almost no state to almost all of it.
        weights.gate_bias[: self.units, 0] = np.linspace(-1.5, 1.5, self.units)
        weights.classes[:, -1] = np.log(class_priors)
        weights.members[:, -1] = np.log(self.priors / class_priors[self.class_of])
        return params

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each text ``symbols[offsets[i] : offsets[i + 1]]``.

        Each text ends in ``END_SYMBOL`` and stays in one lane. The hidden state is carried across windows, regardless
        of text length.
        """
        lengths = np.diff(offsets)
        lanes, starts = _pack(
            lengths, min(_SCORING_BATCH_SIZE, -(-len(symbols) // lengths.max()))
        )
        spans = [
            (slice(start, end), lane)
            for start, end, lane in zip(starts, starts + lengths, lanes)
        ]
        packed = np.full(
            ((starts + lengths).max() + 1, lanes.max() + 1), END_SYMBOL, symbols.dtype
        )
        for span, text_start, text_end in zip(spans, offsets, offsets[1:]):
            packed[1:][span] = symbols[text_start:text_end]

        weights = self.parts(params)
        log_probs = np.zeros(packed[1:].shape, params.dtype)
        state = np.zeros((self.units, packed.shape[1]), params.dtype)
        window_size = _SCORING_CHUNK_SIZE // packed.shape[1]
        for step in range(0, len(log_probs), window_size):
            window = packed[step : step + window_size + 1]
            states = self._forward(weights, window[:-1], state, traced=False).after
            log_probs[step : step + window_size], state = (
                self._predict(weights, states, window[1:])[0],
                states[-1],
            )
        return np.array([log_probs[span].sum(dtype=float) for span in spans])

    def gradient(
        self, params: np.ndarray, window: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss of predicting ``window[1:]`` from ``window[:-1]``, its gradient, and the final hidden state.

        Backpropagation is truncated at the initial ``state``.
        """
        flat_grads = np.zeros_like(params)
        weights = self.parts(params)
        grads = self.parts(flat_grads)
        cache = self._forward(weights, window[:-1], state)
        log_probs, d_states = self._predict(weights, cache.after, window[1:], grads)
        self._backward(weights, window[:-1], cache, d_states, grads)
        return -log_probs.sum(dtype=float), flat_grads, cache.after[-1]

    def _cell(self, weights: Weights) -> np.ndarray:
        """Build four matrices that map ``[state, embedding, 1]`` to both gates and both terms of the candidate."""
        units = self.units
        cell = np.zeros((4 * units, 2 * units + 1), weights.from_state.dtype)
        cell[: 3 * units, units:] = np.hstack([weights.from_input, weights.gate_bias])
        cell[: 2 * units, :units], cell[3 * units :, :units] = np.split(
            weights.from_state, [2 * units]
        )
        return cell.reshape(4, units, -1)

    def _forward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        traced: bool = True,
    ) -> _ForwardCache:
        """Run the forward pass.

        Unless ``traced``, all steps reuse one buffer, which stays in the CPU cache, and only ``after`` covers every step.
        """
        units = self.units
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        cell = self._cell(weights)
        n_cached = len(inputs) if traced else 1
        n_lanes = inputs.shape[1]
        gates, cell_inputs = (
            np.empty((n_cached, *shape, n_lanes), state.dtype)
            for shape in (cell.shape[:2], cell.shape[2:])
        )
        states, cell_inputs[:, -1] = (
            np.empty((len(inputs), units, n_lanes), state.dtype),
            1,
        )
        for step, symbols in enumerate(inputs):
            cell_input = cell_inputs[step % n_cached]
            step_gates = gates[step % n_cached]
            np.multiply(state, state_mask[step], out=cell_input[:units])
            cell_input[units:-1] = weights.embedding.take(symbols, axis=0).T
            update, reset, candidate, recurrent = np.matmul(
                cell, cell_input, out=step_gates
            )
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and cannot overflow.
            sigmoid_gates = np.tanh(step_gates[:2], out=step_gates[:2])
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            recurrent *= reset
            candidate += recurrent
            np.tanh(candidate, out=candidate)
            state = np.subtract(cell_input[:units], candidate, out=states[step])
            state *= update
            state += candidate
        return _ForwardCache(cell, cell_inputs, gates, states)

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: Weights,
    ):
        units = self.units
        state_mask = (inputs != END_SYMBOL).astype(d_states.dtype)
        d_embedded = np.empty((units, *inputs.shape), d_states.dtype)
        d_next = 0
        d_cell = np.zeros_like(cache.cell)
        d_gates = np.empty_like(cache.gates[0])
        d_update, d_reset, d_candidate, d_recurrent = d_gates
        cell_transposed = (
            cache.cell[:, :, :-1].reshape(4 * units, 2, units).transpose(1, 2, 0).copy()
        )
        for step in reversed(range(len(inputs))):
            update, reset, candidate, recurrent = cache.gates[step]
            d_state = d_states[step] + d_next
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_state, cache.after[step] - candidate, out=d_update)
            np.multiply(d_candidate - d_recurrent, recurrent, out=d_reset)
            d_gates[:2] *= 2
            d_cell += d_gates @ cache.fed[step].T
            d_prev_state, d_embedded[:, step] = cell_transposed @ d_gates.reshape(
                4 * units, -1
            )
            d_next = (d_carry + d_prev_state) * state_mask[step]
        grads.from_input[:], grads.gate_bias[:] = np.hsplit(
            np.vstack(d_cell[:3, :, units:]), [units]
        )
        grads.from_state[:] = np.vstack(d_cell[[0, 1, 3], :, :units])
        symbols = inputs.ravel().astype(np.intp)
        for unit, d_unit in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                symbols, d_unit.ravel(), len(self.priors)
            )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log-probabilities of the targets.

        If ``grads`` is given, also accumulate the output layer's gradients into it and return the gradient of ``states``.
        """
        features = np.ones((*targets.shape, self.units + 1), states.dtype)
        features[:, :, :-1] = states.transpose(0, 2, 1)
        classes = self.class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        features = features.reshape(targets.size, -1).take(order, axis=0)
        sorted_targets = targets.ravel()[order]

        row_bounds = lengths_to_offsets(np.bincount(classes))
        full_bounds = np.array([[0, len(features)], [0, len(weights.classes)]])
        class_result = _log_softmax(
            weights.classes,
            features,
            classes[order],
            *full_bounds,
            grads and grads.classes,
        )
        member_result = _log_softmax(
            weights.members,
            features,
            sorted_targets,
            row_bounds,
            self.class_bounds,
            grads and grads.members,
        )
        log_probs = class_result[0] + member_result[0]
        d_features = grads and class_result[1] + member_result[1]

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(targets.shape)
        return log_probs[inverse_order], grads and np.ascontiguousarray(
            d_features.take(inverse_order, axis=0).transpose(0, 2, 1)
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.steps = weights, 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update from a mean gradient, after clipping its norm to at most 1."""
        gradient = gradient / max(1.0, float(np.linalg.norm(gradient)))
        self.steps += 1
        # The epsilon terms keep unused entries from decaying into subnormal numbers, which are very slow.
        self.mean += 0.1 * (gradient + 1e-20 - self.mean)
        self.square += 0.01 * (gradient * gradient + 1e-20 - self.square)
        learning_rate *= math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.weights -= learning_rate * self.mean / (np.sqrt(self.square) + 1e-4)


def _log_softmax(
    output_weights: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    row_bounds: np.ndarray,
    output_bounds: np.ndarray,
    grads: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the log-probability of each row's target, normalizing each group of rows over its own range of outputs.

    If ``grads`` is given, also accumulate the weight gradients into it and return the gradient of ``features``.
    """
    target_logits, exp_sums = np.empty((2, len(features)), features.dtype)
    d_features = (
        None
        if grads is None
        else np.empty((len(features), features.shape[1] - 1), features.dtype)
    )
    ones = np.ones(max(output_weights.shape), features.dtype)
    row_indices = np.arange(len(features))
    may_overflow = (np.abs(output_weights) @ ones[: features.shape[1]]).max() * max(
        features.max(), -features.min()
    ) > _MAX_SAFE_LOGIT
    for (start, end), (output_start, output_end) in zip(
        pairwise(row_bounds.tolist()), pairwise(output_bounds.tolist())
    ):
        group_weights, chunk_size = output_weights[output_start:output_end], max(
            _LOGITS_PER_CHUNK // (output_end - output_start), 1
        )
        for chunk in (
            slice(offset, min(offset + chunk_size, end))
            for offset in range(start, end, chunk_size)
        ):
            logits = group_weights @ features[chunk].T
            if may_overflow:
                logits -= logits.max(axis=0)
            n_rows = logits.shape[1]
            flat_logits = logits.ravel()
            target_indices = (
                np.subtract(targets[chunk], output_start, dtype=np.intp) * n_rows
                + row_indices[:n_rows]
            )
            target_logits[chunk] = flat_logits[target_indices]
            exp_logits = np.exp(logits, out=logits)
            chunk_sums = np.matmul(
                ones[: len(group_weights)], exp_logits, out=exp_sums[chunk]
            )
            if grads is not None:
                # Divide the features by the sums rather than normalizing exp_logits, which is much larger.
                flat_logits[target_indices] -= chunk_sums
                grads[output_start:output_end] += exp_logits @ (
                    features[chunk] / chunk_sums[:, None]
                )
                np.matmul(exp_logits.T, group_weights[:, :-1], out=d_features[chunk])
    return target_logits - np.log(exp_sums), (
        None if grads is None else d_features / exp_sums[:, None]
    )


def _pack(lengths: np.ndarray, n_lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign texts, longest first, to the least-loaded lane. Return each text's lane and start step."""
    lanes, starts = np.zeros((2, len(lengths)), np.int64)
    loads = [(0, lane) for lane in range(n_lanes)]
    for text_index in np.argsort(-lengths).tolist():
        starts[text_index], lanes[text_index] = load, lane = loads[0]
        heapq.heapreplace(loads, (load + int(lengths[text_index]), lane))
    return lanes, starts
