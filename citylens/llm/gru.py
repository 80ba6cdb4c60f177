"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy.

P(token | state) = P(class | state) P(token | class, state), where a class is a range of tokens with similar
frequencies. A batch of token streams is processed in parallel, one window of time steps at a time. Training uses
truncated backpropagation through time: the hidden state carries over between windows, but gradients do not.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from citylens.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)

# End-of-document token. As an input it resets the hidden state, so it also starts the next document.
EOS_TOKEN = 0

_TRAIN_BATCH_SIZE = 8_192
_SCORED_AT_ONCE = 16_384
_MIN_UPDATES = 64
_SAFE_EXPONENT = 70

# Keeps the Adam moments of unused parameters from decaying into denormal numbers, which are very slow.
_TINY = 1e-15
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99
_EPSILON = 1e-5


class _Weights:
    """Named views into a flat parameter vector. The last column of each output matrix is its bias."""

    def __init__(
        self, hidden: int, class_offsets: np.ndarray, vector: np.ndarray | None = None
    ):
        n_tokens = int(class_offsets[-1])
        n_classes = len(class_offsets) - 1
        gate_dim, output_dim = 3 * hidden, hidden + 1
        shapes = [
            (n_tokens, hidden),
            (gate_dim, hidden),
            (gate_dim, hidden),
            (gate_dim, 1),
        ]
        shapes += [(n_classes, output_dim), (n_tokens, output_dim)]
        offsets = lengths_to_offsets(np.prod(shapes, axis=1))
        self.vector = np.zeros(offsets[-1], np.float32) if vector is None else vector
        views = map(np.reshape, np.split(self.vector, offsets[1:-1]), shapes)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_token,
        ) = views


def _scaled_sigmoid_inplace(neg_logits: np.ndarray, scale: int) -> None:
    """Compute ``scale / (1 + exp(neg_logits))`` in place: (-x, 1) gives sigmoid(x), and (-2x, 2) gives tanh(x) + 1."""
    np.exp(neg_logits, out=neg_logits)
    neg_logits += 1
    np.divide(scale, neg_logits, out=neg_logits)


def _offsets_to_slices(offsets: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in itertools.pairwise(offsets.tolist())]


def _softmax(
    weights: np.ndarray,
    row_offsets: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute ln P(target | state), normalised over the rows of the target's block. ``targets`` must be sorted by block.

    If ``gradient`` is given, accumulate the loss gradient for ``weights`` into it and also return the state gradients.
    """
    row_counts = np.diff(row_offsets)
    target_counts = np.bincount(
        sequence_indices(row_offsets)[targets], minlength=len(row_counts)
    )
    state_offsets = lengths_to_offsets(target_counts)
    score_offsets = lengths_to_offsets(row_counts * target_counts)
    scores = np.empty(score_offsets[-1], states.dtype)
    sum_exp = np.empty(len(states), states.dtype)
    layout = zip(
        _offsets_to_slices(row_offsets),
        _offsets_to_slices(state_offsets),
        _offsets_to_slices(score_offsets),
        row_counts,
        strict=True,
    )
    blocks = [
        (rows, state_slice, scores[score_slice].reshape(n_rows, -1))
        for rows, state_slice, score_slice, n_rows in layout
    ]
    target_idx = concat_ranges(
        score_offsets[:-1] - row_offsets[:-1] * target_counts, target_counts
    ) + targets * target_counts.repeat(target_counts)
    # States are bounded by [-1, 1], so exp can only overflow or underflow when the weights are large.
    needs_shift = np.abs(weights).sum(axis=1).max() > _SAFE_EXPONENT
    for rows, state_slice, block in blocks:
        np.dot(weights[rows], states[state_slice].T, out=block)
        if needs_shift:
            block -= block.max(axis=0)
    target_logits = scores[target_idx]
    for _, state_slice, block in blocks:
        np.dot(
            np.ones(len(block), block.dtype),
            np.exp(block, out=block),
            out=sum_exp[state_slice],
        )
        if gradient is not None:
            block /= sum_exp[state_slice]
    if gradient is None:
        return target_logits - np.log(sum_exp), None
    scores[target_idx] -= 1
    state_grads = np.empty_like(states)
    for rows, state_slice, block in blocks:
        gradient[rows] += block @ states[state_slice]
        np.dot(block.T, weights[rows], out=state_grads[state_slice])
    return target_logits - np.log(sum_exp), state_grads


@dataclass(frozen=True)
class Gru:
    """GRU language model. Class ``c`` covers the token IDs in ``[class_offsets[c], class_offsets[c + 1])``."""

    hidden: int
    class_offsets: np.ndarray
    parameters: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int, n_classes: int) -> "Gru":
        """Create an untrained model with output biases initialised to predict the smoothed token frequencies."""
        token_probs = (counts + 1) / (counts + 1).sum()
        cumulative_mass = np.cumsum(np.sqrt(token_probs)) - np.sqrt(token_probs)
        starts, sizes = find_equal_runs(
            (n_classes * cumulative_mass / np.sqrt(token_probs).sum()).astype(np.int64)
        )
        weights = _Weights(hidden, lengths_to_offsets(sizes))
        rng = np.random.default_rng(0)
        for matrix, init_scale in (
            (weights.embedding, 0.3),
            (weights.from_input, 1),
            (weights.from_state, 0.5),
        ):
            matrix[:] = rng.normal(0, init_scale / np.sqrt(hidden), matrix.shape)
        # Vary the update gate biases so that hidden units start with different memory timescales.
        weights.gate_bias[hidden : 2 * hidden, 0] = np.linspace(-2, 3, hidden)
        class_probs = np.add.reduceat(token_probs, starts)
        weights.to_class[:, -1] = np.log(class_probs)
        weights.to_token[:, -1] = np.log(token_probs / class_probs.repeat(sizes))
        return cls(hidden, lengths_to_offsets(sizes), weights.vector)

    def _views(self, vector: np.ndarray) -> _Weights:
        return _Weights(self.hidden, self.class_offsets, vector)

    def _recur(self, weights: _Weights, inputs: np.ndarray, state: np.ndarray):
        """Run the forward pass on ``inputs`` (steps, batch). Return per-step states, embeddings and the backprop cache."""
        hidden = self.hidden
        scale = np.repeat([-1, -1, -2], hidden).astype(state.dtype)[:, None]
        embeddings = weights.embedding.take(inputs, axis=0)
        recurrent_weights = scale * weights.from_state
        input_proj = (scale * weights.from_input) @ embeddings.transpose(0, 2, 1)
        input_proj += scale * weights.gate_bias
        state_masks = (inputs != EOS_TOKEN).astype(state.dtype)
        eos_flags = (inputs == EOS_TOKEN).any(axis=1).tolist()
        states = np.ones((len(inputs), hidden + 1, inputs.shape[1]), state.dtype)
        cache = []
        step_arrays = (
            input_proj[:, : 2 * hidden],
            input_proj[:, 2 * hidden :],
            state_masks,
            eos_flags,
            states[:, :hidden],
        )
        with np.errstate(over="ignore"):
            for gates, candidate, state_mask, has_eos, output in zip(
                *step_arrays, strict=True
            ):
                prev_state = state * state_mask if has_eos else state
                recurrent_proj = recurrent_weights.dot(prev_state)
                gates += recurrent_proj[: 2 * hidden]
                _scaled_sigmoid_inplace(gates, 1)
                candidate += gates[:hidden] * recurrent_proj[2 * hidden :]
                _scaled_sigmoid_inplace(candidate, 2)
                candidate -= 1
                cache.append((prev_state, recurrent_proj, gates, candidate, state_mask))
                state = np.subtract(prev_state, candidate, out=output)
                state *= gates[hidden:]
                state += candidate
        return states, embeddings, cache

    def _predict(
        self,
        weights: _Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: _Weights | None = None,
    ):
        """Return the log probabilities of ``targets`` (steps, batch; -1 is padding) and, when training, the state gradients."""
        flat_states = states.transpose(0, 2, 1).reshape(targets.size, -1)
        flat_targets = targets.ravel()
        classes = np.append(sequence_indices(self.class_offsets), -1).astype(np.int16)[
            flat_targets
        ]
        order = np.argsort(classes, kind="stable")[np.count_nonzero(flat_targets < 0) :]
        sorted_states = flat_states.take(order, axis=0)
        class_bounds = np.array([0, len(weights.to_class)])
        class_result = _softmax(
            weights.to_class,
            class_bounds,
            sorted_states,
            classes[order],
            gradient and gradient.to_class,
        )
        token_result = _softmax(
            weights.to_token,
            self.class_offsets,
            sorted_states,
            flat_targets[order],
            gradient and gradient.to_token,
        )
        log_probs = np.zeros(targets.size)
        log_probs[order] = class_result[0] + token_result[0]
        if not gradient:
            return log_probs.reshape(targets.shape), None
        state_grads = np.zeros(flat_states.shape, flat_states.dtype)
        state_grads[order] = class_result[1] + token_result[1]
        return log_probs.reshape(targets.shape), state_grads.reshape(
            *targets.shape, -1
        ).transpose(0, 2, 1)

    def window_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of one window, its gradient, and the hidden state for the next window."""
        hidden = self.hidden
        weights = self._views(self.parameters)
        gradient = self._views(np.zeros_like(self.parameters))
        states, embeddings, cache = self._recur(weights, inputs, state)
        log_probs, state_grads = self._predict(weights, states, targets, gradient)
        next_step_grad = 0
        gate_grads = np.empty((len(inputs), 3 * hidden, inputs.shape[1]), state.dtype)
        for step in reversed(range(len(inputs))):
            (prev_state, recurrent_proj, gates, candidate, state_mask), gate_grad = (
                cache[step],
                gate_grads[step],
            )
            state_grad = np.add(state_grads[step, :hidden], next_step_grad, order="C")
            direct_grad = state_grad * gates[hidden:]
            np.multiply(
                state_grad - direct_grad,
                1 - candidate * candidate,
                out=gate_grad[2 * hidden :],
            )
            np.multiply(
                gate_grad[2 * hidden :],
                recurrent_proj[2 * hidden :] / -2,
                out=gate_grad[:hidden],
            )
            np.multiply(
                state_grad, prev_state - candidate, out=gate_grad[hidden : 2 * hidden]
            )
            gate_grad[: 2 * hidden] *= gates - gates * gates
            recurrent_grad = gate_grad.copy()
            recurrent_grad[2 * hidden :] *= gates[:hidden]
            gradient.from_state += recurrent_grad @ prev_state.T
            next_step_grad = (
                direct_grad + weights.from_state.T @ recurrent_grad
            ) * state_mask
        gradient.from_input += (gate_grads @ embeddings).sum(axis=0)
        gradient.gate_bias += gate_grads.sum(axis=0).sum(axis=1, keepdims=True)
        for dim, embedding_grads in enumerate(
            (weights.from_input.T @ gate_grads).transpose(1, 0, 2)
        ):
            gradient.embedding[:, dim] = np.bincount(
                inputs.ravel(), embedding_grads.ravel(), len(weights.embedding)
            )
        return -log_probs.sum(), gradient.vector, states[-1, :hidden]

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood, scored as a single sequence. Documents must end in ``EOS_TOKEN``."""
        weights = self._views(self.parameters)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][longest_first]
        lengths = np.diff(offsets)[longest_first]
        state = np.zeros((self.hidden, len(starts)), self.parameters.dtype)
        totals = np.zeros(len(starts))
        step_offset = 0
        while n_active := np.count_nonzero(lengths > step_offset):
            steps = np.arange(
                step_offset,
                min(step_offset + max(_SCORED_AT_ONCE // n_active, 1), lengths[0]),
            )[:, None]
            positions = starts[:n_active] + np.minimum(steps, lengths[:n_active] - 1)
            # Each document's first input is the previous document's EOS token; index -1 wraps to the last document's.
            states = self._recur(weights, tokens[positions - 1], state[:, :n_active])[0]
            targets = np.where(steps < lengths[:n_active], tokens[positions], -1)
            totals[longest_first[:n_active]] += self._predict(weights, states, targets)[
                0
            ].sum(axis=0)
            state = states[-1, : self.hidden]
            step_offset = step_offset + len(steps)
        return totals


class Trainer:
    """Train a copy of a model with the Adam optimiser."""

    def __init__(self, model: Gru, learning_rate: float, window_size: int):
        self.model = Gru(model.hidden, model.class_offsets, model.parameters.copy())
        self._learning_rate = learning_rate
        self._window = window_size
        self._updates = itertools.count(1)
        self._mean = np.zeros_like(model.parameters)
        self._scale = np.zeros_like(model.parameters)

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over concatenated documents. Short inputs use a smaller batch size to get enough updates."""
        batch_size = int(
            np.clip(
                len(tokens) // (self._window * _MIN_UPDATES),
                1,
                max(_TRAIN_BATCH_SIZE // self._window, 1),
            )
        )
        padded = np.pad(
            tokens.astype(np.int64), (0, -len(tokens) % batch_size), constant_values=-1
        )
        targets, inputs = (
            stream.reshape(batch_size, -1).T
            for stream in (padded, np.maximum(np.roll(padded, 1), EOS_TOKEN))
        )
        state = np.zeros((self.model.hidden, batch_size), np.float32)
        for start in range(0, len(targets), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = self.model.window_gradient(
                inputs[window].copy(), targets[window].copy(), state
            )
            self._update(gradient / (self._window * batch_size) + _TINY)

    def _update(self, gradient: np.ndarray) -> None:
        step = next(self._updates)
        parameters = self.model.parameters
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._scale += (1 - _SCALE_MEMORY) * (gradient * gradient - self._scale)
        step_size = (
            self._learning_rate
            * (1 - _SCALE_MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        parameters -= step_size * self._mean / (np.sqrt(self._scale) + _EPSILON)
