"""A GRU language model with a class-factored softmax that runs over a symbol stream within a single task.

A symbol's ID is ``class * class_size + member``, and its probability is P(class) * P(member | class). Texts are
concatenated, each terminated by ``END_SYMBOL``, which resets the hidden state to zero. The stream is split into
sequences that are processed as a batch, so arrays have shape (step, feature, batch).
"""

import numpy as np

from wardbook.llm.arrays import lengths_to_offsets, run_offsets

END_SYMBOL = 0

Weights = dict[str, np.ndarray]

_MAX_LANES = 512
_MIN_UPDATES = 200
_ADAM_DECAYS = (0.9, 0.99)
_MAX_LOGIT = 60


def initialize_weights(
    counts: np.ndarray, embedding_size: int, state_size: int, seed: int
) -> Weights:
    """Initialize weights to approximate the unigram model of ``counts``, a matrix with one row per class."""
    rng = np.random.default_rng(seed)
    class_count, class_size = counts.shape
    probs = (counts + 0.01) / (counts + 0.01).sum()
    weights = {
        "embedding": rng.normal(0, 0.5, (counts.size, embedding_size)),
        "input": rng.normal(0, embedding_size**-0.5, (3 * state_size, embedding_size)),
        "recurrent": rng.normal(
            0, 0.5 * state_size**-0.5, (3 * state_size, state_size)
        ),
        # Initialize the update gate biases for memory timescales from 2 to about 20 symbols.
        "gate_bias": np.concatenate(
            [np.zeros(state_size), np.linspace(0, 3, state_size), np.zeros(state_size)]
        ),
        "class": rng.normal(0, 0.05, (class_count, state_size)),
        "class_bias": np.log(probs.sum(axis=1)),
        "member": rng.normal(0, 0.05, (class_count, class_size, state_size)),
        "member_bias": np.log(probs / probs.sum(axis=1, keepdims=True)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def flatten_weights(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a single vector."""
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def unflatten_weights(vector: np.ndarray, weights: Weights) -> Weights:
    """Split a vector from ``flatten_weights`` into views shaped like ``weights``."""
    names = sorted(weights)
    parts = np.split(
        vector, lengths_to_offsets([weights[name].size for name in names])[1:-1]
    )
    return {name: part.reshape(weights[name].shape) for name, part in zip(names, parts)}


def train(
    weights: Weights, symbols: np.ndarray, window: int, learning_rate: float
) -> Weights:
    """Train on ``symbols`` for one epoch with Adam and return the updated weights.

    Backpropagation through time is truncated to ``window`` steps, while the hidden state carries over between windows.
    """
    params = flatten_weights(weights)
    weights = unflatten_weights(params, weights)
    batch_size = np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_LANES)
    batcher = _WindowBatcher(
        symbols, np.linspace(0, len(symbols), batch_size + 1).astype(np.int64), window
    )
    state = batcher.blank_state(weights)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    beta1, beta2 = _ADAM_DECAYS
    for step, (inputs, targets, valid_idx, _) in enumerate(batcher, 1):
        grads, state = compute_gradients(
            weights, inputs, targets, valid_idx, state[:, : inputs.shape[1]]
        )
        flat_grad = flatten_weights(grads) / np.float32(window * batch_size)
        first_moment += (1 - beta1) * (flat_grad - first_moment)
        second_moment += (1 - beta2) * (flat_grad * flat_grad - second_moment)
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batcher))
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        # Hidden states lie in [-1, 1], so clipping bounds the logits and the softmax can skip max subtraction.
        for name in ("class", "member"):
            np.clip(
                weights[name],
                -_MAX_LOGIT / len(state),
                _MAX_LOGIT / len(state),
                out=weights[name],
            )
    return weights


def log_likelihoods(
    weights: Weights, symbols: np.ndarray, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return the natural log probability of each symbol, conditioned on all preceding symbols in its text."""
    sequence_length = max(len(symbols) // _MAX_LANES, 1)
    batcher = _WindowBatcher(
        symbols, offsets[run_offsets(offsets[:-1] // sequence_length)], window
    )
    state = batcher.blank_state(weights)
    log_probs = np.zeros(len(symbols), state.dtype)
    for inputs, targets, valid_idx, positions in batcher:
        states = _GruLayer(weights, inputs, state[:, : inputs.shape[1]]).states
        log_probs[positions] = _HierarchicalSoftmax(
            weights, _flatten_states(states)[valid_idx], targets
        ).log_likelihoods()
        state = states[-1]
    return log_probs


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    valid_idx: np.ndarray | slice,
    state: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of one window's negative log-likelihood, and its final hidden state."""
    layer = _GruLayer(weights, inputs, state)
    states = _flatten_states(layer.states)
    d_states = np.zeros_like(states)
    output_grads, d_states[valid_idx] = _HierarchicalSoftmax(
        weights, states[valid_idx], targets
    ).backward()
    d_states = np.ascontiguousarray(
        d_states.reshape(*inputs.shape, -1).transpose(0, 2, 1)
    )
    return output_grads | layer.backward(d_states), layer.states[-1]


class _WindowBatcher:
    """Batches a stream's sequences into windows, longest first, so finished sequences drop off the end of the batch.

    Each iteration yields the input symbols with shape (step, batch), followed by three values for the non-padding
    entries: their targets, their indices in the flattened inputs and their positions in the stream.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, window: int):
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._starts = offsets[longest_first]
        self._lengths = np.diff(offsets)[longest_first]
        self._symbols = symbols
        self._before = np.insert(symbols, 0, END_SYMBOL)
        self._window = window

    def blank_state(self, weights: Weights) -> np.ndarray:
        return np.zeros(
            (weights["recurrent"].shape[1], len(self._starts)),
            weights["recurrent"].dtype,
        )

    def __len__(self) -> int:
        return -(-int(self._lengths.max(initial=0)) // self._window)

    def __iter__(self):
        for steps in np.arange(len(self) * self._window).reshape(-1, self._window, 1):
            batch_size = np.count_nonzero(self._lengths > steps[0])
            positions = self._starts[:batch_size] + steps
            is_valid = steps < self._lengths[:batch_size]
            valid_idx = slice(None) if is_valid.all() else np.flatnonzero(is_valid)
            valid_positions = positions.ravel()[valid_idx]
            yield self._before.take(positions, mode="clip"), self._symbols.take(
                valid_positions
            ), valid_idx, valid_positions


class _GruLayer:
    """A GRU layer unrolled over one window. The constructor runs the forward pass."""

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        size = len(state)
        self._weights, self._inputs = weights, inputs
        self._embedded = weights["embedding"].take(inputs, axis=0)
        self._goes_on = (inputs != END_SYMBOL).astype(state.dtype)
        self._gates = weights["input"] @ self._embedded.transpose(0, 2, 1)
        self._gates += weights["gate_bias"][:, None]
        self._recalled = np.empty_like(self._gates)
        self._before, self.states = np.empty(
            (2, len(inputs), *state.shape), state.dtype
        )
        for state_mask, gates, hidden_proj, prev_state, next_state in zip(
            *self._by_step(), self.states
        ):
            np.matmul(
                weights["recurrent"],
                np.multiply(state, state_mask, out=prev_state),
                out=hidden_proj,
            )
            sigmoids = gates[: 2 * size]
            candidate = gates[2 * size :]
            sigmoids += hidden_proj[: 2 * size]
            sigmoids *= 0.5
            np.tanh(sigmoids, out=sigmoids)
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate += sigmoids[:size] * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoids[size:] * (prev_state - candidate), out=next_state
            )

    def backward(self, d_states: np.ndarray) -> Weights:
        """Backpropagate the hidden state gradients and return the layer's weight gradients."""
        size = d_states.shape[1]
        d_gates, d_hidden_projs = np.empty((2, *self._gates.shape), self._gates.dtype)
        d_prev_state = 0
        steps = zip(*self._by_step(), d_states, d_gates, d_hidden_projs)
        for (
            state_mask,
            gates,
            hidden_proj,
            prev_state,
            d_state,
            d_gate,
            d_hidden_proj,
        ) in reversed(list(steps)):
            reset = gates[:size]
            update = gates[size : 2 * size]
            candidate = gates[2 * size :]
            d_state += d_prev_state
            d_skip = d_state * update
            d_state -= d_skip
            np.multiply(d_state, 1 - candidate * candidate, out=d_gate[2 * size :])
            np.multiply(
                d_state * update, prev_state - candidate, out=d_gate[size : 2 * size]
            )
            np.multiply(d_gate[2 * size :], reset, out=d_hidden_proj[2 * size :])
            np.multiply(
                d_hidden_proj[2 * size :] * hidden_proj[2 * size :],
                1 - reset,
                out=d_gate[:size],
            )
            d_hidden_proj[: 2 * size] = d_gate[: 2 * size]
            d_prev_state = (
                d_skip + self._weights["recurrent"].T @ d_hidden_proj
            ) * state_mask

        d_embedded = (self._weights["input"].T @ d_gates).transpose(1, 0, 2)
        inputs = self._inputs.ravel().astype(np.intp)
        vocab_size = len(self._weights["embedding"])
        d_embedding_columns = [
            np.bincount(inputs, d_feature.ravel(), vocab_size)
            for d_feature in d_embedded
        ]
        return {
            "embedding": np.column_stack(d_embedding_columns).astype(d_gates.dtype),
            "input": (d_gates @ self._embedded).sum(axis=0),
            "recurrent": (d_hidden_projs @ self._before.transpose(0, 2, 1)).sum(axis=0),
            "gate_bias": d_gates.sum(axis=0).sum(axis=1),
        }

    def _by_step(self) -> tuple[np.ndarray, ...]:
        return self._goes_on, self._gates, self._recalled, self._before


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch of hidden states. Only members of the target's class are evaluated."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        class_count, class_size = weights["member_bias"].shape
        self._weights = weights
        self._order = np.argsort(targets, kind="stable")
        self._states = states.take(self._order, axis=0)
        classes, members = np.divmod(
            targets.take(self._order).astype(np.int32), class_size
        )
        bounds = np.searchsorted(classes, np.arange(class_count + 1)).tolist()
        self._parts = [slice(start, end) for start, end in zip(bounds, bounds[1:])]
        self._picks = [
            row * len(targets) + np.arange(len(targets)) for row in (classes, members)
        ]

        class_logits = weights["class"] @ self._states.T
        class_logits += weights["class_bias"][:, None]
        member_logits = np.repeat(weights["member_bias"].T, np.diff(bounds), axis=1)
        for member_weights, class_slice in zip(weights["member"], self._parts):
            member_logits[:, class_slice] += (
                member_weights @ self._states[class_slice].T
            )
        self._shares = (class_logits, member_logits)
        for logits in self._shares:
            np.exp(logits, out=logits)
            logits *= 1 / logits.sum(axis=0)

    def log_likelihoods(self) -> np.ndarray:
        log_probs = np.empty(len(self._order), self._states.dtype)
        tiny = np.finfo(log_probs.dtype).tiny
        log_probs[self._order] = sum(
            np.log(probs.take(target_idx) + tiny)
            for probs, target_idx in zip(self._shares, self._picks)
        )
        return log_probs

    def backward(self) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the output weights and hidden states. Overwrites the probabilities in place."""
        for probs, target_idx in zip(self._shares, self._picks):
            probs.put(target_idx, probs.take(target_idx) - 1)
        d_class_logits, d_member_logits = self._shares
        d_states = d_class_logits.T @ self._weights["class"]
        for member_weights, class_slice in zip(self._weights["member"], self._parts):
            d_states[class_slice] += d_member_logits[:, class_slice].T @ member_weights
        grads = {
            "class": d_class_logits @ self._states,
            "class_bias": d_class_logits.sum(axis=1),
            "member": np.stack(
                [
                    d_member_logits[:, class_slice] @ self._states[class_slice]
                    for class_slice in self._parts
                ]
            ),
            "member_bias": np.stack(
                [
                    d_member_logits[:, class_slice].sum(axis=1)
                    for class_slice in self._parts
                ]
            ),
        }
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return grads, d_states.take(inverse_order, axis=0)


def _flatten_states(states: np.ndarray) -> np.ndarray:
    """Reshape hidden states from (step, feature, batch) to (step * batch, feature)."""
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])
