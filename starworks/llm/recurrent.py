"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

It maps each window of word embeddings to a logit. Arrays have shape (step, feature, window), so
that every operation in a time step runs over long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return random weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        name: init_matrix(1, 2 * hidden_size) for name in ("attention", "output")
    }
    weights["output_bias"] = np.zeros((1, 1), np.float32)
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = init_matrix(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


class _GruPass:
    """A single-direction GRU pass over all time steps."""

    def __init__(self, weights: Weights, direction: str, inputs: np.ndarray):
        self._names = [f"{direction}_{suffix}" for suffix in ("input", "state", "bias")]
        self._from_input, self._from_state, bias = (
            weights[name] for name in self._names
        )
        self._inputs, self._steps = inputs, []
        hidden_size = self._from_state.shape[1]
        self.states = np.empty(
            (len(inputs), hidden_size, inputs.shape[2]), inputs.dtype
        )
        state = np.zeros_like(self.states[0])
        for step, embeddings in enumerate(inputs):
            input_proj = self._from_input @ embeddings + bias
            state_proj = self._from_state @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            self._steps.append(
                (state, reset, update, candidate, state_proj[-hidden_size:])
            )
            self.states[step] = state = state + update * (candidate - state)

    def gradients(self, grad_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_input_proj = []
        grad_state_proj = []
        grad_recurrent = 0
        for grad_state, cache in zip(
            grad_states[::-1], reversed(self._steps), strict=True
        ):
            prev_state, reset, update, candidate, state_proj = cache
            grad_state = grad_state + grad_recurrent
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_input_proj.append(np.vstack([grad_reset, grad_update, grad_candidate]))
            grad_state_proj.append(
                np.vstack([grad_reset, grad_update, grad_candidate * reset])
            )
            grad_recurrent = (
                grad_state * (1 - update) + self._from_state.T @ grad_state_proj[-1]
            )
        grad_input_proj = np.stack(grad_input_proj[::-1])
        grad_state_proj = np.stack(grad_state_proj[::-1])
        prev_states = np.stack([cache[0] for cache in self._steps])
        step_grads = (
            grad_input_proj @ self._inputs.mT,
            grad_state_proj @ prev_states.mT,
            grad_input_proj.sum(2, keepdims=True),
        )
        grad_weights = {
            name: grads.sum(0)
            for name, grads in zip(self._names, step_grads, strict=True)
        }
        return grad_weights, self._from_input.T @ grad_input_proj


class ForwardPass:
    """A forward pass over a batch of windows; ``mask`` is true for non-padding time steps."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        self._sweeps = [
            (_GruPass(weights, name, inputs[order]), order)
            for name, order in _DIRECTIONS.items()
        ]
        self._states = np.concatenate(
            [gru.states[order] for gru, order in self._sweeps], axis=1
        )
        scores = np.where(mask[:, None], weights["attention"] @ self._states, -1e9)
        exp_scores = np.exp(scores - scores.max(0))
        self._shares = exp_scores / exp_scores.sum(0)
        self._pooled = (self._shares * self._states).sum(0)
        self.logits = (weights["output"] @ self._pooled + weights["output_bias"])[0]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits; return weight and input gradients."""
        grad_pooled = self._weights["output"].T * grad_logits
        grad_attention_centred = ((self._states - self._pooled) * grad_pooled).sum(
            1, keepdims=True
        )
        grad_scores = self._shares * grad_attention_centred
        grad_states = (
            self._shares * grad_pooled + self._weights["attention"].T * grad_scores
        )
        grad_weights = {
            "attention": (grad_scores @ self._states.mT).sum(0),
            "output": grad_logits[None] @ self._pooled.T,
            "output_bias": grad_logits.sum().reshape(1, 1),
        }
        grad_inputs = 0
        for (gru, order), grad_gru_states in zip(
            self._sweeps, np.split(grad_states, 2, 1), strict=True
        ):
            grad_gru_weights, grad_gru_inputs = gru.gradients(grad_gru_states[order])
            grad_weights |= grad_gru_weights
            grad_inputs = grad_inputs + grad_gru_inputs[order]
        return grad_weights, grad_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = {
            name: np.zeros_like([weight, weight]) for name, weight in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
