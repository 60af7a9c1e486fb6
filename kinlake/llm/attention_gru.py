"""A bidirectional GRU with attention pooling that outputs one logit per input window.

Arrays have shape (steps, directions, units, windows), so both directions are computed in the same step.
"""

import numpy as np

from kinlake.llm.learning import Parameters, init_weights, sigmoid, softmax


def init_parameters(rng: np.random.Generator, inputs: int, units: int) -> Parameters:
    """Initialize random weights for ``inputs`` features per step and ``units`` hidden units per direction."""
    return {
        "input": init_weights(rng, 2, 3 * units, inputs),
        "recurrent": init_weights(rng, 2, 3 * units, units) / 2,
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": np.zeros(2 * units, np.float32),
        "output": init_weights(rng, 2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


class GruForwardPass:
    """A forward pass over inputs of shape (steps, inputs, windows), exposing ``logits`` and on-demand gradients."""

    def __init__(self, parameters: Parameters, inputs: np.ndarray):
        self._parameters = parameters
        self._units = units = parameters["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._hidden = hidden = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[-1]), inputs.dtype
        )
        self._trace = []
        for step, step_input in enumerate(self._inputs):
            input_proj = parameters["input"] @ step_input + parameters["gate_bias"]
            hidden_proj = parameters["recurrent"] @ hidden[step]
            gates = sigmoid(input_proj[:, units:] + hidden_proj[:, units:])
            reset, update = gates[:, :units], gates[:, units:]
            candidate = np.tanh(input_proj[:, :units] + reset * hidden_proj[:, :units])
            hidden[step + 1] = candidate + update * (hidden[step] - candidate)
            self._trace.append((reset, update, candidate, hidden_proj[:, :units]))

        self._states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
        self._weights = softmax(parameters["attention"] @ self._states, axis=0)
        self._votes = parameters["output"] @ self._states
        self._pooled = (self._weights * self._votes).sum(axis=0)
        self.logits = self._pooled + parameters["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` and return the parameter and input gradients."""
        parameters, units = self._parameters, self._units
        d_step_logits = self._weights * d_logits
        d_attention = d_step_logits * (self._votes - self._pooled)
        d_states = parameters["output"][:, None] * d_step_logits[:, None]
        d_states += parameters["attention"][:, None] * d_attention[:, None]
        d_outputs = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

        d_input_proj, d_hidden_proj = np.empty(
            (2, len(d_outputs), 2, 3 * units, len(d_logits)), d_states.dtype
        )
        d_hidden = 0
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(self._trace))
        ):
            d_hidden = d_hidden + d_outputs[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = (
                d_hidden * (self._hidden[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [d_candidate, d_reset, d_update], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_candidate * reset, d_reset, d_update],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_hidden = (
                d_hidden * update + parameters["recurrent"].mT @ d_hidden_proj[step]
            )

        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ self._hidden[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("suw,sw->u", self._states, d_attention),
            "output": np.einsum("suw,sw->u", self._states, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = parameters["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
