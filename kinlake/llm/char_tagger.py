"""A character-level bidirectional LSTM with a linear-chain CRF layer. Tag 0 is the outside tag (ordinary text).

Per-step arrays have shape (units, directions, windows), so both directions are computed together. Softsign,
``x / (1 + |x|)``, is a much cheaper replacement for tanh and, shifted to be positive, for the gate sigmoid.
Every sequence is implicitly preceded and followed by tag 0.
"""

import numpy as np

from kinlake.llm.batches import concat_ranges
from kinlake.llm.learning import Parameters, init_weights, scatter_add_rows

EMBEDDING, UNITS = 7, 8
WRITE, KEEP, READ, CANDIDATE = (
    slice(index * UNITS, (index + 1) * UNITS) for index in range(4)
)
GATE_SLICE = slice(0, 3 * UNITS)


def init_parameters(rng: np.random.Generator, symbols: int, n_tags: int) -> Parameters:
    """Initialize random weights with a positive forget-gate bias. The last cell input is a constant 1 for the bias."""
    cell_weights = 2 * init_weights(rng, 2, 4 * UNITS, UNITS + EMBEDDING + 1)
    cell_weights[:, KEEP, -1] = 2
    return {
        "symbols": init_weights(rng, symbols, EMBEDDING),
        "cell": cell_weights,
        "emission": init_weights(rng, 2, n_tags, UNITS),
        "emission_bias": np.zeros((n_tags, 1), np.float32),
        "transitions": 3 * np.eye(n_tags, dtype=np.float32),
    }


class LstmForwardPass:
    """A forward pass from symbols of shape (steps, windows) to ``emissions`` of shape (steps, tags, windows)."""

    def __init__(
        self, parameters: Parameters, symbols: np.ndarray, learning: bool = False
    ):
        self._parameters = parameters
        self._symbols = symbols
        self._trace = []
        n_steps, n_windows = symbols.shape
        dtype = parameters["cell"].dtype
        embedded = np.ascontiguousarray(parameters["symbols"].take(symbols, axis=0).mT)
        self.emissions = np.tile(parameters["emission_bias"], (n_steps, 1, n_windows))

        inputs = np.zeros((UNITS + EMBEDDING + 1, 2, n_windows), dtype)
        inputs[-1] = 1
        hidden = inputs[:UNITS]
        cell_state = np.zeros_like(inputs[:UNITS])
        preactivations = np.empty((4 * UNITS, 2, n_windows), dtype)
        for step in range(n_steps):
            inputs[UNITS:-1, 0], inputs[UNITS:-1, 1] = embedded[step], embedded[~step]
            np.matmul(
                parameters["cell"],
                _to_direction_major(inputs),
                out=_to_direction_major(preactivations),
            )
            gates = _softsign(preactivations)
            gates[GATE_SLICE] += 1
            prev_cell_state = cell_state
            cell_state = gates[KEEP] * cell_state
            cell_state += gates[WRITE] * gates[CANDIDATE]
            cell_state *= 0.5
            cell_activation = _softsign(cell_state)
            if learning:
                self._trace.append(
                    (inputs.copy(), gates, prev_cell_state, cell_activation)
                )
            np.multiply(gates[READ], cell_activation, out=hidden)
            forward_emissions, backward_emissions = parameters[
                "emission"
            ] @ _to_direction_major(hidden)
            self.emissions[step] += forward_emissions
            self.emissions[~step] += backward_emissions

    def gradients(self, d_emissions: np.ndarray) -> Parameters:
        """Backpropagate the loss gradient ``d_emissions``. Requires a forward pass with ``learning=True``."""
        cell_weights, emission_weights, embedding_table = (
            self._parameters[name] for name in ("cell", "emission", "symbols")
        )
        d_cell_weights = np.zeros_like(cell_weights)
        d_emission_weights = np.zeros_like(emission_weights)
        d_embedded = np.zeros((EMBEDDING, *self._symbols.shape), cell_weights.dtype)
        d_hidden = d_cell_state = 0
        for step, (inputs, gates, prev_cell_state, cell_activation) in reversed(
            list(enumerate(self._trace))
        ):
            d_step_emissions = d_emissions[[step, ~step]]
            d_emission_weights += (
                d_step_emissions @ _to_direction_major(gates[READ] * cell_activation).mT
            )
            d_hidden = d_hidden + _to_direction_major(
                emission_weights.mT @ d_step_emissions
            )
            d_cell_state = 0.5 * (
                d_cell_state
                + gates[READ] * d_hidden * (1 - np.abs(cell_activation)) ** 2
            )
            d_gates = [
                gates[CANDIDATE] * d_cell_state,
                prev_cell_state * d_cell_state,
                cell_activation * d_hidden,
                gates[WRITE] * d_cell_state,
            ]
            centered_gates = gates.copy()
            centered_gates[GATE_SLICE] -= 1
            d_preactivations = _to_direction_major(
                np.concatenate(d_gates) * (1 - np.abs(centered_gates)) ** 2
            )
            d_cell_weights += d_preactivations @ _to_direction_major(inputs).mT
            d_inputs = _to_direction_major(cell_weights.mT @ d_preactivations)
            d_embedded[:, step] += d_inputs[UNITS:-1, 0]
            d_embedded[:, ~step] += d_inputs[UNITS:-1, 1]
            d_hidden = d_inputs[:UNITS]
            d_cell_state = gates[KEEP] * d_cell_state
        return {
            "symbols": scatter_add_rows(
                self._symbols.ravel(),
                d_embedded.reshape(EMBEDDING, -1).T,
                len(embedding_table),
            ),
            "cell": d_cell_weights,
            "emission": d_emission_weights,
            "emission_bias": d_emissions.sum(axis=(0, 2))[:, None],
        }


def compute_crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients of the tags' negative log-likelihood using forward-backward."""
    boundary = np.zeros((1, *emissions.shape[1:]))
    boundary[:, 0] = 1
    shifted_emissions = (emissions - emissions.max(axis=1, keepdims=True)).astype(
        np.float64
    )
    exp_emissions = np.concatenate([boundary, np.exp(shifted_emissions), boundary])
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for step in range(1, len(exp_emissions)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0)
        backward[-1 - step] *= exp_transitions @ backward[-step]
        backward[-1 - step] /= backward[-1 - step].sum(axis=0)

    marginals = (exp_transitions.T @ forward[:-1]) * backward[1:]
    normalizers = marginals.sum(axis=1, keepdims=True)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (backward[1:] / normalizers).mT
    ).sum(axis=0)
    one_hot_tags = np.concatenate(
        [boundary, tags[:, None] == np.arange(len(exp_transitions))[:, None], boundary]
    )
    d_emissions = (marginals / normalizers - one_hot_tags[1:])[:-1]
    return d_emissions.astype(emissions.dtype), expected_transitions - (
        one_hot_tags[:-1] @ one_hot_tags[1:].mT
    ).sum(axis=0)


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path of each full sequence, given concatenated emissions of shape (positions, tags).

    A position is pruned to tag 0 if no run of other tags through it could score higher. Pruned positions split
    the sequences into short independent segments, and only those are decoded, as one vectorized batch.
    """
    relative_transitions = transitions - transitions[0, 0]
    enter_score = relative_transitions[0, 1:].max()
    stay_score = relative_transitions[1:, 1:].max()
    exit_score = relative_transitions[1:, 0].max()
    cumulative_gain = np.append(
        0,
        np.cumsum(
            emissions[:, 1:].max(axis=1) - emissions[:, 0] + stay_score,
            dtype=np.float64,
        ),
    )
    max_run_gain = np.maximum.accumulate(cumulative_gain[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(cumulative_gain[:-1])
    is_candidate = max_run_gain + enter_score + exit_score - stay_score >= 0

    tags = np.zeros(len(emissions), np.int16)
    starts, lengths = find_nonzero_runs(is_candidate, offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    # Segments are sorted by descending length, so those still active at any step form a prefix.
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    segment_offsets = np.cumsum(lengths) - lengths
    scores = emissions[concat_ranges(starts, lengths)].astype(np.float64)
    scores[segment_offsets] += transitions[0]
    for step, n_active in enumerate(active_counts[1:], 1):
        positions = segment_offsets[:n_active] + step
        scores[positions] += (scores[positions - 1, :, None] + transitions).max(axis=1)
    next_tags = np.zeros(len(starts), np.int64)
    for step, n_active in reversed(list(enumerate(active_counts))):
        next_tags[:n_active] = (
            scores[segment_offsets[:n_active] + step]
            + transitions.T[next_tags[:n_active]]
        ).argmax(axis=1)
        tags[starts[:n_active] + step] = next_tags[:n_active]
    return tags


def find_nonzero_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal nonzero values, splitting runs at ``offsets``."""
    bounds = np.union1d(np.flatnonzero(values[1:] != values[:-1]) + 1, offsets)
    is_nonzero = values[bounds[:-1]] != 0
    return bounds[:-1][is_nonzero], np.diff(bounds)[is_nonzero]


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _to_direction_major(values: np.ndarray) -> np.ndarray:
    return values.swapaxes(0, 1)
