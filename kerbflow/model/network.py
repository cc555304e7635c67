"""NumPy forward and backward passes for the sensors in a single task.

The LSTM (Hochreiter and Schmidhuber, 1997) has the standard layout: input, forget, cell and output
gates, two bias vectors and a zero initial state.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

LSTM_LAYERS = ("lstm1", "lstm2")
# Maximum sequences per batch, so that one time step fits in the CPU cache.
GROUP_SEQUENCES = 512
# Backpropagation needs 192 cached values per step. Batches beyond this step limit are recomputed.
REMEMBERED_STEPS = 200_000
# Per-step activation slots: input, forget and output gates, candidate, new cell state and its tanh.
KEEP_NEW, KEEP_OLD, SHOW, CANDIDATE, CELL, SQUASHED, NOTE_SLOTS = range(7)
CACHE_LINE_BYTES = 64


class Dropout(NamedTuple):
    """Dropout rate and random seed for the first LSTM layer's outputs."""

    rate: float = 0.0
    seed: int = 0


class Sequences(NamedTuple):
    """Concatenated sequences with their lengths, hash keys and initial states."""

    values: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    starts: np.ndarray | None = None

    def only(self, mask: np.ndarray) -> "Sequences":
        """Return the sequences selected by a boolean mask."""
        values = self.values[np.repeat(mask, self.lengths)]
        starts = None if self.starts is None else self.starts[mask]
        return Sequences(values, self.lengths[mask], self.keys[mask], starts)


def hidden_units(weights: Weights) -> int:
    """Return the hidden size of an LSTM layer."""
    return weights["lstm1_hidden"].shape[1]


def state_width(weights: Weights) -> int:
    """Return the state size: each layer's cell then hidden state, ending in the LSTM's output."""
    return 2 * len(LSTM_LAYERS) * hidden_units(weights)


def graph_layers(weights: Weights) -> list[str]:
    """Return the names of the graph convolution layers, in order."""
    count = sum(name.startswith("gcn") and name.endswith("_weight") for name in weights)
    return [f"gcn{index}" for index in range(1, count + 1)]


def cast_weights(weights: Weights, precision: str) -> Weights:
    """Cast the weights to the given NumPy dtype."""
    return {name: tensor.astype(precision) for name, tensor in weights.items()}


def flatten(tensors: Weights, template: Weights) -> np.ndarray:
    """Flatten tensors into one vector in ``template`` order, zero-filling any that are missing."""
    return np.concatenate(
        [
            tensors.get(name, np.zeros_like(tensor)).ravel()
            for name, tensor in template.items()
        ]
    )


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split a vector into tensors shaped like ``template``; the inverse of :func:`flatten`."""
    chunks = np.split(
        vector, np.cumsum([tensor.size for tensor in template.values()])[:-1]
    )
    return {
        name: chunk.reshape(template[name].shape)
        for name, chunk in zip(template, chunks)
    }


class ScratchBuffer:
    """A tape buffer shared by encoders that run sequentially, to avoid slow reallocation."""

    def __init__(self) -> None:
        self._memory, self._used = np.empty(0), 0

    def clear(self, size: int, precision: np.dtype) -> None:
        """Reset the buffer to fit ``size`` elements, invalidating previously returned arrays."""
        if size > self._memory.size or precision != self._memory.dtype:
            self._memory = _allocate_aligned(size, precision)
        self._used = 0

    def take(self, shape: tuple[int, ...]) -> np.ndarray:
        """Return an uninitialised array backed by the buffer."""
        start, self._used = self._used, self._used + math.prod(shape)
        return self._memory[start : self._used].reshape(shape)


class Span(NamedTuple):
    """Steps with a fixed set of active sequences: initial state, inputs, masks and activations."""

    first_step: int
    before: np.ndarray
    values: np.ndarray
    masks: list
    notes: np.ndarray | None


class LSTMLayer:
    """A stateful LSTM layer. All steps reuse one buffer, which stays in the CPU cache."""

    def __init__(self, matrix: np.ndarray, max_batch_size: int):
        self._matrix = matrix
        self._half = np.array(0.5, matrix.dtype)
        self._one = np.array(1, matrix.dtype)
        self._height = NOTE_SLOTS * len(matrix) // 4 + matrix.shape[1]
        self._memory = _allocate_aligned(self._height * max_batch_size, matrix.dtype)

    def enter(self, state: np.ndarray) -> None:
        """Load the cell and hidden states of a span's active sequences."""
        _, units, batch_size = state.shape
        rows = self._memory[: self._height * batch_size].reshape(-1, batch_size)
        self._work = rows[: NOTE_SLOTS * units].reshape(-1, units, batch_size)
        self._gates = self._work[:CELL]
        self._gate_rows, self._stacked = (
            rows[: CELL * units],
            rows[NOTE_SLOTS * units :],
        )
        self.below, self.output = (
            self._stacked[: -units - 1],
            self._stacked[-units - 1 : -1],
        )
        self.cell, self.output[:], self._stacked[-1] = state[0], state[1], 1

    def step(self, cache: np.ndarray | None = None) -> None:
        """Update ``cell`` and ``output`` for one time step, using the input in ``below``.

        Activations are saved to ``cache`` if it is given.
        """
        cache = self._work if cache is None else cache
        cell = cache[CELL]
        tanh_cell = cache[SQUASHED]
        sigmoids = cache[:CANDIDATE]
        np.matmul(self._matrix, self._stacked, out=self._gate_rows)
        np.tanh(self._gates, out=cache[:CELL])
        sigmoids *= self._half
        sigmoids += self._half
        self.cell = np.multiply(cache[KEEP_OLD], self.cell, out=cell)
        cell += np.multiply(cache[KEEP_NEW], cache[CANDIDATE], out=tanh_cell)
        np.multiply(cache[SHOW], np.tanh(cell, out=tanh_cell), out=self.output)

    def recall(self, cache: np.ndarray) -> None:
        """Restore the state at the end of a step from its cached activations."""
        self.cell = cache[CELL]
        np.multiply(cache[SHOW], cache[SQUASHED], out=self.output)

    def step_back(
        self, cache: np.ndarray, d_state: np.ndarray, d_matrix: np.ndarray
    ) -> np.ndarray:
        """Backpropagate one step and return the pre-activation gradients in standard gate order.

        The layer must hold the state from before that step. Accumulates into ``d_matrix``,
        overwrites the hidden state gradient and propagates the cell gradient back in place.
        """
        work = self._work
        d_cell = d_state[0]
        d_hidden = d_state[1]
        tanh_cell = cache[SQUASHED]
        d_input_gate = work[0]
        d_forget_gate = work[1]
        d_candidate = work[2]
        d_output_gate = work[3]
        temp = work[CELL]
        d_hidden *= cache[SHOW]
        np.multiply(d_hidden, tanh_cell, out=d_output_gate)
        d_hidden -= np.multiply(d_output_gate, tanh_cell, out=temp)
        d_cell += d_hidden
        d_output_gate *= np.subtract(self._one, cache[SHOW], out=temp)
        np.multiply(d_cell, cache[KEEP_NEW], out=d_candidate)
        d_candidate += np.multiply(d_candidate, cache[CANDIDATE], out=d_input_gate)
        d_candidate *= np.subtract(self._one, cache[CANDIDATE], out=temp)
        d_input_gate *= np.subtract(self._one, cache[KEEP_NEW], out=temp)
        d_cell *= cache[KEEP_OLD]
        np.multiply(d_cell, self.cell, out=d_forget_gate)
        d_forget_gate *= np.subtract(self._one, cache[KEEP_OLD], out=temp)
        d_matrix += self._gate_rows @ self._stacked.T
        return self._gate_rows


class Encoder:
    """A two-layer LSTM over variable-length sequences, computed in the dtype of the weights.

    Sequences are stored as columns, longest first, and aligned to end on the same step. The active
    sequences at any step are therefore the leading columns, and no padding is needed.

    Dropout doesn't affect the first layer, so a dropout-free pass needs only a copy of the second,
    enabled by ``twin``. Its cell and hidden state are appended to every state but get no gradient.
    """

    def __init__(
        self,
        weights: Weights,
        sequences: Sequences,
        dropout: Dropout = Dropout(),
        twin: bool = False,
        scratch: ScratchBuffer | None = None,
    ):
        self._units = hidden_units(weights)
        self._matrices = [
            np.column_stack(
                [
                    weights[f"{layer}_input"],
                    weights[f"{layer}_hidden"],
                    weights[f"{layer}_input_bias"] + weights[f"{layer}_hidden_bias"],
                ]
            )
            for layer in LSTM_LAYERS
        ]
        self._precision = self._matrices[0].dtype
        # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so a single tanh call computes all four gates.
        gate_scales = np.repeat([0.5, 0.5, 1.0, 0.5], self._units)[:, None].astype(
            self._precision
        )
        slot_order = np.arange(4 * self._units).reshape(4, -1)[[0, 1, 3, 2]].ravel()
        matrix1, matrix2 = self._matrices
        self._layers = [
            LSTMLayer((matrix * gate_scales)[slot_order], GROUP_SEQUENCES)
            for matrix in [matrix1] + [matrix2] * (1 + twin)
        ]
        # Neither the input values nor the constant bias input need a gradient.
        self._passing_back = [
            matrix1[:, -self._units - 1 : -1].T.copy(),
            matrix2[:, :-1].T.copy(),
        ]

        values, self._lengths, keys, starts = sequences
        self._values = values.astype(self._precision)
        self._keys = keys.view(np.uint64)
        self._lasts = np.cumsum(self._lengths) - 1
        self._width = state_width(weights)
        zeros = np.zeros((len(keys), self._width + 2 * self._units * twin))
        self._starts = zeros if starts is None else starts
        self._dropout = dropout
        self._scratch = scratch or ScratchBuffer()
        self._kept_factor = self._precision.type(1) / (1 - dropout.rate)
        self._groups = [(batch, []) for batch in _groups_by_length(self._lengths)]

    def forward(self, for_training: bool = False) -> np.ndarray:
        """Run the forward pass and return the final states, one row per sequence."""
        final_states = np.empty_like(self._starts)
        step_budget = REMEMBERED_STEPS if for_training else 0
        if for_training:
            self._clear_scratch()
        for batch, tape in self._groups:
            step_budget -= self._lengths[batch].sum()
            final_states[batch] = self._advance(
                batch, tape if step_budget >= 0 else None
            )
        return final_states

    def backward(self, d_final: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the LSTM weight and initial state gradients, given the final state gradients."""
        d_initial = np.empty((len(self._starts), self._width))
        d_matrices = [np.zeros_like(matrix) for matrix in self._matrices]
        for batch, tape in self._groups:
            # Cached batches come first, so their tapes are consumed before the buffer is reset.
            if not tape:
                self._clear_scratch()
                self._advance(batch, tape)
            d_initial[batch] = self._rewind(tape, d_final[batch], d_matrices)

        gradient = {}
        for layer, d_matrix in zip(LSTM_LAYERS, d_matrices):
            gradient[f"{layer}_input"] = d_matrix[:, : -self._units - 1]
            gradient[f"{layer}_hidden"] = d_matrix[:, -self._units - 1 : -1]
            gradient[f"{layer}_input_bias"] = gradient[f"{layer}_hidden_bias"] = (
                d_matrix[:, -1]
            )
        return gradient, d_initial

    def _clear_scratch(self) -> None:
        size_per_step = len(LSTM_LAYERS) * NOTE_SLOTS * self._units
        steps = int(self._lengths.max(initial=REMEMBERED_STEPS))
        self._scratch.clear(steps * size_per_step, self._precision)

    def _advance(self, batch: np.ndarray, tape: list[Span] | None) -> np.ndarray:
        """Compute a batch's final states, recording spans on ``tape`` for the backward pass."""
        active_counts = np.cumsum(np.bincount(self._lengths[batch])[:0:-1])
        offsets = self._lasts[batch] - (len(active_counts) - 1)
        starts = self._as_columns(self._starts[batch])
        masks = self._masks(batch, active_counts)
        boundaries = np.flatnonzero(
            np.diff(active_counts, prepend=0, append=0)
        ).tolist()
        for step, end in pairwise(boundaries):
            count = int(active_counts[step])
            initial_state = (
                self._joined(starts[..., :count])
                if step
                else starts[..., :count].copy()
            )
            values = self._values.take(np.arange(step, end)[:, None] + offsets[:count])
            shape = (end - step, len(LSTM_LAYERS), NOTE_SLOTS, self._units, count)
            caches = None if tape is None else self._scratch.take(shape)
            self._advance_span(
                span := Span(step, initial_state, values, masks[step:end], caches)
            )
            if tape is not None:
                tape.append(span)
        return self._joined(starts).reshape(-1, len(batch)).T

    def _advance_span(self, span: Span) -> None:
        layer1, layer2, *eval_layers = self._layers
        for index, layer in enumerate(self._layers):
            layer.enter(span.before[index])
        for step, mask in enumerate(span.masks):
            caches = (None, None) if span.notes is None else span.notes[step]
            layer1.below[0] = span.values[step]
            layer1.step(caches[0])
            layer2.below[:] = self._dropped(layer1.output, mask)
            layer2.step(caches[1])
            for eval_layer in eval_layers:
                eval_layer.below[:] = layer1.output
                eval_layer.step()

    def _joined(self, starts: np.ndarray) -> np.ndarray:
        """Return the states of the active sequences, followed by the ``starts`` of the rest."""
        state = np.empty_like(starts)
        active_count = self._layers[0].cell.shape[1]
        state[..., active_count:] = starts[..., active_count:]
        for index, layer in enumerate(self._layers):
            state[index, 0, :, :active_count], state[index, 1, :, :active_count] = (
                layer.cell,
                layer.output,
            )
        return state

    def _dropped(self, values: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
        return values if mask is None else values * (mask * self._kept_factor)

    def _rewind(
        self, tape: list[Span], d_final: np.ndarray, d_matrices: list
    ) -> np.ndarray:
        """Consume a batch's tape, accumulate ``d_matrices`` and return initial state gradients."""
        d_state = self._as_columns(d_final)
        d_initial = np.zeros_like(d_state)
        while tape:
            span = tape.pop()
            count = span.values.shape[1]
            d_initial[..., count : d_state.shape[-1]] = d_state[..., count:]
            d_state = d_state[..., :count].copy()
            if not self._rewind_span(span, d_state, d_matrices):
                tape.clear()
        d_initial[..., : d_state.shape[-1]] = d_state
        return d_initial.reshape(-1, len(d_final)).T

    def _rewind_span(self, span: Span, d_state: np.ndarray, d_matrices: list) -> bool:
        """Backpropagate ``d_state`` through a span in place; return False if it has vanished."""
        units = self._units
        d_layer1 = d_state[0]
        d_layer2 = d_state[1]
        underflow_threshold = np.finfo(self._precision).tiny ** 0.5
        layer1, layer2 = layers = self._layers[:2]
        for index, layer in enumerate(layers):
            layer.enter(span.before[index])
        layer1.recall(span.notes[-1, 0])
        for step in reversed(range(len(span.values))):
            mask = span.masks[step]
            layer1.below[0], layer2.below[:] = span.values[step], self._dropped(
                layer1.output, mask
            )
            for index, layer in enumerate(layers):
                if step:
                    layer.recall(span.notes[step - 1, index])
                else:
                    layer.cell, layer.output[:] = (
                        span.before[index, 0],
                        span.before[index, 1],
                    )
            d_gates = layer2.step_back(span.notes[step, 1], d_layer2, d_matrices[1])
            d_stacked = self._passing_back[1] @ d_gates
            d_layer2[1] = d_stacked[units:]
            d_layer1[1] += self._dropped(d_stacked[:units], mask)
            d_gates = layer1.step_back(span.notes[step, 0], d_layer1, d_matrices[0])
            np.matmul(self._passing_back[0], d_gates, out=d_layer1[1])
            # Flush vanishing gradients to zero, because arithmetic on subnormal numbers is slow.
            if (span.first_step + step) % 16 == 0:
                d_state[abs(d_state) < underflow_threshold] = 0
                # Stop once the gradient is all zeros, as earlier steps would contribute nothing.
                if not d_state.any():
                    return False
        return True

    def _as_columns(self, states: np.ndarray) -> np.ndarray:
        """Convert state rows to shape (layer, cell or hidden state, unit, sequence)."""
        columns = states.T.astype(self._precision, order="C")
        return columns.reshape(-1, 2, self._units, len(states))

    def _masks(self, batch: np.ndarray, active_counts: np.ndarray) -> list:
        """Generate per-step dropout masks by hashing the seed, sequence key, step and unit.

        A sequence's masks are therefore deterministic across partitionings and task retries.
        """
        rate, seed = self._dropout
        if not rate:
            return [None] * len(active_counts)
        keys = self._keys[batch]
        steps = np.arange(len(active_counts), dtype=np.uint64)[::-1]
        active_keys = np.concatenate([keys[:count] for count in active_counts])
        step_hashes = np.repeat(
            _splitmix64(steps + np.uint64(seed << 32)), active_counts
        )
        # Each 64-bit hash provides 16-bit random draws for four units.
        word_offsets = np.arange(-(-self._units // 4), dtype=np.uint64)
        draws = _splitmix64((active_keys ^ step_hashes)[:, None] + word_offsets).view(
            np.uint16
        )
        keep_mask = (draws[:, : self._units] >= rate * 2**16).T.copy()
        return np.split(keep_mask, np.cumsum(active_counts)[:-1], axis=1)


def _allocate_aligned(size: int, precision: np.dtype) -> np.ndarray:
    """Allocate an uninitialised vector, aligned to a cache line for faster arithmetic."""
    buffer = np.empty(size * precision.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(size, precision, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def _groups_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of sequence indices, longest first, sized to fit the activation cache."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        batch_size = np.clip(
            REMEMBERED_STEPS // lengths[remaining[0]], 1, GROUP_SEQUENCES
        )
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
