"""Executor-side functions that run the model on Arrow batches.

Training operates on *blocks*: the sequence parts and links of a group of neighbouring sensors. An
evaluation is a list of steps, and after each step a block may send messages to other blocks. Each
block finally returns a vector of partial sums, and these are added element-wise across blocks.

The messages a block sends along its links depend only on its *boundary*, the sensors within a few
hops of another block, so message passing runs on the boundaries alone. Once all messages have
arrived, a block runs its full forward and backward pass in a single step.
"""

import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.model.network import (
    Dropout,
    Encoder,
    ScratchBuffer,
    Sequences,
    Weights,
    flatten,
    graph_layers,
    hidden_units,
    state_width,
)

Batches = Iterable[pa.RecordBatch]
# Message payloads keyed by destination block (outgoing) or source block (incoming).
Messages = dict[int, np.ndarray]

SUMS_SCHEMA = "sums binary"
POST_SCHEMA = "block int, sender int, payload binary"
# Layout of the sums vector: the two losses, the number of blocks with an unsent state, the number
# with an unsent gradient, then the flattened gradient.
TRAIN_LOSS, VALIDATION_LOSS, UNSENT_STATES, UNSENT_GRADIENTS, LOSS_SLOTS = range(5)
# Rounding tolerance for comparing states, in units in the last place (ULPs).
ROUNDING_UNITS = 32
# Steps that don't need the ``values`` column, which accounts for most of a block's size.
GRAPH_STEPS = {"offer", "accept"}

_PART_ARRAYS = {"values": "double", "length": "int", "key": "bigint", "part": "int"}
_SENSOR_ARRAYS = dict.fromkeys(
    ["target", "train_weight", "validation_weight"], "double"
)
_LINK_ARRAYS = {"peer": "int", "channel": "bigint", "own": "int", "weight": "double"}
_ARRAYS = _PART_ARRAYS | _SENSOR_ARRAYS | _LINK_ARRAYS
BLOCK_SCHEMA = "block int, next_block int, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ARRAYS.items()
)


class EvaluationRequest(NamedTuple):
    """Evaluation inputs. With ``twin``, validation uses a second forward pass without dropout."""

    weights: Weights
    dropout: Dropout
    twin: bool
    trains: bool
    scratch: ScratchBuffer

    @property
    def mixings(self) -> int:
        """The number of message-passing rounds: one per graph layer, doubled when training."""
        return len(graph_layers(self.weights)) * (1 + self.trains)


class EvaluationResult(NamedTuple):
    """Both losses and, when training, the gradients of the graph layers' weights and input."""

    losses: tuple[float, float]
    gradient: Weights
    upstream: np.ndarray


def encode(weights: Weights, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run the LSTM from each part's ``start`` and replace ``inputs`` with the final ``state``."""
    for batch in filter(len, batches):
        start_col = batch["start"]
        inputs = batch["inputs"]
        starts = np.zeros((len(batch), state_width(weights)))
        starts[np.asarray(start_col.is_valid())] = np.reshape(
            start_col.flatten(), (-1, starts.shape[1])
        )
        lengths = inputs.value_lengths().to_numpy()
        keys = np.zeros(len(batch), np.int64)
        parts = Sequences(inputs.flatten().to_numpy(), lengths, keys, starts)
        ends = Encoder(weights, parts).forward()
        states = pa.ListArray.from_arrays(
            np.arange(0, ends.size + 1, ends.shape[1]), ends.ravel()
        )
        yield batch.drop_columns("inputs").append_column("state", states)


def pack_block(parts: pa.Table, links: pa.Table) -> pa.Table:
    """Pack a block's parts and links into one row of flat arrays, replacing names with indices.

    Links with the same ``peer`` and ``pivot`` form a channel, which carries one weighted sum.
    """
    parts = parts.sort_by("position")
    block = parts["block"][0]
    sensors = parts.filter(pc.field("part") == 0)
    is_local = pc.equal(links["peer"], block)
    index_cols = {
        "own": pc.index_in(links["own"], sensors["sensor"]),
        "receiver": pc.if_else(
            is_local, pc.index_in(links["pivot"], sensors["sensor"]), 0
        ),
    }
    links = (
        pa.table(
            index_cols | {name: links[name] for name in ("peer", "pivot", "weight")}
        )
        .drop_null()
        .sort_by([(name, "ascending") for name in ("peer", "receiver", "pivot", "own")])
    )
    pivots = pc.index_in(links["pivot"], links["pivot"].unique())
    is_new_channel = np.diff(
        [links["peer"].to_numpy(), pivots.to_numpy()], prepend=-1
    ).any(axis=0)

    arrays = {
        "values": pc.list_flatten(parts["inputs"]),
        "length": pc.list_value_length(parts["inputs"]),
        **{name: parts[name] for name in ("key", "part")},
        **{name: sensors[name] for name in _SENSOR_ARRAYS},
        "peer": links["peer"],
        "channel": pa.chunked_array([np.cumsum(is_new_channel) - 1]),
        **{name: links[name] for name in ("own", "weight")},
    }
    packed = {
        name: pa.ListArray.from_arrays([0, len(array)], array.combine_chunks())
        for name, array in arrays.items()
    }
    return pa.table(
        {"block": parts["block"][:1], "next_block": parts["next_block"][-1:], **packed}
    )


class Graph:
    """The graph convolution layers over a block's sensors, or a subset of them."""

    def __init__(self, block: int, arrays: dict[str, np.ndarray]):
        self._block, self._arrays = block, arrays
        self._peer, self._channel, self._own, self._weight = map(
            arrays.get, _LINK_ARRAYS
        )
        self._is_local = self._peer == block
        # Every sensor has a self-loop, so local channels map one-to-one to sensors, in order.
        local_channels = self._channel[self._is_local]
        self._receiver = local_channels - local_channels[:1]
        channel_starts = np.flatnonzero(np.diff(self._channel, prepend=-1))
        self._peers, self._peer_starts = np.unique(
            self._peer[channel_starts], return_index=True
        )

    def rim(self, num_rounds: int) -> np.ndarray:
        """Return the boundary mask: sensors that can affect another block within ``num_rounds``."""
        is_boundary = np.zeros(len(self._arrays["target"]), bool)
        is_boundary[self._own[~self._is_local]] = True
        senders = self._own[self._is_local]
        for _ in range(num_rounds - 1):
            is_boundary[self._receiver[is_boundary[senders]]] = True
        return is_boundary

    def only(self, is_boundary: np.ndarray) -> "Graph":
        """Return the subgraph for a mask from :meth:`rim`, including its links to other blocks."""
        link_mask = is_boundary[self._own]
        link_mask[self._is_local] &= is_boundary[self._receiver]
        links = {
            "peer": self._peer[link_mask],
            "channel": np.cumsum(np.diff(self._channel[link_mask], prepend=-1) > 0) - 1,
            "own": (np.cumsum(is_boundary) - 1)[self._own[link_mask]],
            "weight": self._weight[link_mask],
        }
        sensors = {name: self._arrays[name][is_boundary] for name in _SENSOR_ARRAYS}
        return Graph(self._block, links | sensors)

    def run(
        self, request: EvaluationRequest, outputs: np.ndarray, posts: list[Messages]
    ) -> Messages | EvaluationResult:
        """Run the graph layers on the LSTM outputs, replaying each message round in ``posts``.

        Returns the next round's outgoing messages, or the result if no rounds remain. Recomputing
        from the start is cheaper than shuffling every layer's activations between rounds.
        """
        layers = self._layers(request, outputs.astype(float))
        result = next(layers)
        for incoming in posts:
            result = layers.send(incoming)
        return result

    def _layers(self, request: EvaluationRequest, features: np.ndarray) -> Generator:
        weights = request.weights
        inputs = {}
        gradient = {}
        for layer in graph_layers(weights):
            inputs[layer] = features[:, 0]
            aggregated = yield from self._mix(
                np.tensordot(features, weights[f"{layer}_weight"].T, 1)
            )
            output = aggregated + weights[f"{layer}_bias"]
            features = np.maximum(output, 0)

        target, train_weight, validation_weight = map(self._arrays.get, _SENSOR_ARRAYS)
        errors = output[..., 0] - target[:, None]
        losses = (
            train_weight @ errors[:, 0] ** 2,
            validation_weight @ errors[:, -1] ** 2,
        )
        upstream = 2 * train_weight[:, None] * errors[:, :1]
        while request.trains and inputs:
            layer, layer_input = inputs.popitem()
            gradient[f"{layer}_bias"] = upstream.sum(axis=0)
            aggregated = yield from self._mix(upstream)
            gradient[f"{layer}_weight"] = aggregated.T @ layer_input
            upstream = aggregated @ weights[f"{layer}_weight"]
            if inputs:
                upstream *= layer_input > 0
        yield EvaluationResult(losses, gradient, upstream)

    def _mix(self, values: np.ndarray) -> Generator[Messages, Messages, np.ndarray]:
        """Aggregate values over each sensor's neighbourhood, using one weighted sum per channel.

        Link weights are symmetric, so each channel serves both directions.
        """
        sums = self._channel_sums(values)
        outgoing = dict(
            zip(self._peers.tolist(), np.split(sums, self._peer_starts[1:]))
        )
        aggregated = outgoing.pop(self._block, values)
        if incoming := (yield outgoing):
            incoming = incoming | {self._block: aggregated}
            received = np.concatenate([incoming[peer] for peer in sorted(incoming)])
            _, channel, sensor_idx, weight = (
                self._arrays[name][~self._is_local] for name in _LINK_ARRAYS
            )
            np.add.at(aggregated, sensor_idx, (received[channel].T * weight).T)
        return aggregated

    def _channel_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum weighted values per channel, one feature at a time since most channels are small."""
        columns = np.concatenate(values.T) if values.ndim > 2 else values.T
        sums = [
            np.bincount(self._channel, col.take(self._own) * self._weight)
            for col in columns
        ]
        return np.array(sums, float).reshape(*values.T.shape[:-1], -1).T.copy()


class Block:
    """Evaluates one row from :func:`pack_block`. Each step receives and returns messages.

    State needed by later steps is stored in ``memory``, which the block sends to itself. It holds
    the messages received so far, the boundary sensors' LSTM outputs and the parts' initial states.
    """

    def __init__(self, row: pa.Table, request: EvaluationRequest, memory: dict | None):
        self.number = row["block"][0].as_py()
        self._next_block = row["next_block"][0].as_py()
        array_cols = _ARRAYS.keys() & row.column_names
        self._arrays = {name: row[name][0].values.to_numpy() for name in array_cols}
        self._request = request
        self._units = hidden_units(request.weights)
        self._width = state_width(request.weights) + 2 * self._units * request.twin
        self._precision = request.weights["lstm1_hidden"].dtype
        self._graph = Graph(self.number, self._arrays)
        self._is_newest = self._arrays["part"] == 0
        # Parts are sorted oldest first, so each continues the previous one unless that was the
        # last part of its sequence.
        self._continues = np.append(False, ~self._is_newest[:-1])
        self._on_rim = self._is_newest.copy()
        self._on_rim[self._is_newest] = self._graph.rim(request.mixings)

        shape = (self._on_rim.sum(), 1 + request.twin, self._units)
        self.memory = memory or {
            "starts": {},
            "outputs": np.zeros(shape, self._precision),
            "posts": [],
            "sums": np.pad(flatten({}, request.weights), (LOSS_SLOTS, 0)).astype(float),
        }

    def read(self, _: Messages) -> Messages:
        """Run the LSTM over the parts that later parts or other blocks depend on."""
        self._settle(np.ones(len(self._is_newest), bool))
        return self._hand_over()

    def read_on(self, incoming: Messages) -> Messages:
        """Recompute the parts that depend on the previous block's final LSTM state."""
        num_parts = len(self._is_newest)
        old_end_state = self._start(num_parts)
        for sender, state in incoming.items():
            self.memory["previous_block"] = sender
            if self._differ(self._start(0), state):
                self.memory["starts"][0] = state
                self._settle(np.arange(num_parts) == 0)
        self.memory["sums"][UNSENT_STATES] = self._differ(
            old_end_state, self._start(num_parts)
        )
        return self._hand_over()

    def offer(self, _: Messages) -> Messages:
        """Send the partial sums that other blocks need for the next message-passing round."""
        boundary_graph = self._graph.only(self._on_rim[self._is_newest])
        return boundary_graph.run(
            self._request, self.memory["outputs"], self.memory["posts"]
        )

    def accept(self, incoming: Messages) -> Messages:
        """Store the messages received from other blocks."""
        self.memory["posts"].append(incoming)
        return {}

    def finish(self, _: Messages) -> Messages:
        """Complete the forward pass, compute the losses and, when training, backpropagate."""
        request = self._request
        encoder = self._encoder(self._is_newest)
        outputs = self._outputs(encoder.forward(for_training=request.trains))
        message_rounds = self.memory.pop("posts") or [{}] * request.mixings
        del self.memory["outputs"]
        result = self._graph.run(request, outputs, message_rounds)
        self.memory["sums"][[TRAIN_LOSS, VALIDATION_LOSS]] = result.losses
        if not request.trains:
            return {}
        self._add(result.gradient)
        end_gradient = self._no_gradient()
        end_gradient[self._is_newest, -self._units :] = result.upstream
        return self._rewind(end_gradient, encoder)

    def rewind_on(self, incoming: Messages) -> Messages:
        """Continue backpropagation with the gradient of the next block's initial state."""
        end_gradient = self._no_gradient()
        end_gradient[-1] = sum(incoming.values())
        return self._rewind(end_gradient)

    def _start(self, part: int) -> np.ndarray:
        """Return a part's initial state. One past the last index is the next block's first part."""
        return self.memory["starts"].get(part, np.zeros(self._width))

    def _encoder(self, part_mask: np.ndarray) -> Encoder:
        starts = np.zeros((len(part_mask) + 1, self._width))
        for part, state in self.memory["starts"].items():
            starts[part] = state
        parts = Sequences(
            *map(self._arrays.get, ("values", "length", "key")), starts[:-1]
        )
        weights, dropout, with_validation, _, scratch = self._request
        return Encoder(
            weights, parts.only(part_mask), dropout, with_validation, scratch
        )

    def _outputs(self, ends: np.ndarray) -> np.ndarray:
        """Extract the second LSTM layer's outputs, indexed by (sensor, forward pass, unit)."""
        return ends.reshape(-1, 2 + self._request.twin, 2, self._units)[:, 1:, 1]

    def _settle(self, stale: np.ndarray) -> None:
        """Recompute stale older and boundary parts until the states between parts converge."""
        while (stale := stale & (self._on_rim | ~self._is_newest)).any():
            ends = self._encoder(stale).forward()
            self.memory["outputs"][stale[self._on_rim]] = self._outputs(
                ends[self._on_rim[stale]]
            )
            next_parts = np.flatnonzero(stale & ~self._is_newest) + 1
            changed = np.zeros(len(stale) + 1, bool)
            for part, state in zip(next_parts.tolist(), ends[~self._is_newest[stale]]):
                if self._differ(self._start(part), state):
                    self.memory["starts"][part], changed[part] = state, True
            stale = changed[:-1]

    def _differ(self, old_state: np.ndarray, new_state: np.ndarray) -> bool:
        tolerance = ROUNDING_UNITS * np.finfo(self._precision).eps
        return not np.allclose(
            old_state, new_state, tolerance, tolerance, equal_nan=True
        )

    def _hand_over(self) -> Messages:
        return (
            {}
            if self._is_newest[-1]
            else {self._next_block: self._start(len(self._is_newest))}
        )

    def _no_gradient(self) -> np.ndarray:
        return np.zeros((len(self._is_newest), state_width(self._request.weights)))

    def _rewind(
        self, end_gradient: np.ndarray, cached_encoder: Encoder | None = None
    ) -> Messages:
        """Backpropagate part by part, stopping at sequence starts or an exactly zero gradient."""
        outgoing_gradient = np.zeros(end_gradient.shape[1])
        while end_gradient.any():
            active = self._is_newest if cached_encoder else end_gradient.any(axis=1)
            encoder = cached_encoder or self._encoder(active)
            cached_encoder = None
            # The backward pass is linear, so rescale to keep outlier targets within float32 range.
            scale = abs(end_gradient).max()
            start_gradient = np.zeros_like(end_gradient)
            gradient, start_gradient[active] = encoder.backward(
                end_gradient[active] / scale
            )
            self._add(gradient, scale)
            start_gradient *= scale
            outgoing_gradient += start_gradient[0]
            start_gradient[~self._continues] = 0
            end_gradient = np.roll(start_gradient, -1, axis=0)
        should_send = outgoing_gradient.any() and "previous_block" in self.memory
        self.memory["sums"][UNSENT_GRADIENTS] = should_send
        return {self.memory["previous_block"]: outgoing_gradient} if should_send else {}

    def _add(self, gradient: Weights, scale: float = 1.0) -> None:
        vector = flatten(gradient, self._request.weights)
        self.memory["sums"][LOSS_SLOTS:] += vector.astype(float) * scale


def advance(
    request: EvaluationRequest,
    steps: Sequence[str],
    is_last: bool,
    row: pa.Table,
    inbox: pa.Table | None,
) -> pa.Table:
    """Run steps that need no shuffle between them, and return the block's messages or its sums."""
    messages = [] if inbox is None else inbox.to_pylist()
    incoming = {
        message["sender"]: pickle.loads(message["payload"]) for message in messages
    }
    block = Block(row, request, incoming.pop(row["block"][0].as_py(), None))
    for step in steps:
        outgoing = getattr(block, step)(incoming)
        incoming = {}
    if is_last:
        return pa.table({"sums": [block.memory["sums"].tobytes()]})
    outgoing[block.number] = block.memory
    return pa.table(
        {
            "block": pa.array(list(outgoing), pa.int32()),
            "sender": pa.array([block.number] * len(outgoing), pa.int32()),
            "payload": list(map(pickle.dumps, outgoing.values())),
        }
    )


def make_initial_step(
    request: EvaluationRequest, steps: Sequence[str], is_last: bool
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that calls :func:`advance` on a block with no incoming messages yet."""
    return lambda row: advance(request, steps, is_last, row, None)


def add_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add the partial sum vectors from upstream tasks element-wise."""
    total = sum(
        np.frombuffer(sums.as_py()) for batch in batches for sums in batch["sums"]
    )
    if np.ndim(total):
        yield pa.record_batch({"sums": [total.tobytes()]})
