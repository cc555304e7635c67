"""Brute-force reference implementations of algorithms that can't be expressed in SQL."""

import math
from itertools import combinations

import numpy as np


def geodesic_distance(point_a: tuple, point_b: tuple) -> float:
    """Compute Vincenty's distance between two (longitude, latitude) points iteratively."""
    point_a, point_b = sorted([point_a, point_b], key=lambda point: point[1])
    flattening = 1 / 298.257223563
    delta_lon = lam = math.radians(abs((point_b[0] - point_a[0] + 180) % 360 - 180))
    if abs(point_b[0] - point_a[0]) <= 180:
        delta_lon = lam = math.radians(abs(point_b[0] - point_a[0]))
    u1, u2 = (
        math.atan((1 - flattening) * math.tan(math.radians(p[1])))
        for p in (point_a, point_b)
    )
    for _ in range(30):
        north = math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(
            lam
        )
        arc = math.atan2(
            math.hypot(math.cos(u2) * math.sin(lam), north),
            math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam),
        )
        if arc == 0:
            return 0.0
        sin_az = math.cos(u1) * math.cos(u2) * math.sin(lam) / math.sin(arc)
        cos2_az = 1 - sin_az**2
        cos_2sigma_m = (
            math.cos(arc) - 2 * math.sin(u1) * math.sin(u2) / cos2_az if cos2_az else 0
        )
        c = flattening / 16 * cos2_az * (4 + flattening * (4 - 3 * cos2_az))
        series = arc + c * math.sin(arc) * (
            cos_2sigma_m + c * math.cos(arc) * (2 * cos_2sigma_m**2 - 1)
        )
        lam, prev_lam = delta_lon + (1 - c) * flattening * sin_az * series, lam
        if lam == prev_lam:
            break
    u_sq = cos2_az * (1 / (1 - flattening) ** 2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner = math.cos(arc) * (2 * cos_2sigma_m**2 - 1)
    inner -= (
        b / 6 * cos_2sigma_m * (4 * math.sin(arc) ** 2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    return (
        6378137
        * (1 - flattening)
        * a
        * (arc - b * math.sin(arc) * (cos_2sigma_m + b / 4 * inner))
    )


def nearest_neighbours(locations: dict) -> list[tuple]:
    """Return (sensor, nearest neighbour, distance) for each sensor by comparing all pairs."""
    return [
        (
            name,
            *min(
                (geodesic_distance(location, locations[o]), o)
                for o in locations
                if o != name
            )[::-1],
        )
        for name, location in locations.items()
    ]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        new_label, old_label = sorted([labels[src], labels[dst]])
        labels = {
            node: new_label if label == old_label else label
            for node, label in labels.items()
        }
    return labels


def bridges(locations: dict, edges) -> list[tuple]:
    """Return the extra edges that connect the graph, using Kruskal's algorithm over all pairs."""
    labels = components(
        locations, [edge for edge in edges if set(edge) <= set(locations)]
    )
    added_edges = []
    pairs = [
        (geodesic_distance(locations[a], locations[b]), a, b)
        for a, b in combinations(sorted(locations), 2)
    ]
    for distance_m, src, dst in sorted(pairs):
        new_label, old_label = labels[src], labels[dst]
        if new_label != old_label:
            added_edges.append((src, dst, distance_m))
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return added_edges


def nearest_sources(edges, sources) -> dict:
    """Map reachable nodes to (distance, nearest source) with Bellman-Ford on (src, dst, length)."""
    nearest = {source: (0, source) for source in sources}
    while True:
        previous = dict(nearest)
        for src, dst, length in edges:
            if src in nearest:
                candidate = (nearest[src][0] + length, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
        if nearest == previous:
            return nearest


def standardise(flows) -> tuple[np.ndarray, float, float]:
    """Return the z-scores, mean and standard deviation of the flows."""
    mean, std = np.mean(flows), np.std(flows)
    std = 0.0 if std < 1e-12 else std
    return (np.array(flows) - mean) / (std or 1), float(mean), float(std)


def lstm(weights: dict, inputs) -> np.ndarray:
    """Run the two-layer LSTM step by step over one sequence and return the final hidden state."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    sequence = [np.array([value]) for value in inputs]
    for layer in ("lstm1", "lstm2"):
        hidden = cell = np.zeros(weights[f"{layer}_hidden"].shape[1])
        outputs = []
        for step_input in sequence:
            gates = (
                weights[f"{layer}_input"] @ step_input + weights[f"{layer}_input_bias"]
            )
            gates = (
                gates
                + weights[f"{layer}_hidden"] @ hidden
                + weights[f"{layer}_hidden_bias"]
            )
            input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            outputs.append(hidden)
        sequence = outputs
    return sequence[-1]


def scores(weights: dict, inputs: dict, edges) -> dict:
    """Compute each sensor's model output with a dense adjacency matrix. Weights may be complex."""
    index = {name: i for i, name in enumerate(inputs)}
    adjacency = np.eye(len(index))
    for src, dst in edges:
        if src in index and dst in index:
            adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = 1
    degrees = adjacency.sum(axis=0)
    adjacency /= np.sqrt(np.outer(degrees, degrees))

    features = np.array([lstm(weights, sequence) for sequence in inputs.values()])
    for layer in ("gcn1", "gcn2", "gcn3"):
        features = (
            adjacency @ features @ weights[f"{layer}_weight"].T
            + weights[f"{layer}_bias"]
        )
        if layer != "gcn3":
            features = features * (features.real > 0)
    return dict(zip(index, features[:, 0]))


def directional_derivative(loss_fn, weights: dict, direction: dict) -> float:
    """Differentiate ``loss_fn`` along ``direction``. The complex step avoids cancellation error."""
    perturbed = {
        name: tensor + 1e-30j * direction.get(name, 0)
        for name, tensor in weights.items()
    }
    return loss_fn(perturbed).imag / 1e-30
