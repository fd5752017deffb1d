"""Brute-force reference implementations of the algorithms, for small inputs only."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable

import numpy as np

NUMERIC_FEATURES = (
    "age",
    "friend_count",
    "lifetime",
    "game1",
    "game2",
    "game3",
    "game4",
)


def edge_weights(links: Iterable[tuple]) -> Counter:
    return Counter(tuple(link) for link in links if None not in link)


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return dict(adjacency)


def pagerank(edges: Counter, weighted: bool = False) -> dict:
    """Compute PageRank by solving the linear system directly."""
    vertex_index = {vertex: i for i, vertex in enumerate(build_adjacency(edges))}
    n_vertices = len(vertex_index)
    transition = np.zeros((n_vertices, n_vertices))
    for (src, dst), weight in edges.items():
        transition[vertex_index[dst], vertex_index[src]] = weight if weighted else 1
    transition /= np.maximum(transition.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(n_vertices) - 0.85 * transition, np.full(n_vertices, 0.15)
    )
    return dict(zip(vertex_index, scores / scores.mean()))


def hop_distances(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, deque([source])
    while queue:
        vertex = queue.popleft()
        for neighbour in adjacency[vertex] - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def connected_components(edges: Iterable[tuple]) -> list[tuple]:
    adjacency = build_adjacency(
        edge for src, dst in edges for edge in [(src, dst), (dst, src)]
    )
    rows = {}
    for vertex in sorted(adjacency):
        if vertex not in rows:
            members = hop_distances(adjacency, vertex)
            rows.update({member: (member, vertex, len(members)) for member in members})
    return list(rows.values())


def distances_km(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise haversine distances between two (latitude, longitude) arrays."""
    a = np.radians(left)[:, None, :]
    b = np.radians(right)[None, :, :]
    hav_deltas = np.sin((a - b) / 2) ** 2
    hav_angle = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(hav_angle, 1)))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def standardize(x: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = x if like is None else like
    std = like.std(axis=0, ddof=1)
    return np.divide(x - like.mean(axis=0), std, out=np.zeros_like(x), where=std > 0)


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def log_odds(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds for each row; ``weights[0]`` is the intercept."""
    return weights[0] + x @ weights[1:]


def objective(x, y, weights, reg_param: float, l1_ratio: float) -> float:
    w = np.asarray(weights)[1:]
    penalty = reg_param * (
        l1_ratio * np.abs(w).sum() + (1 - l1_ratio) * (w**2).sum() / 2
    )
    return log_loss(log_odds(x, np.asarray(weights)), y) + penalty


def fit_logistic_regression(
    x, y, reg_param: float, l1_ratio: float, steps: int = 3000
) -> np.ndarray:
    """Minimise the elastic-net objective with accelerated proximal gradient descent."""
    design = np.column_stack([np.ones(len(y)), x])
    step_size = 4 * len(y) / np.linalg.norm(design, 2) ** 2
    weights = lookahead = np.zeros(design.shape[1])
    for step in range(steps):
        updated = lookahead - step_size * design.T @ (
            sigmoid(design @ lookahead) - y
        ) / len(y)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_param * l1_ratio, 0
        )
        updated[1:] = thresholded[1:] / (1 + step_size * reg_param * (1 - l1_ratio))
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def auc(scores: np.ndarray, y: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    return (
        float(np.mean(np.sign(scores[y == 1][:, None] - scores[y == 0][None, :])) + 1)
        / 2
    )


def usable(players: Iterable[dict]) -> list[dict]:
    return [
        p
        for p in players
        if all(p[name] is not None for name in ("country", *NUMERIC_FEATURES))
    ]


def build_country_index(players: Iterable[dict]) -> dict:
    counts = Counter(player["country"] for player in players)
    return {
        name: i for i, name in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))
    }


def player_matrix(
    players: list[dict], country_index: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of nine unscaled features and the label vector."""

    def indicator(text: str | None, value: str) -> float:
        return float((text or "").strip(" ") == value)

    x = [
        [
            indicator(p["gender"], "male"),
            *(p[n] for n in NUMERIC_FEATURES),
            country_index.get(p["country"], len(country_index)),
        ]
        for p in players
    ]
    return np.array(x, float), np.array(
        [indicator(p["paid_subscriber"], "yes") for p in players]
    )


def undirected_edges(links):
    """Return the distinct undirected edges, excluding self-loops and null endpoints."""
    return {
        (min(link), max(link))
        for link in links
        if None not in link and link[0] != link[1]
    }


def modularity(edges, community):
    """Return the fraction of intra-community ``edges`` minus the fraction expected at random."""
    volumes = Counter(community[user] for edge in edges for user in edge)
    n_internal_edges = sum(community[a] == community[b] for a, b in edges)
    return n_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def greedy_communities(edges):
    """Run sequential Louvain: move vertices while modularity improves, contract communities, and repeat."""
    directed_edges = [*sorted(edges), *((b, a) for a, b in sorted(edges))]
    user_to_vertex = {user: user for user, _ in directed_edges}
    while True:
        adjacency = defaultdict(list)
        for a, b in directed_edges:
            adjacency[user_to_vertex[a]].append(user_to_vertex[b])
        community = {vertex: vertex for vertex in adjacency}
        volume = {vertex: len(neighbours) for vertex, neighbours in adjacency.items()}
        previous = None
        while community != previous:
            previous = dict(community)
            for vertex, neighbours in adjacency.items():
                volume[community[vertex]] -= len(neighbours)
                edge_counts = Counter(
                    community[neighbour]
                    for neighbour in neighbours
                    if neighbour != vertex
                )
                candidates = [community[vertex], *edge_counts]
                community[vertex] = max(
                    candidates,
                    key=lambda c: edge_counts[c] * len(directed_edges)
                    - volume[c] * len(neighbours),
                )
                volume[community[vertex]] += len(neighbours)
        if len(set(community.values())) == len(adjacency):
            return user_to_vertex
        user_to_vertex = {
            user: community[vertex] for user, vertex in user_to_vertex.items()
        }
