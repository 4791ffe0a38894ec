"""A directed neighbour graph over vectors, in numpy, for searches by largest inner product.

Vectors get one more component that makes them equally long; the nearest by distance is then the
one with the largest inner product. A greedy search through the graph proposes neighbours for
each point. Pruning keeps the nearest and drops what lies much closer to a neighbour already kept
than to the point itself, so that the edges lead in different directions.
"""

from __future__ import annotations

import numpy as np

DEGREE = 24
BEAM = 96
RELAX = 1.2
BATCH = 256
AT_ONCE = 4


def lengthen(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with a last component that gives all of them the length of the longest."""
    vectors = vectors / max(np.abs(vectors).max(initial=0), 1e-300)
    squares = (vectors**2).sum(1)
    rest = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray,
           beam: int = BEAM) -> np.ndarray:
    """For each query the ``beam`` nearest points found, nearest first; -1 where there are fewer.

    All queries walk in step: each expands its nearest open points and keeps the best found.
    """
    rows = np.arange(len(queries))[:, None]
    width = max(beam, 1)
    squares = (points**2).sum(1)
    found = np.full((len(queries), width), -1, np.int64)
    far = np.full((len(queries), width), np.inf, np.float32)
    closed = np.ones((len(queries), width), bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    found[:, 0] = 0
    far[:, 0] = squares[0] - 2 * queries @ points[0]
    closed[:, 0] = False
    seen[:, [0, -1]] = True
    active = np.arange(len(queries))
    while len(active):
        at = rows[:len(active)]
        order = np.argsort(np.where(closed[active], np.inf, far[active]), 1)[:, :AT_ONCE]
        open_ones = ~closed[active][at, order]
        parents = np.where(open_ones, found[active][at, order], -1)
        closed[active[:, None], order] = True
        near = edges[parents]
        near[parents < 0] = -1
        near = np.sort(near.reshape(len(active), -1), 1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        distance = squares[near] - 2 * np.matmul(points[near], queries[active][:, :, None])[..., 0]
        distance[~fresh] = np.inf
        all_found = np.concatenate([found[active], np.where(fresh, near, -1)], 1)
        all_far = np.concatenate([far[active], distance], 1)
        all_closed = np.concatenate([closed[active], ~fresh], 1)
        best = np.argpartition(all_far, width - 1, 1)[:, :width]
        found[active], far[active], closed[active] = (
            all_found[at, best], all_far[at, best], all_closed[at, best])
        active = active[~closed[active].all(1)]
    order = np.argsort(far, 1, kind="stable")
    return found[rows, order]


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int,
          relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each of ``own``, out of its ``candidates``."""
    rows = np.arange(len(own))
    candidates = np.sort(candidates, 1)
    usable = (candidates >= 0) & (candidates != own[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    there = points[candidates]
    to_own = ((there - points[own][:, None]) ** 2).sum(2)
    squares = (there**2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(there, there.transpose(0, 2, 1))
    kept = np.full((len(own), degree), -1, np.int64)
    for slot in range(degree):
        nearest = np.where(usable, to_own, np.inf).argmin(1)
        any_left = usable[rows, nearest]
        if not any_left.any():
            break
        kept[:, slot] = np.where(any_left, candidates[rows, nearest], -1)
        usable &= relax**2 * between[rows, nearest] > to_own
        usable[rows, nearest] = False
    return kept


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM // 2,
          relax: float = RELAX, seed: int = 0) -> np.ndarray:
    """Edges of each point, ``degree`` by pruning and one to the next point in a ring.

    The ring keeps every point within reach: a beam as wide as the graph finds all of it.
    Points must differ from each other. The search starts at point 0.
    """
    count = len(points)
    rng = np.random.default_rng(seed)
    edges = np.full((count, degree + 1), -1, np.int64)
    edges[:, :degree // 2] = rng.integers(0, count, (count, degree // 2))
    edges[:, -1] = (np.arange(count) + 1) % count
    order = rng.permutation(count)
    for start in range(0, count, BATCH):
        own = order[start:start + BATCH]
        near = search(points, edges, points[own], beam)
        edges[own, :-1] = prune(points, own, np.concatenate([near, edges[own, :-1]], 1), degree,
                                relax)
        source = np.repeat(own, degree)
        target = edges[own, :-1].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        touched, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        for turn in range(0, int(place.max(initial=-1)) + 1, degree):
            now = (place >= turn) & (place < turn + degree)
            back = np.full((len(touched), degree), -1, np.int64)
            back[np.searchsorted(touched, target[now]), place[now] - turn] = source[now]
            some = np.flatnonzero((back >= 0).any(1))
            for part in range(0, len(some), BATCH):
                rows = some[part:part + BATCH]
                own_rows = touched[rows]
                edges[own_rows, :-1] = prune(
                    points, own_rows, np.concatenate([edges[own_rows, :-1], back[rows]], 1),
                    degree, relax)
    return edges
