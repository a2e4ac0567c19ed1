"""Karmarkar-Karp multiway differencing: split weights into windows of near-equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def partition(weights: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign every weight to one of ``windows`` windows; return (window of each weight, sums).

    Each weight starts as a partial partition of its own. The two partial
    partitions with the widest gap between their heaviest and lightest window
    are merged with opposing imbalances, heavy windows of one onto light windows
    of the other, until one partition is left. Only windows that hold something
    are kept, heaviest first. Ties break by input order, so equal input gives
    equal output.
    """
    count = len(weights)
    if count == 0:
        return np.zeros(0, np.int64), np.zeros(windows, np.int64)
    joins = []  # (first new node, nodes of one side, nodes of the other)
    heap = [(-weight, i, np.array([weight]), np.array([i])) for i, weight in enumerate(weights.tolist())]
    heapq.heapify(heap)
    serial = nodes_made = count
    while len(heap) > 1:
        _, _, sums_a, nodes_a = heapq.heappop(heap)
        _, _, sums_b, nodes_b = heapq.heappop(heap)
        shared = max(0, len(sums_a) + len(sums_b) - windows)
        alone_a, alone_b = len(sums_a) - shared, len(sums_b) - shared
        new = np.arange(nodes_made, nodes_made + shared)
        joins.append((nodes_made, nodes_a[alone_a:], nodes_b[alone_b:][::-1]))
        nodes_made += shared
        sums = np.concatenate([sums_a[:alone_a], sums_b[:alone_b], sums_a[alone_a:] + sums_b[alone_b:][::-1]])
        nodes = np.concatenate([nodes_a[:alone_a], nodes_b[:alone_b], new])
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        lightest = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(lightest - sums[0]), serial, sums, nodes))
        serial += 1
    _, _, sums, nodes = heap[0]
    window = np.zeros(nodes_made, dtype=np.int64)
    window[nodes] = np.arange(len(nodes))
    for first, side_a, side_b in reversed(joins):
        window[side_a] = window[side_b] = window[first:first + len(side_a)]
    return window[:count], np.concatenate([sums, np.zeros(windows - len(sums), sums.dtype)])


def pack(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Near-equal windows, one more whenever the heaviest would exceed ``capacity``.

    Every weight must be at most ``capacity``. Return (window of each weight, windows).
    """
    windows = max(1, -(-int(weights.sum()) // capacity))
    while True:
        window, sums = partition(weights, windows)
        if sums.max() <= capacity:
            return window, windows
        windows += 1


def batches(weights: np.ndarray, capacity: int, windows: int = 64, slack: int = 8) -> np.ndarray:
    """Edges of consecutive batches that each fill ``windows`` windows to ``slack`` below capacity.

    A batch that ends just below a whole number of windows leaves differencing
    little room to waste; the last batch takes what is left.
    """
    target = windows * max(1, capacity - slack)
    total = np.concatenate([[0], np.cumsum(weights)])
    edges = [0]
    while edges[-1] < len(weights):
        end = int(np.searchsorted(total, total[edges[-1]] + target, "right")) - 1
        edges.append(min(max(end, edges[-1] + 1), len(weights)))
    return np.array(edges)
