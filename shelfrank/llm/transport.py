"""Plan minimum-cost byte transfers from old shards to new ones. The problem size depends only on the shard counts."""

import numpy as np

_UNREACHED = np.iinfo(np.int64).max // 4
_SPLIT = -1


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the amounts ``flow[i, j]`` that transfer all of ``supply`` within ``capacity`` at minimum total cost.

    Amounts and costs are non-negative integers. Zero-cost edges are saturated first, and the remainder is sent along
    successive shortest augmenting paths, which may cancel earlier flow.
    """
    if supply.sum() > capacity.sum():
        raise ValueError("the capacities do not hold the supply")
    excess = supply.astype(np.int64)
    free_capacity = capacity.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)

    def augment(sources: list[int], targets: list[int]) -> None:
        reverse_edges = (sources[1:], targets[:-1])
        bottleneck = min(
            excess[sources[0]], free_capacity[targets[-1]], *flow[reverse_edges]
        )
        flow[sources, targets] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[0]] -= bottleneck
        free_capacity[targets[-1]] -= bottleneck

    for source, target in np.argwhere(cost == 0):
        augment([source], [target])
    while excess.any():
        augment(*_shortest_path(excess > 0, free_capacity > 0, flow > 0, cost))
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    cost: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Find the cheapest augmenting path with Bellman-Ford and return the sources and targets that alternate on it."""
    source_dist = np.where(has_supply, 0, _UNREACHED)
    target_dist = np.full(len(has_capacity), _UNREACHED)
    source_pred = np.full(len(has_supply), -1)
    target_pred = np.full(len(has_capacity), -1)
    while True:
        _relax(target_dist, target_pred, source_dist[:, None] + cost)
        if not _relax(
            source_dist,
            source_pred,
            np.where(has_flow, target_dist - cost, _UNREACHED).T,
        ):
            break
    sources, targets = [], []
    target = np.where(has_capacity, target_dist, _UNREACHED).argmin()
    while target >= 0:
        targets.append(target)
        sources.append(target_pred[target])
        target = source_pred[sources[-1]]
    return sources[::-1], targets[::-1]


def _relax(
    distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    min_dist = candidates.min(axis=0)
    is_shorter = min_dist < distances
    distances[is_shorter], predecessors[is_shorter] = (
        min_dist[is_shorter],
        candidates.argmin(axis=0)[is_shorter],
    )
    return bool(is_shorter.any())


def route_blocks(
    sizes: np.ndarray,
    file_indices: np.ndarray,
    file_sources: np.ndarray,
    flow: np.ndarray,
) -> np.ndarray:
    """Round a flow to whole blocks and return each block's target shard, given its file index and each file's source.

    A file is kept whole if an edge has enough remaining flow for it. Blocks of the other files are assigned largest
    first along such an edge, falling back to the target with the most free capacity. Relative to its planned inflow,
    no target ends up more than one block fuller than another.
    """
    remaining_flow = flow.copy()
    free_capacity = flow.sum(axis=0)

    def assign_target(size: int, source: int, fallback: int) -> int:
        available = np.minimum(remaining_flow[source], free_capacity)
        if (
            target := available.argmax() if available.max() >= size else fallback
        ) != _SPLIT:
            remaining_flow[source, target] -= size
            free_capacity[target] -= size
        return target

    file_sizes = np.zeros(len(file_sources), np.int64)
    file_targets = np.empty(len(file_sources), np.int32)
    np.add.at(file_sizes, file_indices, sizes)
    for file in np.argsort(-file_sizes, kind="stable"):
        file_targets[file] = assign_target(file_sizes[file], file_sources[file], _SPLIT)
    block_targets = file_targets[file_indices]
    for block in np.argsort(-sizes, kind="stable"):
        if block_targets[block] == _SPLIT:
            block_targets[block] = assign_target(
                sizes[block], file_sources[file_indices[block]], free_capacity.argmax()
            )
    return block_targets
