"""Binary labelling of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    A positive value in ``terminal_capacities`` is the capacity from the source to that node, and a
    negative one from the node to the sink. ``edges`` are undirected (node, node, capacity) tuples.
    Flow is pushed along shortest augmenting paths until none remains. The nodes still reachable
    from the source form the source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        capacity += residual[u].get(v, 0)
        residual[u][v] = residual[v][u] = capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount > 0]
        parents = dict.fromkeys(bfs_order)
        for node in bfs_order:
            for neighbour, residual_capacity in residual[node].items():
                if residual_capacity and neighbour not in parents:
                    parents[neighbour] = node
                    bfs_order.append(neighbour)
        if all(excess[node] >= 0 for node in bfs_order):
            return [node in parents for node in range(len(excess))]
        _push_through_trees(bfs_order, parents, excess, residual)


def _push_through_trees(
    bfs_order: list[int],
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the maximum flow through the BFS trees: sum demand bottom-up, then push top-down."""
    demand = [max(-amount, 0) for amount in excess]
    for node in reversed(bfs_order):
        if (parent := parents[node]) is not None:
            demand[node] = min(demand[node], residual[parent][node])
            demand[parent] += demand[node]
    for node in bfs_order:
        if (parent := parents[node]) is not None and excess[parent] > 0:
            flow = min(demand[node], excess[parent])
            excess[parent] -= flow
            excess[node] += flow
            residual[parent][node] -= flow
            residual[node][parent] += flow
