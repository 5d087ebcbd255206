"""Minimum-cost binary labelling of the nodes of a small graph, using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the ``gains`` of the True nodes minus the weights of the cut ``edges``.

    A positive gain is the capacity of an arc from the source, and a negative gain that of an arc to the sink. Flow is
    pushed along shortest augmenting paths. If a search cannot reach the sink, every node it visited is fixed on the
    source side and skipped by later searches. Ties resolve to the labelling with the fewest True nodes.
    """
    terminal_capacity = list(gains)
    on_source_side = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    def find_augmenting_path(start: int) -> list[int]:
        """Return a path from the sink back to ``start``, or mark the visited nodes as source-side and return []."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if terminal_capacity[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(terminal_capacity)):
        while (
            terminal_capacity[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            arcs = list(zip(path[1:], path))
            flow = min(
                terminal_capacity[start],
                -terminal_capacity[path[0]],
                *(residual[u][v] for u, v in arcs),
            )
            terminal_capacity[start] -= flow
            terminal_capacity[path[0]] += flow
            for u, v in arcs:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
