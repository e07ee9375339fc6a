"""Primal-dual minimum-cost maximum flow for small, sparse, shallow networks."""

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field


@dataclass(slots=True, eq=False)
class _Arc:
    head: Hashable
    capacity: int
    cost: int
    flow: int = 0
    reverse: "_Arc" = field(init=False, repr=False)


class FlowNetwork:
    """A directed acyclic flow network with integer capacities and costs."""

    def __init__(self, source: Hashable, sink: Hashable):
        self._source, self._sink = source, sink
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        forward = _Arc(head, capacity, cost)
        backward = _Arc(tail, 0, -cost)
        forward.reverse, backward.reverse = backward, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(backward)

    def cheapest_flow(self) -> list[tuple[list[Hashable], int]]:
        """Return the minimum-cost maximum flow as (source-to-sink path, flow) pairs."""
        while self._sink in (distances := self._distances()):
            admissible = {
                node: self._shortest_arcs(node, distances) for node in distances
            }
            self._push(
                self._source,
                sum(arc.capacity for arc in admissible[self._source]),
                admissible,
            )
        return list(self._paths())

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the shortest (cost, hops) distances from the source in the residual network.
        Breaking ties by hop count keeps the shortest-path subgraph acyclic."""
        distances = {self._source: (0, 0)}
        queue = deque([(self._source, (0, 0))])
        while queue:
            node, (cost, hops) = queue.popleft()
            if (cost, hops) != distances[node]:
                continue
            for arc in self._arcs[node]:
                new_distance = cost + arc.cost, hops + 1
                is_shorter = (
                    arc.head not in distances or new_distance < distances[arc.head]
                )
                if arc.flow < arc.capacity and is_shorter:
                    distances[arc.head] = new_distance
                    queue.append((arc.head, new_distance))
        return distances

    def _shortest_arcs(self, node: Hashable, distances: dict) -> deque[_Arc]:
        cost, hops = distances[node]
        return deque(
            arc
            for arc in self._arcs[node]
            if arc.flow < arc.capacity
            and distances[arc.head] == (cost + arc.cost, hops + 1)
        )

    def _push(
        self, node: Hashable, limit: int, admissible: dict[Hashable, deque[_Arc]]
    ) -> int:
        """Push up to ``limit`` units of flow along admissible arcs, removing blocked arcs."""
        if node == self._sink:
            return limit
        remaining, arcs = limit, admissible[node]
        while remaining and arcs:
            arc = arcs[0]
            pushed = self._push(
                arc.head, min(remaining, arc.capacity - arc.flow), admissible
            )
            arc.flow += pushed
            arc.reverse.flow -= pushed
            remaining -= pushed
            if remaining:
                arcs.popleft()
        return limit - remaining

    def _paths(self) -> Iterator[tuple[list[Hashable], int]]:
        """Decompose the flow into paths, resetting every arc's flow to zero in the process."""
        flow_arcs = {
            node: deque(a for a in arcs if a.flow > 0)
            for node, arcs in self._arcs.items()
        }
        while flow_arcs.get(self._source):
            path = [self._source]
            while path[-1] != self._sink:
                path.append(flow_arcs[path[-1]][0].head)
            path_flow = min(flow_arcs[node][0].flow for node in path[:-1])
            for node in path[:-1]:
                arc = flow_arcs[node][0]
                arc.flow -= path_flow
                arc.reverse.flow += path_flow
                if not arc.flow:
                    flow_arcs[node].popleft()
            yield path, path_flow
