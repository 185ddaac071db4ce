"""Plan data transfers between shards by solving a minimum-cost flow problem."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    size: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    forward: bool
    back: _Arc = field(init=False, repr=False)


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 4,
) -> list[Transfer]:
    """Return the cheapest transfers that keep every shard within capacity, including bytes that stay in place.

    The cost per byte is 0 to stay in place, 1 to move within a zone and ``cross_zone_cost`` to move between
    zones. Transfers are routed through one hub per zone, so the network has a few arcs per shard rather than
    one per pair of shards.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if total_bytes > sum(capacities):
        raise ValueError(
            f"{total_bytes} bytes do not fit a capacity of {sum(capacities)}"
        )
    network: dict[Hashable, list[_Arc]] = defaultdict(list)

    def add_arc(
        tail: Hashable, head: Hashable, capacity: int = total_bytes, cost: int = 0
    ) -> None:
        arc = _Arc(head, capacity, cost, True)
        reverse_arc = _Arc(tail, 0, -cost, False)
        arc.back, reverse_arc.back = reverse_arc, arc
        network[tail].append(arc)
        network[head].append(reverse_arc)

    for shard, size in sorted(sizes.items()):
        add_arc(_SOURCE, ("old", shard), size)
        if 0 <= shard < len(capacities):
            add_arc(("old", shard), ("new", shard))
        add_arc(("old", shard), ("zone", zones.get(shard)), cost=1)
    for shard, capacity in enumerate(capacities):
        add_arc(("zone", zones.get(shard)), ("new", shard))
        add_arc(("new", shard), _SINK, capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        add_arc(("zone", zone), _BACKBONE, cost=cross_zone_cost - 1)
        add_arc(_BACKBONE, ("zone", zone))

    while _SINK in (distances := _shortest_distances(network)):
        admissible_arcs = {
            node: [
                arc
                for arc in arcs
                if distances.get(arc.head) == distances[node] + arc.cost
            ]
            for node, arcs in network.items()
            if node in distances
        }
        for path, flow in _augment_paths(admissible_arcs):
            for arc in path:
                arc.back.room += flow

    flow_arcs = {
        node: [_Arc(a.head, a.back.room, 0, True) for a in arcs if a.forward]
        for node, arcs in network.items()
    }
    return sorted(
        Transfer(path[0].head[1], path[-2].head[1], flow)
        for path, flow in _augment_paths(flow_arcs)
    )


def _shortest_distances(network: Mapping[Hashable, list[_Arc]]) -> dict[Hashable, int]:
    """Return the minimum cost from the source to each reachable node in the residual network, using Bellman-Ford."""
    distances, queue = {_SOURCE: 0}, deque([_SOURCE])
    while queue:
        node = queue.popleft()
        for arc in network.get(node, ()):
            if arc.room and distances[node] + arc.cost < distances.get(
                arc.head, float("inf")
            ):
                distances[arc.head] = distances[node] + arc.cost
                queue.append(arc.head)
    return distances


def _augment_paths(
    network: Mapping[Hashable, list[_Arc]],
) -> Iterator[tuple[list[_Arc], int]]:
    """Saturate source-to-sink paths by depth-first search, yielding each path and the flow pushed along it."""
    remaining_arcs = {node: deque(arcs) for node, arcs in network.items()}
    path: list[_Arc] = []
    while path or remaining_arcs.get(_SOURCE):
        node = path[-1].head if path else _SOURCE
        if node == _SINK:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
            yield path, bottleneck
            path = []
        elif not remaining_arcs[node]:
            path.pop()
            remaining_arcs[path[-1].head if path else _SOURCE].popleft()
        elif (arc := remaining_arcs[node][0]).room and arc.head not in {
            _SOURCE,
            *(path_arc.head for path_arc in path),
        }:
            path.append(arc)
        else:
            remaining_arcs[node].popleft()
