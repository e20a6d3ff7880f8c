"""Plan minimum-cost transfers that rebalance existing shards to fit their new capacities."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transfer(NamedTuple):
    """An assignment of ``n_bytes`` from shard ``old`` to shard ``new``. No data moves if the two are equal."""

    old: int
    new: int
    n_bytes: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: "_Arc | None" = None

    @property
    def flow(self) -> int:
        return self.back.room

    def push(self, amount: int) -> None:
        self.room -= amount
        self.back.room += amount


def plan_min_cost_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    get_site: Callable[[int], Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers that minimise total bytes moved, then bytes moved between sites such as racks or regions.

    Bytes flow from old shards to new ones. Staying in place is free, routing through a site's hub has a cost, and
    crossing between hubs costs extra. Hubs keep the network size linear in the number of shards.
    """
    total = sum(sizes)
    if total > sum(capacities):
        raise ValueError(f"{total} bytes do not fit into {sum(capacities)}")
    network = _FlowNetwork()
    hubs = [
        ("hub", get_site(shard) if get_site else None)
        for shard in range(max(len(sizes), len(capacities)))
    ]
    for shard, size in enumerate(sizes):
        network.add("source", ("old", shard), size, 0)
        network.add(("old", shard), ("new", shard), size, 0)
        network.add(("old", shard), hubs[shard], size, 1)
    for shard, capacity in enumerate(capacities):
        network.add(hubs[shard], ("new", shard), capacity, 0)
        network.add(("new", shard), "sink", capacity, 0)
    for hub in dict.fromkeys(hubs):
        network.add(hub, "between sites", total, 1)
        network.add("between sites", hub, total, 0)
    network.fill("source", "sink")

    bytes_by_pair = defaultdict(int)
    for path, amount in network.take_paths("source", "sink"):
        (_, old_shard), (_, new_shard) = path[0].head, path[-2].head
        bytes_by_pair[old_shard, new_shard] += amount
    return sorted(Transfer(*pair, amount) for pair, amount in bytes_by_pair.items())


class _FlowNetwork:
    """Min-cost max-flow solver using successive shortest paths, augmenting all equally short paths in one phase."""

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)
        self._forward: set[_Arc] = set()

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)
        self._forward.add(arc)

    def fill(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distance := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in self._arcs[node]
                    if distance.get(arc.head) == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distance.items()
            }
            for path in _augmenting_paths(
                admissible_arcs, source, sink, lambda arc: arc.room
            ):
                amount = min(arc.room for arc in path)
                for arc in path:
                    arc.push(amount)

    def take_paths(
        self, source: Hashable, sink: Hashable
    ) -> Iterator[tuple[list[_Arc], int]]:
        """Decompose the flow into (path, amount) pairs, removing it from the network."""
        forward_arcs = {
            node: [arc for arc in arcs if arc in self._forward]
            for node, arcs in self._arcs.items()
        }
        for path in _augmenting_paths(forward_arcs, source, sink, lambda arc: arc.flow):
            amount = min(arc.flow for arc in path)
            for arc in path:
                arc.push(-amount)
            yield path, amount

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, hops), cost first, to each node reachable in the residual graph (Bellman-Ford)."""
        distance = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distance[node]
            for arc in self._arcs[node]:
                candidate = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distance or candidate < distance[arc.head]
                ):
                    distance[arc.head] = candidate
                    queue.append(arc.head)
        return distance


def _augmenting_paths(
    arcs: dict[Hashable, list[_Arc]],
    source: Hashable,
    sink: Hashable,
    get_capacity: Callable[[_Arc], int],
) -> Iterator[list[_Arc]]:
    """Yield paths in a DAG until none remain. The caller must saturate an arc of each; dead ends are not retried."""
    pending_arcs = defaultdict(
        deque, {node: deque(outgoing) for node, outgoing in arcs.items()}
    )
    path: list[_Arc] = []
    while path or pending_arcs[source]:
        node = path[-1].head if path else source
        if node == sink:
            yield path
            path = []
        elif not pending_arcs[node]:
            pending_arcs[path.pop().back.head].popleft()
        elif get_capacity(pending_arcs[node][0]):
            path.append(pending_arcs[node][0])
        else:
            pending_arcs[node].popleft()
