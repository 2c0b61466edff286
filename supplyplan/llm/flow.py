"""Minimum-cost flow on small graphs."""

from __future__ import annotations

from collections import deque

#: More than the steps of any path, so that costs always weigh more.
_STEPS = 1 << 40


class FlowNetwork:
    """Directed arcs with whole capacities and costs; finds a cheapest largest flow.

    Flow is sent along cheapest remaining paths, so convex costs can be given as
    parallel arcs of rising cost: the cheap ones fill first.
    """

    def __init__(self) -> None:
        self.ends: list[int] = []
        self.room: list[int] = []
        self.cost: list[int] = []
        self.leaving: dict[int, list[int]] = {}

    def arc(self, start: int, end: int, capacity: int, cost: int = 0) -> int:
        """Add an arc; returns its number, with which ``flow`` can be asked for."""
        number = len(self.ends)
        for tail, head, room, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.leaving.setdefault(tail, []).append(len(self.ends))
            self.ends.append(head)
            self.room.append(room)
            self.cost.append(price)
        return number

    def flow(self, arc: int) -> int:
        return self.room[arc ^ 1]

    def _distances(self, source: int) -> dict[int, int]:
        """The cheapest way to each node, and of equally cheap ones the shortest, as one number."""
        far, waiting = {source: 0}, deque([source])
        while waiting:
            node = waiting.popleft()
            for arc in self.leaving.get(node, ()):
                there = far[node] + self.cost[arc] * _STEPS + 1
                if self.room[arc] > 0 and there < far.get(self.ends[arc], there + 1):
                    far[self.ends[arc]] = there
                    waiting.append(self.ends[arc])
        return far

    def send(self, source: int, sink: int) -> None:
        """Send as much as fits from ``source`` to ``sink`` at the least cost.

        All cheapest paths of one length are filled before distances are found anew.
        """
        while sink in (far := self._distances(source)):
            untried = {node: list(self.leaving.get(node, ())) for node in far}
            node, path = source, []
            while node != source or untried[source]:
                if node == sink:
                    amount = min(self.room[arc] for arc in path)
                    for arc in path:
                        self.room[arc] -= amount
                        self.room[arc ^ 1] += amount
                    # Go back to where the first full arc begins.
                    full = next(i for i, arc in enumerate(path) if not self.room[arc])
                    node = self.ends[path[full] ^ 1]
                    del path[full:]
                elif untried[node]:
                    arc = untried[node][-1]
                    if self.room[arc] > 0 and far.get(self.ends[arc]) == far[node] + self.cost[arc] * _STEPS + 1:
                        path.append(arc)
                        node = self.ends[arc]
                    else:
                        untried[node].pop()
                else:
                    arc = path.pop()
                    node = self.ends[arc ^ 1]
                    untried[node].pop()
