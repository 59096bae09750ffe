"""Two-way labels for the nodes of a small graph, by minimum cut."""

from __future__ import annotations

from collections import defaultdict, deque


def minimum_cut(leanings: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labels: a node costs its leaning's size if it goes against the sign, an edge its weight if its ends differ.

    Nodes whose leaning outweighs all their edges keep its sign and pass their
    edges' weights on to their neighbours; maximum flow settles the others.
    """
    near: list[dict[int, float]] = [{} for _ in leanings]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    leaning, labels = list(leanings), [None] * len(leanings)
    waiting = deque(range(len(leaning)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is None and abs(leaning[node]) >= sum(near[node].values()):
            labels[node] = leaning[node] > 0
            for other, weight in near[node].items():
                leaning[other] += weight if labels[node] else -weight
                del near[other][node]
                waiting.append(other)
            near[node] = {}
    left = [node for node, label in enumerate(labels) if label is None]
    if left:
        reached = _reached_by_flow({node: leaning[node] for node in left}, near)
        for node in left:
            labels[node] = node in reached
    return labels


def _reached_by_flow(leaning: dict[int, float], near: list[dict[int, float]]) -> set[int]:
    """Nodes still reached from the source once no more flow fits: source edges lead to positive leanings, others to the sink."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = defaultdict(dict, {node: dict(near[node]) for node in leaning})
    for node, value in leaning.items():
        first, second = (source, node) if value > 0 else (node, sink)
        room[first][second], room[second][first] = abs(value), 0.0
    while True:
        before, waiting = {source: source}, deque([source])
        while waiting and sink not in before:
            node = waiting.popleft()
            for other, free in room[node].items():
                if free > 1e-9 and other not in before:
                    before[other] = node
                    waiting.append(other)
        if sink not in before:
            return before.keys() - {source}
        path, node = [], sink
        while node != source:
            path.append((before[node], node))
            node = before[node]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
