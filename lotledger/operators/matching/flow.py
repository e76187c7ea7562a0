"""Minimum-cost flow solver for the small network of one holding, using exact integer arithmetic."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import accumulate, pairwise

# Factor by which each pass refines the cost tiers of the previous pass.
REFINEMENT = 4


class Arc:
    """A directed edge with convex piecewise-linear cost, given as (capacity, cost per share) tiers, cheapest first."""

    def __init__(self, tail: int, head: int, tiers: Iterable[tuple[int, int]]):
        capacities, self.exact_costs = zip(*tiers)
        self.exact_ends = list(accumulate(capacities, initial=0))
        self.tail, self.head, self.flow = tail, head, 0
        self.ends, self.costs = self.exact_ends, self.exact_costs

    def merge_tiers(self, stride: int, potential_diff: int) -> None:
        """Merge every ``stride`` tiers at their median cost and saturate those cheaper than ``potential_diff``."""
        if len(self.exact_costs) > 1:
            bounds = [*range(0, len(self.exact_costs), stride), len(self.exact_costs)]
            self.ends = [self.exact_ends[bound] for bound in bounds]
            self.costs = [
                self.exact_costs[(low + high) // 2] for low, high in pairwise(bounds)
            ]
        min_flow = self.ends[bisect_left(self.costs, potential_diff)]
        max_flow = self.ends[bisect_right(self.costs, potential_diff)]
        self.set_flow(min(max(self.flow, min_flow), max_flow))

    def set_flow(self, flow: int) -> None:
        """Set the flow and rebuild ``offers``, which maps each direction to its (marginal cost, residual capacity)."""
        self.flow, self.offers = flow, {}
        if flow < self.ends[-1]:
            tier = bisect_right(self.ends, flow) - 1
            self.offers[1] = (self.costs[tier], self.ends[tier + 1] - flow)
        if flow > 0:
            tier = bisect_left(self.ends, flow) - 1
            self.offers[-1] = (-self.costs[tier], flow - self.ends[tier])


# An arc, its traversal direction (1 or -1), and the node it leads to.
ResidualArc = tuple[Arc, int, int]


def solve_min_cost_flow(arcs: list[Arc], supply: list[int]) -> None:
    """Set the arc flows to satisfy each node's ``supply`` (demand if negative) at minimum cost.

    Uses successive shortest paths, starting with coarsely merged tiers and ending with the exact ones. Each pass starts
    close to its optimum, so the number of augmenting paths is only logarithmic in the number of tiers.
    """
    links = [[] for _ in supply]
    for arc in arcs:
        links[arc.tail].append((arc, 1, arc.head))
        links[arc.head].append((arc, -1, arc.tail))
    strides = [1]
    while strides[-1] * REFINEMENT < max(len(arc.costs) for arc in arcs):
        strides.append(strides[-1] * REFINEMENT)

    potential = [0] * len(supply)
    for stride in reversed(strides):
        excess = list(supply)
        for arc in arcs:
            arc.merge_tiers(stride, potential[arc.head] - potential[arc.tail])
            excess[arc.tail] -= arc.flow
            excess[arc.head] += arc.flow
        for node in reversed(range(len(supply))):
            while excess[node] > 0:
                _augment_shortest_path(node, links, potential, excess)


def _augment_shortest_path(
    start: int, links: list[list[ResidualArc]], potential: list[int], excess: list[int]
) -> None:
    """Push flow to the nearest deficit node using Dijkstra. Node potentials keep the reduced costs non-negative."""
    settled = {}
    distances = {start: 0}
    predecessors = {}
    frontier = [(0, start)]
    while True:
        distance, node = heappop(frontier)
        if excess[node] < 0:
            break
        if node in settled:
            continue
        settled[node] = distance
        for arc, direction, neighbour in links[node]:
            if neighbour not in settled and direction in arc.offers:
                new_distance = (
                    distance
                    + arc.offers[direction][0]
                    + potential[node]
                    - potential[neighbour]
                )
                if neighbour not in distances or new_distance < distances[neighbour]:
                    distances[neighbour], predecessors[neighbour] = new_distance, (
                        arc,
                        direction,
                        node,
                    )
                    heappush(frontier, (new_distance, neighbour))
    for settled_node, settled_distance in settled.items():
        potential[settled_node] -= distance - settled_distance

    end, path = node, []
    while node != start:
        arc, direction, node = predecessors[node]
        path.append((arc, direction))
    amount = min(
        excess[start],
        -excess[end],
        *(arc.offers[direction][1] for arc, direction in path)
    )
    for arc, direction in path:
        arc.set_flow(arc.flow + direction * amount)
    excess[start] -= amount
    excess[end] += amount
