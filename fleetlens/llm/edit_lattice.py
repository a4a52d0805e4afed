"""Minimum-cost edits that make a conversation's roles alternate, using bidirectional Dijkstra.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
Each lattice node is a (rows consumed, grammar state) pair and each edge is an edit. A path's
*edit string* concatenates its one-letter edit codes. Ties on cost go to the path with the
lexicographically smallest edit string.

The search only uses the *shape* of the rows: two characters per row, encoding its role and fault.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from math import inf
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# A shape encodes a fault by its first letter, or NO_FAULT. Blank and duplicate rows are deleted.
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
NO_FAULT = "-"

# Grammar states. END is a placeholder for any accepting state.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

Node = tuple[int, int]
Label = tuple[int, str]


class Edit(NamedTuple):
    """A single edit. ``row`` is None for insertions; ``role`` is None unless the edit sets it."""

    edit: str
    cost: int
    row: int | None
    role: str | None


class SegmentPath(NamedTuple):
    """The best path between two states over a segment of rows, ranked by its edit string."""

    entry: int
    exit: int
    cost: int
    rank: int


@lru_cache(maxsize=4096)
def cheapest_edits(shape: str, entry: int = START, exit: int = END) -> list[Edit]:
    """Return the edits on the best path from ``entry`` to ``exit``, which must be reachable."""
    lattice, node, edits = _Lattice(shape, exit == END), (0, entry), []
    for edit_code in lattice.search(entry, exit)[1]:
        node, edit = next(
            edge for edge in lattice.onward(node) if edge[1].edit == edit_code
        )
        edits.append(edit)
    return edits


def passages(shape: str, is_last: bool) -> list[SegmentPath]:
    """Summarise a segment of rows as its best path for each connected (entry, exit) state pair."""
    lattice = _Lattice(shape, is_last)
    exits = [END] if is_last else range(END)
    labels = {
        (entry, exit): lattice.search(entry, exit)
        for entry in range(END)
        for exit in exits
    }
    return _rank_segment_paths(
        {pair: label for pair, label in labels.items() if label[0] < inf}
    )


def merge_segment_paths(segments: Sequence[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Merge the paths of consecutive segments into the best paths across all of them."""
    return _rank_segment_paths(
        {
            (entry, exit): route[:2]
            for entry in range(END)
            for exit, route in _find_best_routes(segments, entry).items()
        }
    )


def find_boundary_states(
    segments: Sequence[Sequence[SegmentPath]], entry: int, exit: int
) -> list[int]:
    """Return the best path's state before each consecutive segment and after the last one."""
    return _find_best_routes(segments, entry)[exit][2]


class _SearchFrontier:
    """One search direction: a priority queue and the best (cost, edit string) label per node."""

    def __init__(self, sources: Sequence[Node], steps: Callable, direction: int):
        self.labels = dict.fromkeys(sources, (0, ""))
        self._steps = steps
        self._direction = direction
        self._settled = set()
        self._heap = sorted((0, direction * node[0], node) for node in sources)

    def radius(self) -> float:
        return self._heap[0][0] if self._heap else inf

    def advance(self) -> Iterator[Node]:
        """Settle the lowest-cost node and yield the neighbours whose labels improve.

        Keeping a row costs nothing, so ties go to the node with fewer rows traversed so far.
        """
        node = heappop(self._heap)[2]
        if node in self._settled:
            return
        self._settled.add(node)
        cost, edit_string = self.labels[node]
        for neighbour, edit in self._steps(node):
            extended = (
                edit_string + edit.edit
                if self._direction > 0
                else edit.edit + edit_string
            )
            if (label := (cost + edit.cost, extended)) < self.labels.get(
                neighbour, (inf, "")
            ):
                self.labels[neighbour] = label
                heappush(
                    self._heap, (label[0], self._direction * neighbour[0], neighbour)
                )
                yield neighbour


class _Lattice:
    def __init__(self, shape: str, is_last: bool):
        self._roles = shape[::2]
        self._faults = shape[1::2]
        self._is_last = is_last
        self._into = {}
        self._out_of = {
            (row, state): list(self._edits(row, state))
            for row in range(len(self._roles) + 1)
            for state in range(END)
        }
        for node, edges in self._out_of.items():
            for neighbour, edit in edges:
                self._into.setdefault(neighbour, []).append((node, edit))

    def onward(self, node: Node) -> list[tuple[Node, Edit]]:
        return self._out_of[node]

    def backward(self, node: Node) -> list[tuple[Node, Edit]]:
        return self._into.get(node, [])

    def search(self, entry: int, exit: int) -> Label:
        """Return the best path's cost and edit string. The cost is infinite if there is no path."""
        exits = (START, AFTER_ASSISTANT) if exit == END else (exit,)
        forward = _SearchFrontier([(0, entry)], self.onward, 1)
        backward = _SearchFrontier(
            [(len(self._roles), state) for state in exits], self.backward, -1
        )

        def combine_labels(node: Node) -> Label:
            (prefix_cost, prefix), (suffix_cost, suffix) = (
                frontier.labels.get(node, (inf, "")) for frontier in (forward, backward)
            )
            return prefix_cost + suffix_cost, prefix + suffix

        # Continue while an equal-cost path is still possible, since it could win the tie-break.
        best = combine_labels((0, entry))
        while (lower_bound := forward.radius() + backward.radius()) <= best[
            0
        ] and lower_bound < inf:
            for node in min(forward, backward, key=_SearchFrontier.radius).advance():
                best = min(best, combine_labels(node))
        return best

    def _edits(self, row: int, state: int) -> Iterator[tuple[Node, Edit]]:
        expected_role, next_state = (
            ("assistant", AFTER_ASSISTANT)
            if state == AFTER_USER
            else ("user", AFTER_USER)
        )
        # Boundary insertions go to the later segment, so no edit string is a prefix of another.
        if row < len(self._roles) or self._is_last:
            yield (row, next_state), Edit(INSERT, COSTS[INSERT], None, expected_role)
        if row == len(self._roles):
            return
        role, fault = self._roles[row], self._faults[row]
        yield (row + 1, state), Edit(DELETE, COSTS[DELETE], row, None)
        if fault in (BLANK[0], DUPLICATE[0]):
            return
        penalty = TRUNCATION_COST if fault == TRUNCATED[0] else 0
        keep_edit = Edit(KEEP, COSTS[KEEP] + penalty, row, None)
        rerole_edit = Edit(REROLE, COSTS[REROLE] + penalty, row, expected_role)
        yield (row + 1, next_state), (
            keep_edit if role == expected_role[0] else rerole_edit
        )
        if role == "s" and state == START:
            yield (row + 1, AFTER_SYSTEM), keep_edit


def _rank_segment_paths(labels: dict[tuple[int, int], tuple]) -> list[SegmentPath]:
    sorted_pairs = sorted(labels, key=lambda pair: labels[pair][1])
    return [
        SegmentPath(*pair, labels[pair][0], rank)
        for rank, pair in enumerate(sorted_pairs)
    ]


def _find_best_routes(
    segments: Sequence[Sequence[SegmentPath]], entry: int
) -> dict[int, tuple]:
    """Map each reachable exit state to its best route: (cost, path ranks, boundary states)."""
    routes = {entry: (0, [], [entry])}
    for segment in segments:
        previous_routes, routes = routes, {}
        for path in segment:
            if path.entry in previous_routes:
                cost, ranks, states = previous_routes[path.entry]
                route = cost + path.cost, [*ranks, path.rank], [*states, path.exit]
                routes[path.exit] = min(route, routes.get(path.exit, route))
    return routes
