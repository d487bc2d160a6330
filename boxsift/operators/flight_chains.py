"""NumPy implementation of `FlightTracker` for one batch of episodes, with the same rules and tie-breaks as its joins."""

import numpy as np

from boxsift.operators.chains import Points, cheapest


def find_surviving_boxes(
    tick: np.ndarray, edges: np.ndarray, rank: np.ndarray, max_overlap: float
) -> np.ndarray:
    """Apply non-maximum suppression to boxes sorted by tick and geometry.

    Return each box's own index or, for a suppressed box, the index of the surviving box it overlaps most.
    """
    by_rank = np.lexsort((rank, tick))
    is_suppressed = np.zeros(len(tick), bool)
    cursor = np.searchsorted(tick, tick)
    pending = np.arange(len(tick))
    while len(pending := pending[cursor[pending] < pending]):
        box = by_rank[pending]
        higher_ranked = by_rank[cursor[pending]]
        is_suppressed[box] |= ~is_suppressed[higher_ranked] & (
            _iou(edges[:, higher_ranked], edges[:, box]) > max_overlap
        )
        cursor[pending] += 1

    suppressed, survivors = np.flatnonzero(is_suppressed), np.flatnonzero(
        ~is_suppressed & np.isin(tick, tick[is_suppressed])
    )
    survivors = survivors[np.lexsort((*edges[::-1, survivors], tick[survivors]))]

    def compute_cost(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return -_iou(edges[:, suppressed[probes]], edges[:, survivors[targets]])

    survivor_of_box = np.arange(len(tick))
    survivor_of_box[suppressed] = survivors[
        cheapest(tick[suppressed], tick[survivors], compute_cost)[0]
    ]
    return survivor_of_box


def _iou(edges_a: np.ndarray, edges_b: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        intersection = np.maximum(
            np.minimum(edges_a[2:], edges_b[2:]) - np.maximum(edges_a[:2], edges_b[:2]),
            0,
        ).prod(axis=0)
        return intersection / (
            (edges_a[2:] - edges_a[:2]).prod(axis=0)
            + (edges_b[2:] - edges_b[:2]).prod(axis=0)
            - intersection
        )


class Links:
    """Links between points: each point's `previous` point and its velocities, which are NaN at an open endpoint."""

    def __init__(self, points: Points, a: np.ndarray, b: np.ndarray):
        self.points = points
        self.previous = np.arange(len(points.tick))
        self.arriving, self.leaving = np.full((2, len(points.tick), 2), np.nan)
        self.add(a, b)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link each earlier point in `a` to the corresponding later point in `b` if both endpoints are open."""
        both_open = self.is_open(1)[a] & self.is_open(-1)[b]
        a, b = a[both_open], b[both_open]
        self.previous[b] = a
        self.leaving[a] = self.arriving[b] = self.points.velocity(a, b)

    def is_open(self, direction: int) -> np.ndarray:
        """True for the points with no link in the given time direction."""
        return np.isnan((self.leaving if direction > 0 else self.arriving)[:, 0])

    def swerves(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the smaller of each link's velocity changes from the previous and next links; NaN if it has neither."""
        return np.fmin(
            *(
                np.abs(self.leaving[a] - adjacent).max(axis=1)
                for adjacent in (self.arriving[a], self.leaving[b])
            )
        )

    def bridge(
        self, node_ids: np.ndarray, reach: int, gate: float, penalty_per_frame: float
    ) -> None:
        """Link open endpoints until convergence. Conflicts are resolved by lowest penalty, then lowest node id."""
        active_ends = np.arange(len(node_ids))
        while len(active_ends):
            offsets = (offset for offset in range(-reach, reach + 1) if offset)
            candidates = [
                self._claims(active_ends, offset, gate, penalty_per_frame)
                for offset in offsets
            ]
            penalty, a, b = map(np.concatenate, zip(*candidates))
            selected = np.lexsort((node_ids[b], node_ids[a], penalty))
            for end in (a, b):
                selected = selected[
                    np.sort(np.unique(end[selected], return_index=True)[1])
                ]
            self.add(a[selected], b[selected])
            active_ends = np.union1d(a, b)

    def _claims(
        self,
        active_ends: np.ndarray,
        offset: int,
        gate: float,
        penalty_per_frame: float,
    ) -> list[np.ndarray]:
        probes = active_ends[self.is_open(offset)[active_ends]]
        targets = np.flatnonzero(self.is_open(-offset))
        dx, dy = (
            offset
            * np.nan_to_num((self.arriving if offset > 0 else self.leaving)[probes]).T
        )
        start = self.points.take(probes)
        match, cost = self.points.take(targets).nearest(
            start.tick + offset, start.x + dx, start.y + dy, gate
        )
        matched_probes = probes[match >= 0]
        matched_targets = targets[match[match >= 0]]
        penalty = np.sqrt(cost[match >= 0]) + penalty_per_frame * abs(offset)
        return (
            [penalty, matched_probes, matched_targets]
            if offset > 0
            else [penalty, matched_targets, matched_probes]
        )
