"""Pure Python reference implementations of the rules, written for clarity rather than speed."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from math import isfinite
from statistics import fmean

from tests.support import Box


def is_finite(box: Box) -> bool:
    return all(
        value is not None and isfinite(value)
        for value in (box.x, box.y, box.width, box.height)
    )


def center(box: Box) -> tuple[float, float]:
    return box.x + box.width / 2, box.y + box.height / 2


def cell(box: Box) -> tuple[str, int, int] | None:
    if not is_finite(box):
        return None
    grid_indices = [round(value / 20) for value in center(box)]
    return (
        (box.source, *grid_indices)
        if all(-(2**31) <= index < 2**31 for index in grid_indices)
        else None
    )


@dataclass(eq=False)
class Streak:
    cell: tuple[str, int, int]
    boxes: list[Box]
    of_cell: list["Streak"]

    def __post_init__(self) -> None:
        frames = [box.frame for box in self.boxes if box.frame is not None]
        self.start, self.end = min(frames, default=None), max(frames, default=None)
        self.duration = self.end - self.start if frames else None
        self.mean = [fmean(values) for values in zip(*map(center, self.boxes))]

    @property
    def number(self) -> int:
        return self.of_cell.index(self)

    @property
    def next_start(self) -> int | None:
        return None if self is self.of_cell[-1] else self.of_cell[self.number + 1].start

    def is_witnessed_by(self, other: "Streak") -> bool:
        return (
            other is not self
            and other.cell[0] == self.cell[0]
            and any(map(self._is_near, other.boxes))
        )

    def _is_near(self, box: Box) -> bool:
        is_near_in_time = (
            box.frame is not None
            and min(abs(box.frame - self.start), abs(box.frame - self.end)) <= 1
        )
        return is_near_in_time and all(
            abs(a - b) < 100 for a, b in zip(center(box), self.mean)
        )


def streaks(boxes: Iterable[Box], max_gap: int) -> list[Streak]:
    boxes_by_cell = defaultdict(list)
    for box in filter(cell, boxes):
        boxes_by_cell[cell(box)].append(box)
    all_streaks = []
    for key, cell_boxes in boxes_by_cell.items():
        groups, cell_streaks = [], []
        for box in sorted(
            cell_boxes, key=lambda box: (box.frame is None, box.frame or 0)
        ):
            if not groups or (
                box.frame is not None and box.frame - groups[-1][-1].frame > max_gap
            ):
                groups.append([])
            groups[-1].append(box)
        cell_streaks += [Streak(key, group, cell_streaks) for group in groups]
        all_streaks += cell_streaks
    return all_streaks


def composite_verdicts(boxes: list[Box]) -> list[tuple[Box, bool]]:
    all_streaks = streaks(boxes, 30)

    def is_removed(streak: Streak) -> bool:
        if len(streak.of_cell) > 5 or streak.duration is None:
            return len(streak.of_cell) > 5
        return streak.duration > 900 or (
            streak.duration < 3 and not any(map(streak.is_witnessed_by, all_streaks))
        )

    return [
        (box, is_removed(streak)) for streak in all_streaks for box in streak.boxes
    ] + [(box, False) for box in boxes if not cell(box)]


def remove_vanishing_until_stable(boxes: list[Box]) -> list[tuple[Box, int | None]]:
    results = [(box, None) for box in boxes if not cell(box)]
    iteration = 0
    while True:
        iteration += 1
        all_streaks = streaks(boxes, 20)
        long_streaks = [
            streak
            for streak in all_streaks
            if streak.duration is not None and streak.duration >= 16
        ]
        vanishing = [
            streak
            for streak in long_streaks
            if streak.next_start is None or streak.next_start - streak.end > 24
        ]
        boxes = [
            box
            for streak in all_streaks
            if streak not in vanishing
            for box in streak.boxes
        ]
        if not vanishing:
            return results + [(box, None) for box in boxes]
        results += [(box, iteration) for streak in vanishing for box in streak.boxes]


def witness_hops(boxes: list[Box]) -> dict[Streak, int | None]:
    candidates = [
        streak
        for streak in streaks(boxes, 30)
        if len(streak.of_cell) <= 5 and streak.duration is not None
    ]
    hops = dict.fromkeys(streak for streak in candidates if streak.duration < 3)
    frontier, distance = [
        streak for streak in candidates if 3 <= streak.duration <= 900
    ], 0
    while frontier:
        distance += 1
        frontier = [
            streak
            for streak in hops
            if hops[streak] is None and any(map(streak.is_witnessed_by, frontier))
        ]
        hops.update(dict.fromkeys(frontier, distance))
    return hops


def compute_iou(a: tuple[float, ...], b: tuple[float, ...]) -> float:
    """Return the intersection over union of two (x, y, width, height) boxes."""
    overlap_x, overlap_y = (
        max(0.0, min(a[k] + a[k + 2], b[k] + b[k + 2]) - max(a[k], b[k]))
        for k in (0, 1)
    )
    return overlap_x * overlap_y / (a[2] * a[3] + b[2] * b[3] - overlap_x * overlap_y)


def suppress_duplicate_boxes(boxes: list[Box]) -> list[tuple]:
    scores = defaultdict(list)
    for box in boxes:
        if box.frame is not None and is_finite(box) and min(box.width, box.height) > 0:
            has_confidence = box.confidence is not None and isfinite(box.confidence)
            scores[(box.source, box.frame), (box.x, box.y, box.width, box.height)] += [
                box.confidence
            ] * has_confidence
    kept_by_frame, results = defaultdict(list), []
    for frame_key, bbox in sorted(
        scores, key=lambda key: (not scores[key], -max(scores[key], default=0), key[1])
    ):
        is_duplicate = any(
            compute_iou(bbox, kept_bbox) > 0.5 for kept_bbox in kept_by_frame[frame_key]
        )
        kept_by_frame[frame_key] += [bbox] * (not is_duplicate)
        results.append(
            (
                *frame_key,
                *bbox,
                max(scores[frame_key, bbox], default=None),
                is_duplicate,
            )
        )
    return results
