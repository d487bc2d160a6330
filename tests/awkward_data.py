"""A small synthetic dataset of edge cases: ties, boundary values, duplicates, nulls and unusual source names."""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ARRIVAL_TIME, TIMESTAMP_TYPE, Box, make_boxes, boxes_to_table

POPULATED_SOURCES = (
    "a-3_20260107_2025",
    "b-15_2026 (copy).v2",
    "c-15x2026_202501",
    "GAIN=50%+lamp" * 11,
    "벌통/../é",
    "",
    "007",
    "7",
)

# Frame gaps on both sides of every gap, lookahead and blackout threshold.
BOUNDARY_FRAME_GAPS = (2, 10, 11, 20, 21, 22, 24, 25, 30, 31, 60, 61, 240, 241)


def make_edge_case_boxes(seed: int = 0) -> list[Box]:
    rng = Random(seed)
    boxes = [
        box._replace(source=source)
        for source in POPULATED_SOURCES
        for box in _make_scene(rng)
    ]
    boxes = [_maybe_corrupt(box, rng) for box in boxes]
    boxes += rng.sample(boxes, 60)
    boxes += [box._replace(x=900.0) for box in rng.sample(boxes, 20)]
    boxes += [
        Box("nan", x=math.nan),
        Box("infinite", height=math.inf, y=None),
        Box("far", x=20.0 * 2**31, y=None),
    ]
    boxes += [
        box
        for source in ("nan", "infinite", "far")
        for box in make_boxes(range(20), source=source)
    ]
    boxes += make_boxes(
        range(20), source="edge", x=20.0 * (2**31 - 1) - 20
    ) + make_boxes(range(20), source="edge", x=-20.0 * 2**31 - 20)
    boxes += make_boxes(range(0, 901, 10), source="dust") + make_boxes(
        [*range(0, 901, 10), 901], source="dust", x=300.0
    )
    boxes += make_boxes(range(25), source="vast", x=-5e9, width=1e10 + 0.3)
    boxes += make_boxes([None, None], source="frameless") + make_boxes(
        [None], source="void", x=None, y=None, width=None, height=None
    )
    rng.shuffle(boxes)
    return boxes


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    boxes = make_edge_case_boxes(seed)
    redetections = [
        box._replace(x=box.x and box.x + rng.choice((0, 4, 20)))
        for box in boxes
        if box.source in POPULATED_SOURCES[:3]
    ]
    redetections = rng.sample(redetections, len(redetections) * 3 // 4) + [
        Box(POPULATED_SOURCES[2], y=math.nan)
    ]
    redetections += (
        make_boxes(range(3), source="nan")
        + make_boxes(range(30), source="new")
        + make_boxes([None], source="void")
    )
    recording_sources = [
        *POPULATED_SOURCES[:-1],
        "nan",
        "edge",
        "vast",
        "frameless",
        "silent",
        "unknown length",
    ]
    reviewed = rng.choices(
        [box for box in boxes if None not in (box.frame, box.box_index)], k=900
    ) + [Box("gone")]
    tables = {
        "detections": boxes_to_table(boxes),
        "redetections": boxes_to_table(redetections),
        "recordings": pa.table(
            {
                "source": recording_sources,
                "camera_id": [1, 1, 1, 2, 3, None, 99, 1, 1, 1, 1, 2, 4],
                "started_at": pa.array(
                    [ARRIVAL_TIME - timedelta(seconds=7 * index) for index in range(12)]
                    + [None],
                    TIMESTAMP_TYPE,
                ),
                "fps": pa.array(
                    [24, 30, 30, 24, 0, 30, None, 30, -1, 30, 30, 30, 30], pa.int32()
                ),
                "n_frames": [
                    5000,
                    100,
                    None,
                    2000,
                    0,
                    900,
                    1500,
                    20,
                    260,
                    264,
                    240,
                    300,
                    None,
                ],
            }
        ),
        "cameras": pa.table(
            {
                "camera_id": [1, 2, 3, 4],
                "site": ["north", None, "North", "north"],
                "roi_top": pa.array([1060, None, 1100, 0], pa.int32()),
                "roi_left": pa.array([None, 1040, 1100, 0], pa.int32()),
                "roi_right": pa.array([1200, None, 1000, 1640], pa.int32()),
                "grid_size": pa.array([16, 32, 0, None], pa.int32()),
                "max_gap": pa.array([30, 10, -5, None], pa.int32()),
            }
        ),
        "box_reviews": pa.table(
            {
                "review_id": rng.sample(range(10_000), len(reviewed)),
                "source": [box.source for box in reviewed],
                "frame": [box.frame for box in reviewed],
                "box_index": [box.box_index for box in reviewed],
                "is_real": rng.choices((True, False, None), (5, 5, 1), k=len(reviewed)),
                "reviewed_at": pa.array(
                    [
                        ARRIVAL_TIME + timedelta(days=rng.choice((5, 6, 15)))
                        for _ in reviewed
                    ],
                    TIMESTAMP_TYPE,
                ),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_scene(rng: Random) -> list[Box]:
    """Generate static objects, moving objects and noise on a coarse grid, so distance ties and boundary values are common."""

    def random_coordinate() -> float:
        return 1000.0 + 10 * rng.randrange(12)

    boxes = make_boxes(
        range(-40, rng.choice((861, 900)), 20),
        x=random_coordinate(),
        y=random_coordinate(),
    )
    boxes += make_boxes(
        range(0, 31 * rng.choice((5, 6, 8)), 31), x=random_coordinate(), y=500.0
    )
    for _ in range(4):
        x, y, frame, jitter = (
            random_coordinate(),
            random_coordinate(),
            rng.randrange(-20, 60),
            rng.choice((0, 1, 3, 6)),
        )
        for _ in range(rng.choice((2, 4, 7))):
            length = rng.choice((0, 2, 3, 15, 16, 17, 40))
            for offset in sorted({*range(0, length, rng.choice((1, 4, 8))), length}):
                size = 40.0 + rng.choice((0, 0, 0, 2, 4)) * jitter
                boxes.append(
                    Box(
                        frame=frame + offset,
                        x=x + rng.randint(-jitter, jitter),
                        y=y,
                        width=size,
                    )
                )
            frame += length + rng.choice(BOUNDARY_FRAME_GAPS)
    for _ in range(4):
        x, y, start, speed = (
            random_coordinate(),
            random_coordinate(),
            rng.randrange(100),
            rng.choice((-100, -25, 25, 50, 99)),
        )
        boxes += [
            Box(frame=start + step, x=x + speed * step, y=y)
            for step in range(rng.randrange(2, 14))
        ]
    return boxes + [
        Box(
            frame=rng.choice((5, 6, 7, 700, 702)),
            x=random_coordinate(),
            y=3 * random_coordinate() - 3020,
        )
        for _ in range(25)
    ]


def _maybe_corrupt(box: Box, rng: Random) -> Box:
    delay = timedelta(minutes=box.frame // 50 + rng.choice((0, 0, 0, 5, 400)))
    box = box._replace(
        box_index=rng.randrange(3),
        confidence=rng.choice((0.3, 0.6, math.nan)),
        received_at=ARRIVAL_TIME + delay,
    )
    corruptions = [{name: None} for name in Box._fields[1:-1]] + [
        {"frame": None},
        {"width": 0.0},
        {"height": -40.0},
    ]
    return box._replace(**rng.choice(corruptions)) if rng.random() < 0.06 else box
