"""Flights: tracks that are robust to duplicate detections, crossings and missed frames."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    hypot,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    try_add,
    when,
    xxhash64,
)

from boxsift.functions.geometry import has_area, with_centers, with_edges
from boxsift.functions.numeric import null_as_false, shift_frame
from boxsift.operators.chains import (
    TRACK_STATISTICS,
    Points,
    clock,
    distinct,
    with_values,
)
from boxsift.operators.episodes import find_episodes
from boxsift.operators.flight_chains import Links, find_surviving_boxes
from boxsift.operators.graphs import with_components
from boxsift.operators.joins import lookup, salted_join, union_all
from boxsift.operators.nearest import Distance, Overlap, best_match
from boxsift.operators.ordered import with_preceding_max
from boxsift.operators.suppression import BOX_KEYS, apply_nms
from boxsift.operators.tracks import POINT, TrackCleaner, link_to_match, mutual_links
from boxsift.schema import FRAME_KEY, GEOMETRY_COLUMNS, require_columns
from boxsift.workspace import materialize, numbered

FIRST_BOX = {f"_first_{name}": name for name in ("frame", *GEOMETRY_COLUMNS)}


@dataclass(frozen=True)
class FlightTracker:
    """Tracks each object with a constant-velocity model, and classifies every flight as a whole.

    1. Duplicate detections are suppressed, and later assigned to the flight of the surviving box they overlap most.
    2. Mutual nearest neighbors in successive frames are linked, unless that step differs by at least
       `max_swerve` pixels from the adjacent steps, as it does where two bees cross.
    3. Each open endpoint is extrapolated along its velocity for up to `max_missed` + 1 frames, and is
       linked to an opposite endpoint within `gate` pixels. A new link gives its endpoints a velocity and
       lets competing endpoints match elsewhere, so this repeats until no links are added.
    4. Remaining mutual nearest neighbors whose endpoints are still open are linked as sharp turns.
    """

    max_missed: int = 3
    max_swerve: float = 10
    gate: float = 25
    max_overlap: float = 0.5
    rule: TrackCleaner = TrackCleaner()

    def apply(self, rows: DataFrame, subset: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only `subset`, with `flight_id`, `is_double`, `flight_duration` and the flight's `verdict`.

        `flight_id` is a hash of the flight's first box, so it is deterministic across runs. Rows
        without a frame or an area belong to no flight and are kept.
        """
        require_columns(rows)
        is_valid_box = isnotnull("frame") & has_area()
        dtypes = dict(rows.dtypes)
        episodes = find_episodes(rows.filter(is_valid_box), self.max_missed + 1)
        detections = (
            rows
            if subset is None
            else rows.select(*BOX_KEYS, *({"confidence"} & dtypes.keys()))
        )
        first_box_fields = (
            f"{name} {dtypes[column]}" for name, column in FIRST_BOX.items()
        )
        added_schema = ", ".join(
            [TRACK_STATISTICS, *first_box_fields, "_is_double boolean"]
        )
        thresholds = {
            "max_swerve": self.max_swerve,
            "gate": self.gate,
            "max_overlap": self.max_overlap,
        }
        track_batch = partial(
            _track_flights,
            reach=self.max_missed + 1,
            max_step=self.rule.max_step,
            **thresholds,
        )
        tracked = episodes.annotate(
            detections, subset, is_valid_box, track_batch, added_schema
        )
        flight_columns = {
            "flight_id": when(isnotnull("_duration"), xxhash64("source", *FIRST_BOX)),
            "is_double": null_as_false(col("_is_double")),
            "flight_duration": col("_duration"),
            "verdict": self.rule.verdict("_duration", "_x_std", "_y_std"),
        }
        classified = tracked.withColumns(flight_columns).drop(
            "_duration", "_x_std", "_y_std", *FIRST_BOX, "_is_double"
        )
        if not episodes.has_oversized:
            return classified
        oversized_inputs = (
            episodes.oversized(df.filter(is_valid_box))
            for df in (rows, subset)
            if df is not None
        )
        return classified.unionByName(self._apply_by_joins(*oversized_inputs))

    def _apply_by_joins(
        self, rows: DataFrame, subset: DataFrame | None = None
    ) -> DataFrame:
        """Join-based implementation of `apply` that handles episodes of any length and frames of any size."""
        boxes = numbered(
            with_centers(apply_nms(rows, self.max_overlap)), "node", BOX_KEYS
        )
        points = boxes.filter("not is_suppressed")
        tracked = materialize(
            with_components(points, self._links(points.select(*POINT, "node")), "track")
        )
        flight_id = min_by(xxhash64(*BOX_KEYS), "frame").alias("flight_id")
        flights = self.rule.judge(tracked, flight_id).withColumnRenamed(
            "track_duration", "flight_duration"
        )

        suppressed = with_edges(boxes.filter("is_suppressed"))
        survivors = with_edges(tracked).select(*FRAME_KEY, *Overlap.axes, "track")
        matched_duplicates = best_match(
            suppressed, survivors, Overlap(self.max_overlap)
        ).withColumn("track", col("match.track"))
        columns = [*BOX_KEYS, "track", col("is_suppressed").alias("is_double")]
        flight_boxes = lookup(
            tracked.select(columns).union(matched_duplicates.select(columns)),
            materialize(flights),
            ["track"],
        )
        box_labels = flight_boxes.select(
            *BOX_KEYS, "flight_id", "is_double", "flight_duration", "verdict"
        )
        classified = salted_join(
            rows if subset is None else subset, box_labels, BOX_KEYS, "left"
        )
        return classified.fillna({"is_double": False, "verdict": "kept"})

    def _links(self, points: DataFrame) -> DataFrame:
        """Build edges (`a`, `b`) that give every point at most one predecessor and one successor."""
        nearest_links = materialize(mutual_links(points, self.rule.max_step))
        smooth_links = materialize(self._steady(nearest_links))
        null_velocity = lit(None).cast(nearest_links.schema["velocity"].dataType)
        open_ends = _update_open_ends(
            points.withColumns({"arriving": null_velocity, "leaving": null_velocity}),
            smooth_links,
        )
        links = union_all([smooth_links, *self._bridges(open_ends)]).hint("merge")
        return links.unionByName(
            nearest_links.join(links, "a", "left_anti").join(links, "b", "left_anti")
        )

    def _steady(self, links: DataFrame) -> DataFrame:
        """Keep the links whose velocity is close to that of the previous or next link, or that have neither."""

        def velocity_change(other_column: str) -> Column:
            return greatest(
                *(
                    F.abs(col("velocity")[axis] - col(other_column)[axis])
                    for axis in Distance.axes
                )
            )

        previous_links = links.select(
            col("b").alias("a"), col("velocity").alias("before")
        ).hint("merge")
        next_links = links.select(
            col("a").alias("b"), col("velocity").alias("after")
        ).hint("merge")
        joined = links.join(previous_links, "a", "left").join(next_links, "b", "left")
        is_abrupt = null_as_false(
            least(velocity_change("before"), velocity_change("after"))
            >= self.max_swerve
        )
        return joined.filter(~is_abrupt).select(*links.columns)

    def _bridges(self, open_ends: DataFrame) -> list[DataFrame]:
        """Return links between open endpoints, one DataFrame per iteration. Conflicts are resolved by lowest penalty.

        The set of targets only shrinks, so an endpoint with no match is retried only if its velocity has changed,
        and later iterations process only the frames around the endpoints of candidate links.
        """
        new_links = []
        active_ends = open_ends
        nearby_ends = open_ends
        while not (
            candidates := materialize(self._claims(active_ends, nearby_ends))
        ).isEmpty():
            selected = candidates
            for end in ("claim.a", "claim.b"):
                selected = selected.groupBy(end).agg(F.min("claim").alias("claim"))
            new_links.append(
                materialize(selected.select("claim.a", "claim.b", "claim.velocity"))
            )

            frame_margin = 2 * (self.max_missed + 1)
            nearby_frames = explode(
                sequence(
                    shift_frame("frame", -frame_margin),
                    shift_frame("frame", frame_margin),
                )
            ).alias("frame")
            nearby_ends = _update_open_ends(
                lookup(
                    open_ends,
                    candidates.select("source", nearby_frames),
                    FRAME_KEY,
                    "left_semi",
                ),
                union_all(new_links),
            )
            candidate_nodes = candidates.select(
                explode(array("claim.a", "claim.b")).alias("node")
            )
            active_ends = nearby_ends.join(
                candidate_nodes.hint("merge"), "node", "left_semi"
            )
        return new_links

    def _claims(self, active_ends: DataFrame, open_ends: DataFrame) -> DataFrame:
        """Return the best candidate link to an opposite endpoint for each active endpoint and each `frame` in range."""
        offset = col("direction") * col("n_frames")
        predicted = {
            axis: col(axis) + offset * coalesce(f"velocity.{axis}", lit(0))
            for axis in Distance.axes
        }
        probes = (
            _explode_open_directions(active_ends)
            .withColumn("n_frames", explode(sequence(lit(1), lit(self.max_missed + 1))))
            .withColumns(
                {
                    "origin": struct(*Distance.axes),
                    "frame": try_add("frame", offset),
                    **predicted,
                }
            )
            .select(*POINT, "direction", "node", "n_frames", "origin")
        )
        targets = _explode_open_directions(open_ends).select(
            *POINT, (-col("direction")).alias("direction"), "node"
        )
        matches = best_match(
            probes, targets, Distance(self.gate), (*FRAME_KEY, "direction")
        )
        penalty = sqrt("match.cost") + self.max_swerve * col("n_frames")
        return matches.select(
            *FRAME_KEY,
            struct(penalty, *link_to_match(col("origin"), offset)).alias("claim"),
        )


def fill_missed_frames(flights: DataFrame) -> DataFrame:
    """Return one box for every frame of every kept flight in the output of `FlightTracker.apply`.

    Where the detector missed the bee, `is_filled` is true and the box is interpolated between those before and
    after. `speed` is the distance in pixels from the center one frame earlier, and null in a flight's first frame.
    """
    detections = flights.filter(
        isnotnull("flight_id") & ~col("is_double") & (col("verdict") == "kept")
    )
    boxes = materialize(detections.select("flight_id", *BOX_KEYS))
    with_previous = with_preceding_max(
        boxes,
        ["source", "flight_id"],
        col("frame"),
        {"last": struct("frame", *GEOMETRY_COLUMNS)},
    )
    n_steps = col("frame") - col("last.frame")
    n_back = col("n_back")
    step = {
        name: (col(name) - col("last")[name]) / n_steps for name in GEOMETRY_COLUMNS
    }
    # A duplicate row has the same frame as its predecessor, so this filter deduplicates without an extra shuffle.
    deduplicated = with_previous.filter(~null_as_false(n_steps == 0))
    return deduplicated.withColumn(
        "n_back", explode(sequence(lit(0), coalesce(n_steps, lit(1)) - 1))
    ).select(
        "source",
        "flight_id",
        (col("frame") - n_back).alias("frame"),
        *(
            when(n_back > 0, col(name) - n_back * step[name])
            .otherwise(col(name))
            .alias(name)
            for name in step
        ),
        (n_back > 0).alias("is_filled"),
        hypot(step["x"] + step["width"] / 2, step["y"] + step["height"] / 2).alias(
            "speed"
        ),
    )


def _track_flights(
    rows: pa.Table,
    reach: int,
    max_step: float,
    max_swerve: float,
    gate: float,
    max_overlap: float,
) -> pa.Table:
    """Annotate each row in a batch of episodes with its flight's statistics and first box."""
    is_evidence = rows["_is_evidence"].to_numpy()
    keys = [
        clock(rows, reach),
        *(rows[name].to_numpy().astype(float) for name in GEOMETRY_COLUMNS),
    ]
    boxes, box_of_row = distinct(keys, is_evidence)
    tick, x, y, width, height = (key[boxes] for key in keys)
    rank = np.full(len(boxes), np.inf)
    if "confidence" in rows.column_names:
        score = rows["confidence"].cast(pa.float64()).to_numpy()
        has_valid_score = is_evidence & np.isfinite(score)
        np.minimum.at(rank, box_of_row[has_valid_score], -score[has_valid_score])
    survivor_of_box = find_surviving_boxes(
        tick, np.stack([x, y, x + width, y + height]), rank, max_overlap
    )
    is_suppressed = survivor_of_box != np.arange(len(boxes))

    centers = Points(tick, x + width / 2, y + height / 2)
    node_ids = np.lexsort((centers.y, centers.x, tick))
    node_ids = node_ids[~is_suppressed[node_ids]]
    points = centers.take(node_ids)
    a, b = points.mutual_links(max_step)
    is_abrupt = Links(points, a, b).swerves(a, b) >= max_swerve
    links = Links(points, a[~is_abrupt], b[~is_abrupt])
    links.bridge(node_ids, reach, gate, max_swerve)
    links.add(a, b)

    head = points.heads(links.previous, np.arange(len(node_ids)))
    point_of_box = np.empty(len(boxes), np.int64)
    point_of_box[node_ids] = np.arange(len(node_ids))
    first_box = {
        name: rows[column].to_numpy()[boxes[node_ids[head]]]
        for name, column in FIRST_BOX.items()
    }
    values = {
        name: value[point_of_box[survivor_of_box]]
        for name, value in (points.statistics(head) | first_box).items()
    }
    return with_values(rows, box_of_row, values | {"_is_double": is_suppressed})


def _explode_open_directions(open_ends: DataFrame) -> DataFrame:
    """Explode each endpoint into one row per open time `direction`, with the `velocity` from its other side."""
    directions = array(when(isnull("leaving"), 1), when(isnull("arriving"), -1))
    exploded = open_ends.withColumn("direction", explode(directions)).filter(
        isnotnull("direction")
    )
    return exploded.withColumn("velocity", coalesce("arriving", "leaving"))


def _update_open_ends(open_ends: DataFrame, links: DataFrame) -> DataFrame:
    """Apply the new links and return the points that still lack an `arriving` or a `leaving` velocity."""
    for end, name in (("b", "arriving"), ("a", "leaving")):
        velocities = links.select(col(end).alias("node"), "velocity").hint("merge")
        open_ends = (
            open_ends.join(velocities, "node", "left")
            .withColumn(name, coalesce(name, "velocity"))
            .drop("velocity")
        )
    return materialize(open_ends.filter(isnull("arriving") | isnull("leaving")))
