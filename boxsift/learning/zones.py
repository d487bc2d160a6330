"""Model each camera's activity zones as a Gaussian mixture over box centers.

Spark aggregates each camera's centers into a count, mean and variance per image tile, which yields a few
thousand rows regardless of the number of boxes. Expectation maximization (EM) then runs on those tiles.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, floor, greatest, least, lit, var_pop

from boxsift.functions.geometry import has_finite_geometry, with_centers
from boxsift.operators.catalogue import with_known_camera
from boxsift.schema import IMAGE_HEIGHT, IMAGE_WIDTH

TILE_SIZE = 20
N_STARTS = 12
MAX_STEPS = 200
MIN_GAIN = 1e-4
ZONES_SCHEMA = "camera_id bigint, zone_no int, weight double, mean_x double, mean_y double, std_x double, std_y double"


def fit_activity_zones(
    boxes: DataFrame,
    recordings: DataFrame,
    n_zones: int = 3,
    min_boxes: int = 200,
    min_std: float = 10,
) -> DataFrame:
    """Fit `n_zones` diagonal-covariance Gaussians per camera, numbered from 1 by descending weight."""

    def tile_index(center_col: str, extent: int) -> Column:
        return floor(
            least(greatest(center_col, lit(-1.0)), lit(extent + TILE_SIZE)) / TILE_SIZE
        )

    def fit_camera(tiles: pd.DataFrame) -> pd.DataFrame:
        if tiles["n_boxes"].sum() < min_boxes:
            return pd.DataFrame()
        tiles = tiles.sort_values(["tile_x", "tile_y"])
        tile_weights = (tiles["n_boxes"] / tiles["n_boxes"].sum()).to_numpy()
        means = tiles[["mean_x", "mean_y"]].to_numpy()
        variances = tiles[["var_x", "var_y"]].to_numpy()
        zones = pd.DataFrame(
            _fit_best_mixture(tile_weights, means.T, variances.T, n_zones, min_std**2),
            columns=["weight", "mean_x", "mean_y", "std_x", "std_y"],
        )
        ranked = zones.sort_values("weight", ascending=False)
        return ranked.assign(
            camera_id=tiles["camera_id"].iloc[0], zone_no=range(1, n_zones + 1)
        )

    return (
        with_known_camera(with_centers(boxes.where(has_finite_geometry())), recordings)
        .groupBy(
            "camera_id",
            tile_index("center_x", IMAGE_WIDTH).alias("tile_x"),
            tile_index("center_y", IMAGE_HEIGHT).alias("tile_y"),
        )
        .agg(
            count("*").alias("n_boxes"),
            *(avg(f"center_{axis}").alias(f"mean_{axis}") for axis in "xy"),
            *(var_pop(f"center_{axis}").alias(f"var_{axis}") for axis in "xy"),
        )
        .groupBy("camera_id")
        .applyInPandas(fit_camera, ZONES_SCHEMA)
    )


def _fit_best_mixture(
    tile_weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    n_zones: int,
    min_variance: float,
) -> np.ndarray:
    """Run EM from several initializations and return the best fit as a row of weight, means and stds per zone.

    `means` and `variances` have shape (2, n_tiles). One initialization is uniform, so the result is
    never worse than a single Gaussian.
    """
    rng = np.random.default_rng(0)
    initializations = [np.full((n_zones, len(tile_weights)), 1 / n_zones)]
    for _ in range(N_STARTS):
        initial_centers = means[
            :, rng.choice(len(tile_weights), n_zones, p=tile_weights)
        ]
        nearest = (
            np.square(means[:, None, :] - initial_centers[:, :, None])
            .sum(axis=0)
            .argmin(axis=0)
        )
        initializations.append(0.99 * np.eye(n_zones)[:, nearest] + 0.01 / n_zones)
    fits = [
        _run_em(init, tile_weights, means, variances, min_variance)
        for init in initializations
    ]
    return max(fits, key=lambda fit: fit[0])[1]


def _run_em(
    responsibilities: np.ndarray,
    tile_weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    min_variance: float,
) -> tuple[float, np.ndarray]:
    """Run EM from the given responsibilities; return the log-likelihood lower bound and the zone parameters."""
    lower_bound = -np.inf
    for _ in range(MAX_STEPS):
        weighted_resp = responsibilities * tile_weights + np.finfo(float).tiny
        weights = weighted_resp.sum(axis=1)
        centers = (weighted_resp * means[:, None, :]).sum(axis=2) / weights
        sq_dev = (
            np.square(means[:, None, :] - centers[:, :, None]) + variances[:, None, :]
        )
        zone_vars = np.maximum(
            (weighted_resp * sq_dev).sum(axis=2) / weights, min_variance
        )[:, :, None]
        log_joint = np.log(weights)[:, None] - 0.5 * (
            sq_dev / zone_vars + np.log(2 * np.pi * zone_vars)
        ).sum(axis=0)
        log_max = log_joint.max(axis=0)
        joint = np.exp(log_joint - log_max)
        responsibilities = joint / joint.sum(axis=0)
        prev_lower_bound = lower_bound
        lower_bound = float(
            (tile_weights * (log_max + np.log(joint.sum(axis=0)))).sum()
        )
        if lower_bound - prev_lower_bound < MIN_GAIN:
            break
    return lower_bound, np.column_stack(
        [weights / weights.sum(), *centers, *np.sqrt(zone_vars[:, :, 0])]
    )
