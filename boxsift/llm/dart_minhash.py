"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each possible element defines a quadrant with weight on one axis and rank on the other. Hashing generates
random points ("darts" in the paper) in it, one per unit area on average. A dart hits a weighted set if it
falls within its element's weight. Each dart is assigned to one signature coordinate, which stores its
lowest-ranked hit. Two signatures match at a coordinate with probability equal to the weighted Jaccard
similarity of the sets.

Only low-ranked darts affect the result, so a set of n elements takes about n + k log k hashes for k
coordinates instead of n * k.
"""

import math

import numpy as np

from boxsift.llm.ragged import Ragged, splitmix64

SETS_PER_BATCH = 32
MINHASH_BITS = 16
MINHASH_TYPE = "<u2"
NO_HIT = np.iinfo(np.uint64).max

# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)


def signatures(elements: Ragged, weights: np.ndarray, n_coordinates: int) -> np.ndarray:
    """Compute a signature for each set of distinct hashed elements with positive `weights`.

    Each coordinate holds a 16-bit fingerprint of its lowest-ranked dart.
    """
    if not elements.lengths.all():
        raise ValueError("an empty set has no signature")
    weighted = elements.with_values(weights)
    # With this rank limit, all coordinates of a set are hit with probability about 7/8.
    limits = n_coordinates * (math.log(n_coordinates) + 2) / weighted.sums()
    min_hits = np.full((len(elements), n_coordinates), NO_HIT)
    while len(pending := np.flatnonzero((min_hits == NO_HIT).any(axis=1))):
        for batch in np.array_split(pending, math.ceil(len(pending) / SETS_PER_BATCH)):
            set_ids, ranks, darts = _generate_dart_hits(
                elements.take(batch), weighted.take(batch).values, limits[batch]
            )
            coordinates = ((darts >> 32) * np.uint64(n_coordinates) >> 32).view(
                np.int64
            )
            # Positive floats sort like their bit patterns, so one minimum gives the lowest rank and its fingerprint.
            packed_hits = ranks.view(
                np.uint64
            ) >> MINHASH_BITS << MINHASH_BITS | darts.astype(MINHASH_TYPE)
            np.minimum.at(
                min_hits.reshape(-1),
                batch[set_ids] * n_coordinates + coordinates,
                packed_hits,
            )
        limits *= 2
    return min_hits.astype(MINHASH_TYPE)


def _generate_dart_hits(
    elements: Ragged, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, rank and hash of every dart that hits a set below its rank limit.

    Region v of an element covers weights from 2^v - 1 to 2^(v+1) - 1 and is split along the rank axis into
    unit-area cells. The darts in a cell depend only on the element, the region and the cell index.
    """
    regions = Ragged.ranges(0, np.frexp(np.ceil(weights))[1])
    widths = 2.0**regions.values
    set_ids = regions.spread(elements.row_numbers())
    coverage = (regions.spread(weights) + 1) / widths - 1
    seeds = splitmix64(regions.spread(elements.values) + regions.values.view(np.uint64))

    cells = Ragged.ranges(0, np.ceil(rank_limits[set_ids] * widths).astype(np.int64))
    cell_hashes = splitmix64(cells.spread(seeds) + cells.values.view(np.uint64))
    uniform_draws = cell_hashes.astype(np.uint32)
    darts = Ragged.ranges(
        cell_hashes.view(np.int64),
        (uniform_draws >= POISSON_CDF_THRESHOLDS[:, None]).sum(axis=0),
    )

    positions = splitmix64(darts.values)
    region_ids = darts.spread(cells.row_numbers())
    ranks = (darts.spread(cells.values) + (positions >> 32) / 2**32) / widths[
        region_ids
    ]
    is_hit = (positions.astype(np.uint32) / 2**32 < coverage[region_ids]) & (
        ranks < rank_limits[set_ids[region_ids]]
    )
    return set_ids[region_ids[is_hit]], ranks[is_hit], splitmix64(positions[is_hit])
