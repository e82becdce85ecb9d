"""Random-hyperplane locality-sensitive hashing (LSH), with the band width tuned per vector group.

A random hyperplane separates two vectors with probability proportional to their angle. Embeddings
from most models share a dominant direction, so their angles are small and one sign bit separates
far fewer than half of the pairs. The band width for a large group is therefore chosen from the
angles in a bounded sample of it. This only affects candidate generation: every width uses enough
bands to meet the target recall. A width of zero bits is also considered, so the chosen width is
never expected to generate more candidates than an all-pairs comparison.

Wide keys leave many buckets nearly empty, so keys are hashed into fewer buckets to amortize the
call overhead of each tile.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.llm.binary_codes import normalize_vectors
from pointsieve.llm.buffers import splitmix64
from pointsieve.llm.frames import lookup_join, checkpoint_and_count, settle_observed
from pointsieve.llm.hot_keys import skew_aware_join
from pointsieve.parameters import require_count, require_fraction
from pointsieve.scratch import SizedFrame

_BAND_WIDTHS = range(63)

# Each sampled vector is paired with this many others to estimate bucket occupancy.
_PAIRS_PER_SAMPLE = 32

# Keys are hashed into this many buckets per block of vectors in a group.
_BUCKETS_PER_BLOCK = 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    The false negative rate is about ``miss`` for pairs exactly at the threshold and lower for more
    similar pairs. Pairs below the threshold are never linked. A tile holds two blocks of
    ``block_rows`` vectors. Each pass over the vectors searches ``pass_bands`` bands; this setting
    does not affect the result. For groups with more than ``sample_rows`` vectors, the band width
    is fitted on a sample of about that size.
    """

    threshold: float = 0.93
    miss: float = 1e-4
    block_rows: int = 1024
    seed: int = 0
    pass_bands: int = 8
    sample_rows: int = 1024

    def __post_init__(self) -> None:
        require_fraction("threshold", self.threshold)
        require_fraction("miss", self.miss)
        require_count("block_rows", self.block_rows, 1)
        require_count("pass_bands", self.pass_bands, 1)
        require_count("sample_rows", self.sample_rows, 1)

    def bands(self, bits: int) -> int:
        """Return the number of bands of ``bits`` sign bits needed to meet the target recall."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        if collision_prob == 1:
            return 1
        return max(1, math.ceil(math.log(self.miss) / math.log1p(-collision_prob)))

    def bits(self, num_rows: int, match_probs: float | np.ndarray = 0.5) -> int:
        """Return the band width that minimizes tiles per vector in a group of ``num_rows``.

        ``match_probs`` holds the probability that a sign bit matches, for a sample of pairs. The
        default assumes that vectors are uniformly distributed over all directions.
        """
        costs = [
            self.bands(bits) * (self.block_rows + num_rows * np.mean(match_probs**bits))
            for bits in _BAND_WIDTHS
        ]
        return costs.index(min(costs))

    def keys(
        self, unit_vectors: np.ndarray, band: int, bits: int, num_rows: int | np.ndarray
    ) -> np.ndarray:
        """Return each vector's bucket in a ``band`` of width ``bits``, for group size ``num_rows``."""
        rng = np.random.default_rng([self.seed, bits, band, 1])
        sign_bits = (
            unit_vectors @ rng.standard_normal((bits, unit_vectors.shape[1])).T > 0
        )
        signatures = (sign_bits @ (1 << np.arange(bits))).astype(np.uint64)
        num_buckets = np.uint64(num_rows * _BUCKETS_PER_BLOCK // self.block_rows + 1)
        return (splitmix64(signatures) % num_buckets).astype(np.int64)


def choose_band_width(
    sample: np.ndarray, cluster_ids: np.ndarray, num_rows: int, config: SearchConfig
) -> int:
    """Choose the band width for a group of ``num_rows`` from a shuffled ``sample`` of unit vectors.

    Pairs within the same cluster are never compared, so they add no cost at any width.
    """
    offsets = np.arange(1, min(len(sample), _PAIRS_PER_SAMPLE + 1))
    left = np.repeat(np.arange(len(sample)), len(offsets))
    right = (left + np.tile(offsets, len(sample))) % len(sample)
    is_compared = (cluster_ids[left] != cluster_ids[right]) | (cluster_ids[left] < 0)
    if not is_compared.any():
        return config.bits(num_rows)
    cosines = (sample @ sample.T)[left[is_compared], right[is_compared]]
    return config.bits(
        round(num_rows * is_compared.mean()),
        1 - np.arccos(cosines.clip(-1, 1)) / math.pi,
    )


def plan_bands(nodes: DataFrame, config: SearchConfig) -> tuple[SizedFrame, int]:
    """Return ``group_rows`` and ``bits`` for each ``group``, and the maximum number of bands.

    Groups that would not benefit from banding even if uniformly distributed are not sampled.
    """

    def fit_band_width(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        unit_vectors = normalize_vectors(lists_to_matrix(sample["vector"]))
        num_rows = sample["group_rows"][0].as_py()
        bits = choose_band_width(
            unit_vectors, sample["clump"].to_numpy(), num_rows, config
        )
        return pa.table(
            {"group": sample["group"][:1], "fitted": pa.array([bits], pa.int32())}
        )

    default_widths = F.lit([config.bits(2**power) for power in range(64)])
    groups = nodes.groupBy("group").agg(F.count("*").alias("group_rows"))
    groups = groups.withColumn("bits", default_widths[F.ceil(F.log2("group_rows"))])
    is_large = f"bits > 0 AND group_rows > {config.sample_rows}"
    max_bits_expr = "coalesce(max(bits), 0)"
    groups, metrics = settle_observed(
        groups, widest=max_bits_expr, large=f"count_if({is_large})"
    )
    if metrics["large"]:
        members = nodes.select("group", "digest", "vector", "clump")
        fitted_widths = checkpoint_and_count(
            skew_aware_join(
                members,
                SizedFrame(groups.filter(is_large), metrics["large"]),
                ["group"],
            )
            .withColumn(
                "draw", F.xxhash64(F.lit(config.seed), "digest") / 2.0**64 + 0.5
            )
            .filter(f"draw * group_rows < {config.sample_rows}")
            .groupBy("group")
            .applyInArrow(
                fit_band_width, groups.selectExpr("group", "bits AS fitted").schema
            )
        )
        groups = lookup_join(groups, fitted_widths, ["group"], "left")
        groups = groups.selectExpr(
            "group", "group_rows", "coalesce(fitted, bits) AS bits"
        )
        groups, metrics = settle_observed(groups, widest=max_bits_expr)
    return SizedFrame(groups, metrics["rows"]), config.bands(metrics["widest"])


def explode_bands(
    planned_nodes: DataFrame, config: SearchConfig, first_band: int
) -> DataFrame:
    """Explode nodes into one row per ``band`` and its ``key``, for the pass from ``first_band``.

    Groups with fewer bands are only included in the early passes. Keys are computed on demand:
    storing them for all bands would take more space than the vectors, and computing them takes
    just one matrix product.
    """

    @F.arrow_udf("array<long>")
    def compute_band_keys(
        vectors: pa.Array, bits: pa.Array, group_rows: pa.Array
    ) -> pa.Array:
        def compute_keys_for_width(
            unit_vectors: np.ndarray, indices: np.ndarray
        ) -> pa.Array:
            width = bits[indices[0]].as_py()
            num_rows = group_rows.to_numpy()[indices]
            bands = range(first_band, config.bands(width))[: config.pass_bands]
            band_keys = np.column_stack(
                [config.keys(unit_vectors, band, width, num_rows) for band in bands]
            )
            offsets = np.arange(0, band_keys.size + 1, len(bands), np.int32)
            return pa.ListArray.from_arrays(offsets, band_keys.ravel())

        return apply_by_dimension(vectors, compute_keys_for_width, bits.to_numpy())

    min_bits = next(bits for bits in _BAND_WIDTHS if config.bands(bits) > first_band)
    return (
        planned_nodes.filter(f"bits >= {min_bits}")
        .withColumn("keys", compute_band_keys("vector", "bits", "group_rows"))
        # Use an outer explode: a plain explode adds a filter that would evaluate the UDF again.
        .selectExpr("*", "posexplode_outer(keys) AS (band, key)")
        .drop("vector", "keys")
        .withColumn("band", F.col("band") + first_band)
    )


def apply_by_dimension(
    vectors: pa.Array, func: Callable, *extra_keys: np.ndarray
) -> pa.Array:
    """Apply ``func`` to unit vectors grouped by dimension and ``extra_keys``, keeping row order."""
    group_keys = np.column_stack(
        [pc.list_value_length(vectors).to_numpy(), *extra_keys]
    )
    groups = [
        np.flatnonzero((group_keys == key).all(axis=1))
        for key in np.unique(group_keys, axis=0)
    ]
    results = [
        func(normalize_vectors(lists_to_matrix(vectors.take(indices))), indices)
        for indices in groups
    ]
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(groups)))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a 2D array with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
