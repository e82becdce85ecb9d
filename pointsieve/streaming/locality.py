"""Data-skipping filters that let a batch read only the relevant part of a state table.

The table must be sorted by an integer column, such as an hour or a spatial tile key. Pushing down
range predicates on that column then lets Parquet skip all other files and pages.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from pointsieve.functions.geometry import BOX_MARGIN, grid_indices_in_range, operand
from pointsieve.operators.joins import collect_if_small

# Longer filters cost more than they save: the JVM interprets their code instead of compiling it.
_MAX_RANGES = 32

# Side length of a square tile, in multiples of the neighbour distance. A tile spans one time slot.
_TILE_WIDTH = 32
_INDEX_BITS = 20


def build_range_filter(keys_df: DataFrame, column: str) -> str:
    """Build a SQL filter matching every ``column`` value in ``keys_df``, with few false positives."""
    shift = 0
    while (
        key_rows := collect_if_small(
            keys_df.selectExpr(f"shiftright({column}, {shift})").distinct()
        )
    ) is None:
        shift += 10
        if shift >= 64:
            return "true"
    values = sorted(value for (value,) in key_rows)
    if not values:
        return "false"
    gaps = [(low, high) for low, high in pairwise(values) if high - low > 1]
    gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [values[0], *(bound for gap in sorted(gaps) for bound in gap), values[-1]]
    ranges_sql = " OR ".join(
        f"{column} BETWEEN {low << shift}L AND {(high + 1 << shift) - 1}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    # A single leading null check avoids a null check in the generated code for every range.
    return f"{column} IS NOT NULL AND ({ranges_sql})"


def with_tile_key(points: DataFrame, d: float, slot: str = "0L") -> DataFrame:
    """Add each point's tile key as ``patch``. ``slot`` is a SQL expression for the time slot."""
    tile_width = operand(_TILE_WIDTH * d)
    return points.selectExpr(
        "*",
        _tile_key_expr(slot, f"floor(x / {tile_width})", f"floor(y / {tile_width})"),
    )


def build_nearby_tiles_filter(points: DataFrame, d: float, *slots: str) -> str:
    """Build a SQL filter for the tiles within ``d`` of any of ``points`` in the given time slots."""
    radius = operand(BOX_MARGIN * d)
    tile_width = operand(_TILE_WIDTH * d)
    tiles_df = (
        points.selectExpr(
            "x", "y", f"explode(array({', '.join(slots or ['0L'])})) AS slot"
        )
        .selectExpr(
            "*", f"explode({grid_indices_in_range('x', radius, tile_width)}) AS i"
        )
        .selectExpr(
            "*", f"explode({grid_indices_in_range('y', radius, tile_width)}) AS j"
        )
    )
    return f"({build_range_filter(tiles_df.selectExpr(_tile_key_expr('slot', 'i', 'j')), 'patch')})"


def _tile_key_expr(slot: str, i: str, j: str) -> str:
    """Return SQL that packs the three indices into one key. Collisions only cause extra reads."""
    i, j = (
        f"({index} & {2**_INDEX_BITS - 1} ^ {2 ** (_INDEX_BITS - 1)})"
        for index in (i, j)
    )
    return f"shiftleft(shiftleft({slot}, {_INDEX_BITS}) | {i}, {_INDEX_BITS}) | {j} AS patch"
