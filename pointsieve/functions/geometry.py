"""SQL expressions for 2D coordinates, distances and grid cells.

Operands are column names or numbers. Every distance in the library is computed as
``sqrt(dx*dx + dy*dy)``, so ties and boundary cases are consistent across operators.
"""

COORDINATE_LIMIT = 1e9

# Scale factor that pads a search circle's bounding box, so that floating-point error in a
# distance cannot exclude a neighbour.
BOX_MARGIN = 1.000001

# Upper bound on cell indices, leaving room to add offsets without 64-bit overflow.
_INDEX_LIMIT = 2.0**62

Operand = str | float


def operand(value: Operand) -> str:
    """Return a column name unchanged, or format a number as a lossless SQL double literal."""
    return value if isinstance(value, str) else f"({float(value)!r}D)"


def is_valid_position(x: str = "x", y: str = "y") -> str:
    """Return a SQL predicate that both coordinates are non-null, finite and within the limit."""
    limit = operand(COORDINATE_LIMIT)
    return f"({x} BETWEEN -{limit} AND {limit} AND {y} BETWEEN -{limit} AND {limit})"


def length(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance_to(x: Operand, y: Operand) -> str:
    """Return SQL for the distance from the row's ``x`` and ``y`` columns to the given point."""
    return length(f"x - {operand(x)}", f"y - {operand(y)}")


def cell_index(coordinate: str, d: Operand) -> str:
    """Return SQL for a coordinate's cell index on a grid with cell diagonal ``d / 2``.

    The expression raises on overflow, because ``floor`` would clamp all such cells to one index.
    """
    scaled = f"{coordinate} / ({operand(d)} / sqrt(8D))"
    overflow_error = f"raise_error('the distance is too small for a grid that reaches ' || {coordinate})"
    return f"floor(if(abs({scaled}) >= {operand(_INDEX_LIMIT)}, {overflow_error}, {scaled}))"


def grid_indices_in_range(coordinate: str, radius: str, width: str) -> str:
    """Return SQL for the array of grid indices overlapping ``coordinate +- radius``."""
    low = f"({coordinate} - {radius})"
    high = f"({coordinate} + {radius})"
    return f"sequence(floor({low} / {width}), floor({high} / {width}))"


# Minimum and maximum distance from (x, y) to the bounding box given by the columns min_x, max_x,
# min_y and max_y. Floating-point arithmetic is monotonic, so these are exact bounds on the
# computed distance to any point in the box.
MIN_DISTANCE_TO_BOX = length(
    "greatest(min_x - x, 0D, x - max_x)", "greatest(min_y - y, 0D, y - max_y)"
)
MAX_DISTANCE_TO_BOX = length(
    "greatest(x - min_x, max_x - x)", "greatest(y - min_y, max_y - y)"
)
