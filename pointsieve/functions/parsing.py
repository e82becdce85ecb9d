"""SQL expressions that parse the ``line`` column as an ``x,y`` point or an integer item.

Spark's casts are more lenient than these formats (``nan``, ``1.5f``, ``0x1p3``, other whitespace),
so lines are validated with a regex and the cast is used only for conversion.
"""

from pointsieve.functions.geometry import COORDINATE_LIMIT, operand

# Possessive quantifiers prevent backtracking, keeping matching linear on very long lines.
_PADDING = r"[ \t]*+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_FIELD = f"{_PADDING}{_DECIMAL}{_PADDING}"

IS_BLANK = rf"(line IS NULL OR line RLIKE r'\A{_PADDING}\z')"

POINT_X = "try_cast(substring_index(line, ',', 1) AS DOUBLE)"
POINT_Y = "try_cast(substring_index(substring_index(line, ',', 2), ',', -1) AS DOUBLE)"

# True if the line starts with two decimals within the coordinate limit; extra fields are ignored.
IS_POINT = (
    rf"coalesce(line RLIKE r'\A{_FIELD},{_FIELD}(?:,|\z)'"
    f" AND abs({POINT_X}) <= {operand(COORDINATE_LIMIT)}"
    f" AND abs({POINT_Y}) <= {operand(COORDINATE_LIMIT)}, false)"
)

# Rejection reason for an invalid point line, or null if the line is valid.
POINT_REJECT_REASON = (
    f"CASE WHEN {IS_POINT} THEN NULL"
    f" WHEN {IS_BLANK} THEN 'blank'"
    " WHEN NOT contains(line, ',') THEN 'short'"
    " ELSE 'bad_number' END"
)

_IS_INTEGER = rf"line RLIKE r'\A{_PADDING}[+-]?+[0-9]++{_PADDING}\z'"

# The line parsed as a 64-bit integer, or null if it is invalid.
ITEM = f"CASE WHEN {_IS_INTEGER} THEN try_cast(line AS BIGINT) END"

# Rejection reason for an invalid item line, or null if the line is valid.
ITEM_REJECT_REASON = (
    f"CASE WHEN {ITEM} IS NOT NULL THEN NULL"
    f" WHEN {IS_BLANK} THEN 'blank'"
    f" WHEN {_IS_INTEGER} THEN 'out_of_range'"
    " ELSE 'not_integer' END"
)
